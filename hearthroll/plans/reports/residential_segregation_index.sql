WITH communes AS (
    SELECT region, comuna, count(*) FILTER (p25_lug_nacimiento_rec = 1) AS n,
           count(*) FILTER (p25_lug_nacimiento_rec = 2) AS f
    FROM persons WHERE region IS NOT NULL AND comuna IS NOT NULL AND p25_lug_nacimiento_rec IN (1, 2) GROUP BY ALL
), regions AS (
    SELECT region, count(*) AS comunas, sum(n)::BIGINT AS nativos, sum(f)::BIGINT AS extranjeros
    FROM communes GROUP BY region
)
SELECT regions.*, sum(abs(f / nullif(extranjeros, 0) - n / nullif(nativos, 0))) / 2 AS disimilitud,
       sum(f / nullif(extranjeros, 0) * f / (f + n)) AS aislamiento
FROM regions JOIN communes USING (region) GROUP BY ALL
