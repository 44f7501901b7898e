WITH taken AS (
    SELECT comuna, p37_alfabet = 2 AS illiterate,
           CASE WHEN edad < 30 THEN 1 WHEN edad < 45 THEN 2 WHEN edad < 60 THEN 3 ELSE 4 END AS band
    FROM persons WHERE edad BETWEEN 15 AND 85 AND p37_alfabet IN (1, 2)
), cells AS (SELECT comuna, band, count(*) AS n, count(*) FILTER (illiterate) AS k FROM taken GROUP BY ALL),
weights AS (SELECT band, count(*) AS weight FROM taken GROUP BY band)
SELECT comuna, sum(n)::BIGINT AS personas, sum(k)::BIGINT AS analfabetas, count(*)::INT AS tramos,
       sum(k) / sum(n) AS tasa_bruta, sum(k / n * weight) / sum(weight) AS tasa_estandar
FROM cells JOIN weights USING (band) GROUP BY comuna
