WITH RECURSIVE taken AS (
    SELECT comuna, CASE WHEN p24_lug_resid5_esp::VARCHAR IN (SELECT codigo FROM commune_names)
                        THEN p24_lug_resid5_esp END AS earlier
    FROM persons WHERE comuna::VARCHAR IN (SELECT codigo FROM commune_names)
), communes AS (
    SELECT comuna, sum(n)::BIGINT AS actual
    FROM (SELECT comuna, 1 AS n FROM taken UNION ALL SELECT earlier, 0 FROM taken WHERE earlier IS NOT NULL)
    GROUP BY comuna
), rates AS (
    SELECT earlier, comuna AS later, count(*) / sum(count(*)) OVER (PARTITION BY earlier) AS share
    FROM taken WHERE earlier IS NOT NULL GROUP BY earlier, comuna
), steps AS (
    SELECT 0 AS step, comuna, actual::DOUBLE AS people FROM communes
    UNION ALL
    SELECT step + 1, coalesce(later, comuna), sum(people * coalesce(share, 1))
    FROM steps LEFT JOIN rates ON earlier = comuna WHERE step < 10 GROUP BY 1, 2
)
SELECT comuna, actual, coalesce(sum(people) FILTER (step = 1), 0) AS en_5_anios,
       coalesce(sum(people) FILTER (step = 10), 0) AS en_50_anios
FROM communes JOIN steps USING (comuna) GROUP BY comuna, actual
