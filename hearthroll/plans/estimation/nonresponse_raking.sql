WITH RECURSIVE cells AS (
    SELECT region, sexo, CASE WHEN edad >= 60 THEN 60 WHEN edad >= 45 THEN 45 WHEN edad >= 30 THEN 30
           ELSE 15 END AS tramo,
           count(*) AS adultos, count(*) FILTER (p31_religion > 0) AS respuestas
    FROM persons WHERE region IS NOT NULL AND sexo IN (1, 2) AND edad BETWEEN 15 AND 85 GROUP BY ALL
), steps AS (
    SELECT 0 AS step, *, 1::DOUBLE AS peso FROM cells
    UNION ALL
    SELECT step + 1, region, sexo, tramo, adultos, respuestas,
           peso * coalesce(sum(adultos) OVER margin / nullif(sum(peso * respuestas) OVER margin, 0), 1)
    FROM steps WHERE step < 60 WINDOW margin AS (PARTITION BY [region, sexo, tramo][step % 3 + 1])
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 60 AND respuestas > 0
