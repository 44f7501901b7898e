WITH groups AS (
    SELECT region, CASE WHEN edad BETWEEN 0 AND 85 THEN edad // 5 * 5 ELSE -1 END AS tramo, count(*) AS personas,
           count(*) FILTER (sexo = 1) AS hombres, count(*) FILTER (sexo = 2) AS mujeres
    FROM persons GROUP BY ALL
)
SELECT *, 100 * hombres / nullif(mujeres, 0) AS razon,
       CASE WHEN tramo >= 0 THEN personas / sum(personas) OVER known END AS proporcion,
       CASE WHEN tramo >= 0 THEN sum(personas) OVER (known ORDER BY tramo) / sum(personas) OVER known END AS acumulada
FROM groups WINDOW known AS (PARTITION BY region, tramo >= 0)
