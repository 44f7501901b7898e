WITH communes AS (
    SELECT comuna, count(*) AS personas, count(*) FILTER (edad % 5 = 0) AS redondas
    FROM persons WHERE edad BETWEEN 23 AND 62 GROUP BY comuna
)
SELECT *, 500 * redondas / personas AS indice,
       CASE WHEN comuna IS NOT NULL AND personas >= 50 THEN (
           SELECT count(*) + 1 FROM communes o
           WHERE o.comuna IS NOT NULL AND o.personas >= 50 AND o.redondas * c.personas > c.redondas * o.personas)::INT
       END AS puesto
FROM communes c
