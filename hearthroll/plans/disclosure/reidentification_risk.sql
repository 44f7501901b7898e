WITH classed AS (
    SELECT comuna, count(*) OVER class AS size, row_number() OVER class = 1 AS opens,
           count(*) OVER (PARTITION BY comuna, sexo, edad, p23_est_civil, p27_nacionalidad, p31_religion) AS alike,
           p31_religion
    FROM one_person WINDOW class AS (PARTITION BY comuna, sexo, edad, p23_est_civil, p27_nacionalidad)
)
SELECT comuna, count(*) AS personas, count(*) FILTER (opens) AS clases, count(*) FILTER (size = 1) AS unicas,
       count(*) FILTER (size < 5) AS raras,
       count(*) FILTER (size >= 2 AND alike = size AND p31_religion > 0) AS expuestas,
       min(size) AS k_minimo, avg(1 / size) AS riesgo
FROM classed GROUP BY comuna
