SELECT comuna, count(*) AS adultos, count(*) FILTER (active) AS activos, activos / adultos AS participacion,
       count(*) FILTER (seeking) / nullif(activos, 0) AS desempleo,
       count(*) FILTER (seeking AND edad < 25) / nullif(count(*) FILTER (active AND edad < 25), 0) AS desempleo_juvenil,
       count(*) FILTER (active AND sexo = 1) / nullif(count(*) FILTER (sexo = 1), 0)
           - count(*) FILTER (active AND sexo = 2) / nullif(count(*) FILTER (sexo = 2), 0) AS brecha
FROM (SELECT *, sit_fuerza_trabajo IN (1, 2) AS active, sit_fuerza_trabajo = 2 AS seeking FROM persons)
WHERE edad BETWEEN 15 AND 85 AND sit_fuerza_trabajo IN (1, 2, 3)
GROUP BY comuna
