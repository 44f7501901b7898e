SELECT region, row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, p25_lug_nacimiento_esp)::INT AS puesto,
       p25_lug_nacimiento_esp AS pais, coalesce(territorio, 'S/I') AS nombre, count(*) AS personas,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS proporcion
FROM persons LEFT JOIN codigos_especificos ON codigo = p25_lug_nacimiento_esp::VARCHAR
WHERE p25_lug_nacimiento_rec = 2 AND p25_lug_nacimiento_esp BETWEEN 1 AND 996
GROUP BY region, p25_lug_nacimiento_esp, territorio QUALIFY puesto <= 5
