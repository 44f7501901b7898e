WITH keys AS (
    SELECT 'vivienda' AS cruce, coalesce(id_vivienda::VARCHAR, 'None') AS clave
    FROM (SELECT id_vivienda FROM viviendas UNION ALL SELECT id_vivienda FROM hogares)
    UNION ALL
    SELECT 'hogar', coalesce(id_vivienda::VARCHAR, 'None') || '|' || coalesce(id_hogar::VARCHAR, 'None')
    FROM (SELECT id_vivienda, id_hogar FROM hogares UNION ALL SELECT id_vivienda, id_hogar FROM personas)
)
SELECT cruce, row_number() OVER (PARTITION BY cruce ORDER BY count(*) DESC, clave)::INT AS puesto, clave,
       count(*) AS filas, count(*) / sum(count(*)) OVER (PARTITION BY cruce) AS proporcion
FROM keys GROUP BY cruce, clave QUALIFY puesto <= 10
