SELECT comuna, coalesce(territorio, 'S/I') AS nombre, count(*) AS viviendas,
       count(*) FILTER (p3a_estado_ocupacion = 1) AS ocupadas,
       count(*) FILTER (p3a_estado_ocupacion = 2) AS desocupadas,
       count(*) FILTER (p3a_estado_ocupacion = 2 AND p3b_estado_ocupacion = 8) AS de_temporada,
       count(*) FILTER (p3a_estado_ocupacion = 1 AND NOT inhabited) AS ocupadas_sin_hogar,
       desocupadas / nullif(ocupadas + desocupadas, 0) AS tasa
FROM (SELECT *, id_vivienda IN (SELECT id_vivienda FROM households) AS inhabited
      FROM one_dwelling WHERE tipo_operativo = 2)
LEFT JOIN commune_names ON codigo = comuna::VARCHAR
GROUP BY comuna, territorio
