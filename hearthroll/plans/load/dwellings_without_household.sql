SELECT id_vivienda, list(claves ORDER BY place) AS viviendas_claves, list(general ORDER BY place) AS viviendas_general,
       list(condiciones ORDER BY place) AS viviendas_condiciones, list(ubicacion ORDER BY place) AS viviendas_ubicacion
FROM dwelling_parts ANTI JOIN households USING (id_vivienda)
WHERE place IS NOT NULL AND id_vivienda IS NOT NULL
GROUP BY id_vivienda
