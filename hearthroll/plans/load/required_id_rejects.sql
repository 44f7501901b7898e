SELECT tabla, id_vivienda, id_hogar, id_persona, comuna, tipo_operativo,
       list_filter([CASE WHEN id_vivienda IS NULL THEN 'id_vivienda' END,
                    CASE WHEN id_hogar IS NULL AND tabla <> 'viviendas' THEN 'id_hogar' END,
                    CASE WHEN id_persona IS NULL AND tabla = 'personas' THEN 'id_persona' END],
                   lambda name: name IS NOT NULL) AS faltan
FROM (SELECT 'viviendas' AS tabla, * FROM viviendas
      UNION ALL BY NAME SELECT 'hogares' AS tabla, * FROM hogares
      UNION ALL BY NAME SELECT 'personas' AS tabla, * FROM personas)
WHERE len(faltan) > 0
