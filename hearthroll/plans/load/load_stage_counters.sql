SELECT 'dwellings_read' AS contador, count(*) AS valor FROM viviendas
UNION ALL SELECT 'households_read', count(*) FROM hogares
UNION ALL SELECT 'persons_read', count(*) FROM personas
UNION ALL SELECT 'rows_rejected',
    (SELECT count(*) FROM viviendas WHERE id_vivienda IS NULL)
    + (SELECT count(*) FROM hogares WHERE id_vivienda IS NULL OR id_hogar IS NULL)
    + (SELECT count(*) FROM personas WHERE id_vivienda IS NULL OR id_hogar IS NULL OR id_persona IS NULL)
UNION ALL SELECT 'dwelling_keys', count(*)
    FROM (SELECT id_vivienda FROM dwellings UNION SELECT id_vivienda FROM households)
UNION ALL SELECT 'household_keys', count(*)
    FROM (SELECT id_vivienda, id_hogar FROM households UNION SELECT id_vivienda, id_hogar FROM persons)
UNION ALL SELECT 'dwelling_errors', count(*)
    FROM (SELECT id_vivienda FROM dwellings EXCEPT SELECT id_vivienda FROM households)
UNION ALL SELECT 'household_errors', count(*)
    FROM (SELECT id_vivienda, id_hogar FROM households EXCEPT SELECT id_vivienda, id_hogar FROM persons)
UNION ALL SELECT 'persons_written', count(*) FROM persons
