SELECT tabla, filas, filas - identified AS sin_id, identified - unidades AS repetidas, unidades
FROM (VALUES
    ('viviendas', (SELECT count(*) FROM viviendas),
     (SELECT count(*) FROM dwellings), (SELECT count(*) FROM one_dwelling)),
    ('hogares', (SELECT count(*) FROM hogares),
     (SELECT count(*) FROM households), (SELECT count(*) FROM one_household)),
    ('personas', (SELECT count(*) FROM personas),
     (SELECT count(*) FROM persons), (SELECT count(*) FROM one_person))
) AS counts(tabla, filas, identified, unidades)
