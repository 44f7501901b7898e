WITH delivered AS (
    SELECT 'viviendas' AS tabla, id_vivienda, NULL::BIGINT AS id_hogar, NULL::BIGINT AS id_persona,
           json_keys(to_json(v)) AS names, json_extract(to_json(v), '$.*')::VARCHAR[] AS texts FROM dwellings v
    UNION ALL
    SELECT 'hogares', id_vivienda, id_hogar, NULL, json_keys(to_json(h)),
           json_extract(to_json(h), '$.*')::VARCHAR[] FROM households h
    UNION ALL
    SELECT 'personas', id_vivienda, id_hogar, id_persona, json_keys(to_json(p)),
           json_extract(to_json(p), '$.*')::VARCHAR[] FROM persons p
), keys AS (
    SELECT tabla, id_vivienda, id_hogar, id_persona, names, count(*) AS filas, list(DISTINCT texts) AS versions
    FROM delivered GROUP BY ALL HAVING filas > 1
)
SELECT tabla, id_vivienda, id_hogar, id_persona, filas, len(versions) AS versiones,
       list_filter(names, lambda name, i:
                   len(list_filter(versions, lambda v: v[i] IS DISTINCT FROM versions[1][i])) > 0) AS columnas
FROM keys
