-- Definitions that the SQL statements of the results share (DuckDB dialect). They are written for
-- plainness, not for speed, and serve only to test the Spark jobs.
WITH
-- Rows with all their ids, and the least row of each key.
persons AS (SELECT * FROM personas WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL),
households AS (SELECT * FROM hogares WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL),
dwellings AS (SELECT * FROM viviendas WHERE id_vivienda IS NOT NULL),
one_person AS (SELECT DISTINCT ON (id_vivienda, id_hogar, id_persona) * FROM persons ORDER BY ALL NULLS FIRST),
one_household AS (SELECT DISTINCT ON (id_vivienda, id_hogar) * FROM households ORDER BY ALL NULLS FIRST),
one_dwelling AS (SELECT DISTINCT ON (id_vivienda) * FROM dwellings ORDER BY ALL NULLS FIRST),

-- Every stored value, as text.
stored_values AS (
    SELECT 'viviendas' AS tabla, campo, valor
    FROM (SELECT COLUMNS(*)::VARCHAR FROM viviendas) UNPIVOT INCLUDE NULLS (valor FOR campo IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hogares', campo, valor
    FROM (SELECT COLUMNS(*)::VARCHAR FROM hogares) UNPIVOT INCLUDE NULLS (valor FOR campo IN (COLUMNS(*)))
    UNION ALL
    SELECT 'personas', campo, valor
    FROM (SELECT COLUMNS(*)::VARCHAR FROM personas) UNPIVOT INCLUDE NULLS (valor FOR campo IN (COLUMNS(*)))
),

-- The dictionaries. A description is wrapped in a list, so that a listed null differs from an unlisted code.
descriptions AS (SELECT map(list(campo || '|' || codigo), list([descripcion])) AS listed FROM codigos_otros),
region_names AS (SELECT codigo, territorio FROM codigos_territoriales WHERE division = 'Región'),
province_names AS (SELECT codigo, territorio FROM codigos_territoriales WHERE division = 'Provincia'),
commune_names AS (SELECT codigo, territorio FROM codigos_territoriales WHERE division = 'Comuna'),
code_lines AS (
    SELECT numero, line, list_transform(string_split(line, ';'), lambda part: nullif(trim(part, ' '), '')) AS parts,
           len(parts) = 3 AND parts[1] IS NOT NULL AND parts[2] IS NOT NULL AS well_formed
    FROM (SELECT numero, replace(replace(texto, chr(8203), ''), chr(13), '') AS line FROM codigos_lineas)
    WHERE numero > (SELECT min(numero) FROM codigos_lineas)
),
second_edition AS (
    SELECT parts[1] AS campo, parts[2] AS codigo, parts[3] AS descripcion FROM code_lines WHERE well_formed
    QUALIFY numero = max(numero) OVER (PARTITION BY parts[1], parts[2])
),

-- Household lines, classified and typed.
split_lines AS (
    SELECT *, list_transform(string_split(line, ';'), lambda part: nullif(nullif(trim(part, ' '), ''), 'NA')) AS f
    FROM (SELECT *, replace(texto, chr(13), '') AS line FROM hogares_lineas)
),
classified_lines AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN f[1] = 'id_hogar' THEN 'header'
        WHEN len(f) <> 14 THEN 'field_count'
        WHEN len(list_filter(f, lambda part, i: part IS NOT NULL AND (
            NOT regexp_full_match(part, '-?[0-9]+')
            OR CASE WHEN i <= 2 THEN try_cast(part AS BIGINT) ELSE try_cast(part AS INT) END IS NULL))) > 0
                THEN 'bad_value'
        WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_id'
        ELSE 'ok' END AS estado
    FROM split_lines
),
valid_lines AS (
    SELECT id_linea, recibida, try_cast(f[1] AS BIGINT) AS id_hogar, try_cast(f[2] AS BIGINT) AS id_vivienda,
           try_cast(f[3] AS INT) AS region, try_cast(f[4] AS INT) AS provincia, try_cast(f[5] AS INT) AS comuna,
           try_cast(f[6] AS INT) AS tipo_operativo, try_cast(f[7] AS INT) AS p12_tenencia_viv,
           try_cast(f[8] AS INT) AS p13_comb_cocina, try_cast(f[9] AS INT) AS p14_comb_calefaccion,
           try_cast(f[10] AS INT) AS p15a_serv_tel_movil, try_cast(f[11] AS INT) AS p15b_serv_compu,
           try_cast(f[12] AS INT) AS p15d_serv_internet_fija, try_cast(f[13] AS INT) AS p15e_serv_internet_movil,
           try_cast(f[14] AS INT) AS tipologia_hogar
    FROM classified_lines WHERE estado = 'ok'
),
newest_lines AS (
    SELECT * FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY id_vivienda, id_hogar ORDER BY recibida DESC, id_linea DESC) = 1
),

-- Each revision once, and the one that holds for each key.
person_revisions AS (SELECT DISTINCT * EXCLUDE (nota) FROM personas_revisiones),
dwelling_revisions AS (SELECT DISTINCT * EXCLUDE (nota) FROM viviendas_revisiones),
person_winners AS (
    SELECT * FROM person_revisions WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_vivienda, id_hogar, id_persona ORDER BY emitida DESC,
        id_revision DESC) = 1
),
dwelling_winners AS (
    SELECT * FROM dwelling_revisions WHERE id_vivienda IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_vivienda ORDER BY emitida DESC, id_revision DESC) = 1
),

-- Census rows, numbered in ascending order by `place`, together with the rows that the feeds bring.
dwelling_rows AS (
    SELECT *, row_number() OVER () AS place FROM (SELECT * FROM viviendas ORDER BY ALL NULLS FIRST)
    UNION ALL BY NAME SELECT * FROM dwelling_winners
),
household_rows AS (
    SELECT *, row_number() OVER () AS place FROM (SELECT * FROM hogares ORDER BY ALL NULLS FIRST)
    UNION ALL BY NAME SELECT * FROM newest_lines
),
person_rows AS (
    SELECT *, row_number() OVER () AS place FROM (SELECT * FROM personas ORDER BY ALL NULLS FIRST)
    UNION ALL BY NAME SELECT * FROM person_revisions
),

-- The same rows with descriptions in place of codes, and with the names of their places.
dwelling_texts AS (
    SELECT place, id_revision, accion, id_vivienda, region, provincia, comuna, tipo_operativo AS operation,
           cant_per, cant_hog,
           coalesce(listed[alias(COLUMNS('^(tipo|p[0-9]|indice).*')) || '|'
                           || coalesce(COLUMNS('^(tipo|p[0-9]|indice).*')::VARCHAR, 'NA')],
                    [COLUMNS('^(tipo|p[0-9]|indice).*')::VARCHAR])[1] AS "\0",
           struct_pack(region := coalesce(r.territorio, 'S/I'), provincia := coalesce(p.territorio, 'S/I'),
                       comuna := coalesce(c.territorio, 'S/I')) AS ubicacion
    FROM dwelling_rows JOIN descriptions ON true
    LEFT JOIN region_names r ON r.codigo = region::VARCHAR
    LEFT JOIN province_names p ON p.codigo = provincia::VARCHAR
    LEFT JOIN commune_names c ON c.codigo = comuna::VARCHAR
),
household_texts AS (
    SELECT place, id_linea, id_vivienda, id_hogar, region, provincia, comuna, tipo_operativo AS operation, num_hogar,
           coalesce(listed[alias(COLUMNS('^(tipo|p[0-9]).*')) || '|'
                           || coalesce(COLUMNS('^(tipo|p[0-9]).*')::VARCHAR, 'NA')],
                    [COLUMNS('^(tipo|p[0-9]).*')::VARCHAR])[1] AS "\0",
           struct_pack(region := coalesce(r.territorio, 'S/I'), provincia := coalesce(p.territorio, 'S/I'),
                       comuna := coalesce(c.territorio, 'S/I')) AS ubicacion
    FROM household_rows JOIN descriptions ON true
    LEFT JOIN region_names r ON r.codigo = region::VARCHAR
    LEFT JOIN province_names p ON p.codigo = provincia::VARCHAR
    LEFT JOIN commune_names c ON c.codigo = comuna::VARCHAR
),
person_texts AS (
    SELECT place, id_revision, emitida, accion, id_vivienda, id_hogar, id_persona, tipo_operativo AS operation,
           edad, (CASE WHEN edad = -66 THEN -1 ELSE edad END)::BIGINT AS clean_edad,
           coalesce(listed[alias(COLUMNS('^(tipo|p23|p25.*rec|p27|p3|par|sexo|dep).*')) || '|'
                           || coalesce(COLUMNS('^(tipo|p23|p25.*rec|p27|p3|par|sexo|dep).*')::VARCHAR, 'NA')],
                    [COLUMNS('^(tipo|p23|p25.*rec|p27|p3|par|sexo|dep).*')::VARCHAR])[1] AS "\0",
           struct_pack(region := coalesce(r.territorio, 'S/I'), provincia := coalesce(p.territorio, 'S/I'),
                       comuna := coalesce(c.territorio, 'S/I')) AS ubicacion
    FROM person_rows JOIN descriptions ON true
    LEFT JOIN region_names r ON r.codigo = region::VARCHAR
    LEFT JOIN province_names p ON p.codigo = provincia::VARCHAR
    LEFT JOIN commune_names c ON c.codigo = comuna::VARCHAR
),
dwelling_parts AS (
    SELECT *, struct_pack(id_vivienda, region, provincia, comuna) AS claves,
           struct_pack(tipo_operativo, p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion) AS general,
           struct_pack(p6_fuente_agua, p8_serv_hig, p10_basura, cant_per, cant_hog, indice_hacinamiento) AS condiciones,
           struct_pack(p6_fuente_agua, p8_serv_hig, p10_basura, cant_per := cant_per::BIGINT,
                       cant_hog := coalesce(nullif(cant_hog, 0), -1)::BIGINT, indice_hacinamiento) AS clean_condiciones
    FROM dwelling_texts
),
household_parts AS (
    SELECT *, struct_pack(id_hogar, id_vivienda, region, provincia, comuna) AS claves,
           struct_pack(tipo_operativo, p12_tenencia_viv, p13_comb_cocina, p14_comb_calefaccion,
               tipologia_hogar) AS general,
           struct_pack(p15a_serv_tel_movil, p15b_serv_compu, p15d_serv_internet_fija,
               p15e_serv_internet_movil) AS servicios
    FROM household_texts
),
first_dwelling AS (
    SELECT * FROM dwelling_parts WHERE place IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY id_vivienda)
),
first_household AS (
    SELECT * FROM household_parts WHERE place IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY id_vivienda, id_hogar)
),
described_persons AS (
    SELECT * FROM person_texts
    WHERE place IS NOT NULL AND id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL
),
revised_persons AS (
    FROM described_persons ANTI JOIN person_winners USING (id_vivienda, id_hogar, id_persona)
    UNION ALL FROM person_texts SEMI JOIN person_winners USING (id_revision) WHERE accion <> 'baja'
),
revised_dwellings AS (
    FROM first_dwelling ANTI JOIN dwelling_winners USING (id_vivienda)
    UNION ALL FROM dwelling_parts WHERE accion <> 'baja'
),
raw_dwelling_parts AS (
    SELECT id_vivienda, place, struct_pack(region, provincia, comuna) AS claves,
           struct_pack(tipo_operativo, p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion) AS general,
           struct_pack(p6_fuente_agua, p8_serv_hig, p10_basura, cant_per, cant_hog, indice_hacinamiento) AS condiciones
    FROM dwelling_rows WHERE place IS NOT NULL
),
first_raw_dwelling AS (SELECT * FROM raw_dwelling_parts QUALIFY place = min(place) OVER (PARTITION BY id_vivienda)),

-- Employed persons who live and work in listed communes.
workers AS (
    SELECT comuna AS home, p44_lug_trab_esp AS workplace FROM persons
    WHERE sit_fuerza_trabajo = 1 AND comuna::VARCHAR IN (SELECT codigo FROM commune_names)
      AND p44_lug_trab_esp::VARCHAR IN (SELECT codigo FROM commune_names)
)
