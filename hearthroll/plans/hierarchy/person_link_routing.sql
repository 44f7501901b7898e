SELECT id_vivienda, id_hogar, id_persona, comuna,
       CASE WHEN id_vivienda IS NULL OR id_hogar IS NULL OR id_persona IS NULL THEN 'missing_id'
            WHEN NOT EXISTS (FROM hogares h WHERE h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar)
                THEN 'no_household'
            WHEN NOT EXISTS (FROM viviendas v WHERE v.id_vivienda = p.id_vivienda) THEN 'no_dwelling'
            ELSE 'linked' END AS ruta
FROM personas p
