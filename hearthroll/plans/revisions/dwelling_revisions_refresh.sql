SELECT p.id_vivienda, p.id_hogar, p.id_persona, v.id_revision,
       CASE WHEN accion <> 'baja' THEN v.general END AS vivienda_general,
       CASE WHEN accion <> 'baja' THEN v.clean_condiciones END AS vivienda_condiciones,
       CASE WHEN accion <> 'baja' THEN v.ubicacion END AS vivienda_ubicacion
FROM (SELECT * FROM persons SEMI JOIN hogares USING (id_vivienda, id_hogar)) p
JOIN dwelling_parts v ON v.id_vivienda = p.id_vivienda AND v.id_revision IS NOT NULL
