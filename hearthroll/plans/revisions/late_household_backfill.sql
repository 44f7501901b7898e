SELECT p.id_vivienda, p.id_hogar, p.id_persona, h.id_linea,
       struct_pack(h.region, h.provincia, h.comuna) AS hogar_claves,
       h.general AS hogar_general, h.servicios AS hogar_servicios,
       EXISTS (FROM viviendas v WHERE v.id_vivienda = p.id_vivienda) AS tiene_vivienda
FROM (SELECT * FROM persons ANTI JOIN hogares USING (id_vivienda, id_hogar)) p
JOIN household_parts h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar AND h.id_linea IS NOT NULL
