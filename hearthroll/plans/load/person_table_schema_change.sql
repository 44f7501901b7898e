WITH dwellings_with_area AS (
    SELECT v.id_vivienda, v.ubicacion,
           coalesce(listed['area|' || coalesce(area::VARCHAR, 'NA')], [area::VARCHAR])[1] AS area_text,
           struct_insert(general, area := area_text) AS general,
           struct_pack(v.p6_fuente_agua, v.p8_serv_hig, v.p10_basura, cant_per := v.cant_per::VARCHAR,
                       cant_hog := clean_condiciones.cant_hog, indice_hacinamiento := v.indice_hacinamiento)
               AS condiciones
    FROM first_dwelling v JOIN one_dwelling USING (id_vivienda) JOIN descriptions ON true
)
SELECT p.id_vivienda, p.id_hogar, p.id_persona, p.tipo_operativo, p.parentesco, p.sexo, p.clean_edad AS edad,
       p.p23_est_civil, p.p25_lug_nacimiento_rec, p.p27_nacionalidad, p.p37_alfabet, p.depend_econ_deficit_hab,
       raw.escolaridad::BIGINT AS escolaridad, p.ubicacion, h.general AS hogar_general, h.servicios AS hogar_servicios,
       v.general AS vivienda_general, v.condiciones AS vivienda_condiciones, v.ubicacion AS vivienda_ubicacion
FROM described_persons p JOIN person_rows raw USING (place)
LEFT JOIN first_household h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
LEFT JOIN dwellings_with_area v ON v.id_vivienda = h.id_vivienda
WHERE p.edad IS NOT NULL
