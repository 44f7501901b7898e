WITH h AS (
    SELECT *, struct_pack(tipo_operativo, num_hogar := num_hogar::BIGINT, p12_tenencia_viv, p13_comb_cocina,
                          p14_comb_calefaccion, tipologia_hogar) AS numbered
    FROM household_parts WHERE place IS NOT NULL AND operation = 1
    QUALIFY place = min(place) OVER (PARTITION BY id_vivienda, id_hogar)
), v AS (
    SELECT * FROM dwelling_parts WHERE place IS NOT NULL AND operation = 1
    QUALIFY place = min(place) OVER (PARTITION BY id_vivienda)
)
SELECT p.id_vivienda, p.id_hogar, p.id_persona, p.tipo_operativo, p.parentesco, p.sexo, p.clean_edad AS edad,
       p.p23_est_civil, p.p25_lug_nacimiento_rec, p.p27_nacionalidad, p.p31_religion, p.p37_alfabet,
       p.depend_econ_deficit_hab, p.ubicacion,
       h.numbered AS hogar_general, h.servicios AS hogar_servicios, h.ubicacion AS hogar_ubicacion,
       v.general AS vivienda_general, v.clean_condiciones AS vivienda_condiciones, v.ubicacion AS vivienda_ubicacion
FROM person_texts p
LEFT JOIN h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
LEFT JOIN v ON v.id_vivienda = h.id_vivienda
WHERE p.place IS NOT NULL AND p.operation = 1
