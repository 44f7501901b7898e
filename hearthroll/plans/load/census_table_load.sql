SELECT p.id_vivienda, p.id_hogar, p.id_persona, p.tipo_operativo, p.parentesco, p.sexo, p.clean_edad AS edad,
       p.p23_est_civil, p.p25_lug_nacimiento_rec, p.p27_nacionalidad, p.p31_religion, p.p37_alfabet,
       p.depend_econ_deficit_hab, p.ubicacion,
       h.general AS hogar_general, h.servicios AS hogar_servicios, h.ubicacion AS hogar_ubicacion,
       v.general AS vivienda_general, v.clean_condiciones AS vivienda_condiciones, v.ubicacion AS vivienda_ubicacion
FROM described_persons p
LEFT JOIN first_household h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
LEFT JOIN first_dwelling v ON v.id_vivienda = h.id_vivienda
