SELECT p.id_revision, p.emitida, p.id_vivienda, p.id_hogar, p.id_persona, p.tipo_operativo, p.parentesco, p.sexo,
       p.clean_edad AS edad, p.p23_est_civil, p.p25_lug_nacimiento_rec, p.p27_nacionalidad, p.p31_religion,
       p.p37_alfabet,
       p.depend_econ_deficit_hab, p.ubicacion, h.tipologia_hogar
FROM person_texts p LEFT JOIN first_household h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
WHERE p.accion <> 'baja' AND p.id_vivienda IS NOT NULL AND p.id_hogar IS NOT NULL AND p.id_persona IS NOT NULL
