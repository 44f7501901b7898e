SELECT id_vivienda, id_hogar, id_persona, region, provincia, comuna, tipo_operativo, parentesco, sexo, edad,
       p23_est_civil,
       p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion, p37_alfabet, depend_econ_deficit_hab, n_filas
FROM one_person
JOIN (SELECT id_vivienda, id_hogar, id_persona, count(*) AS n_filas FROM persons GROUP BY ALL)
    USING (id_vivienda, id_hogar, id_persona)
