SELECT id_vivienda, id_hogar, id_persona, region, provincia, comuna, tipo_operativo, parentesco, sexo, edad,
       p23_est_civil,
       p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion, p37_alfabet, depend_econ_deficit_hab, id_revision
FROM (SELECT * FROM one_person ANTI JOIN person_winners USING (id_vivienda, id_hogar, id_persona)
      UNION ALL BY NAME SELECT * FROM person_winners WHERE accion <> 'baja')
