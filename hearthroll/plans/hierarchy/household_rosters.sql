SELECT id_vivienda, id_hogar, ((id_persona::HUGEINT - (id_persona % 1000 + 1000) % 1000) // 1000)::BIGINT AS bloque,
       count(*) AS n,
       list(struct_pack(id_persona, region, provincia, comuna) ORDER BY place) AS personas_claves,
       list(struct_pack(tipo_operativo, parentesco, sexo, edad, p23_est_civil) ORDER BY place) AS personas_general,
       list(struct_pack(p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion, p37_alfabet, depend_econ_deficit_hab)
            ORDER BY place) AS personas_detalle
FROM person_rows
WHERE place IS NOT NULL AND id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL
GROUP BY 1, 2, 3
