SELECT id_vivienda, id_hogar, row_number() OVER (PARTITION BY id_vivienda, id_hogar ORDER BY place)::INT AS posicion,
       count(*) OVER (PARTITION BY id_vivienda, id_hogar)::INT AS n_miembros, id_persona, parentesco, sexo, edad,
       ubicacion
FROM described_persons WHERE operation = 2
