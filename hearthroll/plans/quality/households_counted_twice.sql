WITH rosters AS (
    SELECT id_vivienda, id_hogar,
           list_sort(list([comuna, parentesco, sexo, edad, p23_est_civil, p25_lug_nacimiento_rec])) AS members
    FROM one_person WHERE tipo_operativo = 2
    GROUP BY id_vivienda, id_hogar
)
SELECT id_vivienda, id_hogar, len(members) AS miembros, count(*) OVER alike AS iguales,
       min(struct_pack(id_vivienda, id_hogar)) OVER alike AS grupo
FROM rosters
WINDOW alike AS (PARTITION BY members)
QUALIFY iguales > 1
