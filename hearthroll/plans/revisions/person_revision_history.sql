WITH states AS (
    SELECT id_vivienda, id_hogar, id_persona, id_revision, emitida, accion = 'baja' AS borrada,
           CASE WHEN accion IS DISTINCT FROM 'baja' THEN
               [region, provincia, comuna, tipo_operativo, parentesco, sexo, edad, p23_est_civil,
                   p25_lug_nacimiento_rec,
                p27_nacionalidad, p31_religion, p37_alfabet, depend_econ_deficit_hab] END AS state
    FROM (SELECT * FROM one_person UNION ALL BY NAME SELECT * FROM person_revisions)
    WHERE id_vivienda IS NOT NULL AND id_hogar IS NOT NULL AND id_persona IS NOT NULL
), versions AS (
    SELECT *, count(id_revision) OVER w AS version, lead(emitida) OVER w AS hasta, lag(state) OVER w AS earlier
    FROM states
    WINDOW w AS (PARTITION BY id_vivienda, id_hogar, id_persona ORDER BY emitida NULLS FIRST, id_revision)
)
SELECT id_revision, id_vivienda, id_hogar, id_persona, version::INT AS version, emitida AS desde, hasta, borrada,
       list_filter(['region', 'provincia', 'comuna', 'tipo_operativo', 'parentesco', 'sexo', 'edad', 'p23_est_civil',
                    'p25_lug_nacimiento_rec', 'p27_nacionalidad', 'p31_religion', 'p37_alfabet',
                    'depend_econ_deficit_hab'],
                   lambda name, i: state[i] IS DISTINCT FROM earlier[i]) AS cambios
FROM versions WHERE id_revision IS NOT NULL
