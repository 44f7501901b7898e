WITH RECURSIVE settling AS (
    SELECT id_vivienda, id_hogar, id_persona, -1 AS nivel, false AS settled,
           [edad, p27_nacionalidad, p23_est_civil, comuna, provincia, region, sexo] AS t
    FROM one_person
    UNION ALL
    SELECT id_vivienda, id_hogar, id_persona, nivel + 1, count(*) OVER (PARTITION BY masked) >= 5, masked
    FROM (
        SELECT *, list_transform(t, lambda trait, place: CASE WHEN place <= nivel + 1 THEN -66 ELSE trait END) AS masked
        FROM settling WHERE NOT settled AND nivel < 7
    )
)
SELECT id_vivienda, id_hogar, id_persona, nivel, t[6] AS region, t[5] AS provincia, t[4] AS comuna, t[7] AS sexo,
       t[1] AS edad, t[3] AS p23_est_civil, t[2] AS p27_nacionalidad
FROM one_person LEFT JOIN (FROM settling WHERE settled) USING (id_vivienda, id_hogar, id_persona)
