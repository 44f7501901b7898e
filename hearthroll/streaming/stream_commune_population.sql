WITH presence AS (
    SELECT comuna, id_vivienda, id_hogar, id_persona, bool_or(at_start) AS was, bool_or(at_end) AS stays
    FROM (SELECT *, true AS at_start, false AS at_end FROM one_person
          UNION ALL BY NAME SELECT *, false AS at_start, true AS at_end
          FROM one_person ANTI JOIN person_winners USING (id_vivienda, id_hogar, id_persona)
          UNION ALL BY NAME SELECT *, false AS at_start, true AS at_end FROM person_winners WHERE accion <> 'baja')
    GROUP BY ALL
)
SELECT comuna, count(*) FILTER (was) AS inicial, count(*) FILTER (stays AND NOT was) AS entradas,
       count(*) FILTER (was AND NOT stays) AS salidas, count(*) FILTER (stays) AS actual
FROM presence GROUP BY comuna
