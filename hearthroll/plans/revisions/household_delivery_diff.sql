SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS n_antes, count(*) FILTER (is_new) AS n_ahora
FROM (SELECT * EXCLUDE (num_hogar, area), false AS is_new
    FROM hogares SEMI JOIN valid_lines USING (id_vivienda, id_hogar)
      UNION ALL SELECT * EXCLUDE (id_linea, recibida), true FROM valid_lines)
GROUP BY ALL HAVING n_antes <> n_ahora
