SELECT comuna, count(*) AS personas, count(*) FILTER (n >= 2) AS carentes, carentes / count(*) AS incidencia,
       avg(n) FILTER (n >= 2) / 4 AS intensidad, coalesce(incidencia * intensidad, 0) AS indice
FROM (SELECT p.comuna, (p6_fuente_agua > 2)::INT + (p8_serv_hig > 3)::INT + (p10_basura > 1)::INT
                       + (indice_hacinamiento > 1)::INT AS n
      FROM one_person p JOIN one_household USING (id_vivienda, id_hogar) JOIN one_dwelling USING (id_vivienda)
      WHERE p6_fuente_agua BETWEEN 1 AND 4 AND p8_serv_hig BETWEEN 1 AND 9 AND p10_basura BETWEEN 1 AND 5
        AND indice_hacinamiento BETWEEN 1 AND 3)
GROUP BY comuna
