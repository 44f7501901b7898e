SELECT region, area, count(*) AS menores, count(*) FILTER (state = 'on') AS con_internet,
       count(*) FILTER (state = 'off') AS sin_internet, count(*) FILTER (state IS NULL) AS sin_dato,
       count(*) FILTER (p15b_serv_compu = 2) AS sin_equipo,
       count(DISTINCT (id_vivienda, id_hogar)) FILTER (state = 'off') AS hogares_sin_internet,
       sin_internet / nullif(con_internet + sin_internet, 0) AS tasa
FROM (SELECT id_vivienda, id_hogar, p.region, p.area, p15b_serv_compu,
             CASE WHEN p15d_serv_internet_fija = 1 OR p15e_serv_internet_movil = 1 THEN 'on'
                  WHEN p15d_serv_internet_fija = 2 AND p15e_serv_internet_movil = 2 THEN 'off' END AS state
      FROM one_person p JOIN one_household h USING (id_vivienda, id_hogar)
      WHERE edad BETWEEN 6 AND 17 AND h.tipo_operativo = 2)
GROUP BY region, area
