SELECT *, n_personas - cant_per AS dif_personas, n_hogares - cant_hog AS dif_hogares
FROM (SELECT id_vivienda, comuna, cant_per, cant_hog,
             (SELECT count(*) FROM one_person p WHERE p.id_vivienda = v.id_vivienda) AS n_personas,
             (SELECT count(*) FROM one_household h WHERE h.id_vivienda = v.id_vivienda) AS n_hogares
      FROM one_dwelling v)
WHERE dif_personas <> 0 OR dif_hogares <> 0
