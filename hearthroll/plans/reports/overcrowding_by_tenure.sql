SELECT region, p12_tenencia_viv, count(*) AS hogares, count(*) FILTER (crowding > 1) AS hacinados,
       count(*) FILTER (crowding = 3) AS criticos, sum(n)::BIGINT AS personas,
       coalesce(sum(n) FILTER (crowding > 1), 0)::BIGINT AS personas_hacinadas, hacinados / count(*) AS tasa
FROM (SELECT h.region, h.p12_tenencia_viv, v.indice_hacinamiento AS crowding,
             (SELECT count(*) FROM one_person p WHERE p.id_vivienda = h.id_vivienda AND p.id_hogar = h.id_hogar) AS n
      FROM one_household h JOIN one_dwelling v ON v.id_vivienda = h.id_vivienda
      WHERE h.tipo_operativo = 2 AND v.indice_hacinamiento IN (1, 2, 3))
GROUP BY region, p12_tenencia_viv
