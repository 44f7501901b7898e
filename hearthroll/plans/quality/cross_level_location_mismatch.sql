SELECT p.comuna, p.tipo_operativo, count(*) AS personas, count(h.id_vivienda) AS con_hogar,
       count(v.id_vivienda) AS con_vivienda,
       count(h.id_vivienda) FILTER (h.comuna IS DISTINCT FROM p.comuna) AS difiere_hogar,
       count(v.id_vivienda) FILTER (v.comuna IS DISTINCT FROM h.comuna) AS difiere_vivienda
FROM persons p
LEFT JOIN one_household h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
LEFT JOIN one_dwelling v ON v.id_vivienda = h.id_vivienda
GROUP BY ALL
