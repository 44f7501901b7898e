SELECT h.id_vivienda, h.* EXCLUDE (id_vivienda, num_hogar, area), v.claves AS vivienda_claves,
       v.general AS vivienda_general,
       v.condiciones AS vivienda_condiciones, count(*) OVER (PARTITION BY h.id_vivienda) - 1 AS descartados
FROM one_household h LEFT JOIN first_raw_dwelling v ON v.id_vivienda = h.id_vivienda
QUALIFY id_hogar = min(id_hogar) OVER (PARTITION BY h.id_vivienda)
