SELECT h.id_vivienda, h.id_hogar, h.* EXCLUDE (id_vivienda, id_hogar, recibida), v.claves AS vivienda_claves,
       v.general AS vivienda_general, v.condiciones AS vivienda_condiciones
FROM newest_lines h LEFT JOIN first_raw_dwelling v ON v.id_vivienda = h.id_vivienda
