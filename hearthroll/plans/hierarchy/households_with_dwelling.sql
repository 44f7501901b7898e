SELECT h.id_hogar, h.id_vivienda, h.region, h.provincia, h.comuna, h.tipo_operativo, h.p12_tenencia_viv,
       h.p13_comb_cocina, h.p14_comb_calefaccion, unnest(h.servicios), h.tipologia_hogar, h.ubicacion,
       v.claves AS vivienda_claves, v.general AS vivienda_general, v.condiciones AS vivienda_condiciones,
       v.ubicacion AS vivienda_ubicacion
FROM household_parts h LEFT JOIN first_dwelling v ON v.id_vivienda = h.id_vivienda
WHERE h.place IS NOT NULL AND h.id_vivienda IS NOT NULL AND h.id_hogar IS NOT NULL
