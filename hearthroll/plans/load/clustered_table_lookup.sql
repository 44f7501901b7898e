SELECT p.id_vivienda, p.id_hogar, p.id_persona, p.clean_edad AS edad, p.ubicacion.comuna AS comuna,
       h.tipologia_hogar, v.p6_fuente_agua
FROM described_persons p
LEFT JOIN first_household h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
LEFT JOIN first_dwelling v ON v.id_vivienda = h.id_vivienda
WHERE p.sexo = 'Femenino' AND p.p23_est_civil = 'En viudez' AND p.edad >= 65
