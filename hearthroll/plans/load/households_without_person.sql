WITH h AS (
    SELECT id_vivienda, id_hogar, list(claves ORDER BY place) AS hogar_claves,
           list(general ORDER BY place) AS hogar_general,
           list(servicios ORDER BY place) AS hogar_servicios, list(ubicacion ORDER BY place) AS hogar_ubicacion
    FROM household_parts ANTI JOIN persons USING (id_vivienda, id_hogar)
    WHERE place IS NOT NULL AND id_vivienda IS NOT NULL AND id_hogar IS NOT NULL
    GROUP BY id_vivienda, id_hogar
)
SELECT h.*, v.claves AS vivienda_claves, v.general AS vivienda_general, v.condiciones AS vivienda_condiciones,
       v.ubicacion AS vivienda_ubicacion
FROM h LEFT JOIN first_dwelling v USING (id_vivienda)
