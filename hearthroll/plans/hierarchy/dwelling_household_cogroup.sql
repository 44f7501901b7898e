WITH v AS (
    SELECT id_vivienda, list(claves ORDER BY place) AS claves, list(general ORDER BY place) AS general,
           list(condiciones ORDER BY place) AS condiciones
    FROM raw_dwelling_parts GROUP BY id_vivienda
), h AS (
    SELECT id_vivienda, list(struct_pack(id_hogar, region, provincia, comuna) ORDER BY place) AS claves,
           list(struct_pack(tipo_operativo, p12_tenencia_viv, p13_comb_cocina, p14_comb_calefaccion, tipologia_hogar)
                ORDER BY place) AS general,
           list(struct_pack(p15a_serv_tel_movil, p15b_serv_compu, p15d_serv_internet_fija, p15e_serv_internet_movil)
                ORDER BY place) AS servicios
    FROM household_rows WHERE place IS NOT NULL GROUP BY id_vivienda
)
SELECT coalesce(v.id_vivienda, h.id_vivienda) AS id_vivienda, coalesce(v.claves, []) AS viviendas_claves,
       coalesce(v.general, []) AS viviendas_general, coalesce(v.condiciones, []) AS viviendas_condiciones,
       coalesce(h.claves, []) AS hogares_claves, coalesce(h.general, []) AS hogares_general,
       coalesce(h.servicios, []) AS hogares_servicios
FROM v FULL JOIN h ON v.id_vivienda IS NOT DISTINCT FROM h.id_vivienda
