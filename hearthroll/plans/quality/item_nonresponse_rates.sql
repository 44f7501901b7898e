WITH answers AS (
    SELECT 'viviendas' AS tabla, comuna, campo, valor FROM viviendas UNPIVOT INCLUDE NULLS (valor FOR campo IN (
        p2_tipo_vivienda, p3a_estado_ocupacion, p3b_estado_ocupacion, p6_fuente_agua, p8_serv_hig, p10_basura,
        cant_per, cant_hog, indice_hacinamiento))
    UNION ALL SELECT 'hogares', comuna, campo, valor FROM hogares UNPIVOT INCLUDE NULLS (valor FOR campo IN (
        p12_tenencia_viv, p13_comb_cocina, p14_comb_calefaccion, p15a_serv_tel_movil, p15b_serv_compu,
        p15d_serv_internet_fija, p15e_serv_internet_movil, tipologia_hogar))
    UNION ALL SELECT 'personas', comuna, campo, valor FROM personas UNPIVOT INCLUDE NULLS (valor FOR campo IN (
        parentesco, sexo, edad, p23_est_civil, p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion, p37_alfabet,
        depend_econ_deficit_hab))
)
SELECT tabla, comuna, campo, count(*) AS filas, count(*) FILTER (valor IS NULL) AS no_aplica,
       count(*) FILTER (valor = -99) AS sin_respuesta, count(*) FILTER (valor = -66) AS suprimidos,
       sin_respuesta / nullif(count(valor), 0) AS tasa
FROM answers GROUP BY tabla, comuna, campo
