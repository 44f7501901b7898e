WITH needs AS (
    SELECT v.comuna,
           CASE WHEN row_number() OVER (PARTITION BY id_vivienda ORDER BY id_hogar) > 1 THEN 'shares'
                WHEN p2_tipo_vivienda = 30 OR p4a_mat_paredes = 6 THEN 'unfit'
                WHEN count(*) OVER (PARTITION BY id_vivienda) = 1 AND indice_hacinamiento = 3 THEN 'crowded' END AS need
    FROM one_household h JOIN one_dwelling v USING (id_vivienda)
    WHERE v.tipo_operativo = 2
)
SELECT comuna, count(*) AS hogares, count(*) FILTER (need = 'shares') AS allegados,
       count(*) FILTER (need = 'unfit') AS irrecuperables, count(*) FILTER (need = 'crowded') AS hacinados,
       count(need) AS deficit, deficit / hogares AS tasa
FROM needs
GROUP BY comuna
