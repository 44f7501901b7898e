WITH kept AS (
    SELECT *, CASE WHEN p23_est_civil BETWEEN 1 AND 8
                   THEN struct_pack(code := p23_est_civil,
                                    ids := struct_pack(id_vivienda, id_hogar, id_persona)) END AS offer
    FROM one_person WHERE edad BETWEEN 15 AND 85
), paired AS (
    SELECT *, coalesce(last_value(offer IGNORE NULLS) OVER (class ROWS UNBOUNDED PRECEDING),
                       first_value(offer IGNORE NULLS)
                           OVER (class ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS gift
    FROM kept WINDOW class AS (PARTITION BY comuna, sexo, edad // 10 ORDER BY id_vivienda, id_hogar, id_persona)
)
SELECT id_vivienda, id_hogar, id_persona, gift.code AS p23_est_civil, gift.ids AS donante
FROM paired WHERE paired.p23_est_civil = -99
