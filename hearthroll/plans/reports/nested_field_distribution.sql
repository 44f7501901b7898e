WITH nested AS (
    SELECT p.ubicacion.region AS region, h.p12_tenencia_viv, h.tipologia_hogar, v.p2_tipo_vivienda, v.p6_fuente_agua,
           v.indice_hacinamiento
    FROM described_persons p
    LEFT JOIN first_household h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
    LEFT JOIN first_dwelling v ON v.id_vivienda = h.id_vivienda
)
SELECT region, campo, valor, count(*) AS personas,
       count(*) / sum(count(*)) OVER (PARTITION BY region, campo) AS proporcion
FROM nested UNPIVOT INCLUDE NULLS (valor FOR campo IN (COLUMNS(* EXCLUDE (region))))
GROUP BY region, campo, valor
