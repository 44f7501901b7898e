WITH communes AS (
    SELECT comuna, sum(n)::BIGINT AS hogares, first(fuel ORDER BY n DESC, fuel) AS fuel,
           list(n ORDER BY n DESC) AS counts
    FROM (SELECT comuna, p14_comb_calefaccion AS fuel, count(*) AS n FROM one_household
          WHERE p14_comb_calefaccion BETWEEN 1 AND 8 GROUP BY ALL)
    GROUP BY comuna
)
SELECT comuna, hogares, fuel AS codigo, CASE WHEN campo IS NULL THEN fuel::VARCHAR ELSE descripcion END AS combustible,
       counts[1] / hogares AS proporcion, counts[1] - coalesce(counts[2], 0) AS ventaja
FROM communes LEFT JOIN codigos_otros d ON campo = 'p14_comb_calefaccion' AND d.codigo = fuel::VARCHAR
