WITH counted AS (
    SELECT tabla, campo, coalesce(valor, 'NA') AS codigo, count(*) AS filas,
           count(*) / sum(count(*)) OVER (PARTITION BY tabla, campo) AS proporcion
    FROM stored_values WHERE campo <> 'edad' AND campo IN (SELECT campo FROM codigos_otros) GROUP BY 1, 2, 3
)
SELECT * FROM counted ANTI JOIN codigos_otros USING (campo, codigo)
