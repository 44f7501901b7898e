WITH counted AS (
    SELECT comuna, (SELECT count(*) FROM workers WHERE home = comuna) AS residentes,
           (SELECT count(*) FROM workers WHERE home = comuna AND workplace <> home) AS salen,
           (SELECT count(*) FROM workers WHERE workplace = comuna AND workplace <> home) AS entran
    FROM (SELECT home AS comuna FROM workers UNION SELECT workplace FROM workers)
), favourites AS (
    SELECT home AS comuna, workplace AS destino_principal FROM workers WHERE workplace <> home GROUP BY home, workplace
    QUALIFY row_number() OVER (PARTITION BY home ORDER BY count(*) DESC, workplace) = 1
)
SELECT counted.*, residentes - salen + entran AS empleos,
       (residentes - salen) / nullif(residentes, 0) AS autocontencion,
       destino_principal
FROM counted LEFT JOIN favourites USING (comuna)
