WITH h AS (
    SELECT coalesce(id_vivienda::VARCHAR, 'None') || '|' || coalesce(id_hogar::VARCHAR, 'None') AS clave, count(*) AS n,
           first(comuna ORDER BY place) AS comuna, first(tipologia_hogar ORDER BY place) AS tipologia_hogar
    FROM household_rows WHERE place IS NOT NULL GROUP BY clave
), p AS (
    SELECT coalesce(id_vivienda::VARCHAR, 'None') || '|' || coalesce(id_hogar::VARCHAR, 'None') AS clave, id_persona
    FROM personas
)
SELECT clave, id_persona, coalesce(n, 0) AS n_filas, comuna AS comuna_hogar, tipologia_hogar
FROM p LEFT JOIN h USING (clave)
