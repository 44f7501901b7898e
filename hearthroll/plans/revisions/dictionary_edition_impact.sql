WITH changes AS (
    SELECT campo, codigo,
           CASE WHEN o.campo IS NULL THEN 'added' WHEN n.campo IS NULL THEN 'removed'
                WHEN o.descripcion IS DISTINCT FROM n.descripcion THEN 'changed' END AS cambio,
           o.descripcion AS antes, n.descripcion AS ahora
    FROM codigos_otros o FULL JOIN second_edition n USING (campo, codigo)
)
SELECT c.*, count(s.tabla) AS filas
FROM changes c LEFT JOIN stored_values s ON s.campo = c.campo AND coalesce(s.valor, 'NA') = c.codigo
WHERE cambio IS NOT NULL GROUP BY ALL
