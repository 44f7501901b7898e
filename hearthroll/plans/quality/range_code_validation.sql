WITH ranges AS (
    SELECT campo, try_cast(split_part(codigo, ':', 1) AS BIGINT) AS low,
           try_cast(split_part(codigo, ':', 2) AS BIGINT) AS high
    FROM second_edition WHERE regexp_full_match(codigo, '[0-9]{1,9}:[0-9]{1,9}')
), counted AS (
    SELECT tabla, campo, try_cast(valor AS BIGINT) AS valor, count(*) AS filas FROM stored_values
    WHERE campo IN (SELECT campo FROM ranges) AND campo <> 'cod_caenes' AND valor IS NOT NULL GROUP BY ALL
)
SELECT * FROM counted c
WHERE NOT EXISTS (FROM ranges r WHERE r.campo = c.campo AND c.valor BETWEEN low AND high)
  AND NOT EXISTS (FROM second_edition e WHERE e.campo = c.campo AND e.codigo = c.valor::VARCHAR)
