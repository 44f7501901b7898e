WITH matched AS (
    SELECT numero, regexp_extract(replace(replace(texto, chr(8203), ''), chr(13), ''),
               '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', ['a', 'b', 'c']) AS m
    FROM territorios_lineas WHERE numero > (SELECT min(numero) FROM territorios_lineas)
), unquoted AS (
    SELECT numero, list_transform([m.a, m.b, m.c],
               lambda v: trim(CASE WHEN v LIKE '"%' THEN replace(v[2:-2], '""', '"') ELSE v END, ' ')) AS f
    FROM matched
), edition AS (
    SELECT f[1] AS codigo, f[2] AS division, arg_max(f[3], numero) AS territorio FROM unquoted
    WHERE regexp_full_match(f[1], '[0-9]+') AND f[2] IN ('Región', 'Provincia', 'Comuna') AND f[3] <> ''
    GROUP BY ALL
)
SELECT codigo, division, e.territorio, t.territorio AS anterior,
       CASE WHEN t.territorio IS NULL THEN 'added' WHEN e.territorio IS NULL THEN 'removed'
            WHEN e.territorio = t.territorio THEN 'same' ELSE 'renamed' END AS cambio
FROM edition e FULL JOIN codigos_territoriales t USING (codigo, division)
