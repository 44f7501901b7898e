WITH flows AS (
    SELECT p24_lug_resid5_esp AS origen, comuna AS destino, o.territorio AS nombre_origen,
           d.territorio AS nombre_destino,
           count(*) AS flujo
    FROM persons JOIN commune_names o ON o.codigo = p24_lug_resid5_esp::VARCHAR
    JOIN commune_names d ON d.codigo = comuna::VARCHAR
    WHERE p24_lug_resid5_esp <> comuna GROUP BY ALL
)
SELECT f.*, coalesce(back.flujo, 0) AS contraflujo, f.flujo - coalesce(back.flujo, 0) AS neto,
       f.flujo / sum(f.flujo) OVER (PARTITION BY f.origen) AS proporcion
FROM flows f LEFT JOIN flows back ON back.origen = f.destino AND back.destino = f.origen
