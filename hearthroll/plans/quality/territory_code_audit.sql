WITH places AS (
    SELECT 'viviendas' AS tabla, region, provincia, comuna, count(*) AS filas FROM viviendas GROUP BY ALL
    UNION ALL SELECT 'hogares', region, provincia, comuna, count(*) FROM hogares GROUP BY ALL
    UNION ALL SELECT 'personas', region, provincia, comuna, count(*) FROM personas GROUP BY ALL
), flagged AS (
    SELECT tabla, region, provincia, comuna,
           NOT EXISTS (FROM region_names WHERE codigo = region::VARCHAR) AS sin_region,
           NOT EXISTS (FROM province_names WHERE codigo = provincia::VARCHAR) AS sin_provincia,
           NOT EXISTS (FROM commune_names WHERE codigo = comuna::VARCHAR) AS sin_comuna,
           region IS NOT NULL AND provincia IS NOT NULL AND comuna IS NOT NULL
               AND (provincia <> floor(comuna / 100) OR region <> floor(provincia / 10)) AS incoherente,
           filas
    FROM places
)
SELECT * FROM flagged WHERE sin_region OR sin_provincia OR sin_comuna OR incoherente
