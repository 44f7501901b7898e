WITH places AS (
    SELECT (3 - bit_count(grouping(region, provincia, comuna)))::INT AS nivel, region, provincia, comuna,
           count(*) AS personas, count(*) FILTER (sexo = 1) AS hombres, count(*) FILTER (sexo = 2) AS mujeres,
           count(DISTINCT (id_vivienda, id_hogar)) AS hogares
    FROM (SELECT id_vivienda, id_hogar, sexo, coalesce(r.territorio, 'S/I') AS region,
                 coalesce(p.territorio, 'S/I') AS provincia, coalesce(c.territorio, 'S/I') AS comuna
          FROM persons x
          LEFT JOIN region_names r ON r.codigo = x.region::VARCHAR
          LEFT JOIN province_names p ON p.codigo = x.provincia::VARCHAR
          LEFT JOIN commune_names c ON c.codigo = x.comuna::VARCHAR)
    GROUP BY ROLLUP (region, provincia, comuna) HAVING count(*) > 0
)
SELECT p.*, p.personas / up.personas AS proporcion
FROM places p LEFT JOIN places up
  ON up.nivel = p.nivel - 1 AND (up.nivel < 1 OR up.region = p.region) AND (up.nivel < 2 OR up.provincia = p.provincia)
