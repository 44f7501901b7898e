WITH members AS (SELECT * FROM one_person WHERE tipo_operativo = 2),
counted AS (
    SELECT id_vivienda, id_hogar, count(*) AS n_miembros, count(*) FILTER (parentesco = 1) AS heads,
           count(*) FILTER (parentesco IN (2, 3, 4)) AS spouses,
           count(*) FILTER (parentesco = 1 AND edad BETWEEN 0 AND 14) AS young_heads
    FROM members GROUP BY ALL
)
SELECT id_vivienda, id_hogar, 'no_head' AS regla, n_miembros FROM counted WHERE heads = 0
UNION ALL SELECT id_vivienda, id_hogar, 'several_heads', n_miembros FROM counted WHERE heads > 1
UNION ALL SELECT id_vivienda, id_hogar, 'several_spouses', n_miembros FROM counted WHERE spouses > 1
UNION ALL SELECT id_vivienda, id_hogar, 'young_head', n_miembros FROM counted WHERE young_heads > 0
UNION ALL SELECT DISTINCT id_vivienda, id_hogar, 'old_child', n_miembros
FROM counted JOIN members head USING (id_vivienda, id_hogar) JOIN members child USING (id_vivienda, id_hogar)
WHERE heads = 1 AND head.parentesco = 1 AND head.edad BETWEEN 0 AND 84
  AND child.parentesco = 5 AND child.edad BETWEEN 0 AND 85 AND child.edad > head.edad::BIGINT - 12
