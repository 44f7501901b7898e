SELECT *, ocupados / sum(ocupados) OVER (PARTITION BY region) AS proporcion,
       proporcion * sum(ocupados) OVER () / sum(ocupados) OVER (PARTITION BY rama) AS cociente
FROM (
    SELECT region, cod_caenes AS rama, count(*) AS ocupados FROM persons
    WHERE sit_fuerza_trabajo = 1 AND regexp_full_match(cod_caenes, '[A-Z]')
    GROUP BY ALL
)
