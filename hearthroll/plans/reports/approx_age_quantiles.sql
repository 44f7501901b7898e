SELECT comuna, sexo, len(ages) AS n, ages[(10 * n + 99) // 100] AS p10, ages[(25 * n + 99) // 100] AS p25,
       ages[(50 * n + 99) // 100] AS p50, ages[(75 * n + 99) // 100] AS p75, ages[(90 * n + 99) // 100] AS p90
FROM (SELECT comuna, sexo, list(edad ORDER BY edad) AS ages
      FROM persons WHERE edad BETWEEN 0 AND 85 GROUP BY comuna, sexo)
