SELECT comuna, coalesce(territorio, 'S/I') AS nombre, count(*) AS personas, count(*) - count(age) AS sin_edad,
       avg(age) AS media, median(age) AS mediana,
       100 * count(*) FILTER (age < 15 OR age > 64) / nullif(count(*) FILTER (age BETWEEN 15 AND 64), 0) AS dependencia,
       100 * count(*) FILTER (age > 64) / nullif(count(*) FILTER (age < 15), 0) AS envejecimiento
FROM (SELECT comuna, CASE WHEN edad BETWEEN 0 AND 85 THEN edad END AS age FROM persons)
LEFT JOIN commune_names ON codigo = comuna::VARCHAR
GROUP BY comuna, territorio
