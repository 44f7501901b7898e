SELECT comuna, sexo, CASE WHEN edad BETWEEN 0 AND 85 THEN edad // 10 * 10 ELSE -1 END AS tramo, p27_nacionalidad,
       CASE WHEN count(*) < 5 THEN -66 ELSE count(*) END AS personas, count(*) < 5 AS suprimida
FROM persons GROUP BY 1, 2, 3, 4
