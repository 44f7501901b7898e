SELECT grouping(name) = 1 AS es_total, name AS region,
       count(*) FILTER (r = 1) AS credo_1, count(*) FILTER (r = 2) AS credo_2, count(*) FILTER (r = 5) AS credo_5,
       count(*) FILTER (r = 10) AS credo_10, count(*) FILTER (r = 999) AS credo_999,
       count(*) FILTER (r = 12) AS ninguna,
       count(*) FILTER (r = -99) AS sin_respuesta, count(*) FILTER (r = -66) AS suprimido,
       count(*) FILTER (r IS NULL OR r NOT IN (1, 2, 5, 10, 999, 12, -99, -66)) AS otro, count(*) AS total,
       ninguna / nullif(count(*) FILTER (r IN (1, 2, 5, 10, 999, 12)), 0) AS proporcion_sin_credo
FROM (SELECT coalesce(territorio, 'S/I') AS name, p31_religion AS r
      FROM persons LEFT JOIN region_names ON codigo = region::VARCHAR WHERE edad BETWEEN 15 AND 85)
GROUP BY ROLLUP (name)
