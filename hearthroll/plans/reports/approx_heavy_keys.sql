SELECT tipo, clave, count(*) AS filas, (SELECT count(*) FROM personas) AS total
FROM (SELECT coalesce(id_vivienda::VARCHAR, 'None') AS vivienda,
             vivienda || '|' || coalesce(id_hogar::VARCHAR, 'None') AS hogar,
             coalesce(comuna::VARCHAR, 'None') AS comuna
      FROM personas) UNPIVOT (clave FOR tipo IN (vivienda, hogar, comuna))
GROUP BY tipo, clave HAVING 100 * count(*) >= (SELECT count(*) FROM personas)
