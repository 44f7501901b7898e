SELECT fuente, make_timestamp(epoch_us(emitida))::DATE AS dia, region, count(*) AS revisiones,
       count(*) FILTER (accion = 'baja') AS bajas, count(*) FILTER (delay > 86400000000) AS tardias,
       floor(max(delay) / 1000000)::BIGINT AS demora_maxima
FROM (SELECT *, epoch_us(recibida) - epoch_us(emitida) AS delay
      FROM (SELECT 'personas' AS fuente, * FROM person_revisions
            UNION ALL BY NAME SELECT 'viviendas' AS fuente, * FROM dwelling_revisions))
GROUP BY 1, 2, 3
