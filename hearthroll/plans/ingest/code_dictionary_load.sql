SELECT numero,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN NOT well_formed THEN 'malformed'
            WHEN numero < max(numero) OVER (PARTITION BY well_formed, parts[1], parts[2]) THEN 'superseded'
            ELSE 'ok' END AS estado,
       CASE WHEN well_formed THEN parts[1] END AS campo,
       CASE WHEN well_formed THEN parts[2] END AS codigo,
       CASE WHEN well_formed THEN parts[3] END AS descripcion
FROM code_lines
