SELECT j.id_linea, j.archivo, j.estado, v.* EXCLUDE (id_linea, recibida)
FROM classified_lines j LEFT JOIN valid_lines v ON v.id_linea = j.id_linea
