SELECT id_vivienda, region, provincia, comuna, general.*, condiciones.*, ubicacion
FROM dwelling_parts WHERE place IS NOT NULL
