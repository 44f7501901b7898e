SELECT id_vivienda, id_hogar, count(*) AS miembros, count(*) FILTER (edad BETWEEN 0 AND 14) AS menores,
       count(*) FILTER (edad BETWEEN 65 AND 85) AS mayores,
       count(*) FILTER (depend_econ_deficit_hab = 2) AS dependientes,
       avg(edad) FILTER (edad BETWEEN 0 AND 85) AS edad_media, min(id_persona) FILTER (parentesco = 1) AS id_jefatura,
       first(sexo ORDER BY id_persona) FILTER (parentesco = 1) AS sexo_jefatura,
       first(edad ORDER BY id_persona) FILTER (parentesco = 1) AS edad_jefatura, mayores = miembros AS solo_mayores
FROM one_person GROUP BY id_vivienda, id_hogar
