WITH heads AS (
    SELECT * FROM one_person WHERE parentesco = 1 QUALIFY count(*) OVER (PARTITION BY id_vivienda, id_hogar) = 1
), partners AS (
    SELECT * FROM one_person WHERE parentesco IN (2, 3, 4)
    QUALIFY count(*) OVER (PARTITION BY id_vivienda, id_hogar) = 1
)
SELECT a.region, b.parentesco AS vinculo, a.sexo = b.sexo AS mismo_sexo, count(*) AS parejas,
       avg(abs(a.edad - b.edad)) AS brecha_media, median(abs(a.edad - b.edad)) AS brecha_mediana,
       count(*) FILTER (a.p25_lug_nacimiento_rec = 1 AND b.p25_lug_nacimiento_rec = 2
                        OR a.p25_lug_nacimiento_rec = 2 AND b.p25_lug_nacimiento_rec = 1) AS mixtas
FROM heads a JOIN partners b USING (id_vivienda, id_hogar)
WHERE a.edad BETWEEN 15 AND 85 AND b.edad BETWEEN 15 AND 85 AND a.sexo IN (1, 2) AND b.sexo IN (1, 2)
GROUP BY ALL
