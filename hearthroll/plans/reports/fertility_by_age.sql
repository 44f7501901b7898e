SELECT region, edad // 5 * 5 AS tramo, count(*) AS mujeres, sum(born)::BIGINT AS hijos, hijos / mujeres AS media,
       count(*) FILTER (born >= 1) / mujeres AS a_primero,
       count(*) FILTER (born >= 2) / nullif(count(*) FILTER (born >= 1), 0) AS a_segundo,
       count(*) FILTER (born >= 3) / nullif(count(*) FILTER (born >= 2), 0) AS a_tercero
FROM (SELECT *, p46a_tot_hijs_nac AS born FROM persons)
WHERE sexo = 2 AND edad BETWEEN 15 AND 85 AND born BETWEEN 0 AND 20
GROUP BY region, tramo
