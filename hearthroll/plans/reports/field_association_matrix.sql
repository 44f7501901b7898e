WITH fields AS (
    SELECT campo, position
    FROM unnest(['parentesco', 'sexo', 'p23_est_civil', 'p25_lug_nacimiento_rec', 'p27_nacionalidad',
        'p31_religion', 'p37_alfabet', 'depend_econ_deficit_hab']) WITH ORDINALITY AS t(campo, position)
), pairs AS (
    SELECT a.campo AS campo_a, b.campo AS campo_b, a.position AS i, b.position AS j
    FROM fields a JOIN fields b ON a.position < b.position
), observed AS (
    SELECT i, j, codes[i] AS a, codes[j] AS b, count(*) AS o
    FROM (SELECT [parentesco, sexo, p23_est_civil, p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion, p37_alfabet,
                  depend_econ_deficit_hab] AS codes FROM persons)
    JOIN pairs ON codes[i] > 0 AND codes[j] > 0 GROUP BY ALL
), by_a AS (SELECT i, j, a, sum(o) AS ra FROM observed GROUP BY ALL),
by_b AS (SELECT i, j, b, sum(o) AS rb FROM observed GROUP BY ALL),
totals AS (SELECT i, j, sum(o)::BIGINT AS n FROM observed GROUP BY ALL),
tested AS (
    SELECT i, j, n, count(DISTINCT a)::INT AS la, count(DISTINCT b)::INT AS lb,
           sum(pow(coalesce(o, 0) - ra * rb / n, 2) / (ra * rb / n)) AS statistic
    FROM by_a JOIN by_b USING (i, j) JOIN totals USING (i, j) LEFT JOIN observed USING (i, j, a, b) GROUP BY i, j, n
)
SELECT campo_a, campo_b, coalesce(n, 0) AS n, coalesce(la, 0) AS niveles_a, coalesce(lb, 0) AS niveles_b,
       CASE WHEN least(la, lb) > 1 THEN statistic END AS chi2,
       CASE WHEN least(la, lb) > 1 THEN sqrt(statistic / (n * (least(la, lb) - 1))) END AS v
FROM pairs LEFT JOIN tested USING (i, j)
