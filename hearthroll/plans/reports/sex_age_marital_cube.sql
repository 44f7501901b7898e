SELECT grouping(sexo, clean_edad, p23_est_civil)::INT AS agregado, sexo, clean_edad AS edad, p23_est_civil,
       count(*) AS personas
FROM described_persons GROUP BY CUBE (sexo, clean_edad, p23_est_civil) HAVING count(*) > 0
