SELECT campo, valor, count(*) AS personas, count(*) / (SELECT count(*) FROM persons) AS proporcion
FROM described_persons UNPIVOT INCLUDE NULLS (valor FOR campo IN (
    tipo_operativo, parentesco, sexo, p23_est_civil, p25_lug_nacimiento_rec, p27_nacionalidad, p31_religion,
    p37_alfabet, depend_econ_deficit_hab))
GROUP BY campo, valor
