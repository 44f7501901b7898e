WITH numbered AS (SELECT *, row_number() OVER () AS n FROM (SELECT * FROM personas ORDER BY ALL)),
answers AS (
    SELECT n::BIGINT AS n, campo, valor FROM (SELECT COLUMNS(*)::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (valor FOR campo IN (COLUMNS(* EXCLUDE (n))))
), texts AS (
    SELECT n, map(list(a.campo), list(CASE WHEN e.codigo IS NOT NULL THEN e.descripcion
                                           ELSE coalesce(l.territorio, a.valor) END)) AS t
    FROM answers a
    LEFT JOIN second_edition e ON e.campo = a.campo AND e.codigo = coalesce(a.valor, 'NA')
    LEFT JOIN codigos_especificos l ON l.codigo = CASE WHEN ends_with(a.campo, '_esp') THEN a.valor END
    GROUP BY n
)
SELECT id_vivienda, id_hogar, id_persona, comuna, t['tipo_operativo'] AS tipo_operativo, t['parentesco'] AS parentesco,
       t['sexo'] AS sexo, edad, t['p23_est_civil'] AS p23_est_civil,
       t['p25_lug_nacimiento_rec'] AS p25_lug_nacimiento_rec,
       t['p27_nacionalidad'] AS p27_nacionalidad, t['p31_religion'] AS p31_religion, t['p37_alfabet'] AS p37_alfabet,
       t['depend_econ_deficit_hab'] AS depend_econ_deficit_hab, t['area'] AS area, escolaridad,
       t['sit_fuerza_trabajo'] AS sit_fuerza_trabajo, t['cod_caenes'] AS cod_caenes,
       t['p24_lug_resid5_esp'] AS p24_lug_resid5_esp, t['p25_lug_nacimiento_esp'] AS p25_lug_nacimiento_esp,
       t['p44_lug_trab_esp'] AS p44_lug_trab_esp, t['p45_medio_transporte'] AS p45_medio_transporte, p46a_tot_hijs_nac
FROM numbered JOIN texts USING (n)
