SELECT region, campo, count(*) FILTER (asked) AS dentro, count(*) FILTER (NOT asked) AS fuera,
       count(*) FILTER (asked AND valor IS NULL) AS faltan, count(valor) FILTER (NOT asked) AS sobran
FROM (SELECT *, CASE campo WHEN 'p37_alfabet' THEN edad >= 5 WHEN 'p46a_tot_hijs_nac' THEN sexo = 2 AND edad >= 15
                           ELSE edad >= 15 END AS asked
      FROM personas UNPIVOT INCLUDE NULLS (valor FOR campo IN (
          p23_est_civil, p31_religion, sit_fuerza_trabajo, p37_alfabet, p46a_tot_hijs_nac))
      WHERE edad BETWEEN 0 AND 85 AND sexo IN (1, 2))
GROUP BY region, campo
