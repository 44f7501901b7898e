WITH both_versions AS (
    SELECT p.new, p.id_vivienda, p.id_hogar, p.id_persona, to_json(struct_pack(
        p.tipo_operativo, p.parentesco, p.sexo, edad := p.clean_edad, p.p23_est_civil, p.p25_lug_nacimiento_rec,
        p.p27_nacionalidad, p.p31_religion, p.p37_alfabet, p.depend_econ_deficit_hab, p.ubicacion,
        hogar := json_merge_patch(to_json(h.general), to_json(h.servicios), to_json(struct_pack(
            h.ubicacion,
            vivienda := json_merge_patch(to_json(v.general), to_json(v.clean_condiciones),
                                         to_json({ubicacion: v.ubicacion}))
        )))
    )) AS nested
    FROM (SELECT false AS new, * FROM described_persons UNION ALL SELECT true, * FROM revised_persons) p
    LEFT JOIN first_household h ON h.id_vivienda = p.id_vivienda AND h.id_hogar = p.id_hogar
    LEFT JOIN (SELECT false AS new, * FROM first_dwelling UNION ALL SELECT true, * FROM revised_dwellings) v
        ON v.id_vivienda = h.id_vivienda AND v.new = p.new
), differing AS (
    SELECT id_vivienda, id_hogar, id_persona, count(*) FILTER (NOT new) AS n_antes, count(*) FILTER (new) AS n_ahora
    FROM both_versions GROUP BY ALL
    HAVING list(nested::VARCHAR ORDER BY nested) FILTER (NOT new)
        IS DISTINCT FROM list(nested::VARCHAR ORDER BY nested) FILTER (new)
), fields AS (
    SELECT id_vivienda, id_hogar, id_persona, leaf.fullkey[3:] AS campo
    FROM both_versions JOIN differing USING (id_vivienda, id_hogar, id_persona), json_tree(nested) leaf
    WHERE n_antes > 0 AND n_ahora > 0 AND leaf.type NOT IN ('OBJECT', 'NULL')
    GROUP BY id_vivienda, id_hogar, id_persona, campo, n_antes, n_ahora
    HAVING list_sort(list(DISTINCT leaf.value::VARCHAR) FILTER (NOT new))
            IS DISTINCT FROM list_sort(list(DISTINCT leaf.value::VARCHAR) FILTER (new))
        OR (count(*) FILTER (NOT new) < n_antes) <> (count(*) FILTER (new) < n_ahora)
)
SELECT id_vivienda, id_hogar, id_persona,
       CASE WHEN n_antes = 0 THEN 'added' WHEN n_ahora = 0 THEN 'removed' ELSE 'changed' END AS cambio,
       n_antes, n_ahora, coalesce(list(campo ORDER BY campo) FILTER (campo IS NOT NULL), []) AS campos
FROM differing LEFT JOIN fields USING (id_vivienda, id_hogar, id_persona)
GROUP BY ALL
