"""Test approximations and model predictions against exact values and held-out labels."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hearthroll.layout import LEVELS
from hearthroll.plans import estimation, quality, reports
from tests.compare import query, sorted_tuples
from tests.inputs import write_input_tables

DISTINCT_UNITS_SQL = """
SELECT 2 - bit_count(grouping(region, comuna)), region, comuna, count(*) AS filas, count(DISTINCT id_vivienda),
       count(DISTINCT (id_vivienda, id_hogar)), count(DISTINCT (id_vivienda, id_hogar, id_persona))
FROM personas WHERE COLUMNS('^id_') IS NOT NULL GROUP BY ROLLUP (region, comuna) ORDER BY ALL NULLS FIRST
"""
MODELS = [
    (estimation.schooling_imputation_model, "personas", "escolaridad"),
    (estimation.internet_access_model, "hogares", "p15d_serv_internet_fija"),
]


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_rows = [
        tuple(row.values()) for row in query(input_dir, DISTINCT_UNITS_SQL).to_pylist()
    ]
    for estimate, exact in zip(
        sorted_tuples(reports.approx_distinct_units(spark, input_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.05, abs=3)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(
    spark, medium, tmp_path
):
    duplicated_table = query(
        medium, "FROM personas UNION ALL FROM personas ORDER BY edad, id_persona DESC"
    )
    pq.write_table(duplicated_table, tmp_path / "personas.parquet")
    expected_df, actual_df = (
        reports.approx_distinct_units(spark, str(input_dir)).drop("filas")
        for input_dir in (medium, tmp_path)
    )
    assert sorted_tuples(actual_df) == sorted_tuples(expected_df)


def test_schooling_model_rmse_beats_mean_baseline(spark, medium):
    predictions = estimation.schooling_imputation_model(spark, medium).toPandas()
    held_out = predictions[predictions.uso == "test"]
    assert len(held_out) >= 1000 and (held_out.id_vivienda % 5 == 0).all()
    assert set(predictions[predictions.uso != "test"].escolaridad) == {-99}
    assert (
        np.sqrt(((held_out.estimada - held_out.escolaridad) ** 2).mean())
        <= 0.95 * held_out.escolaridad.std()
    )


def test_internet_model_meets_auc_threshold_and_is_calibrated(spark, medium):
    held_out = (
        estimation.internet_access_model(spark, medium).where("uso = 'test'").toPandas()
    )
    ranks = held_out.probabilidad.rank()
    has_internet = held_out.tiene
    roc_auc = (ranks[has_internet].mean() - (has_internet.sum() + 1) / 2) / (
        ~has_internet
    ).sum()
    assert len(held_out) >= 1000
    assert roc_auc >= 0.74
    assert held_out.probabilidad.mean() == pytest.approx(has_internet.mean(), abs=0.05)


@pytest.mark.parametrize(("model", "table", "answer"), MODELS)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small, tmp_path, model, table, answer
):
    def predict_with_label(input_dir: Path, held_out_label: int) -> list[float]:
        input_dir.mkdir()
        replace_clause = f"REPLACE (IF(id_vivienda % 5 = 0 AND {answer} > 0, {held_out_label}, {answer}) AS {answer})"
        for level in LEVELS:
            units_sql = f"SELECT DISTINCT ON ({', '.join(level.key)}) * FROM {level.table} ORDER BY ALL"
            rows = query(
                small,
                f"SELECT * {replace_clause if level.table == table else ''} FROM ({units_sql})",
            )
            pq.write_table(rows, input_dir / f"{level.table}.parquet")
        return [row[-1] for row in sorted_tuples(model(spark, str(input_dir)))]

    assert predict_with_label(tmp_path / "ones", 1) == pytest.approx(
        predict_with_label(tmp_path / "twos", 2), abs=1e-6
    )


@pytest.mark.parametrize(("model", "highest"), [(MODELS[0][0], 24), (MODELS[1][0], 1)])
def test_predictions_are_in_range_for_edge_case_input(spark, awkward, model, highest):
    rows = sorted_tuples(model(spark, awkward))
    assert rows and all(0 <= row[-1] <= highest for row in rows)


def test_segments_have_low_inertia_and_are_deterministic(spark, medium):
    rows = sorted_tuples(estimation.household_segments(spark, medium))
    features = pd.DataFrame([row[2] for row in rows])
    segments = pd.Series([row[3] for row in rows])
    inertia = (
        ((features - features.groupby(segments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(segments) == set(range(6))
    assert inertia <= 0.65 * ((features - features.mean()) ** 2).to_numpy().sum()
    assert sorted_tuples(estimation.household_segments(spark, medium)) == rows


def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path):
    private_household = {"id_vivienda": 1, "tipo_operativo": 2}
    households = [
        dict(private_household, id_hogar=1, p12_tenencia_viv=2, area=2),
        dict(private_household, id_hogar=2),
        dict(private_household, id_hogar=2, area=2),
        dict(private_household, id_hogar=3, p15a_serv_tel_movil=-99),
        dict(private_household, id_hogar=None),
        dict(private_household, id_hogar=4, tipo_operativo=3),
    ]
    assert sorted_tuples(
        estimation.household_segments(
            spark, write_input_tables(tmp_path, hogares=households)
        )
    ) == [
        (1, 1, [0, 0, 0, 0, 1, 0, 0, 1], 1),
        (1, 2, [0] * 8, 0),
        (1, 3, [0] * 8, 0),
    ]


def test_duplicate_household_detection_ignores_member_order(spark, tmp_path):
    members_by_dwelling = {
        1: [(1, 1, 40), (2, 2, 38), (5, None, 2)],
        2: [(5, None, 2), (1, 1, 40), (2, 2, 38)],
        3: [(1, 1, 40), (2, 2, 38), (5, 2, None)],
        4: [(1, 1, 40), (2, 2, 38), (5, None, 2), (5, None, 2)],
        5: [(1, 1, 70)],
        6: [(1, 1, 70)],
    }
    persons = [
        (dwelling, 1, person_id, 1, 11, 1101, 2, *member)
        for dwelling, members in members_by_dwelling.items()
        for person_id, member in enumerate(members)
    ]
    duplicates_df = quality.households_counted_twice(
        spark, write_input_tables(tmp_path, personas=persons + persons[:1])
    )
    assert sorted_tuples(duplicates_df) == [
        (1, 1, 3, 2, (1, 1)),
        (2, 1, 3, 2, (1, 1)),
        (5, 1, 1, 2, (5, 1)),
        (6, 1, 1, 2, (5, 1)),
    ]


def test_wealth_index_matches_hand_computed_values(spark, tmp_path):
    # Phone and computer ownership are perfectly correlated, and all other indicators are constant.
    # Household 5 has no dwelling and household 6 has no persons.
    ownership_codes = {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 1}
    household_sizes = {1: 6, 2: 2, 3: 1, 4: 1, 5: 1}
    input_dir = write_input_tables(
        tmp_path,
        viviendas=[(dwelling,) for dwelling in (1, 2, 3, 4, 6)],
        hogares=[
            (1, dwelling, 1, 11, 1101, 2, None, None, None, code, code)
            for dwelling, code in ownership_codes.items()
        ],
        personas=[
            (dwelling, 1, person_id)
            for dwelling, count in household_sizes.items()
            for person_id in (0, *range(count))
        ],
    )
    scored = sorted_tuples(
        estimation.household_wealth_index(spark, input_dir).drop("id_hogar", "comuna")
    )
    low_score = pytest.approx(-(2**0.5))
    high_score = pytest.approx(2**0.5)
    assert scored == [
        (1, 6, low_score, 3),
        (2, 2, low_score, 3),
        (3, 1, high_score, 5),
        (4, 1, high_score, 5),
    ]


def test_wealth_index_matches_first_principal_component(spark, small):
    build_dedup_sql = (
        "(SELECT DISTINCT ON ({}) * FROM {} ORDER BY ALL NULLS FIRST)".format
    )
    rows = query(
        small,
        f"""
        SELECT miembros, COLUMNS('p15|p6_|p10_|p4a_') = 1, p8_serv_hig BETWEEN 1 AND 3,
               IF(p5_num_dormitorios BETWEEN 1 AND 6, p5_num_dormitorios, 0) / miembros
        FROM {build_dedup_sql("id_vivienda, id_hogar", "hogares")} h JOIN {build_dedup_sql("id_vivienda", "viviendas")} USING (id_vivienda)
        JOIN (SELECT id_vivienda, id_hogar, count(DISTINCT id_persona) AS miembros FROM personas GROUP BY ALL)
            USING (id_vivienda, id_hogar)
        WHERE h.tipo_operativo = 2 AND miembros > 0 ORDER BY id_vivienda, id_hogar
    """,
    )
    household_sizes, *indicators = (
        column.cast("double").fill_null(0).to_numpy() for column in rows.columns
    )
    standardized = np.transpose(
        [(values - values.mean()) / values.std() for values in indicators]
    )
    loadings = np.linalg.svd(standardized, full_matrices=False).Vh[0]
    expected = (standardized @ loadings * np.sign(loadings.sum())).round(10)
    midranks = [
        household_sizes[expected < score].sum()
        + household_sizes[expected == score].sum() / 2
        for score in expected
    ]

    scored = (
        estimation.household_wealth_index(spark, small)
        .sort("id_vivienda", "id_hogar")
        .toPandas()
    )
    assert scored.indice.to_numpy() == pytest.approx(expected, abs=1e-8)
    assert scored.quintil.tolist() == [
        1 + 5 * rank // household_sizes.sum() for rank in midranks
    ]
