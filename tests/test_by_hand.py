"""Test jobs on small inputs against hand-computed results, independently of any reference SQL."""

from __future__ import annotations

from datetime import timedelta

import pytest

from hearthroll.plans import estimation, hierarchy, reports, revisions
from tests.compare import sorted_tuples
from tests.inputs import START, write_input_tables

DICTIONARIES = {
    "codigos_otros": [
        ("tipo_operativo", "2", "Particular"),
        ("tipo_operativo", "3", None),
        ("p2_tipo_vivienda", "NA", "No aplica"),
        ("cant_hog", "NA", "No aplica"),
    ],
    "codigos_territoriales": [
        ("11", "Región", "Sur"),
        ("11", "Provincia", "Costa"),
        ("12", "Provincia", "Sierra"),
        ("1101", "Comuna", "Centro"),
        ("1201", "Comuna", "Centro"),
    ],
}


def make_person(dwelling: int | None, person_id: int = 1, **fields) -> dict:
    return dict(id_vivienda=dwelling, id_hogar=1, id_persona=person_id, **fields)


def test_dwellings_decoded(spark, tmp_path):
    dwellings = [
        (1, 11, 11, 1101, 2, 7),
        (1, 11, 11, 1101, 2, 7),
        (2, 12, None, 11, 3),
        (None, 11, 12, 1201),
    ]
    decoded_df = hierarchy.dwellings_decoded(
        spark, write_input_tables(tmp_path, viviendas=dwellings, **DICTIONARIES)
    )
    assert sorted_tuples(
        decoded_df.select(
            "id_vivienda", "tipo_operativo", "p2_tipo_vivienda", "cant_hog", "ubicacion"
        )
    ) == [
        (None, None, "No aplica", None, ("Sur", "Sierra", "Centro")),
        *[(1, "Particular", "7", None, ("Sur", "Costa", "Centro"))] * 2,
        (2, None, "No aplica", None, ("S/I", "S/I", "S/I")),
    ]


def test_households_with_dwelling(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        viviendas=[(1, 11, 12, 1201, 2), (1, 11, None, 1101, 9)],
        hogares=[(1, 1, 11, 12), (2, 1), (2, 1), (1, 5), (None, 1)],
        **DICTIONARIES,
    )
    joined_df = hierarchy.households_with_dwelling(spark, input_dir)
    actual_df = joined_df.select(
        "id_vivienda",
        "id_hogar",
        "ubicacion.provincia",
        "vivienda_claves",
        "vivienda_ubicacion",
    )
    min_dwelling = ((1, 11, None, 1101), ("Sur", "S/I", "Centro"))
    assert sorted_tuples(actual_df) == [
        (1, 1, "Sierra", *min_dwelling),
        *[(1, 2, "S/I", *min_dwelling)] * 2,
        (5, 1, "S/I", None, None),
    ]


def test_territory_population_rollup(spark, tmp_path):
    costa = dict(region=11, provincia=11, comuna=1101)
    sierra = dict(region=11, provincia=12, comuna=1201)
    persons = [
        *[make_person(1, sexo=1, **costa)] * 2,
        make_person(1, 2, sexo=2, **sierra),
        make_person(2),
        make_person(None, **costa),
    ]
    rollup_df = reports.territory_population_rollup(
        spark, write_input_tables(tmp_path, personas=persons, **DICTIONARIES)
    )
    assert sorted_tuples(rollup_df) == [
        (0, None, None, None, 4, 2, 1, 2, None),
        (1, "S/I", None, None, 1, 0, 0, 1, 1 / 4),
        (1, "Sur", None, None, 3, 2, 1, 1, 3 / 4),
        (2, "S/I", "S/I", None, 1, 0, 0, 1, 1),
        (2, "Sur", "Costa", None, 2, 2, 0, 1, 2 / 3),
        (2, "Sur", "Sierra", None, 1, 0, 1, 1, 1 / 3),
        (3, "S/I", "S/I", "S/I", 1, 0, 0, 1, 1),
        (3, "Sur", "Costa", "Centro", 2, 2, 0, 1, 1),
        (3, "Sur", "Sierra", "Centro", 1, 0, 1, 1, 1),
    ]


def test_field_association_matrix(spark, tmp_path):
    # The contingency table [[3, 1], [0, 2]] has expected counts [[2, 2], [1, 1]], so chi2 = 1/2 + 1/2 + 1 + 1.
    responses = [*[(1, 1)] * 3, (1, 2), *[(77, 2)] * 2, (-99, 1), (1, None)]
    persons = [
        make_person(1, parentesco=relationship, sexo=sex, p37_alfabet=1)
        for relationship, sex in responses
    ]
    matrix_df = reports.field_association_matrix(
        spark, write_input_tables(tmp_path, personas=persons)
    )
    stats_by_pair = {row[:2]: row[2:] for row in matrix_df.collect()}
    assert len(stats_by_pair) == 28
    assert stats_by_pair["parentesco", "sexo"] == pytest.approx((6, 2, 2, 3, 0.5**0.5))
    assert stats_by_pair["sexo", "p37_alfabet"] == (7, 2, 1, None, None)
    assert stats_by_pair["sexo", "p31_religion"] == (0, 0, 0, None, None)


def test_hot_deck_imputation(spark, tmp_path):
    responses = [
        (20, -99),
        (21, 3),
        (29, 5),
        (25, -99),
        (22, -99),
        (23, -66),
        (30, -99),
        (14, -99),
        (24, 9),
        (24, -99),
    ]
    persons = [
        make_person(dwelling, edad=age, p23_est_civil=status)
        for dwelling, (age, status) in enumerate(responses)
    ]
    imputed_df = estimation.hot_deck_imputation(
        spark, write_input_tables(tmp_path, personas=persons)
    )
    assert sorted_tuples(
        imputed_df.select("id_vivienda", "p23_est_civil", "donante.id_vivienda")
    ) == [(0, 3, 1), (3, 5, 2), (4, 5, 2), (6, None, None), (9, 5, 2)]


def test_person_revision_history(spark, tmp_path):
    def make_revision(
        revision_id: int, day: int, action: str, dwelling: int | None = 1, **fields
    ) -> dict:
        issued_at = START + timedelta(days=day)
        return dict(
            id_revision=revision_id,
            emitida=issued_at,
            recibida=START,
            accion=action,
            **make_person(dwelling, **fields),
        )

    change_feed = [
        make_revision(1, 2, "baja", sexo=2),
        *[make_revision(3, 0, "guardar", sexo=2, edad=31)] * 2,
        make_revision(2, 0, "guardar", sexo=1, edad=31),
        make_revision(4, 0, "guardar", dwelling=2),
        make_revision(5, 0, "guardar", dwelling=None),
    ]
    persons = [make_person(1, sexo=1, edad=30), make_person(1, sexo=2, edad=31)]
    input_dir = write_input_tables(
        tmp_path, personas=persons, personas_revisiones=change_feed
    )
    history_df = revisions.person_revision_history(spark, input_dir)
    assert sorted_tuples(
        history_df.selectExpr(
            "id_revision", "version", "datediff(hasta, desde)", "borrada", "cambios"
        )
    ) == [
        (1, 3, None, True, ["sexo", "edad"]),
        (2, 1, 0, False, ["edad"]),
        (3, 2, 2, False, ["sexo"]),
        (4, 1, None, False, []),
    ]


def test_schooling_model_scores_only_eligible_persons(spark, tmp_path):
    responses = {
        1: (30, 8),
        2: (40, 12),
        3: (30, -99),
        4: (14, -99),
        5: (85, 0),
        6: (30, -66),
        10: (30, 25),
        15: (86, 3),
    }
    persons = [
        make_person(dwelling, edad=age, escolaridad=years)
        for dwelling, (age, years) in responses.items()
    ]
    input_dir = write_input_tables(
        tmp_path,
        personas=[*persons, persons[2], make_person(None, edad=30, escolaridad=-99)],
    )
    predictions_df = estimation.schooling_imputation_model(spark, input_dir)
    assert sorted_tuples(
        predictions_df.select("id_vivienda", "uso", "escolaridad")
    ) == [(3, "impute", -99), (5, "test", 0)]


def test_internet_model_scores_only_eligible_households(spark, tmp_path):
    responses = {
        1: (2, 1),
        2: (2, 2),
        3: (2, -99),
        4: (3, -99),
        5: (2, 2),
        10: (2, 1),
        15: (2, None),
        None: (2, -99),
    }
    households = [
        dict(
            id_vivienda=dwelling,
            id_hogar=1,
            tipo_operativo=operation_type,
            p15d_serv_internet_fija=response,
        )
        for dwelling, (operation_type, response) in responses.items()
    ]
    predictions_df = estimation.internet_access_model(
        spark, write_input_tables(tmp_path, hogares=households * 2)
    )
    assert sorted_tuples(predictions_df.select("id_vivienda", "uso", "tiene")) == [
        (3, "impute", None),
        (5, "test", False),
        (10, "test", True),
    ]
