"""Test disclosure control: sampling, cell suppression, perturbation, k-anonymity, swapping and synthetic data."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hearthroll.layout import LEVELS, SMALL_COUNT_THRESHOLD, SUPPRESSED
from hearthroll.plans import disclosure
from hearthroll.plans.disclosure.anonymity import QUASI_IDENTIFIERS
from hearthroll.plans.disclosure.network import BayesianNetwork, count_cells
from hearthroll.plans.disclosure.perturbation import (
    MIN_PUBLISHED_COUNT,
    MAX_NOISE,
    perturbed_counts,
)
from hearthroll.plans.disclosure.sizes import SizeDistribution
from hearthroll.plans.disclosure.suppression import TOTAL, build_suppressed_table
from tests.compare import assert_same_rows, read_json_lines, query, sorted_tuples
from tests.inputs import write_input_tables

UNITS_SQL = "(SELECT DISTINCT ON ({key}) * FROM {table} WHERE COLUMNS('^id_') IS NOT NULL ORDER BY ALL NULLS FIRST)"
DWELLINGS, HOUSEHOLDS, PERSONS = (
    UNITS_SQL.format(key=", ".join(level.key), table=level.table) for level in LEVELS
)


def scalar(data_dir, sql: str):
    return query(data_dir, sql)[0][0].as_py()


def test_sample_meets_region_quotas_and_is_unbiased(spark, medium):
    sample = disclosure.dwelling_sample(spark, medium).toPandas()
    population = (
        query(medium, f"FROM {DWELLINGS}")
        .to_pandas()
        .merge(sample[["id_vivienda", "peso"]], how="left")
    )
    for _, region in population.groupby("region", dropna=False):
        assert region.peso.count() == math.ceil(len(region) / 20)
        assert region.peso.sum() == pytest.approx(len(region))
    for mask in (
        population.p3a_estado_ocupacion == 1,
        population.id_vivienda < population.id_vivienda.median(),
    ):
        assert population.peso[mask].sum() / len(population) == pytest.approx(
            mask.mean(), abs=2 / math.sqrt(len(sample))
        )


def test_sample_keeps_complete_dwellings_and_is_stable_when_regions_are_split(
    spark, awkward, tmp_path, request
):
    sample = sorted_tuples(
        disclosure.dwelling_sample(spark, awkward, str(tmp_path), one_in=3)
    )
    dwelling_ids = [row[0] for row in sample]
    for level, units_sql in zip(LEVELS, (DWELLINGS, HOUSEHOLDS, PERSONS)):
        expected = query(
            awkward, f"FROM {units_sql} WHERE id_vivienda IN {dwelling_ids}"
        )
        assert_same_rows(query(tmp_path, f"FROM {level.table}"), expected)
    assert sum(row[-1] for row in sample) == scalar(
        tmp_path, "SELECT count(*) FROM personas"
    )

    request.getfixturevalue("as_if_large")
    assert sorted_tuples(disclosure.dwelling_sample(spark, awkward, one_in=3)) == sample


@pytest.mark.parametrize("seed", range(3))
def test_suppressed_small_cells_cannot_be_reconstructed(spark, seed):
    """Simulate a reconstruction attack by enumerating all tables with up to two persons added and two removed."""
    leaves = list(
        product([(1, 11), (1, 12), (1, 13), (2, 21), (2, 22), (3, 31)], range(3))
    )
    counts = np.random.default_rng(seed).choice([0, 0, 1, 3, 6, 9, 20, 40], len(leaves))
    nonzero_cells = [
        dict(path=path, category=category, personas=n)
        for (path, category), n in zip(leaves, counts)
        if n
    ]
    table = build_suppressed_table(
        spark.createDataFrame(pa.Table.from_pylist(nonzero_cells)), range(3)
    ).collect()

    def contains_leaf(cell, path, category) -> bool:
        return list(path[: len(cell.place)]) == cell.place and cell.column in (
            category,
            TOTAL,
        )

    aggregation_matrix = np.array(
        [[contains_leaf(cell, *leaf) for leaf in leaves] for cell in table], dtype=int
    )
    true_counts = aggregation_matrix @ counts
    is_suppressed = np.array([cell.suprimida for cell in table])
    assert [cell.personas for cell in table] == np.where(
        is_suppressed, SUPPRESSED, true_counts
    ).tolist()

    unit_increments = np.eye(len(leaves) + 1, len(leaves), dtype=int)
    increments = [
        first + second
        for first, second in combinations_with_replacement(unit_increments, 2)
    ]
    leaf_deltas = np.array(
        [added - removed for added, removed in product(increments, increments)]
    )
    cell_deltas = (
        leaf_deltas[(counts + leaf_deltas >= 0).all(axis=1)] @ aggregation_matrix.T
    )
    feasible_deltas = cell_deltas[~cell_deltas[:, ~is_suppressed].any(axis=1)]
    is_small = (true_counts > 0) & (true_counts < SMALL_COUNT_THRESHOLD)
    assert is_small.any() and feasible_deltas[:, is_small].any(axis=0).all()


def test_marginal_totals_do_not_reveal_suppressed_cells(spark, medium):
    table = disclosure.complementary_cell_suppression(spark, medium).toPandas()
    assert not table.personas.between(1, SMALL_COUNT_THRESHOLD - 1).any()
    assert 0 < table.suprimida.mean() < 0.6

    territory_cols = ["region", "provincia", "comuna"]
    assert (table.groupby(territory_cols, dropna=False).suprimida.sum() != 1).all()
    for depth in range(len(territory_cols)):
        adjacent_levels = table[table.nivel.between(depth, depth + 1)]
        assert (
            adjacent_levels.groupby(
                [*territory_cols[:depth], "tramo"], dropna=False
            ).suprimida.sum()
            != 1
        ).all()


def test_noise_is_bounded_unbiased_and_consistent_for_same_persons(spark):
    persons_df = spark.range(60_000).selectExpr(
        "id div 4 AS id_vivienda",
        "1L AS id_hogar",
        "id % 4 AS id_persona",
        "int(pow(id / 60000, 3) * 9000) AS cell",
    )
    true_counts = pd.Series(dict(sorted_tuples(persons_df.groupBy("cell").count())))
    published = sorted_tuples(perturbed_counts(persons_df, ["cell"], secret="first"))
    noise = (
        pd.Series(dict(published)).reindex(true_counts.index, fill_value=0)
        - true_counts
    )

    assert true_counts.min() < MAX_NOISE and noise.abs().max() == MAX_NOISE
    assert noise.mean() == pytest.approx(0, abs=0.05)
    assert min(count for _, count in published) == MIN_PUBLISHED_COUNT
    assert (
        sorted_tuples(
            perturbed_counts(persons_df, ["cell", "id_hogar"], secret="first").drop(
                "id_hogar"
            )
        )
        == published
    )
    assert (
        sorted_tuples(perturbed_counts(persons_df, ["cell"], secret="second"))
        != published
    )


@pytest.mark.parametrize("size", [1, 2])
def test_perturbed_small_cells_meet_min_count_and_are_unbiased(spark, size):
    key_exprs = (f"id div {size} AS id_vivienda", "1L AS id_hogar", "id AS id_persona")
    persons_df = spark.range(20_000 * size).selectExpr(*key_exprs)
    counts = (
        perturbed_counts(persons_df, ["id_vivienda"], secret="first")
        .toPandas()
        .personas
    )
    assert (
        counts.min() == MIN_PUBLISHED_COUNT
        and counts.sum() / 20_000 == pytest.approx(size, abs=0.04)
    )


def test_writing_perturbed_release_requires_secret(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="Without a secret"):
        disclosure.cell_key_perturbation(spark, awkward, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_anonymized_release_drops_ids_and_is_k_anonymous(spark, small, tmp_path):
    anonymized_df = disclosure.k_anonymous_person_release(
        spark, small, str(tmp_path)
    ).where("nivel IS NOT NULL")
    released_df = spark.read.parquet(f"{tmp_path}/personas_anonimas")
    assert released_df.columns == list(LEVELS[-1].values)
    assert sorted_tuples(released_df.select(*QUASI_IDENTIFIERS)) == sorted_tuples(
        anonymized_df.select(*QUASI_IDENTIFIERS)
    )
    assert (
        min(
            row[-1] for row in released_df.groupBy(*QUASI_IDENTIFIERS).count().collect()
        )
        == SMALL_COUNT_THRESHOLD
    )


def assert_maximal_matching(swaps: list) -> None:
    """Assert that all swap pairs are valid and no two unmatched dwellings could form another pair."""
    swaps_by_id = {row.id_vivienda: row for row in swaps}
    for row in swaps:
        partner = swaps_by_id.get(row.pareja)
        assert row.destino == (partner or row).origen
        if partner:
            assert (partner.pareja, partner[1:3]) == (row.id_vivienda, row[1:3])
            assert (
                (row.riesgo or partner.riesgo)
                and row.eligible
                and row.origen.comuna != partner.origen.comuna
            )
    unmatched = [row for row in swaps if row.eligible and row.pareja is None]
    assert not any(
        a.riesgo and a[1:3] == b[1:3] and a.origen.comuna != b.origen.comuna
        for a in unmatched
        for b in unmatched
    )


@pytest.mark.parametrize("inputs", [("small",), ("awkward", "as_if_large")])
def test_swapping_is_maximal_and_relocates_complete_dwellings(
    spark, request, tmp_path, inputs
):
    input_dir, *_ = map(request.getfixturevalue, inputs)
    swaps_df = disclosure.targeted_record_swapping(spark, input_dir, str(tmp_path))
    expected = query(
        input_dir,
        f"""
        WITH d AS {DWELLINGS}, h AS {HOUSEHOLDS}, p AS {PERSONS}, singular AS (
            SELECT id_vivienda FROM p JOIN d USING (id_vivienda)
            QUALIFY count(*) OVER (PARTITION BY d.comuna, sexo, edad, p23_est_civil, p27_nacionalidad) = 1
        )
        SELECT id_vivienda, (SELECT count(*) FROM h WHERE h.id_vivienda = d.id_vivienda) AS n_hogares,
               (SELECT count(*) FROM p WHERE p.id_vivienda = d.id_vivienda) AS n_personas,
               eligible AND id_vivienda IN (FROM singular) AS riesgo, eligible
        FROM (
            SELECT *, coalesce(tipo_operativo = 2 AND comuna IS NOT NULL AND id_vivienda IN (SELECT id_vivienda FROM p),
                               false) AS eligible
            FROM d
        ) d
    """,
    )
    assert_same_rows(
        swaps_df.select(swaps_df.columns[:4]).toArrow(),
        expected.drop_columns("eligible"),
    )
    assert_maximal_matching(
        swaps_df.join(
            spark.createDataFrame(expected.select([0, 4])), "id_vivienda"
        ).collect()
    )

    destinations = {
        row.id_vivienda: row.destino.asDict()
        for row in swaps_df.where("pareja IS NOT NULL").collect()
    }
    assert destinations
    for level, units_sql in zip(LEVELS, (DWELLINGS, HOUSEHOLDS, PERSONS)):
        source_table = query(input_dir, f"FROM {units_sql}")
        swapped_rows = [
            row | destinations.get(row["id_vivienda"], {})
            for row in source_table.to_pylist()
        ]
        assert_same_rows(
            query(tmp_path, f"FROM {level.table}"),
            pa.Table.from_pylist(swapped_rows, source_table.schema),
        )
    (report,) = read_json_lines(tmp_path / "informe/sin_pareja")
    assert report["sin_pareja"] == swaps_df.where("riesgo AND pareja IS NULL").count()


def test_at_risk_dwellings_in_dominant_commune_pair_with_safe_dwellings(
    spark, tmp_path
):
    # Six unique persons in commune 1, one in commune 2, and three with identical quasi-identifiers in commune 3.
    dwellings = [*((1, age) for age in range(6)), (2, 0), (3, 50), (3, 50), (3, 50)]
    input_dir = write_input_tables(
        tmp_path,
        viviendas=[
            (dwelling, 1, 1, commune, 2)
            for dwelling, (commune, _) in enumerate(dwellings)
        ],
        personas=[
            dict(id_vivienda=dwelling, id_hogar=1, id_persona=1, edad=age)
            for dwelling, (_, age) in enumerate(dwellings)
        ],
    )
    swaps = (
        disclosure.targeted_record_swapping(spark, input_dir)
        .selectExpr("*", "true AS eligible")
        .collect()
    )
    assert_maximal_matching(swaps)
    assert [row.origen.comuna for row in swaps if row.pareja is None] == [1, 1]


def test_perturbed_total_is_close_to_census_total(spark, small):
    counts = [
        row[-1] for row in sorted_tuples(disclosure.cell_key_perturbation(spark, small))
    ]
    person_count = scalar(
        small, "SELECT count(*) FROM personas WHERE COLUMNS('^id_') IS NOT NULL"
    )
    assert min(counts) == MIN_PUBLISHED_COUNT and sum(counts) == pytest.approx(
        person_count, rel=0.05
    )


@pytest.mark.parametrize("scale", [None, "as_if_large"])
def test_network_excludes_rare_values_and_backs_off_for_rare_contexts(
    spark, request, scale
):
    if scale:
        request.getfixturevalue(scale)
    # Answers per (area, kind) group: 100 rows of 1; 300 of 2; three of 1 and one of 9; five of 2.
    training_df = spark.sql("""
        SELECT area, kind, answer, explode(sequence(1, units))
        FROM VALUES (1, 1, 1, 100), (1, NULL, 2, 300), (1, 3, 1, 3), (1, 3, 9, 1), (2, 1, 2, 5)
            AS t(area, kind, answer, units)
    """)
    dependencies = {"answer": ("area", "kind")}
    contexts_df = (
        training_df.select("area", "kind")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 2000)) AS id")
    )
    sampled_df = BayesianNetwork(
        count_cells(training_df, dependencies), min_support=10
    ).draw(contexts_df, dependencies, ["id"], seed=0)

    answers = sampled_df.toPandas().fillna(0).groupby(["area", "kind"]).answer
    assert answers.max().max() == 2
    assert answers.mean().to_dict() == pytest.approx(
        {(1, 0): 2, (1, 1): 1, (1, 3): 1.75, (2, 1): 1.75}, abs=0.04
    )


@pytest.fixture(scope="module")
def synthetic(spark, medium, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("synthetic")
    disclosure.synthetic_microdata_release(spark, medium, str(output_dir))
    return output_dir


@pytest.mark.parametrize(
    "faults",
    [
        "FROM personas ANTI JOIN hogares USING (id_vivienda, id_hogar)",
        "FROM hogares ANTI JOIN viviendas USING (id_vivienda)",
        "SELECT id_vivienda, id_hogar, id_persona FROM personas GROUP BY ALL HAVING count(*) > 1",
        "FROM viviendas v WHERE cant_per <> (SELECT count(*) FROM personas p WHERE p.id_vivienda = v.id_vivienda)",
        "FROM viviendas v WHERE cant_hog <> (SELECT count(*) FROM hogares h WHERE h.id_vivienda = v.id_vivienda)",
        "FROM personas p JOIN viviendas v USING (id_vivienda) WHERE p.comuna IS DISTINCT FROM v.comuna "
        "AND cant_per < (SELECT max(cant_per) FROM viviendas)",
    ],
)
def test_synthetic_tables_satisfy_integrity_constraints(synthetic, faults):
    assert scalar(synthetic, f"SELECT count(*) FROM ({faults})") == 0


@pytest.mark.parametrize(
    ("figure", "tolerance"),
    [
        ("avg(edad) FROM personas WHERE edad BETWEEN 0 AND 85", 1),
        ("avg((p25_lug_nacimiento_rec = 2)::INT) FROM personas", 0.02),
        (
            "avg((p23_est_civil IS NULL)::INT) FROM personas WHERE edad BETWEEN 0 AND 14",
            0.02,
        ),
        (
            "avg(edad) FROM personas WHERE p23_est_civil = 7 AND edad BETWEEN 0 AND 85",
            3,
        ),
        (
            "count(*) / count(DISTINCT (id_vivienda, id_hogar)) FROM personas WHERE tipo_operativo = 2",
            0.15,
        ),
        ("avg((p3a_estado_ocupacion = 2)::INT) FROM viviendas", 0.02),
        (
            "avg((p15b_serv_compu = 1)::INT) FROM hogares WHERE p15d_serv_internet_fija = 1",
            0.03,
        ),
        (
            "corr(a.edad, b.edad) FROM personas a JOIN personas b USING (id_vivienda, id_hogar) "
            "WHERE a.parentesco = 1 AND b.parentesco = 2 AND a.edad BETWEEN 0 AND 85 AND b.edad BETWEEN 0 AND 85",
            0.1,
        ),
    ],
)
def test_synthetic_statistics_are_close_to_source(medium, synthetic, figure, tolerance):
    assert scalar(synthetic, f"SELECT {figure}") == pytest.approx(
        scalar(medium, f"SELECT {figure}"), abs=tolerance
    )


def test_synthetic_commune_populations_are_close_to_source(medium, synthetic):
    counts_sql = f"SELECT comuna, count(*) AS n FROM {PERSONS} GROUP BY ALL"
    source_counts, synthetic_counts = (
        query(data_dir, counts_sql).to_pandas().set_index("comuna").n
        for data_dir in (medium, synthetic)
    )
    relative_errors = (synthetic_counts / source_counts - 1)[source_counts >= 200].abs()
    assert relative_errors.median() < 0.08 and (relative_errors > 0.25).mean() < 0.08
    assert synthetic_counts.sum() == pytest.approx(source_counts.sum(), rel=0.03)


def test_large_synthetic_households_follow_source_size_distribution(medium, synthetic):
    sizes_sql = f"SELECT count(*) AS n FROM {PERSONS} GROUP BY id_vivienda, id_hogar HAVING n > 10 ORDER BY n"
    (*source_sizes, source_max), (*synthetic_sizes, synthetic_max) = (
        query(data_dir, sizes_sql)["n"].to_pylist() for data_dir in (medium, synthetic)
    )
    assert synthetic_max == pytest.approx(source_max, rel=0.15)
    assert len(set(synthetic_sizes)) > len(synthetic_sizes) / 3
    assert np.percentile(synthetic_sizes, [25, 50, 75]) == pytest.approx(
        np.percentile(source_sizes, [25, 50, 75]), rel=0.35
    )


def test_size_distribution_bins_rare_sizes_and_preserves_child_count(spark):
    sizes = (
        [1] * 50 + [2] * 30 + [3] * 4 + [4] * 7 + list(range(30, 42)) + [5_000, 9_000]
    )
    distribution = SizeDistribution.learn(
        spark.createDataFrame([(size,) for size in sizes], "n long"),
        "n",
        min_support=10,
    )
    assert distribution.means == pytest.approx({1: 1, 2: 2, 3: 40 / 11, 30: 35.5})
    assert (distribution.parents, distribution.outsized, distribution.apart) == (
        103,
        2,
        14_000,
    )


def test_synthesis_preserves_child_counts_of_outlier_parents(spark, tmp_path):
    household_keys = [
        *((dwelling, 1) for dwelling in range(2, 42)),
        *((1, household_id) for household_id in range(300)),
    ]
    person_keys = [
        *((*key, 1) for key in household_keys),
        *((2, 1, person_id) for person_id in range(2, 15_000)),
    ]
    input_dir = write_input_tables(
        tmp_path / "input",
        viviendas=[(dwelling, 1, 11, 1101, 2) for dwelling in range(1, 42)],
        hogares=[
            (household_id, dwelling, 2, 21, 2101, 2)
            for dwelling, household_id in household_keys
        ],
        personas=[(*key, 3, 31, 3101 + key[2] % 2, 3) for key in person_keys],
    )
    persons_df = disclosure.synthetic_microdata_release(spark, input_dir, str(tmp_path))
    assert sorted_tuples(persons_df.groupBy("comuna").count()) == [
        (1101, 39),
        (2101, 300),
        (3101, 7_499),
        (3102, 7_500),
    ]
    assert [
        scalar(tmp_path, f"SELECT count(*) FROM {name}")
        for name in ("viviendas", "hogares")
    ] == [41, 340]


def test_synthetic_ids_do_not_link_to_source_persons(medium, synthetic):
    persons_sql = (
        "SELECT id_vivienda, id_hogar, id_persona, comuna, sexo, edad FROM personas"
    )
    source_persons, synthetic_persons = (
        query(data_dir, persons_sql).to_pandas() for data_dir in (medium, synthetic)
    )
    assert len(synthetic_persons.merge(source_persons)) < 0.001 * len(synthetic_persons)


def test_synthetic_keys_are_unique_and_positive_for_edge_case_input(
    spark, awkward, as_if_skewed
):
    keys = [
        row[:3]
        for row in sorted_tuples(disclosure.synthetic_microdata_release(spark, awkward))
    ]
    assert keys and len(set(keys)) == len(keys)
    assert min(map(min, keys)) == 1


def test_draw_covers_all_values_and_computes_random_hash_once(spark, capsys):
    sizes = (1, 2, 3, 4, 5, 8, 9, 300)
    dependencies = {"answer": ("size",)}
    training_df = spark.createDataFrame(
        [(size, value) for size in sizes for value in range(size)],
        "size int, answer int",
    )
    network = BayesianNetwork(count_cells(training_df, dependencies), min_support=1)
    contexts_df = training_df.withColumnRenamed("answer", "id")
    for offset in (0, 0.5):
        sampled_df = network.draw(
            contexts_df,
            dependencies,
            ["id"],
            seed=0,
            answer=(col("id") + offset) / col("size"),
        )
        assert sorted_tuples(
            sampled_df.select("size", "id", "answer")
        ) == sorted_tuples(training_df.selectExpr("size", "answer AS id", "answer"))
    network.draw(contexts_df, dependencies, ["id"], seed=0).explain()
    lambda_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "lambdafunction" in line
    ]
    assert lambda_lines and not any("xxhash64" in line for line in lambda_lines)
