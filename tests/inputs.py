"""Builders for test input folders. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from hearthroll.layout import (
    DWELLINGS,
    HOUSEHOLDS,
    LEVELS,
    PERSONS,
    PLACE_COLUMNS,
    Level,
)
from hearthroll.plans.load.orders import ORDER_TABLES
from hearthroll.sources.census import SCHEMAS

Rows = Sequence[Mapping | tuple]

ALL_SCHEMAS = {**SCHEMAS, **ORDER_TABLES}
START = datetime(2025, 9, 8, tzinfo=UTC)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from mappings or from tuples in schema order. Omitted columns are null."""
    column_specs = (column.split() for column in ALL_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in column_specs]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_input_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table to ``folder``. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def number_lines(*lines: str) -> list[tuple[int, str]]:
    return list(enumerate(lines, start=1))


_COMMUNES = (1101, 1102, 1401, 11101, 11102, 14101)
_EDGE_CASE_INTEGERS = (None, None, -99, -66, 0, -1, 77, -(2**31), 2**31 - 1)
_EDGE_CASE_IDS = (None, None, 0, -1, -1001, -(2**63), 2**63 - 1)
_EDGE_CASE_FIELDS = (
    "2.0",
    "+5",
    "1e3",
    "\t1",
    "1\n",
    "-",
    "na",
    "٣",
    "9" * 11,
    "9" * 25,
    " 7 ",
    "007",
    "-0",
    "",
    "1;1",
)
_TYPICAL_VALUES = {
    "tipo_operativo": (1, 2, 2, 2, 2, 3),
    "parentesco": (1, 1, 1, 2, 2, 3, 4, 5, 5, 17),
    "sexo": (1, 2),
    "edad": (*range(86), 15, 65, 70, 85, 86),
    "p23_est_civil": (1, 2, 7, 7, 8, 8, -99),
    "p31_religion": (1, 1, 2, 5, 10, 12, 999, -99),
    "p3b_estado_ocupacion": (1, 2, 8),
    "p15d_serv_internet_fija": (1, 2, 2, -99),
    "p2_tipo_vivienda": (11, 21, 30),
    "p4a_mat_paredes": (1, 2, 6),
    "p8_serv_hig": (1, 3, 4, 9),
    "escolaridad": (0, 8, 12, 17, 24, 25, -99),
    "p46a_tot_hijs_nac": (0, 1, 2, 5),
    **dict.fromkeys(PLACE_COLUMNS, (*_COMMUNES, 1199, 32, 68, 996, 997, 11000)),
}


def make_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate a small census dataset that covers data quality edge cases.

    It includes null, negative and extreme ids and codes, duplicates, conflicting versions, orphan records at
    every level, tied timestamps, malformed lines, and one hot key per table with a third of the rows.
    """
    rng = Random(seed)
    row_counts = {DWELLINGS: 120, HOUSEHOLDS: 200, PERSONS: 600}
    census = {
        level.table: _with_duplicates(
            rng, [_random_unit(rng, level) for _ in range(row_counts[level])]
        )
        for level in LEVELS
    }
    return {
        **census,
        **_make_dictionary_tables(),
        **_random_order_tables(rng),
        "hogares_lineas": _random_household_lines(rng, census[HOUSEHOLDS.table]),
        "personas_revisiones": _random_revisions(rng, PERSONS, 240),
        "viviendas_revisiones": _random_revisions(rng, DWELLINGS, 90),
    }


def _random_unit(rng: Random, level: Level) -> dict:
    commune = rng.choice(_COMMUNES[:1] * 3 + _COMMUNES)
    row = {
        name: rng.choice(_TYPICAL_VALUES.get(name, (1, 1, 2, 3)))
        for name in level.all_columns
    }
    row.update(region=commune // 1000, provincia=commune // 100, comuna=commune)
    row.update(
        id_vivienda=rng.randint(1, 70),
        id_hogar=rng.randint(1, 2),
        id_persona=rng.randint(1, 4),
    )
    if rng.random() < 1 / 3:
        row.update(
            id_vivienda=7,
            id_hogar=1,
            id_persona=rng.choice((1, rng.randint(1, 60_000))),
        )
    for name in level.all_columns:
        if rng.random() < 0.06:
            row[name] = rng.choice(
                _EDGE_CASE_IDS if name in level.key else _EDGE_CASE_INTEGERS
            )
    row["cod_caenes"] = rng.choice(
        ("A", "A", "B", "C", "a", " A", "", "NA", "999", "-99", None)
    )
    return {name: row[name] for name in level.all_columns}


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng: Random) -> datetime:
    """Draw from a small set of timestamps, so that many are equal or an hour apart, give or take a microsecond."""
    return START + timedelta(
        days=rng.randint(0, 2),
        hours=rng.randint(-1, 2),
        microseconds=rng.randint(-1, 1),
    )


def _random_revisions(rng: Random, level: Level, count: int) -> list[dict]:
    revisions = [
        {
            **_random_unit(rng, level),
            "id_revision": revision_id,
            "emitida": _random_timestamp(rng),
            "recibida": _random_timestamp(rng),
            "accion": rng.choice(
                ("guardar", "guardar", "guardar", "baja", "Baja", "baja ")
            ),
            "nota": rng.choice((None, "visto " * 50)),
        }
        for revision_id in rng.sample(range(-20, 1000), count)
    ]
    return _with_duplicates(rng, revisions)


def _random_household_lines(
    rng: Random, existing_households: list[dict]
) -> list[tuple]:
    texts = [
        "",
        " \r",
        ";".join(HOUSEHOLDS.columns),
        " id_hogar ",
        ";" * 13,
        "x" * 20_000,
    ]
    for row in [
        *existing_households[:60],
        *(_random_unit(rng, HOUSEHOLDS) for _ in range(160)),
    ]:
        fields = [
            "NA" if row[name] is None else str(row[name]) for name in HOUSEHOLDS.columns
        ]
        if rng.random() < 0.25:
            fields[rng.randrange(len(fields))] = rng.choice(_EDGE_CASE_FIELDS)
        texts.append(";".join(fields) + rng.choice(("", "\r")))
    lines = number_lines(*_with_duplicates(rng, texts))
    return [
        (line_number, f"envio_{line_number % 3}.csv", _random_timestamp(rng), text)
        for line_number, text in lines
    ]


def _make_dictionary_tables() -> dict[str, Rows]:
    fields = sorted(
        {name for level in LEVELS for name in level.coded(level.columns)}
        - {"sexo", "p10_basura"}
    )
    codes = [
        (field, str(code), f"{field} {min(code, 2)}")
        for field in fields
        for code in (1, 2, 3)
    ]
    codes += [
        (field, "NA", "No aplica") for field in fields[::2] if field != "p37_alfabet"
    ]
    codes += [
        ("sexo", "1", "Masculino"),
        ("sexo", "2", "Femenino"),
        ("sexo", "077", "Con cero"),
        ("sexo", "-0", "Con signo"),
        ("p23_est_civil", "7", "En viudez"),
        ("p37_alfabet", "NA", None),
        ("p31_religion", "5", None),
        ("p31_religion", "10", "Con \"comillas\", \\ y 'ñ' ${x}"),
        ("p31_religion", "12", ""),
        ("edad", "0:85", "Válidos"),
        ("edad", "-66", "Reservado"),
        ("cant_hog", "NA", "No aplica"),
        ("cod_caenes", "A", "Campo"),
        ("id_hogar", "1", "Primero"),
        ("SEXO", "77", "Otro"),
        ("ninguno", "1", "Nada"),
    ]
    territories = [
        (str(code), "Comuna", f"Comuna {code % 100}")
        for code in (*_COMMUNES[:-1], 1199)
    ]
    territories += [
        ("1", "Región", "Norte"),
        ("11", "Región", "Sur"),
        ("14", "Región", "Sur"),
        ("11", "Provincia", "Costa"),
        ("111", "Provincia", "Costa"),
        ("141", "Comuna", "Perdida"),
        ("014101", "Comuna", "Con cero"),
        ("NA", "Región", "Sin código"),
    ]
    return {
        "codigos_otros": codes,
        "codigos_territoriales": territories,
        "codigos_especificos": [
            ("32", "País vecino"),
            ("997", "Varios"),
            ("1101", "Puerto"),
            ("NA", "Ninguno"),
        ],
        "codigos_lineas": number_lines(
            "\N{BOM}campo;codigo;descripcion\r",
            "sexo;1;Varón\r",
            "sexo; \N{ZWSP}2 ;Femenino\r",
            "sexo;1;Hombre\r",
            "area;1;\r",
            "area;2;Rural; disperso\r",
            "area;3",
            ";1;Sin campo",
            "area; ;Sin código",
            "edad;0:85;Años",
            "edad;-66;Reservado",
            "escolaridad;0:8;Básica",
            "escolaridad;17:24;Superior",
            "cant_per;5:1;Al revés",
            "cant_hog;0:9999999999;Largo",
            "id_hogar;1:2;Hogares",
            "cod_caenes;A;Campo",
            "cod_caenes;NA;No aplica",
            "cod_caenes;0:9;Cifras",
            "p44_lug_trab_esp;32;",
            "p44_lug_trab_esp;3:15999;Ver lista",
            "area;\t1;Tabulado",
            "p24_lug_resid5_esp;NA;No aplica",
            "p37_alfabet;NA;",
            'parentesco;1;"Jefatura"',
            " \r",
        ),
        "territorios_lineas": number_lines(
            "codigo,division,territorio\r",
            "1,Región,Norte\r",
            '11,Región,"Sur, lejano"\r',
            "11,Provincia,Vieja\r",
            ' 11 ,\N{ZWSP}Provincia,"La ""Costa"""\r',
            "14,Región,Sur, cercano\r",
            "15,Zona,Centro",
            "",
            "16,Comuna,",
            '17,Comuna,Con "comillas"',
            '18,Comuna, "Con espacio"',
            '"19","Comuna"," Entera "',
            '20,Comuna,""',
            '21,Comuna,"Abierta',
            "22,Comuna",
            "01,Región,Con cero",
            '23,Comuna,""""',
            "x1,Comuna,Letra",
        ),
    }


def _random_order_tables(rng: Random) -> dict[str, Rows]:
    def sample_skewed_key(max_key: int) -> int:
        return 3 if rng.random() < 1 / 3 else rng.randint(1, max_key)

    return {
        "region": [(0, "Oeste"), (1, "Este")],
        "nation": [(0, "Primera", 0), (1, "Segunda", 1), (2, "Sin región", 9)],
        "customer": [
            (
                customer_id,
                f"Cliente {customer_id}",
                None,
                rng.choice((0, 1, 2, 8, None)),
            )
            for customer_id in range(1, 60)
        ],
        "orders": [
            (order_id, rng.choice((None, *[sample_skewed_key(70)] * 9)), "F", "1")
            for order_id in range(1, 120)
        ],
        "lineitem": _with_duplicates(
            rng,
            [(sample_skewed_key(140), rng.randint(1, 3), 5, "N") for _ in range(200)],
        ),
    }
