"""Data model for the three levels of coded microdata, and the code values used by the jobs.

A dwelling (``viviendas``) has households (``hogares``), and a household has persons (``personas``).
Key integrity is not guaranteed: any id may be null, and any key may be duplicated or orphaned.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# Sentinel codes shared by many questions. A null answer means "not asked"; dictionaries list it as NA.
NO_ANSWER = -99
SUPPRESSED = -66
NOT_ASKED = "NA"

# Placeholders for missing place names and unknown numbers in the published tables.
NO_NAME = "S/I"
UNKNOWN_NUMBER = -1

# Answer codes for tipo_operativo, sexo, parentesco, p25_lug_nacimiento_rec, sit_fuerza_trabajo and service columns.
STREET_COUNT, PRIVATE = 1, 2
MALE, FEMALE = 1, 2
HEAD, PARTNERS, CHILD = 1, (2, 3, 4), 5
NATIVE, FOREIGN_BORN = 1, 2
EMPLOYED, SEEKING_WORK, INACTIVE = 1, 2, 3
YES, NO = 1, 2

# Ages are top-coded at 85. Adult questions apply from age 15, and old age starts at 65.
ADULT_AGE, OLD_AGE, TOP_AGE = 15, 65, 85
MAX_SCHOOLING = 24

# Minimum number of persons in a group for it to be published.
SMALL_COUNT_THRESHOLD = 5

# Territory columns, from coarsest to finest, mapped to their division names in the dictionary.
DIVISIONS = {"region": "Región", "provincia": "Provincia", "comuna": "Comuna"}
TERRITORY = tuple(DIVISIONS)
LOCATION = "ubicacion"

# A revision with this accion deletes its key. The revision with the highest REVISION_STAMP takes precedence.
DELETION = "baja"
REVISION_STAMP = ("emitida", "id_revision")


def column_type(name: str) -> str:
    """Return the Spark type of a microdata column."""
    if name.startswith("id_"):
        return "bigint"
    return "string" if name == "cod_caenes" else "int"


def schema_of(columns: Iterable[str]) -> str:
    """Return the DDL schema for the given microdata columns."""
    return ", ".join(f"{name} {column_type(name)}" for name in columns)


@dataclass(frozen=True, eq=False)
class Level:
    """Schema metadata for one level of the census hierarchy.

    ``columns`` lists the main columns included in the load; ``further`` lists the additional columns that
    follow them in the source. ``numeric`` columns hold quantities and are never decoded. ``sections``
    groups the answers by topic, for outputs that split a nested record into several narrow structs.
    """

    table: str
    record: str
    key: tuple[str, ...]
    columns: tuple[str, ...]
    further: tuple[str, ...]
    numeric: tuple[str, ...]
    sections: Mapping[str, tuple[str, ...]]

    @property
    def all_columns(self) -> tuple[str, ...]:
        return self.columns + self.further

    @property
    def values(self) -> tuple[str, ...]:
        """The main columns, excluding the key columns."""
        return tuple(name for name in self.columns if name not in self.key)

    @property
    def questions(self) -> tuple[str, ...]:
        """The main columns that hold answers, excluding keys, territory and operation type."""
        return tuple(
            name for name in self.values if name not in (*TERRITORY, "tipo_operativo")
        )

    def coded(self, columns: Iterable[str]) -> list[str]:
        """Return the subset of ``columns`` that is decoded with the code dictionary."""
        uncoded_cols = {*self.key, *TERRITORY, *self.numeric}
        return [
            name
            for name in columns
            if name in self.all_columns and name not in uncoded_cols
        ]


_DWELLING_TYPE_COLUMNS = (
    "tipo_operativo",
    "p2_tipo_vivienda",
    "p3a_estado_ocupacion",
    "p3b_estado_ocupacion",
)
_DWELLING_CONDITION_COLUMNS = (
    "p6_fuente_agua",
    "p8_serv_hig",
    "p10_basura",
    "cant_per",
    "cant_hog",
    "indice_hacinamiento",
)
DWELLINGS = Level(
    table="viviendas",
    record="vivienda",
    key=("id_vivienda",),
    columns=(
        "id_vivienda",
        *TERRITORY,
        *_DWELLING_TYPE_COLUMNS,
        *_DWELLING_CONDITION_COLUMNS,
    ),
    further=("area", "p4a_mat_paredes", "p5_num_dormitorios", "p9_fuente_elect"),
    numeric=("cant_per", "cant_hog", "p5_num_dormitorios"),
    sections={
        "general": _DWELLING_TYPE_COLUMNS,
        "condiciones": _DWELLING_CONDITION_COLUMNS,
    },
)

_HOUSEHOLD_BASIC_COLUMNS = (
    "tipo_operativo",
    "p12_tenencia_viv",
    "p13_comb_cocina",
    "p14_comb_calefaccion",
)
_HOUSEHOLD_SERVICE_COLUMNS = (
    "p15a_serv_tel_movil",
    "p15b_serv_compu",
    "p15d_serv_internet_fija",
    "p15e_serv_internet_movil",
)
HOUSEHOLDS = Level(
    table="hogares",
    record="hogar",
    key=("id_vivienda", "id_hogar"),
    columns=(
        "id_hogar",
        "id_vivienda",
        *TERRITORY,
        *_HOUSEHOLD_BASIC_COLUMNS,
        *_HOUSEHOLD_SERVICE_COLUMNS,
        "tipologia_hogar",
    ),
    further=("num_hogar", "area"),
    numeric=("num_hogar",),
    sections={
        "general": (*_HOUSEHOLD_BASIC_COLUMNS, "tipologia_hogar"),
        "servicios": _HOUSEHOLD_SERVICE_COLUMNS,
    },
)

_PERSON_BASIC_COLUMNS = (
    "tipo_operativo",
    "parentesco",
    "sexo",
    "edad",
    "p23_est_civil",
)
_PERSON_DETAIL_COLUMNS = (
    "p25_lug_nacimiento_rec",
    "p27_nacionalidad",
    "p31_religion",
    "p37_alfabet",
    "depend_econ_deficit_hab",
)
# Place of residence five years ago, place of birth and place of work, coded using the place list.
PLACE_COLUMNS = ("p24_lug_resid5_esp", "p25_lug_nacimiento_esp", "p44_lug_trab_esp")
PERSONS = Level(
    table="personas",
    record="persona",
    key=("id_vivienda", "id_hogar", "id_persona"),
    columns=(
        "id_vivienda",
        "id_hogar",
        "id_persona",
        *TERRITORY,
        *_PERSON_BASIC_COLUMNS,
        *_PERSON_DETAIL_COLUMNS,
    ),
    further=(
        "area",
        "escolaridad",
        "sit_fuerza_trabajo",
        "cod_caenes",
        *PLACE_COLUMNS,
        "p45_medio_transporte",
        "p46a_tot_hijs_nac",
    ),
    numeric=("edad", "escolaridad", "p46a_tot_hijs_nac"),
    sections={"general": _PERSON_BASIC_COLUMNS, "detalle": _PERSON_DETAIL_COLUMNS},
)

LEVELS = (DWELLINGS, HOUSEHOLDS, PERSONS)
