"""Bit-pack coded columns into a few bigints, which are cheap to shuffle, sort and write.

Spark uses eight bytes per column in a row, while a code needs only a few bits. Each column is
dictionary-encoded as an index into its distinct values, or stored at full width if it has too many.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthroll.functions.records import Fields

MAX_DICTIONARY_VALUES = 1_000
# Only values below this magnitude are collected, which bounds task and driver memory.
_DICTIONARY_VALUE_BOUND = 1 << 15
_WORD_BITS, _INT_BITS = 63, 33
_INT_OFFSET = (1 << 31) + 1


class _ColumnEncoding(NamedTuple):
    """An order-preserving encoding of an int column, with 0 for null. ``listed`` holds its values, ascending."""

    name: str
    listed: list[int] | None

    @property
    def bits(self) -> int:
        return _INT_BITS if self.listed is None else len(self.listed).bit_length()

    def number(self, value_sql: str) -> str:
        if self.listed is None:
            return f"coalesce({value_sql} + {_INT_OFFSET}L, 0L)"
        return f"coalesce(array_position(array({', '.join(map(str, self.listed))}), {value_sql}), 0L)"

    def value(self, encoded_sql: str) -> str:
        if self.listed is None:
            return f"int(IF({encoded_sql} = 0, NULL, {encoded_sql} - {_INT_OFFSET}L))"
        return f"get(array(int(NULL), {', '.join(map(str, self.listed))}), int({encoded_sql}))"


class Packing:
    """A layout that packs columns into the ``words`` columns, preserving their sort order with nulls first.

    ``types`` maps the columns, in order, to their types. ``listed`` maps each int column to its ascending values,
    or None if there are too many. Each non-int column is its own word. The first word is numeric, and is null
    only when the whole record is null.
    """

    def __init__(
        self,
        name: str,
        types: Mapping[str, str],
        listed: Mapping[str, list[int] | None],
    ):
        self._types, self._listed = types, listed
        self.settings = {"name": name, "types": types, "listed": listed}
        layout: list[list[_ColumnEncoding] | str] = [[]]
        for column in types:
            if column not in listed:
                layout.append(column)
                continue
            encoding = _ColumnEncoding(column, listed[column])
            if (
                isinstance(layout[-1], str)
                or sum(existing.bits for existing in layout[-1]) + encoding.bits
                > _WORD_BITS
            ):
                layout.append([])
            layout[-1].append(encoding)
        self._layout = {
            f"_{name}{index}": content for index, content in enumerate(layout)
        }
        self.words = list(self._layout)

    @classmethod
    def measured(
        cls, df: DataFrame, name: str, previous: Sequence[Packing] = ()
    ) -> Packing:
        """Build a packing by scanning ``df``. It covers only the values in ``df`` and the ``previous`` packings."""
        types = dict(df.dtypes)
        int_cols = [column for column, dtype in types.items() if dtype == "int"]
        listed = {}
        collect_template = f"collect_set(IF(abs(bigint({{0}})) >= {_DICTIONARY_VALUE_BOUND}, {_DICTIONARY_VALUE_BOUND}, {{0}}))"
        for column, observed in zip(
            int_cols, df.selectExpr(*map(collect_template.format, int_cols)).first()
        ):
            values = set(observed).union(
                *(
                    packing._listed.get(column, [0]) or [_DICTIONARY_VALUE_BOUND]
                    for packing in previous
                )
            ) or {0}
            listed[column] = (
                sorted(values)
                if len(values) <= MAX_DICTIONARY_VALUES
                and _DICTIONARY_VALUE_BOUND not in values
                else None
            )
        return cls(name, types, listed)

    def packed(self, columns: Sequence[str], within: str | None = None) -> Fields:
        """Pack ``columns``, or those fields of the struct ``within``, into words. Omitted columns pack as null."""
        sources = {
            column: f"CAST(NULL AS {dtype})" for column, dtype in self._types.items()
        }
        sources |= {
            column: f"{within}.{column}" if within else column for column in columns
        }
        words = {}
        for word, content in self._layout.items():
            if isinstance(content, str):
                parts = [sources[content]]
            else:
                parts = [
                    f"shiftleft({encoding.number(sources[encoding.name])}, {offset})"
                    for encoding, offset in _bit_offsets(content)
                ]
            word_sql = " | ".join(parts) or "0L"
            words[word] = expr(
                f"IF({within} IS NULL, NULL, {word_sql})" if within else word_sql
            )
        return words

    def unpacked(self, columns: Sequence[str], prefix: str = "") -> Fields:
        """Unpack ``columns`` from the words. ``prefix`` is the path to the words if they are nested."""
        values = {}
        for word, content in self._layout.items():
            if isinstance(content, str):
                values[content] = prefix + word
            else:
                for encoding, offset in _bit_offsets(content):
                    values[encoding.name] = encoding.value(
                        f"(shiftright({prefix}{word}, {offset}) & {(1 << encoding.bits) - 1}L)"
                    )
        return {column: expr(values[column]) for column in columns}


def _bit_offsets(encodings: list[_ColumnEncoding]) -> list[tuple[_ColumnEncoding, int]]:
    """Pair each encoding with the offset of its lowest bit in the word. The first is the most significant."""
    return [
        (encoding, sum(later.bits for later in encodings[index + 1 :]))
        for index, encoding in enumerate(encodings)
    ]
