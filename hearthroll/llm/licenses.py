"""License detection: find candidate matches with winnowed fingerprints, then verify them with banded alignment."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort

from hearthroll.llm.arrays import HashIndex, sizes_to_offsets, find_run_offsets
from hearthroll.llm.frames import measured, repartition_if_small
from hearthroll.llm.license_templates import common_templates
from hearthroll.llm.words import WITHOUT_PUNCTUATION, Words

GRAM_WORDS = 3
WINDOW = 4
# Maximum drift, in words, between a text and its template from one fingerprint to the next.
BAND = 16
# Templates up to this length must match exactly, since a different version number means a different license.
NAME_WORDS = 12
MAX_TEMPLATE_BYTES = 32 << 20
_MATCH_SCORE, _EDIT_COST = 2, 1
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class Alignment(NamedTuple):
    """A local alignment: its score, the number of matching words and its span in the text."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    *,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan each ``text`` and return ``doc_id``, the sorted ``licenses`` found and the ``matches`` in text order.

    ``templates`` are (license, template text) pairs of at least three words each, defaulting to common
    licenses. Each match has a ``license``, a ``coverage`` (the fraction of template words matched) and
    code point offsets ``start:end``. Matching ignores ASCII case and punctuation. A match must reach
    ``min_coverage``, or be exact for templates of up to ``NAME_WORDS`` words. When matches overlap, the
    highest alignment score is kept, with ties broken by higher coverage, then by template order.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text
    produces empty lists. Texts are never truncated, and the scan requires no shuffle.
    """
    index = _TemplateIndex(
        common_templates() if templates is None else templates, min_coverage
    )
    matches_col = measured(
        index.scan,
        "array<struct<license string, coverage double, start long, end long>>",
    )
    df = repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id", matches_col.alias("matches")
    )
    return df.select(
        "doc_id",
        array_sort(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def align_in_band(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Run banded Smith-Waterman over diagonals ``low`` to ``high`` (text position minus template position)."""
    best = empty = (0, 0, 0, 0)
    # Each cell is (score, matched, start, end). Rows are indexed by diagonal, with one padding cell on each side.
    prev_row = [empty] * (high - low + 3)
    for row_idx, word in enumerate(template):
        row = [empty] * len(prev_row)
        for pos in range(max(0, row_idx + low), min(len(text), row_idx + high + 1)):
            col = pos - row_idx - low + 1
            score, matched, start, end = max(
                prev_row[col], prev_row[col + 1], row[col - 1]
            )
            if score > _EDIT_COST:
                row[col] = (score - _EDIT_COST, matched, start, end)
            if word == text[pos]:
                score, matched, start, _ = prev_row[col]
                row[col] = max(
                    row[col],
                    (
                        score + _MATCH_SCORE,
                        matched + 1,
                        start if score else pos,
                        pos + 1,
                    ),
                )
                best = row[col] if row[col][0] > best[0] else best
        prev_row = row
    return Alignment(*best)


def _match_upper_bound(template: Sequence[int], text: Sequence[int]) -> int:
    """Count shared words regardless of order, as a cheap upper bound on the words an alignment can match."""
    return (Counter(template) & Counter(text)).total()


class _TemplateIndex:
    """Tokenized license templates with an inverted index of their winnowed fingerprints."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        words = Words(
            pa.array([text for _, text in templates], pa.string()), WITHOUT_PUNCTUATION
        )
        if (words.counts < GRAM_WORDS).any() or len(words.raw) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"Templates need {GRAM_WORDS} words each and at most {MAX_TEMPLATE_BYTES} bytes in all"
            )
        self.licenses = [name for name, _ in templates]
        self.min_coverage = min_coverage
        self.words = [words.hashes[words.of(i)].tolist() for i in range(len(templates))]
        # Winnowing selects nothing from a template shorter than one window, so always index the first n-gram too.
        starts = np.union1d(words.winnowed(GRAM_WORDS, WINDOW)[0], words.bounds[:-1])
        self.index = HashIndex(words.grams(starts, GRAM_WORDS))
        self.template = words.text[starts]
        self.place = starts - words.bounds[self.template]
        # Short templates need a hit on every fingerprint; longer ones on a third of those expected to survive edits.
        min_hit_ratio = np.where(
            words.counts <= NAME_WORDS, 1, min_coverage**GRAM_WORDS / 3
        )
        self.hits_needed = min_hit_ratio * np.bincount(
            self.template, minlength=len(templates)
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, WITHOUT_PUNCTUATION)
        matches_by_text: list[list] = [[] for _ in range(len(texts))]
        for text_idx, template_idx, low, high in self._candidates(words):
            matches_by_text[text_idx] += self._matches(
                template_idx, words.hashes[words.of(text_idx)], low, high
            )
        best_matches = [
            self._best(matches, words, i) if matches else []
            for i, matches in enumerate(matches_by_text)
        ]
        return pa.array(best_matches, pa.list_(_MATCH_TYPE))

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Return the text index, template index and diagonal range of each cluster with enough fingerprint hits."""
        starts = np.flatnonzero(words.room >= GRAM_WORDS)
        probe, entry = self.index.find(words.grams(starts, GRAM_WORDS))
        text_idx = words.text[starts[probe]]
        hits = np.array(
            [
                text_idx,
                self.template[entry],
                starts[probe] - words.bounds[text_idx] - self.place[entry],
            ]
        )
        text_idx, template_idx, diagonal = hits[:, np.lexsort(hits[::-1])]
        offsets = find_run_offsets(
            text_idx,
            template_idx,
            sizes_to_offsets(np.diff(diagonal) > BAND)[: len(text_idx)],
        )
        has_enough_hits = (
            np.diff(offsets) >= self.hits_needed[template_idx[offsets[:-1]]]
        )
        first = offsets[:-1][has_enough_hits]
        last = offsets[1:][has_enough_hits] - 1
        return zip(
            *(
                col.tolist()
                for col in (
                    text_idx[first],
                    template_idx[first],
                    diagonal[first],
                    diagonal[last],
                )
            )
        )

    def _matches(
        self, template_idx: int, text: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[Alignment, float, int]]:
        """Yield every match in a band with its coverage, searching both sides of each match for repeats."""
        template = self.words[template_idx]
        slack, min_coverage = (
            (0, 1) if len(template) <= NAME_WORDS else (BAND, self.min_coverage)
        )
        low, high = low - slack, high + slack
        pending_spans = [(max(0, low), min(len(text), high + len(template)))]
        while pending_spans:
            start, end = pending_spans.pop()
            if end - start < min_coverage * len(template):
                continue
            # Closely spaced hits merge into one long band, so search it in chunks.
            chunk_end = min(end, start + 4 * (len(template) + slack))
            chunk = text[start:chunk_end].tolist()
            alignment = Alignment(0, 0, 0, 0)
            if _match_upper_bound(template, chunk) / len(template) >= min_coverage:
                alignment = align_in_band(
                    template, chunk, low - start, min(high, chunk_end) - start
                )
            alignment = alignment._replace(
                start=start + alignment.start, end=start + alignment.end
            )
            coverage = alignment.matched / len(template)
            if coverage >= min_coverage and (
                slack or alignment.end - alignment.start == len(template)
            ):
                pending_spans += [(start, alignment.start), (alignment.end, end)]
                yield alignment, coverage, template_idx
            elif chunk_end < end:
                pending_spans.append(((start + chunk_end) // 2, end))

    def _best(
        self, matches: list[tuple[Alignment, float, int]], words: Words, text_idx: int
    ) -> list[tuple]:
        covered = np.zeros(words.counts[text_idx], bool)
        selected = []
        for alignment, coverage, template_idx in sorted(
            matches, key=lambda m: (-m[0].score, -m[1], m[2])
        ):
            if not covered[alignment.start : alignment.end].any():
                covered[alignment.start : alignment.end] = True
                selected.append(
                    (
                        (alignment.start, alignment.end),
                        self.licenses[template_idx],
                        coverage,
                    )
                )
        spans, licenses, coverages = zip(*sorted(selected))
        return list(zip(licenses, coverages, *zip(*words.characters(text_idx, spans))))
