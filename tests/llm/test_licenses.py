"""Tests for license detection, including match coverage and spans."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from hearthroll.llm.license_templates import common_templates
from hearthroll.llm.licenses import _TemplateIndex, align_in_band, scan_licenses
from tests.llm.corpus import collect_by_id, documents, apply_random_edits, random_words


def full_alignment_score(template, text) -> int:
    best_score = 0
    previous_row = [0] * (len(text) + 1)
    for template_word in template:
        row = [0]
        for i, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    previous_row[i] + (2 if template_word == text_word else -1),
                    previous_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best_score = max(best_score, *row)
        previous_row = row
    return best_score


def test_wide_band_matches_full_alignment_score():
    for seed in range(100):
        template = random_words(seed, 40, vocabulary=12)
        text = random_words(seed + 100, 5, vocabulary=12) + apply_random_edits(
            template, seed, random.Random(seed).randrange(8)
        )
        assert align_in_band(template, text, -10, 20).score == full_alignment_score(
            template, text
        )


def test_detects_every_template_with_exact_span(spark):
    templates = common_templates()
    texts = [
        f"Déjà vu 🙂 before.\n{template.upper()}\nAnd after."
        for _, template in templates
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, (name, template) in enumerate(templates):
        (match,) = rows[doc_id].matches
        assert (match.license, match.coverage) == (name, 1.0)
        assert texts[doc_id][match.start : match.end] == template.upper().rstrip(".")


@pytest.mark.parametrize(
    ("name", "ending"),
    [
        ("MIT", "OTHER DEALINGS IN THE SOFTWARE"),
        ("BSD-2-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("ISC", "PERFORMANCE OF THIS SOFTWARE"),
    ],
)
def test_full_license_span_and_coverage_include_disclaimer(name, ending):
    full_license = max(
        (
            template
            for template_name, template in common_templates()
            if template_name == name
        ),
        key=len,
    )
    text = f"Before.\n{full_license.replace('IN NO EVENT', 'IN NO CASE')}\nAfter."
    [[match]] = _TemplateIndex(common_templates(), 0.8).scan(pa.array([text])).tolist()
    assert (match["license"], match["start"]) == (name, 8)
    assert text[: match["end"]].endswith(ending)
    assert 0.98 < match["coverage"] < 1


def test_edits_reduce_coverage_and_fragments_do_not_match(spark):
    template = random_words(1, 100)
    edited = [
        *template[:20],
        "other",
        *template[21:50],
        *random_words(2, 10),
        *template[50:80],
        *template[84:],
    ]
    rows = documents(
        spark,
        [
            random_words(3, 500) + edited + random_words(4, 50),
            template[:60],
            template * 2,
        ],
    )
    rows = collect_by_id(
        scan_licenses(
            rows, [("Own", " ".join(template)), ("Same-Wording", " ".join(template))]
        )
    )
    assert [
        [match.coverage for match in rows[doc_id].matches] for doc_id in range(3)
    ] == [[0.95], [], [1.0, 1.0]]
    assert rows[2].licenses == ["Own"]


def test_requires_exact_license_names_and_reports_every_mention(spark):
    texts = [
        "Under the GNU General Public License, version 9.",
        "CC BY-XY 4.0",
        "All rights reserved. " * 300,
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert (rows[0].licenses, rows[1].licenses, len(rows[2].matches)) == (
        ["LicenseRef-GPL"],
        [],
        300,
    )


def test_skips_alignment_for_repeated_fragment(monkeypatch):
    monkeypatch.setattr(
        "hearthroll.llm.licenses.align_in_band",
        lambda *_: pytest.fail("aligned in vain"),
    )
    template = random_words(1, 200)
    index = _TemplateIndex([("Own", " ".join(template))], 0.8)
    assert index.scan(pa.array([" ".join(template[:12] * 2_000)])).tolist() == [[]]


def test_handles_edge_case_rows_and_empty_input(spark, odd, nothing):
    assert [row.matches for row in scan_licenses(odd).collect()] == [[]] * odd.count()
    long_doc_df = documents(
        spark, [[*random_words(1, 200_000), "Released under the MIT License."]]
    )
    assert scan_licenses(long_doc_df).first().licenses == ["MIT"]
    assert scan_licenses(long_doc_df, []).first().licenses == []
    assert scan_licenses(nothing).collect() == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(nothing, [("MIT", "MIT")])
