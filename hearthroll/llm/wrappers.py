"""Extract the main text of web pages by wrapper induction.

Pages with the same host and layout are aligned with their most common tree, which assigns corresponding nodes
the same slot. Counts across these pages then separate the template (text that is nearly constant in its slot)
from the content (the slot with the most variable text, plus its siblings whose prose also varies).
Pages are compared only with the reference tree and combined by partial aggregation, so a host may have any
number of pages.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructType

from hearthroll.llm.dom import Block, Element, Page, parse
from hearthroll.llm.frames import (
    rebatch_by_bytes,
    measured,
    record,
    repartition_if_small,
    sanitize_text,
)
from hearthroll.llm.tree_matching import hash_to_int64, assign_slots
from hearthroll.operators import bounds
from hearthroll.operators.joins import salted_join
from hearthroll.operators.picks import min_row_per_key
from hearthroll.session import materialize

# Score multiplier for text next to a headline, which is more likely to be the article than text elsewhere.
HEADLINE_WEIGHT = 3
# Outside paragraphs and headlines, a block with less than this share of unlinked text is treated as navigation.
MIN_UNLINKED_SHARE = 0.2
# A block with at least this many unlinked characters is prose, as opposed to a label, a date or a slogan.
MIN_PROSE_CHARS = 40
# Detecting variable text requires two distinct pages per layout. A lone page uses the single-page fallback.
MIN_LAYOUT_PAGES = 2

_SITE_KEY = ["host", "layout"]
_BLOCK_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "container": pa.int32(),
        "parent": pa.int32(),
        "wording": pa.int64(),
        "mass": pa.int64(),
        "chars": pa.int64(),
        "prose": pa.int64(),
        "opens": pa.bool_(),
    }
)
_OUTLINES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.int64(),
        "text": pa.int64(),
        "shape": pa.string(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


class _Line(NamedTuple):
    """A text block, with its element and the container it votes for stored as indices into the page's elements."""

    element: int
    container: int
    mass: int
    tag: str
    text: str
    unlinked: int


class _FlatPage(NamedTuple):
    """A parsed page flattened for the join with its wrapper: each element's shape node, parent and container."""

    nodes: list[int]
    parents: list[int | None]
    containers: list[int]
    lines: list[_Line]


def induce_wrappers(
    pages: DataFrame, *, min_share: float = 0.7, min_pages: int = 3
) -> DataFrame:
    """Learn a wrapper from the ``html`` of each ``host`` (from ``url``) and ``layout`` with two or more distinct pages.

    A wrapper consists of the ``reference`` tree, the ``content`` slots and the ``template``: keys of the texts
    that appear in the same slot on at least ``min_pages`` pages and ``min_share`` of the layout's pages. That
    share bounds the template size by the average page length. Pages are deduplicated by text, so a copied
    article is not mistaken for template. Ties are broken in favor of the greater tree and slot.
    """
    pages_with_host = repartition_if_small(
        pages.select(
            _extract_host().alias("host"), sanitize_text("html").alias("text")
        ).where("host IS NOT NULL")
    )
    outlines = pages_with_host.mapInArrow(
        _extract_outlines, from_arrow_schema(_OUTLINES_SCHEMA)
    ).where(size("blocks") > 0)
    outlines = materialize(min_row_per_key(outlines, [*_SITE_KEY, "text"]))
    references = (
        outlines.groupBy(*_SITE_KEY, "shape")
        .count()
        .groupBy(*_SITE_KEY)
        .agg(
            F.max(struct("count", "shape"))["shape"].alias("reference"),
            F.sum("count").alias("pages"),
        )
    )
    references = materialize(references.where(col("pages") >= MIN_LAYOUT_PAGES))

    aligned_df = salted_join(outlines, references, _SITE_KEY, "inner")
    aligned_df = aligned_df.withColumn(
        "slots", arrow_udf(_slots, "array<long>")("reference", "shape")
    )
    blocks = aligned_df.select(
        *_SITE_KEY, "pages", "slots", inline("blocks")
    ).withColumns(
        {
            "content": expr("slots[container]"),
            "parent": expr("slots[parent]"),
            "filling": expr("slots[node] ^ wording"),
        }
    )
    slot_text_stats = blocks.groupBy(
        *_SITE_KEY, "pages", "parent", "content", "filling"
    ).agg(
        count("*").alias("seen"),
        count_if("opens").alias("opened"),
        *(F.max(name).alias(name) for name in ("mass", "chars", "prose")),
    )
    is_template = col("seen") >= greatest(lit(min_pages), min_share * col("pages"))
    container_stats = slot_text_stats.groupBy(*_SITE_KEY, "parent", "content").agg(
        F.sum(when(~is_template, col("mass"))).alias("varying"),
        collect_list(when(is_template, col("filling"))).alias("template"),
        F.sum("opened").alias("pages"),
        F.sum(when(~is_template, col("prose"))).alias("prose"),
        F.sum(when(~is_template, col("chars") * col("seen"))).alias("chars"),
    )
    # Each distinct text counts once in "prose" but per occurrence in "chars", which keeps rotating ads out of articles.
    is_article_part = (2 * col("prose") > col("chars")) & (
        col("pages") >= MIN_LAYOUT_PAGES
    )
    template = flatten(collect_list(when(size("template") > 0, col("template")))).alias(
        "template"
    )
    sibling_groups = container_stats.groupBy(*_SITE_KEY, "parent").agg(
        F.max(struct("varying", "content")).alias("fullest"),
        array_sort(collect_list(when(is_article_part, col("content")))).alias("parts"),
        template,
    )
    content_slots = max_by(array_union(array("fullest.content"), "parts"), "fullest")
    wrappers = sibling_groups.groupBy(*_SITE_KEY).agg(
        content_slots.alias("content"), template
    )
    return materialize(wrappers.join(references.drop("pages"), _SITE_KEY))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the article in each ``html`` as ``text``, and its code point count as ``n_chars``.

    The article consists of the non-template blocks in the wrapper's content slots and the preceding headline,
    joined by newlines. By default ``wrappers`` are induced from ``pages``; stored wrappers can be reused for
    later pages of the same hosts. They are broadcast if their measured size allows, and otherwise joined
    with hot layouts salted. Each page joins only to its own wrapper, so a host may have any number of them.

    A page with a null or hostless url, an unknown host or an unknown layout uses the single-page fallback:
    its article is the element with the most unlinked text, the first on a tie. Null or empty html yields
    empty text. Pages are never truncated, and there is one output row per input row, including duplicates
    and null ids.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    df = repartition_if_small(
        pages.select(
            "page_id",
            "url",
            _extract_host().alias("host"),
            sanitize_text("html").alias("text"),
        )
    )
    df = df.withColumn(
        "page",
        measured(_flatten_pages, "struct<layout long, shape string, text string>"),
    )
    df = df.select("page_id", "url", "host", "page.*")
    size_bytes = expr(
        "sum(octet_length(host) + octet_length(reference) + 8 * (size(template) + size(content)) + 128)"
    )
    if (wrappers.agg(size_bytes).first()[0] or 0) <= bounds.BROADCAST_BYTES:
        df = df.join(broadcast(wrappers), _SITE_KEY, "left")
    else:
        # Materialize so that detecting hot layouts does not parse the pages again.
        df = salted_join(materialize(df), wrappers, _SITE_KEY)
    schema = StructType([df.schema["page_id"], df.schema["url"]]).add(
        "text", StringType()
    )
    return df.mapInArrow(_extract_articles, schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def _extract_host() -> Column:
    return nullif(
        lower(regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1)), lit("")
    )


def _make_cached_aligner() -> Callable[[str, str], list[int]]:
    """Return a tree matcher for JSON-encoded shapes, memoized because a host's pages have few distinct shapes."""
    return lru_cache(256)(
        lambda reference, shape: assign_slots(json.loads(reference), json.loads(shape))
    )


def _slots(references: pa.Array, shapes: pa.Array) -> pa.Array:
    return pa.array(
        map(_make_cached_aligner(), references.tolist(), shapes.tolist()),
        pa.list_(pa.int64()),
    )


def _container_vote(block: Block) -> tuple[Element, int]:
    """Return the container a block votes for and the vote's weight. Repeated parts, such as comments, count as one."""
    container, repeat_count = block.element.container()
    has_headline = container.parent and container.has_headline
    return (
        container,
        block.unlinked * (HEADLINE_WEIGHT if has_headline else 1) // repeat_count,
    )


def _count_prose_chars(block: Block, container: Element) -> int:
    """Count a block's prose characters. Repeated items, such as comments or teasers, count as zero."""
    if block.unlinked < MIN_PROSE_CHARS:
        return 0
    ancestor = block.element
    while container not in (ancestor, ancestor.parent):
        ancestor = ancestor.parent
    return (
        block.unlinked
        if ancestor.tag == "section" or block.element.container()[1] == 1
        else 0
    )


def _extract_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each page to its tree and the positions and hashes of its blocks, dropping the text."""
    for batch in rebatch_by_bytes(batches):
        rows = []
        for page in map(parse, batch["text"].tolist()):
            blocks, first_blocks = {}, {}
            for block in page.blocks:
                (container, weight), node, block_hash = (
                    _container_vote(block),
                    block.element.number,
                    hash_to_int64(block.text),
                )
                # An <article> element is self-contained, so it is treated as having no siblings.
                parent = (
                    container.parent.number
                    if container.parent and not container.article
                    else None
                )
                is_first_block = first_blocks.setdefault(
                    container.number, (node, block_hash)
                ) == (node, block_hash)
                metrics = (
                    weight,
                    len(block.text),
                    _count_prose_chars(block, container),
                )
                blocks[node, block_hash] = (
                    node,
                    container.number,
                    parent,
                    block_hash,
                    *metrics,
                    is_first_block,
                )
            page_hash = hash_to_int64(*(block_hash for _, block_hash in blocks))
            rows.append(
                (
                    hash_to_int64(page.layout),
                    page_hash,
                    json.dumps(page.shape),
                    list(blocks.values()),
                )
            )
        yield pa.record_batch([batch["host"], *zip(*rows)], _OUTLINES_SCHEMA)


def _flatten_pages(sources: pa.Array) -> pa.Array:
    """Parse each page into its layout hash, its shape and, as ``text``, its JSON-serialized ``_FlatPage``."""
    layouts, shapes, texts = [], [], []
    for page in map(parse, sources.tolist()):
        element_indices = {element: idx for idx, element in enumerate(page.elements)}
        flat_page = _FlatPage([], [], [], [])
        for element in page.elements:
            flat_page.nodes.append(element.number)
            flat_page.parents.append(element_indices.get(element.parent))
            flat_page.containers.append(element_indices[element.container()[0]])
        for block in page.blocks:
            (element, text, unlinked_chars), (container, weight) = (
                block,
                _container_vote(block),
            )
            flat_page.lines.append(
                _Line(
                    element_indices[element],
                    element_indices[container],
                    weight,
                    element.tag,
                    text,
                    unlinked_chars,
                )
            )
        layouts.append(hash_to_int64(page.layout))
        shapes.append(json.dumps(page.shape))
        texts.append(json.dumps(flat_page, ensure_ascii=False, separators=(",", ":")))
    return record(layout=layouts, shape=shapes, text=texts)


def _extract_articles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    align = _make_cached_aligner()
    for batch in rebatch_by_bytes(batches):
        texts = []
        for row in batch.drop_columns(["page_id", "url", *_SITE_KEY]).to_pylist():
            *tree, lines = json.loads(row["text"])
            page, containers = _FlatPage(*tree, list(map(_Line._make, lines))), []
            if row["reference"] is not None:
                node_slots, template_keys = align(row["reference"], row["shape"]), set(
                    row["template"]
                )
                element_slots, content_slots = [
                    node_slots[node] for node in page.nodes
                ], set(row["content"])
                page.lines[:] = [
                    line
                    for line in page.lines
                    if element_slots[line.element] ^ hash_to_int64(line.text)
                    not in template_keys
                ]
                containers = [
                    element
                    for element, slot in enumerate(element_slots)
                    if slot in content_slots
                ]
            texts.append(
                "\n".join(
                    _iter_article_lines(
                        page, containers or _find_top_container(page.lines)
                    )
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _find_top_container(lines: list[_Line]) -> list[int]:
    votes: Counter[int] = Counter()
    for line in lines:
        votes[line.container] += line.mass
    return [container for container, _ in votes.most_common(1)]


def _iter_article_lines(page: _FlatPage, containers: list[int]) -> Iterator[str]:
    # An element that occurs once on most pages of a layout, such as a section, may repeat on this page.
    content_elements = {page.containers[element] for element in containers}
    lines = page.lines
    for element, parent in enumerate(page.parents):
        if parent in content_elements:
            content_elements.add(element)
    line_indices = [
        idx for idx, line in enumerate(lines) if line.element in content_elements
    ]
    if line_indices and all(lines[idx].tag != "h1" for idx in line_indices):
        yield from [line.text for line in lines[: line_indices[0]] if line.tag == "h1"][
            -1:
        ]
    for line in (lines[idx] for idx in line_indices):
        if line.tag in (
            "p",
            "h1",
            "h2",
            "h3",
        ) or line.unlinked >= MIN_UNLINKED_SHARE * len(line.text):
            yield line.text
