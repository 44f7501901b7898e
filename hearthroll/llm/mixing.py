"""Mix sources to target weights by balanced sampling of whole documents.

A source's target determines its sampling rate. Each document gets floor(rate) copies, plus one more with
probability equal to the fractional part. The cube method samples these extra copies so that each source's
word count and document count both match their expected values.

The flight phase runs in parallel over blocks of each source. Undecided documents are merged into fewer blocks
until one remains for the landing phase, so a task holds at most one block regardless of source size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hearthroll.llm import cube
from hearthroll.llm.frames import configure_arrow_batch_size, identified, measured
from hearthroll.llm.words import Words
from hearthroll.operators.joins import salted_join
from hearthroll.session import materialize

BLOCK_DOCUMENTS = 4_096
# Number of blocks whose undecided documents are merged into one block in each round.
FAN_IN = 32

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample, based on its ``source`` and ``text`` word count.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. ``weights`` is
    either a mapping from source to weight (missing sources get 0) or a sequence cycled over the sources in
    code point order. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed by weight. This allocation uses one row per source and runs in a single task.

    Returns ``doc_id``, ``size`` (word count), ``source_size``, the source's ``target``, ``taken`` (words
    sampled), ``source`` and ``copies``. The result is deterministic for a given ``seed`` and input,
    regardless of row order or partitioning.

    A null source is treated as a regular source and sorts last. Null or empty text has size 0, and sources
    with no words are not sampled. Documents are never split or truncated. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the smallest text and source.
    """
    if (
        budget < 0
        or min(
            weights.values() if isinstance(weights, Mapping) else weights, default=-1
        )
        < 0
    ):
        raise ValueError(
            "There must be weights, and neither they nor the budget may be negative"
        )
    word_count = measured(lambda texts: pa.array(Words(texts).counts), "long")
    configure_arrow_batch_size(documents.sparkSession)
    df = materialize(
        identified(documents, "text", "source").select(
            "doc_id", "source", word_count.alias("size")
        )
    )
    sources = df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / BLOCK_DOCUMENTS).alias("blocks"),
    )
    sources = materialize(
        _with_source_targets(
            sources.withColumn("weight", _weight(weights)), budget, max_repeats
        )
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    df = salted_join(df, sources, ["source"], "inner", null_safe=True).withColumn(
        "chance", rate - floor(rate)
    )
    sampled_df = _draw_balanced_sample(
        df, sources.agg(F.max("blocks")).first()[0] or 1, seed
    )
    copies = floor(rate) + col("chance").cast("long")
    sampled_words = (copies * col("size")).alias("taken")
    return sampled_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Apply ``plan_mix`` and return one row per sampled copy of each document, numbered from 1 in ``copy``.

    An existing ``copy`` column is replaced. All other columns are preserved.
    """
    df = documents.select(
        "doc_id", "text", "source", struct("*").dropFields("copy").alias("document")
    )
    df = identified(df, "text", "source", "document")
    plan_df = (
        plan_mix(df, weights, **options).filter("copies > 0").select("doc_id", "copies")
    )
    copy_number = explode(sequence(lit(1).cast("long"), "copies")).alias("copy")
    return df.join(plan_df, "doc_id").select("document.*", copy_number)


def _weight(weights: Weights) -> Column:
    source = col("source")
    if isinstance(weights, Mapping):
        return coalesce(
            *(when(source.eqNullSafe(name), float(w)) for name, w in weights.items()),
            lit(0.0),
        )
    source_idx = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_idx % len(weights)]


def _with_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Sources are capped in order of size-to-weight ratio. Each cap raises the level for the remaining
    sources, until none exceeds its cap.
    """
    global_window = Window.partitionBy()
    asc_window = Window.orderBy(
        try_divide("source_size", "weight").asc_nulls_last(), "source"
    )
    cap = max_repeats * col("source_size")
    capped_words = (
        F.sum(cap).over(
            asc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - cap
    )
    desc_window = Window.orderBy(
        try_divide("source_size", "weight").desc_nulls_first(), desc("source")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level = try_divide(
        budget * F.sum("source_size").over(global_window) - capped_words,
        remaining_weight,
    )
    target = least(
        cap.cast("double"),
        coalesce(F.max("level").over(global_window), lit(0.0)) * col("weight"),
    )
    return (
        sources.withColumn("level", level)
        .withColumn("target", target)
        .drop("level", "weight")
    )


def _draw_balanced_sample(df: DataFrame, max_blocks: int, seed: int) -> DataFrame:
    """Resolve each row's inclusion probability (``chance``) to 0 or 1 using the cube method."""
    max_undecided = BLOCK_DOCUMENTS // FAN_IN

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
        sizes = block["size"].to_numpy()
        num_blocks = block["blocks"][0].as_py()
        rng = np.random.default_rng([block["lot"][0].as_py() % (1 << 64), num_blocks])
        probabilities = cube.run_flight_phase(
            block["chance"].to_numpy(), sizes, max_undecided, rng
        )
        if num_blocks == 1:
            probabilities = cube.run_landing_phase(probabilities, sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    df = df.withColumn("lot", xxhash64("doc_id", lit(seed))).withColumn(
        "block", pmod("lot", "blocks")
    )
    decided_dfs = []
    while True:
        df = df.groupBy("source", "block").applyInArrow(sample_block, df.schema)
        if max_blocks == 1:
            return reduce(DataFrame.unionByName, decided_dfs, df)
        df = materialize(df)
        decided_dfs.append(df.filter("chance IN (0, 1)"))
        df = df.filter("chance NOT IN (0, 1)").withColumn(
            "blocks", ceil(col("blocks") / FAN_IN)
        )
        df = df.withColumn("block", pmod("block", "blocks"))
        max_blocks = math.ceil(max_blocks / FAN_IN)
