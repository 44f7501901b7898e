"""Count tokens with a public tokenizer. Tasks return only the counts, never the tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthroll.llm.arrays import split_balanced_ranges
from hearthroll.llm.frames import measured, repartition_if_small

BATCH_BYTES = 16 << 10
# Size limit for the segments whose token counts a task caches. Python uses about ten times as much memory for them.
MEMORY_BYTES = 6 << 20
# No token spans a single space between two words; the space belongs to the word after it.
_SAFE_BOUNDARY_RE = re.compile(r" (?<=[\w,.;:!?] )(?=\w)")
# Lists and Chinese text have few spaces. No token runs from a letter or digit into whitespace or this punctuation.
_WORD_END_RE = re.compile(r"[^\W_](?=[\s,.;:!?、。，])")
# Prefix for encoding the text after a word boundary, as some tokenizers treat the start of an input specially.
_ANCHOR = "a"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, *, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per ``text``, excluding BOS, EOS and padding tokens.

    ``tokenizer_path`` is a ``.json`` file for the tokenizers library or a ``.model`` file for SentencePiece.
    The tokenizer must split at spaces. The file is read on the driver and shipped with the tasks. Special
    token strings inside a text are counted according to the library's defaults.

    Texts are split only at boundaries that cannot change the count; a span without one is encoded whole.
    Segments missing from the task's cache are encoded in batches of about ``batch_bytes``, which bounds the
    encoder's memory regardless of text length or skew.

    Returns one row per input row, including duplicates and null ids. Null or empty text has zero counts.
    """
    path = Path(tokenizer_path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"Expected a .json or .model tokenizer file, not {path.name}")
    counter = _TokenCounter(
        path.read_bytes(), path.suffix == ".model", batch_bytes, MEMORY_BYTES
    )
    return repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        measured(counter.count, "long").alias("n_tokens"),
    )


class _TokenCounter:
    """Token counter that holds the tokenizer's file content and loads it once per task."""

    def __init__(
        self,
        content: bytes,
        is_sentencepiece: bool,
        batch_bytes: int,
        max_cache_bytes: int,
    ):
        self.content = content
        self.sentence_piece = is_sentencepiece
        self.batch_bytes = batch_bytes
        self.memory_bytes = max_cache_bytes
        self._known: dict[str, int] = {}
        self._known_bytes = 0

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        """The library's batch encoder, single-threaded because Spark already runs one task per core."""
        if self.sentence_piece:
            return SentencePieceProcessor(
                model_proto=self.content, num_threads=1
            ).encode
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda segments: tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        )

    def _lengths(self, segments: list[str]) -> list[int]:
        sizes = np.array([len(segment.encode()) for segment in segments], int)
        token_counts = np.zeros_like(sizes)
        short_indices = np.flatnonzero(sizes <= self.batch_bytes)
        for start, end in split_balanced_ranges(sizes[short_indices], self.batch_bytes):
            batch_indices = short_indices[start:end].tolist()
            token_counts[batch_indices] = list(
                map(len, self._encode([segments[idx] for idx in batch_indices]))
            )
        for idx in np.flatnonzero(sizes > self.batch_bytes):
            token_counts[idx] = self._long_length(segments[idx])
        return token_counts.tolist()

    def _long_length(self, segment: str) -> int:
        """Count the tokens of a segment larger than a batch by splitting it at word boundaries."""
        total, start = 0, 0
        while start < len(segment):
            word_end = _WORD_END_RE.search(segment, start + self.batch_bytes // 4)
            end = word_end.end() if word_end else len(segment)
            prefix = _ANCHOR if start else ""
            prefix_tokens, all_tokens = self._encode(
                [prefix, prefix + segment[start:end]]
            )
            total = total + len(all_tokens) - len(prefix_tokens)
            start = end
        return total

    def count(self, texts: pa.Array) -> pa.Array:
        if self._known_bytes > self.memory_bytes:
            self._known, self._known_bytes = {}, 0
        split_texts = [_SAFE_BOUNDARY_RE.split(text) for text in texts.to_pylist()]
        head_counts = self._lengths([segments.pop(0) for segments in split_texts])
        uncached = list(set().union(*split_texts).difference(self._known))
        # Restore the leading space removed by the split. SentencePiece already prepends one to every input.
        self._known.update(
            zip(
                uncached,
                self._lengths(
                    uncached
                    if self.sentence_piece
                    else [f" {segment}" for segment in uncached]
                ),
            )
        )
        self._known_bytes += sum(map(len, uncached))
        totals = (
            head_count + sum(map(self._known.get, segments))
            for head_count, segments in zip(head_counts, split_texts)
        )
        return pa.array(totals, pa.int64())
