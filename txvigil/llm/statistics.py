"""Counts that describe the form of a text, for quality rules and classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txvigil.llm.store import text_batches
from txvigil.llm.text import SPACE, Texts, repeated, span_hashes

COUNTS = (
    "n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_capitals", "n_letters", "n_digits", "n_marks",
)
SYMBOLS = b"#*$%&|<>"


def _among(low: int, high: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[low : high + 1] = True
    return table


_CAPITAL, _SMALL, _DIGIT, _WIDE = _among(65, 90), _among(97, 122), _among(48, 57), _among(128, 255)
_NOT_FIRST = _among(0x80, 0xBF)  # bytes of a character after its first
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_MARK = _among(33, 126) & ~(_CAPITAL | _SMALL | _DIGIT)


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts of each text of an Arrow column; a null text has none."""
    texts = Texts.of(column)
    data, n = texts.data, len(texts)
    first = ~_NOT_FIRST[data]
    out = {
        "n_chars": texts.count(first) - 1,
        "n_words": texts.n_words,
        "word_chars": texts.count(first & ~SPACE[data]),
        "n_symbols": texts.count(_SYMBOL[data]),
        "n_capitals": texts.count(_CAPITAL[data]),
        "n_letters": texts.count((_CAPITAL | _SMALL | _WIDE)[data] & first),
        "n_digits": texts.count(_DIGIT[data]),
        "n_marks": texts.count(_MARK[data]),
    }
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    filled = np.searchsorted(texts.word_starts, ends) > np.searchsorted(texts.word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(texts.bounds, starts, side="right") - 1
    _, later = repeated(owner, span_hashes(data, starts, ends))
    out["n_lines"] = np.bincount(owner, minlength=n)
    out["n_dup_lines"] = np.bincount(owner[later], minlength=n)

    _, later = repeated(texts.text_of_word, texts.word_hashes)
    out["n_distinct_words"] = texts.n_words - np.bincount(texts.text_of_word[later], minlength=n)
    at, hashes = texts.windows(3)
    again, _ = repeated(texts.text_of_word[at], hashes)
    covered = np.zeros(len(texts.word_starts), bool)
    for k in range(3):
        covered[at[again] + k] = True
    out["n_repeat_words"] = np.bincount(texts.text_of_word[covered], minlength=n)
    return out


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of each document and its counts (``COUNTS``)."""
    kept = docs.select(*keep, "text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name in keep), *(f"{c} long" for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            counts = count_texts(batch.column("text"))
            columns = [batch.column(k) for k in keep] + [pa.array(counts[c], pa.int64()) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(columns, [*keep, *COUNTS])

    return kept.mapInArrow(count, schema)
