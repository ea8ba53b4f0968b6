"""Fingerprints of texts that follow their edit distance.

Order MinHash: under each of many hash functions, the smallest k-mers of a text
are chosen, written in the order in which they stand in the text, and hashed
together.  Two texts share an entry if they have the same smallest k-mers in the
same order, so moving or replacing passages lowers the likeness even where the set
of k-mers hardly changes.  A k-mer that occurs again counts as another one,
numbered by its occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.llm.text import mix

LENGTH = 8  # characters of a k-mer
ENTRIES = 64
BLOCK = 4096  # k-mers hashed at a time, so that memory does not grow with a text
_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 2**31, (ENTRIES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, (ENTRIES, 1), np.uint32)
_LARGEST = np.uint32(2**32 - 1)
_room = np.empty(ENTRIES * BLOCK, np.uint32)
_STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def fingerprint(text: str) -> str:
    """``ENTRIES`` groups of four hexadecimal digits."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1)
    grams = np.concatenate([points, np.zeros(max(0, LENGTH - len(points)), np.uint64)])
    for width, step in zip((1, 2, 4), _STEPS, strict=True):
        grams = (grams[:-width] * step) ^ (grams[width:] + (grams[width:] >> np.uint64(29)))
    grams = mix(grams)
    numbered = mix(grams + _occurrences(grams) * _STEPS[0])
    short = (numbered >> np.uint64(32)).astype(np.uint32)  # half the bits order as well, in a fraction of the time
    found = [_two_smallest(_hashed(short[k : k + BLOCK]), k) for k in range(0, len(short), BLOCK)]
    values, at = (np.concatenate(parts, axis=1) for parts in zip(*found, strict=True))
    if len(found) > 1:
        at = np.take_along_axis(at, _two_smallest(values)[1], axis=1)
    before, after = at.min(axis=1), at.max(axis=1)
    return (mix(numbered[before] * _STEPS[1] + numbered[after]) >> np.uint64(48)).astype(">u2").tobytes().hex()


def _occurrences(grams: np.ndarray) -> np.ndarray:
    """How many equal k-mers stand before each one."""
    place, low = np.arange(len(grams), dtype=np.uint64), np.uint64(len(grams).bit_length())
    ordered = np.sort(grams >> low << low | place)  # the highest bits tell k-mers apart
    kind, at = ordered >> low, (ordered & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    again = np.flatnonzero(kind[1:] == kind[:-1]) + 1
    out = np.zeros(len(grams), np.uint64)
    if len(again):
        run = np.arange(len(again))
        new = np.r_[True, np.diff(again) > 1]
        out[at[again]] = run - np.maximum.accumulate(np.where(new, run, 0)) + 1
    return out


def _hashed(grams: np.ndarray) -> np.ndarray:
    """One row of hashes for each entry, in memory that the next call uses again."""
    out = _room[: ENTRIES * len(grams)].reshape(ENTRIES, -1)
    np.multiply(grams, _FACTORS, out=out)
    return np.add(out, _SHIFTS, out=out)


def _two_smallest(values: np.ndarray, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The two smallest values of each row and their places, counted from
    ``start``.  A single column counts twice.  ``values`` is used up."""
    rows, least, at = np.arange(len(values)), np.empty((len(values), 2), values.dtype), np.empty((len(values), 2), np.int64)
    for k in range(2):
        at[:, k] = values.argmin(axis=1)
        least[:, k] = values[rows, at[:, k]]
        if values.shape[1] > 1:
            values[rows, at[:, k]] = _LARGEST
    return least, at + start


def with_fingerprints(docs: DataFrame, columns: dict[str, str], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and one fingerprint for each of ``columns`` (the
    new name by the name of a text column).

    A null text counts as an empty one; all empty texts have one fingerprint.
    Whole texts are used, and equal texts have equal fingerprints.
    """
    read = docs.select(*keep, *columns)
    schema = T.StructType([*(f for f in read.schema if f.name in keep), *(T.StructField(c, T.StringType()) for c in columns.values())])

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[str, str] = {}  # neighbouring rows may share texts
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = {c: [t or "" for t in part.column(c).to_pylist()] for c in columns}
                recent = {t: recent.get(t) or fingerprint(t) for t in {t for own in texts.values() for t in own}}
                found = [pa.array([recent[t] for t in texts[c]], pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in keep), *found], names=schema.names)

    return read.mapInArrow(make, schema)


def likeness(left: str, right: str) -> Column:
    """Share of equal entries of two fingerprint columns, from 0 to 1."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        read = lambda s: np.frombuffer(bytes.fromhex("".join(s)), ">u2").reshape(-1, ENTRIES)
        return pd.Series((read(a) == read(b)).mean(axis=1) if len(a) else np.zeros(0))

    return compare(left, right)
