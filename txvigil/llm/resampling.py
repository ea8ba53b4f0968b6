"""Importance resampling of documents towards a target text distribution.

Features are runs of words, hashed into buckets.  A bucket gains if the target
texts use it more than the corpus does, and a document weighs the mean gain of its
features.  Sums are bit-sliced: a document's bucket counts become planes of one bit
for each bucket, and so do the signed gains.  AND of two planes, the number of bits
left and a power of two give each product's share of the sum, so weights are exact
whole numbers on every machine.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.llm.order import with_place
from txvigil.llm.store import text_batches
from txvigil.llm.text import Texts, alphanumeric

BUCKETS = 10_000
BATCH = 1 << 20  # bytes of text at a time
TOGETHER = 256  # documents whose planes are made at once
LONG = 32  # longer words are hashed one by one


def _crc_table() -> np.ndarray:
    rest = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rest = np.where(rest & 1, (rest >> 1) ^ np.uint32(0xEDB88320), rest >> 1)
    return rest


_CRC = _crc_table()


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of every ``data[start:end]``, or of what ``before`` is the CRC-32 of
    and the span after it."""
    size = ends - starts
    state = ~(np.zeros(len(starts), np.uint32) if before is None else before)
    at = np.flatnonzero(size <= LONG)
    for k in range(LONG):
        at = at[size[at] > k]
        state[at] = _CRC[(state[at] ^ data[starts[at] + k]) & np.uint32(255)] ^ (state[at] >> np.uint32(8))
    for k in np.flatnonzero(size > LONG).tolist():
        state[k] = ~np.uint32(zlib.crc32(data[starts[k] : ends[k]], int(~state[k])))
    return ~state


def features(texts: Texts, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every word and of every two neighbours."""
    owner, start, end = texts.text_of_word, texts.word_starts, texts.word_ends
    one = crc32_spans(texts.data, start, end)
    spaced = _CRC[(~one ^ np.uint32(32)) & np.uint32(255)] ^ (~one >> np.uint32(8))
    first = np.flatnonzero(owner[:-1] == owner[1:])
    two = crc32_spans(texts.data, start[first + 1], end[first + 1], ~spaced[first])
    return np.concatenate([owner, owner[first]]), np.concatenate([one, two]).astype(np.int64) % buckets


def count_features(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket.  Every task adds up
    its own, so it passes on one row for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_batches(batches, BATCH):
            total += np.bincount(features(alphanumeric(Texts.of(batch.column("text"))), buckets)[1], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more often the target uses each bucket;
    one feature more in every bucket keeps rare ones finite."""
    s, t = (float(x.sum() + len(x)) for x in (corpus, target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _planes(rows: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int) -> np.ndarray:
    """One row of bits for each of ``n_rows``, with the given places set."""
    bits = np.zeros((n_rows, -(-n_buckets // 64) * 64), bool)
    bits[rows, buckets] = True
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The gains' bits with their values; the highest one counts as negative."""
    width = max(int(np.abs(gains).max(initial=0)).bit_length(), 1) + 1
    planes = []
    for bit in range(width):
        at = np.flatnonzero((gains >> bit) & 1)
        planes.append((-(1 << bit) if bit == width - 1 else 1 << bit, _planes(np.zeros_like(at), at, 1, len(gains))[0]))
    return planes


def summed_gains(owner: np.ndarray, bucket: np.ndarray, n_texts: int, planes: list[tuple[int, np.ndarray]], buckets: int) -> np.ndarray:
    """For each text, the sum of its features' gains."""
    total = np.zeros(n_texts, np.int64)
    keys, counts = np.unique(owner * buckets + bucket, return_counts=True)
    edges = np.searchsorted(keys, np.arange(0, n_texts + TOGETHER, TOGETHER) * buckets)
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        own, own_counts, bit = keys[low:high], counts[low:high], 0
        while len(own):
            has = (own_counts >> bit) & 1 == 1
            texts, row = np.unique(own[has] // buckets, return_inverse=True)
            plane = _planes(row, own[has] % buckets, len(texts), buckets)
            for value, gain in planes:
                total[texts] += (value << bit) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
            bit += 1
            more = own_counts >> bit > 0
            own, own_counts = own[more], own_counts[more]
    return total


def importance_weights(docs: DataFrame, target: DataFrame, keep: tuple[str, ...] = ("doc_id",), buckets: int = BUCKETS) -> DataFrame:
    """The ``keep`` columns of ``docs`` with ``n_words``, ``n_features`` and
    ``weight``: the floored mean gain of a document's features.

    ``docs`` and ``target`` need a column ``text``; other columns are left out.  A
    text without words, null included, weighs 0.  Repeated rows count each time.
    Empty tables give even gains.  The driver sees one count for each bucket.
    """
    gains = bucket_gains(count_features(docs, buckets), count_features(target, buckets))
    planes = gain_planes(gains)
    kept = docs.select(*keep, "text")
    made = ["n_words", "n_features", "weight"]
    schema = T.StructType([*(f for f in kept.schema if f.name in keep), *(T.StructField(c, T.LongType()) for c in made)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH):
            texts = alphanumeric(Texts.of(batch.column("text")))
            owner, bucket = features(texts, buckets)
            n = np.bincount(owner, minlength=len(texts))
            weight = summed_gains(owner, bucket, len(texts), planes, buckets) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(pa.array(np.asarray(c, np.int64)) for c in (texts.n_words, n, weight))], names=[*keep, *made])

    return kept.mapInArrow(weigh, schema)


def draw_by_weight(weighed: DataFrame, key: str, percent: int, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Add ``score`` and ``rank``: draw ``percent`` of the documents with
    ``least_words`` words without replacement, more likely the more they weigh.

    A score is the weight plus Gumbel noise that follows from ``seed`` and ``key``
    alone, so a rerun draws the same.  The highest scores are drawn and ranked from
    1, ties by ``key``; the others have a null ``rank``.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    long = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    scored = weighed.withColumns({"score": F.col("weight") + F.coalesce(gumbel, F.lit(0)), "_long": long})
    placed = with_place(scored, [F.desc("_long"), F.desc("score"), F.col(key)], "_place")
    drawn = placed.where("_long").count() * percent // 100
    rank = F.when(F.col("_place") < drawn, F.col("_place") + 1)
    return placed.withColumn("rank", rank).drop("_long", "_place")
