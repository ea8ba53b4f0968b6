"""Packing tokenised documents into training sequences.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths).  Pieces are placed from long to short.  Each goes to the
open sequence that is left with the smallest weighted norm of what remains of
the three capacities, among those that can take it under every one.  Pieces of
equal length are alike, so the driver packs a table of lengths, which has at most
one row for each length a sequence allows, and every task then looks up the
places of its own pieces.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from txvigil.llm.store import ranked, stored, text_batches

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_level_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE file whose ids follow its merges.

    Such files write each byte as a printable character: itself where it has
    one, else the next free character from code point 256 on.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, tokenizer_file: str) -> list[int]:
    """Ids of a text.  Runs of white space too long for the fast splitter go to
    the slower library, which gives the same ids."""
    try:
        return byte_level_encoding(tokenizer_file).encode(text, allowed_special="all")
    except ValueError:
        return Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, keep: tuple[str, ...] = ("doc_id",), with_ids: bool = False) -> DataFrame:
    """Each document's ids and one ``end_id``, cut into pieces that fit.

    Returns the ``keep`` columns, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` and, if asked for, ``ids``
    as little-endian 32-bit integers.  All pieces but the first are full, so a
    document leaves one piece at most that needs company.  A null text is empty
    and gives one piece with only ``end_id``.
    """
    kept = docs.select(*keep, "text")
    made = [T.StructField("piece", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")), *([T.StructField("ids", T.BinaryType())] if with_ids else [])]
    schema = T.StructType([*(f for f in kept.schema if f.name in keep), *made])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            rows: list[tuple] = []
            for n, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*encode(text or "", tokenizer_file), end_id], "<u4")
                cuts = list(range(len(ids) % capacity or capacity, len(ids) + 1, capacity))
                for piece, (a, b) in enumerate(zip([0, *cuts], cuts, strict=False)):
                    own = ids[a:b].tobytes()
                    rows.append((n, piece, a, b - a, zlib.crc32(own), own))
            columns = list(zip(*rows, strict=True))
            owner = pa.array(columns[0], pa.int64())
            arrays = [batch.column(k).take(owner) for k in keep] + [pa.array(columns[1], pa.int32())] + [pa.array(c, pa.int64()) for c in columns[2:5]]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(columns[5], pa.binary())] * with_ids, names=schema.names)

    return kept.mapInArrow(tokenize, schema)


@dataclass
class Places:
    """Where the pieces of each length go: those from ``rank`` on take the bins
    from ``first`` on, one each, at ``offset``."""

    key: np.ndarray  # length and rank in one number, ascending
    first: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = (length.astype(np.int64) << 44) + rank
        at = np.searchsorted(self.key, wanted, side="right") - 1
        return self.first[at] + wanted - self.key[at], self.offset[at]


def best_fit(counts: dict[int, int], capacity: int, max_documents: int, max_cost: float, weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> Places:
    """Pack ``counts[length]`` pieces of each length; alike bins form a group."""
    weight = np.array(weights)
    left = np.zeros((0, 3))  # remaining share of each capacity, by group
    first, n_bins = np.zeros(0, np.int64), np.zeros(0, np.int64)
    used, opened, rows = np.zeros(0, np.int64), 0, []
    for length in sorted(counts, reverse=True):
        need, waiting, rank = np.array([length / capacity, 1 / max_documents, length**2 / max_cost]), counts[length], 0
        while waiting:
            fits = np.flatnonzero((left >= need - 1e-12).all(axis=1))
            if len(fits):
                g = fits[np.argmin((((left[fits] - need) * weight) ** 2).sum(axis=1))]
            else:
                each = max(1, int(min((1 + 1e-12) // n for n in need)))
                left, used = np.vstack([left, np.ones(3)]), np.append(used, 0)
                first, n_bins = np.append(first, opened), np.append(n_bins, max(1, waiting // each))
                opened += n_bins[-1]
                g = len(left) - 1
            each = int(max(1, min(((left[g] + 1e-12) // need).min(), waiting)))
            bins = int(min(n_bins[g], waiting // each))
            for k in range(each):
                rows.append(((length << 44) + rank, first[g], used[g] + k * length))
                rank += bins
            waiting -= bins * each
            if bins < n_bins[g]:  # the rest of the group stays as it was
                left, used = np.vstack([left, left[g]]), np.append(used, used[g])
                first, n_bins = np.append(first, first[g] + bins), np.append(n_bins, n_bins[g] - bins)
            left[g], used[g], n_bins[g] = left[g] - each * need, used[g] + each * length, bins
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 3)
    return Places(table[:, 0], table[:, 1], table[:, 2])


def pack_pieces(pieces: DataFrame, key: tuple[str, ...], capacity: int = 2048, max_documents: int | None = None, max_cost: float | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from
    1 to ``capacity``.

    ``key`` names columns that tell pieces of one length apart; equal rows take
    different places.  ``max_documents`` bounds the pieces of a sequence and by
    default leaves that to ``capacity``.  ``max_cost`` bounds the sum of squared lengths and is by
    default the cost of one full piece.  An empty table stays empty.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = best_fit(counts, capacity, max_documents or capacity, float(max_cost or capacity**2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    own = ranked(pieces, ["length"], list(key), "_rank")
    return own.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, keep: tuple[str, ...] = ("doc_id",), with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and place every piece; see the two steps above."""
    pieces = stored(tokenized_pieces(docs, tokenizer_file, capacity, keep=keep, with_ids=with_ids), "token-pieces")
    return pack_pieces(pieces, (*keep, "piece", "ids_crc32"), capacity)
