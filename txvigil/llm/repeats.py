"""Removal of long passages that an earlier document has too.

Recompression gives equal passages equal names without comparing texts.  In each
round, runs of one symbol and then pairs of neighbours get a new symbol, whose
name is a hash of what it stands for, so that every task of the cluster gives the
same name.  Whether two neighbours pair up depends on these two alone; the symbols
inside a repeated passage are therefore the same wherever it stands, whatever
surrounds it.  Symbols that several documents share reveal where passages may
repeat, and only there are all windows of words compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.llm.store import HashFilter, stored, text_batches, with_row_key
from txvigil.llm.text import Texts, mix

WINDOW = 50
ROUNDS = 3  # a symbol then spans 8 words at most, apart from runs
LONG = 8
WIDE = 10
BATCH = 1 << 20  # bytes of text at a time; hashing needs about forty times as much memory
_PAIR, _RUN = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x27D4EB2F165667C5)


def shared_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first words and ends of symbols, of which every repeated window
    holds one at least.

    These are the smallest of every three neighbouring symbols of the last round,
    each named together with the two after it, because one symbol of few words is
    common by chance.  Where these three span many words, the smallest also stands
    alone.  Symbols of any round that grew long through runs are added.
    """
    name, owner = texts.word_hashes, texts.text_of_word
    start = np.arange(len(name))
    end = start + 1
    if not len(name):
        return name, start, end
    found = []
    for level in range(ROUNDS):
        head = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])])
        last = np.r_[head[1:], len(name)] - 1
        name = np.where(last > head, mix(name[head] ^ _RUN), name[head])
        start, end, owner = start[head], end[last], owner[head]
        long = end - start >= LONG
        found.append((name[long], start[long], end[long]))
        opens = mix(name + np.uint64(level)) & np.uint64(1) == 0
        first = np.flatnonzero(opens[:-1] & ~opens[1:] & (owner[:-1] == owner[1:]))
        name, end = name.copy(), end.copy()
        name[first] = mix(name[first] * _PAIR + name[first + 1])
        end[first] = end[first + 1]
        kept = np.ones(len(name), bool)
        kept[first + 1] = False
        name, start, end, owner = name[kept], start[kept], end[kept], owner[kept]
    if len(name) > 2:
        three = np.flatnonzero(owner[:-2] == owner[2:])
        smallest = np.unique(three + np.stack([name[three], name[three + 1], name[three + 2]]).argmin(axis=0))
        group = smallest[np.isin(smallest, three)]
        found.append((mix(mix(name[group] * _PAIR + name[group + 1]) * _PAIR + name[group + 2]), start[group], end[group + 2]))
        wide = group[end[group + 2] - start[group] > WIDE]
        found.append((name[wide], start[wide], end[wide]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, BATCH):
        texts = Texts.of(batch.column("text"))
        name, start, _ = shared_symbols(texts)
        owner = texts.text_of_word[start]
        enough = texts.n_words[owner] >= WINDOW
        yield pa.RecordBatch.from_arrays([pa.array(name[enough].view(np.int64)), batch.column("_at").take(pa.array(owner[enough]))], names=["name", "_at"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``_row`` and ``starts``: where the row's windows start that also stand in
    a document with a smaller id."""
    docs = docs.select("_row", "_at", "text")
    symbols = docs.select("_at", "text").mapInArrow(_name_symbols, "name long, _at long")
    shared = symbols.groupBy("name").agg(F.min("_at").alias("low"), F.max("_at").alias("high")).where("low < high")
    maybe = HashFilter(shared, "name")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH):
            texts = Texts.of(batch.column("text"))
            name, start, end = shared_symbols(texts)
            hit = maybe(name)
            start, end = start[hit], end[hit]
            long = end - start >= LONG
            low = np.where(long, start - WINDOW + 1, end - WINDOW)
            high = np.where(long, end, start + 1)
            edges = np.zeros(len(texts.word_starts) + 1, np.int64)
            np.add.at(edges, np.maximum(low, 0), 1)
            np.add.at(edges, high, -1)
            at, hashes = texts.windows(WINDOW)
            wanted = np.cumsum(edges)[at] > 0
            at, hashes = at[wanted], hashes[wanted]
            owner = texts.text_of_word[at]
            ids = batch.column("_at").to_numpy()[owner]
            known = later_here(hashes, ids)
            hashes = np.where(known, mix(hashes + ids.view(np.uint64)), hashes)
            columns = [pa.array(hashes.view(np.int64)), pa.array(ids), batch.column("_row").take(pa.array(owner)), pa.array((at - texts.first_word[owner]).astype(np.int32)), pa.array(known)]
            yield pa.RecordBatch.from_arrays(columns, names=["window", "_at", "_row", "start", "known"])

    found = docs.mapInArrow(windows, "window long, _at long, _row long, start int, known boolean")
    first = F.min("_at").over(Window.partitionBy("window"))
    later = found.withColumn("first", first).where("known or first < _at")
    return stored(later.groupBy("_row").agg(F.collect_set("start").alias("starts")), "repeat-starts")


def later_here(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows have an equal one with a smaller id in the same batch.

    Nothing else can change their fate, so they need not meet the others: of a
    passage in a third of all documents, each batch sends one window on.
    """
    order = np.argsort(hashes)
    head = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    smallest = np.empty_like(ids)
    if len(order):
        smallest[order] = np.repeat(np.minimum.reduceat(ids[order], head), np.diff(np.r_[head, len(order)]))
    return ids > smallest


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``n_words``, ``n_removed``, ``kept_text`` and
    ``kept_sha256`` (columns of these names are replaced).

    A word goes if a window of ``WINDOW`` words around it also starts in a document
    with a smaller ``doc_id``; windows are judged on the texts as given.  In
    ``kept_text``, the words left are joined by one space.  Exact copies among rows
    of one id keep all words.  A null text has no words, and a text shorter than
    the window loses none.
    """
    added = ["n_words", "n_removed", "kept_text", "kept_sha256"]
    docs = docs.drop(*added, "_row", "_at", "starts")
    own = docs.columns
    keyed = with_row_key(docs)
    marks = repeated_windows(keyed)
    keyed = keyed.drop("_at")
    maybe = HashFilter(marks, "_row")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType() if c[0] == "n" else T.StringType()) for c in added)])

    def marked(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(maybe(batch.column("_row").to_numpy().view(np.uint64)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH):
            out: list[tuple] = []
            starts = batch.column("starts") if "starts" in batch.schema.names else pa.nulls(batch.num_rows)
            for text, own_starts in zip(batch.column("text"), starts, strict=True):
                words = (text.as_py() or "").encode().split()
                left, kept = len(words), b" ".join(words)
                if own_starts.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    at = own_starts.values.to_numpy()
                    gone[at] += 1
                    gone[at + WINDOW] -= 1
                    stay = np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()
                    left, kept = len(stay), b" ".join([words[i] for i in stay])
                out.append((len(words), len(words) - left, kept.decode(), hashlib.sha256(kept).hexdigest()))
            made = [pa.array(c, pa.int64() if k < 2 else pa.string()) for k, c in enumerate(zip(*out, strict=True))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *made], names=schema.names)

    # Only texts that may lose words are moved to their marks.  Each task filters in
    # the Python worker that it has anyway.
    moved = keyed.mapInArrow(lambda batches: (b.filter(marked(b)) for b in batches), keyed.schema)
    changed = moved.join(marks.hint("shuffle_hash"), "_row", "left").select(*own, "starts").mapInArrow(cut, schema)
    others = keyed.mapInArrow(lambda batches: cut(b.filter(pa.compute.invert(marked(b))) for b in batches), schema)
    return changed.unionByName(others)
