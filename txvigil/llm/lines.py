"""Removal of lines that stand, exactly or nearly, in an earlier place.

Two lines are near if one word replaced, inserted or deleted makes them equal.  In a
line of few words one word is too much, so there it is one character.  Deleting any
single word or character gives a line's deletion neighbourhood; near lines have a
variant in common.  Each variant is hashed with the place of the deletion, and a
whole line also stands for itself with a gap at each place, so all lines under one
key are near each other.  The earliest of them therefore decides for all, and no
pairs are made.  Only lines that share their first or second half with another
line can be near one, and only they give variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txvigil.llm.store import HashFilter, join_marks, stored, text_batches, with_row_key
from txvigil.llm.text import SPACE, Texts, mix, span_hashes

LEAST_WORDS = 10  # in shorter lines, an edit is a character
LEAST_CHARACTERS = 10  # still shorter lines go only if they are equal
HALVES = ["half_0", "half_1", "half_2", "half_3"]
COMMON = 1000  # lines that make up more than one in so many are looked up without a shuffle
BATCH = 1 << 20  # bytes of text at a time; hashing needs about fifty times as much memory
_SIDE, _CHARACTER = np.uint64(0x9FB21C651E98DF25), np.uint64(0x8EBC6AF09C88C6E3)


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in the text, first word and end of every line with a word."""
    ends = np.flatnonzero(texts.data == 10)
    owner = np.searchsorted(texts.bounds, ends, side="right") - 1
    number = np.arange(len(ends)) - np.searchsorted(ends, texts.bounds[:-1])[owner]
    last = np.searchsorted(texts.word_starts, ends)
    first = np.r_[0, last[:-1]]
    filled = last > first
    return owner[filled], number[filled], first[filled], last[filled]


def _units(texts: Texts, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What an edit changes in each line: values of its words or, with few words, of
    its characters with one space between words.  Returns all values, where those of
    each line start and end, and which lines are long enough to have near ones."""
    few = last - first < LEAST_WORDS
    from_, to = texts.word_starts[first], texts.word_ends[last - 1]
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[from_[few]], inside[to[few]] = 1, -1
    space = SPACE[texts.data]
    kept = ~space
    kept[texts.word_ends] = True
    kept &= np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    line = np.where(space[kept], 32, texts.data[kept]).astype(np.uint8).tobytes().decode()
    characters = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    place = np.zeros(len(kept) + 1, np.int64)  # of the character that starts at a byte
    np.cumsum(kept & (texts.data & 0xC0 != 0x80), out=place[1:])
    values = np.concatenate([texts.word_hashes, mix(characters + _CHARACTER)])
    start = np.where(few, len(texts.word_hashes) + place[from_], first)
    end = np.where(few, len(texts.word_hashes) + place[to], last)
    return values, start, end, ~few | (end - start >= LEAST_CHARACTERS)


def _halves(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first and last half of each line, for both lengths that a
    near line may count as half: four for each line, some of them equal."""
    n = last - first
    lengths = (n // 2, (n - 1) // 2)
    starts = np.concatenate([x for half in lengths for x in (first, last - half)])
    ends = np.concatenate([x for half in lengths for x in (first + half, last)])
    out = np.split(span_hashes(values, starts, ends), 4)
    return [mix(half + _SIDE) if k % 2 else half for k, half in enumerate(out)]


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, BATCH):
        texts = Texts.of(batch.column("text"))
        owner, number, first, last = _lines(texts)
        line = span_hashes(texts.word_hashes, first, last)
        values, start, end, enough = _units(texts, first, last)
        halves = [pa.array(half.view(np.int64), mask=~enough) for half in _halves(values, start, end)]
        at = pa.array(owner)
        yield pa.RecordBatch.from_arrays([batch.column("_at").take(at), batch.column("_row").take(at), pa.array(number.astype(np.int32)), pa.array(line.view(np.int64)), *halves], names=["_at", "_row", "number", "line", *HALVES])


def near(a: list[int], b: list[int]) -> bool:
    """Whether one edit at most turns one line into the other."""
    if abs(len(a) - len(b)) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return list(a[same + (len(a) >= len(b)) :]) == list(b[same + (len(b) >= len(a)) :])


def _variants(frames: Iterator[pd.DataFrame], wanted: HashFilter | None = None) -> Iterator[pd.DataFrame]:
    """The keys of every line's variants, or the ``wanted`` ones among them."""
    for frame in frames:
        keys, lines = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for line, words in zip(frame["line"], frame["words"], strict=True):
            words = np.asarray(words).view(np.uint64)
            n, gap = len(words), np.arange(len(words) + 1)
            before = span_hashes(words, np.zeros(n + 1, np.int64), gap)
            after = span_hashes(words, gap, np.full(n + 1, n))
            whole = mix(before + mix(after + _SIDE))
            cut = mix(before[:-1] + mix(after[1:] + _SIDE))
            key = np.concatenate([whole, cut])
            key = key if wanted is None else key[wanted(key)]
            keys.append(key.view(np.int64))
            lines.append(np.full(len(key), line))
        yield pd.DataFrame({"key": np.concatenate(keys), "line": np.concatenate(lines)})


def _shared(lines: DataFrame, name: str) -> DataFrame:
    """The values of column ``name`` that two different lines have."""
    return lines.groupBy(name).agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high").select(name)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``_row`` and ``gone``: the numbers of its lines that have an equal or near
    line earlier, by id and then by line."""
    docs = docs.select("_row", "_at", "text")
    columns = ", ".join(f"{half} long" for half in HALVES)
    lines = stored(docs.mapInArrow(_read_lines, f"_at long, _row long, number int, line long, {columns}"), "text-lines")
    first = stored(lines.groupBy("line").agg(F.min(F.struct("_at", "number")).alias("first"), F.count(F.lit(1)).alias("n")), "first-lines")
    likely = HashFilter(_shared(lines.where("half_0 is not null").select("line", F.explode(F.array_distinct(F.array(*HALVES))).alias("half")), "half"), "half")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH):
            texts = Texts.of(batch.column("text"))
            _, _, first, last = _lines(texts)
            values, start, end, enough = _units(texts, first, last)
            wanted = np.logical_or.reduce([likely(half) for half in _halves(values, start, end)]) & enough
            line, at = np.unique(span_hashes(texts.word_hashes, first[wanted], last[wanted]), return_index=True)
            own = [values[a:b].view(np.int64) for a, b in zip(start[wanted][at], end[wanted][at], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(line.view(np.int64)), pa.array(own, pa.list_(pa.int64()))], names=["line", "words"])

    candidates = stored(docs.mapInArrow(words, "line long, words array<long>").groupBy("line").agg(F.first("words").alias("words")), "near-lines")
    met = HashFilter(_shared(candidates.mapInPandas(_variants, "key long, line long"), "key"), "key")
    keys = candidates.mapInPandas(lambda frames: _variants(frames, met), "key long, line long")
    placed = stored(keys.join(first, "line").select("key", "line", "first"), "line-variants")
    earliest = placed.groupBy("key").agg(F.min(F.struct("first", "line")).alias("head"))
    pairs = placed.join(earliest, "key").where("head.first < first").select("line", F.col("head.line").alias("head")).distinct()
    texts = pairs.join(candidates, "line").join(candidates.select(F.col("line").alias("head"), F.col("words").alias("head_words")), "head")

    @F.pandas_udf("boolean")
    def verified(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([near(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    late = texts.where(verified("words", "head_words")).select("line").distinct().withColumn("late", F.lit(True))
    decided = stored(first.join(late, "line", "left").where("n > 1 or late"), "decided-lines")
    common = F.col("n") > lines.count() / COMMON  # so there are fewer than COMMON of them
    rare = decided.where(~common)
    places = lines.select("_at", "_row", "number", "line")
    found = places.join(F.broadcast(decided.where(common)), "line").unionByName(places.where(HashFilter(rare, "line").column("line")).join(rare, "line"))
    return stored(found.where("late or first < struct(_at, number)").groupBy("_row").agg(F.collect_set("number").alias("gone")), "repeated-lines")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` and ``n_lines``, ``n_removed`` and ``kept_text``
    (columns of these names are replaced).

    A line with a word goes if an equal line (of the same words) stands before it,
    by ``doc_id`` and then by place, or if a near line has its first place before its
    own.  Lines are near if they have ``LEAST_WORDS`` words and differ in one, or if both
    have fewer words, ``LEAST_CHARACTERS`` characters and differ in one of those.  Lines without a word stay, and so
    does a text that loses nothing, byte for byte.  A null text stays null.  Rows
    with the same id and text count as one document.
    """
    added = ["n_lines", "n_removed", "kept_text"]
    keyed = with_row_key(docs.drop(*added, "_row", "_at", "gone"))
    joined = join_marks(keyed.drop("_at"), repeated_lines(keyed), "_row").drop("_row")
    line = F.split("text", "\n")
    kept = F.array_join(F.filter(line, lambda x, k: ~F.array_contains("gone", k)), "\n")
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(F.filter(line, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))), F.lit(0)),
        "n_removed": F.coalesce(F.size("gone"), F.lit(0)),
        "kept_text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept),
    }).drop("gone")
