"""Byte-pair encoding of whole texts, long unsplit runs included.

White space always ends a token here, so a text is the concatenation of its
chunks between white space, and a chunk seen before need not be encoded again.
A long chunk is a tree: its halves are encoded side by side, then joined.  The
halves are wrong only near the cut.  A window around the cut is encoded anew
and grows until it has a token in common with the left half and a later one in
common with the right half; from there on both sides agree exactly, because a
sequence of tokens is the encoding of its text if every neighbouring pair is.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from txvigil.llm.chunks import ChunkMemo
from txvigil.llm.store import text_batches

Token = tuple[int, int, int]  # id, first character, character after the last


def _clean(tokens: list[Token]) -> dict[Token, int]:
    """Places of the tokens that share no character with a neighbour."""
    return {
        t: k for k, t in enumerate(tokens)
        if (k == 0 or tokens[k - 1][2] <= t[1]) and (k + 1 == len(tokens) or tokens[k + 1][1] >= t[2])
    }


def _agreed(left: list[Token], window: list[Token], right: list[Token], low: int, cut: int, high: int, end: int) -> list[Token] | None:
    """The joined encoding, or None if the window must grow.  ``low`` and
    ``high`` bound the window; 0 and ``end`` bound the text of both sides."""
    if low == 0 and high == end:
        return window
    in_left, in_right, usable = _clean(left), _clean(right), _clean(window)
    first = next((k for t, k in usable.items() if t[2] < cut and t in in_left), None) if low else 0
    last = next((k for t, k in reversed(usable.items()) if t[1] > cut and t[2] < high and t in in_right), None) if high < end else len(window)
    if first is None or last is None:
        return None
    before = left[: in_left[window[first]]] if low else []
    after = right[in_right[window[last]] :] if high < end else []
    return before + window[first:last] + after


class TreeEncoder:
    """Encodes chunks of text, all trees of a batch level by level."""

    def __init__(self, tokenizer: Tokenizer, leaf: int = 16):
        self.tokenizer, self.leaf = tokenizer, leaf

    def _encode(self, texts: list[str], starts: Iterable[int]) -> list[list[Token]]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [[(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets, strict=True)] for e, at in zip(found, starts, strict=True)]

    def __call__(self, chunks: list[str]) -> Iterator[tuple[str, list[int]]]:
        """The ids of each chunk, in any order.  A chunk holds no white space;
        short ones are encoded as the words of one text."""
        short, long = [c for c in chunks if len(c) <= self.leaf], [c for c in chunks if len(c) > self.leaf]
        rows = [short[k : k + 500] for k in range(0, len(short), 500)]
        for row, found in zip(rows, self.tokenizer.encode_batch([" ".join(r) for r in rows], add_special_tokens=False), strict=True):
            starts = np.cumsum([0, *(len(c) + 1 for c in row)])
            cuts = np.searchsorted(np.array([a for a, _ in found.offsets], np.int64), starts).tolist()
            ids = found.ids
            yield from ((c, ids[i:j]) for c, i, j in zip(row, cuts, cuts[1:], strict=False))
        if long:
            yield from ((c, [t[0] for t in tokens]) for c, tokens in zip(long, self._trees(long), strict=True))

    def _trees(self, chunks: list[str]) -> list[list[Token]]:
        cuts = [self._cuts(len(c)) for c in chunks]
        leaves = [(c[a:b], a) for c, at in zip(chunks, cuts, strict=True) for a, b in zip(at, at[1:], strict=False)]
        encoded = iter(self._encode([x[0] for x in leaves], [x[1] for x in leaves]))
        parts = [[next(encoded) for _ in at[1:]] for at in cuts]
        while any(len(p) > 1 for p in parts):
            jobs = [(n, k) for n, p in enumerate(parts) for k in range(0, len(p) - 1, 2)]
            joined = iter(self._join([(chunks[n], cuts[n][k], cuts[n][k + 1], cuts[n][k + 2], parts[n][k], parts[n][k + 1]) for n, k in jobs]))
            parts = [[next(joined) if k + 1 < len(p) else p[k] for k in range(0, len(p), 2)] for p in parts]
            cuts = [[*at[:-1:2], at[-1]] for at in cuts]
        return [p[0] for p in parts]

    def _cuts(self, n: int) -> list[int]:
        pieces = 1
        while n > pieces * self.leaf:
            pieces *= 2
        return [n * k // pieces for k in range(pieces + 1)]

    def _join(self, jobs: list[tuple[str, int, int, int, list[Token], list[Token]]]) -> list[list[Token]]:
        out: list[list[Token] | None] = [None] * len(jobs)
        waiting, width = list(range(len(jobs))), self.leaf
        while waiting:
            spans = []
            for n in waiting:
                _, start, cut, end, left, right = jobs[n]
                low = max((t[1] for t in left if t[1] <= cut - width), default=start)
                high = min((t[2] for t in right if t[2] >= cut + width), default=end)
                spans.append((low, high))
            windows = self._encode([jobs[n][0][a:b] for n, (a, b) in zip(waiting, spans, strict=True)], [a for a, _ in spans])
            for n, (low, high), window in zip(waiting, spans, windows, strict=True):
                _, start, cut, end, left, right = jobs[n]
                shifted = lambda tokens: [(i, a - start, b - start) for i, a, b in tokens]
                both = _agreed(shifted(left), shifted(window), shifted(right), low - start, cut - start, high - start, end - start)
                out[n] = None if both is None else [(i, a + start, b + start) for i, a, b in both]
            waiting, width = [n for n in waiting if out[n] is None], width * 2
        return out


class TextCoder:
    """Encodes and decodes texts; recent distinct chunks are coded once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.encode_chunks = TreeEncoder(self.tokenizer)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token = {i: name.encode() + b" " for name, i in names.items()}
        self.memo = ChunkMemo(lambda chunks: {c: (array("I", ids).tobytes(), b"".join([self.token[i] for i in ids])) for c, ids in self.encode_chunks(chunks)})

    def __call__(self, texts: pa.Array) -> Iterator[tuple[bytes, str]]:
        """Ids as little-endian 32-bit integers, and the decoded text."""
        plain = pc.replace_substring(pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " "), "\t", " ")
        chunks = pc.split_pattern(plain, " ")
        bounds = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
        for ids, text in zip(*self.memo(chunks.flatten(), bounds), strict=True):
            if self.tokenizer.decoder is None:  # tokens are joined by one space
                yield ids, text[:-1].decode()
            else:
                yield ids, self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def text_coder(path: str) -> TextCoder:
    """One coder for each Python worker and vocabulary."""
    return TextCoder(path)


def encode_decode(docs: DataFrame, tokenizer_file: str, outputs: dict[str, tuple[T.DataType, Callable[[bytes, str], object]]], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each document and, for each of ``outputs``, what
    its function makes of the ids (little-endian 32-bit integers) and of the
    decoded text.

    The vocabulary must treat white space as the end of a token and drop it.
    Special tokens written in a text are encoded as such; none are added.  A
    null text counts as an empty one and gives no ids.  Repeated rows stay.
    ``tokenizer_file`` must be readable by every executor.
    """
    kept = docs.select(*keep, "text")
    schema = T.StructType([*(f for f in kept.schema if f.name in keep), *(T.StructField(k, v[0]) for k, v in outputs.items())])
    kinds = {k: {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[v[0].simpleString()] for k, v in outputs.items()}

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = text_coder(tokenizer_file)
        for batch in text_batches(batches):
            rows = [[f(ids, text) for _, f in outputs.values()] for ids, text in coder(batch.column("text"))]
            made = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), *made], names=schema.names)

    return kept.mapInArrow(code, schema)
