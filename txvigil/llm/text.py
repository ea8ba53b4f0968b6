"""Words, lines and their hashes for a whole batch of texts at once.

A word is a maximal run of bytes other than the six ASCII white-space
characters.  All texts of a batch lie end to end in one UTF-8 buffer, so numpy
handles them together and no Python code runs for each word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_ALPHANUMERIC = np.ones(256, bool)
_ALPHANUMERIC[:0x80] = [chr(c).isalnum() for c in range(0x80)]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**n modulo 2**64; kept for the next batch."""
    have = _powers.get(str(base))
    if have is None or len(have) <= n:
        steps = np.full(max(n + 1, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[str(base)] = np.multiply.accumulate(steps)
    return have[: n + 1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal spans."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * _power(_STEP, n)[:n] if n else sums[:0], out=sums[1:])
    raw = (sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts]
    return mix(raw + (ends - starts).astype(np.uint64) * _BASE)


@dataclass
class Texts:
    """The texts of an Arrow column; a null text counts as an empty one."""

    data: np.ndarray  # bytes of all texts, each followed by one line feed
    bounds: np.ndarray  # where each text starts; one more entry for the end

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        column = pa.compute.fill_null(column.cast(pa.large_binary()), b"")
        joined = pa.compute.binary_join_element_wise(column, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        if lower:
            data = np.where((data >= 65) & (data <= 90), data | 32, data)
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        space = SPACE[self.data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        return edge[::2], edge[1::2]

    @property
    def word_starts(self) -> np.ndarray:
        return self._words[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._words[1]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word; one more entry for the end."""
        return np.searchsorted(self.word_starts, self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first_word)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.word_starts, self.word_ends)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``k`` words inside one text."""
        starts = np.arange(len(self.word_hashes))
        starts = starts[starts + k <= np.repeat(self.first_word[1:], self.n_words)]
        return starts, span_hashes(self.word_hashes, starts, starts + k)

    def count(self, where: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``where``."""
        total = np.zeros(len(where) + 1, np.int64)
        np.cumsum(where, out=total[1:])
        return np.diff(total[self.bounds])


def alphanumeric(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case and a space in place of every other
    ASCII character that is no letter or digit; offsets stay the same."""
    data = np.where((texts.data >= 65) & (texts.data <= 90), texts.data | 32, texts.data)
    return Texts(np.where(_ALPHANUMERIC[data], data, 32).astype(np.uint8), texts.bounds)


def repeated(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more in their text, and which of them have
    an equal entry before them.  ``texts`` must not decrease."""
    keys = mix(hashes + mix(texts.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later
