"""Work done once for each distinct chunk of the texts in a batch.

Words repeat, so a text is coded chunk by chunk: Arrow finds the distinct chunks
of a batch, Python codes those not seen lately, and Arrow lays the results end to
end in the order of the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ChunkMemo:
    """Remembers the codes of recent chunks, at most about ``2 * keep``."""

    def __init__(self, code: Callable[[list[str]], dict[str, tuple[bytes, ...]]], keep: int = 300_000):
        self.code, self.keep = code, keep
        self.new: dict[str, tuple[bytes, ...]] = {}
        self.old: dict[str, tuple[bytes, ...]] = {}

    def _look_up(self, chunks: list[str]) -> list[tuple[bytes, ...]]:
        if len(self.new) > self.keep:
            self.old, self.new = self.new, {}
        found = {c: x for c in chunks if (x := self.new.get(c) or self.old.get(c)) is not None}
        found |= self.code([c for c in chunks if c not in found])
        self.new |= found
        return [found[c] for c in chunks]

    def __call__(self, chunks: pa.Array, bounds: np.ndarray) -> list[list[bytes]]:
        """For each part of a code, its bytes for ``chunks[a:b]`` between
        neighbouring ``bounds``."""
        coded = chunks.dictionary_encode()
        parts = zip(*self._look_up(coded.dictionary.to_pylist()), strict=True)
        out = []
        for part in parts:
            whole = pc.take(pa.array(part, pa.large_binary()), coded.indices)
            offsets = np.frombuffer(whole.buffers()[1], np.int64)[: len(whole) + 1][bounds].tolist()
            data = memoryview(whole.buffers()[2] or b"")
            out.append([bytes(data[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)])
        return out
