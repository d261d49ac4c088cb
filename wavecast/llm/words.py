"""Words of many texts at once, as arrays of places and hashes.

Splitting and hashing work on the bytes of all texts together, so no word
becomes a Python object unless its letters are asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute

LETTER, GAP, BREAK = 0, 1, 2
BLOCK_BYTES = 1 << 20       # hashed at a time; longer only if a single word is
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z hash as a-z
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is: between words, between pieces of text, or part of a word."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)] = GAP
    kinds[list(breaks)] = BREAK
    return kinds


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with their bits spread, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of ``texts``, whose line feeds must not belong to words.

    ``hashes`` has one 64-bit hash per word with A-Z taken as a-z, ``text`` the
    position of its text in the list and ``piece`` a number that changes at
    every break and every text.
    """

    powers = (_powers(_BASE, 2), _powers(pow(_BASE, -1, 1 << 64), 2))

    def __init__(self, texts: list[str | None], kinds: np.ndarray):
        coded = [(t or "").encode() for t in texts]
        self.raw = np.frombuffer(b"\n".join(coded), np.uint8)
        parts = list(self._parts(kinds))
        self.starts, self.ends, self.hashes, breaks = (np.concatenate(p) for p in zip(*parts)) if parts else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        firsts = np.cumsum([0] + [len(c) + 1 for c in coded])
        self.counts = np.diff(np.searchsorted(self.starts, firsts))
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.piece = np.searchsorted(breaks, self.starts) + self.text

    def _parts(self, kinds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        start = 0
        while start < len(self.raw):
            end = start + BLOCK_BYTES
            while end < len(self.raw) and kinds[self.raw[end]] == LETTER:
                end += 1
            block = self.raw[start:end]
            if len(self.powers[0]) <= len(block):
                Words.powers = tuple(_powers(b, max(len(block), BLOCK_BYTES) + 1) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
            kind = kinds[block]
            edge = np.flatnonzero(np.diff((kind == LETTER).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
            first, last = edge[::2], edge[1::2]
            total = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(_VALUES[block] * self.powers[0][:len(block)], out=total[1:])
            yield first + start, last + start, mixed((total[last] - total[first]) * self.powers[1][first]), np.flatnonzero(kind == BREAK) + start
            start = end

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, at: np.ndarray) -> list[str]:
        """The words at some positions, with A-Z in lower case."""
        return [_LOWER[self.raw[s:e]].tobytes().decode() for s, e in zip(self.starts[at].tolist(), self.ends[at].tolist())]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = compute.fill_null(compute.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        start, size = 0, 0
        for at, own in enumerate(sizes.tolist()):
            if size and size + own > most:
                yield batch.slice(start, at - start)
                start, size = at, 0
            size += own
        if start < batch.num_rows:
            yield batch.slice(start)
