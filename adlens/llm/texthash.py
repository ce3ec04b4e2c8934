"""Array hashing of texts: words, word shingles and character runs.

Tasks receive texts in Arrow batches; these helpers hash a block of texts at
once with numpy, over UTF-8 bytes.  Hashes are 64 bits wide, do not depend on
where in a block a text stands, and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Hashing takes some 80 bytes of memory for each byte of a block.
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; for short arrays much faster than ``np.unique``."""
    ranked = np.sort(values)
    first = np.ones(len(ranked), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=first[1:])
    return ranked[first]


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BASE = int(mix(np.array([7], np.uint64))[0]) | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_LOWER[_SPACE] = 0
_GRAM = mix(np.arange(301, 317, dtype=np.uint64) * _ODD) | np.uint64(1)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown as longer blocks come."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        made = []
        for base in (_BASE, _INVERSE):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = (made[0], made[1])
    return _powers


def blocks(texts: list[bytes | None], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs ``[a, b)`` of texts of about ``limit`` bytes; a longer text is a run of its own."""
    a = size = 0
    for i, t in enumerate(texts):
        n = len(t or b"") + 1
        if size and size + n > limit:
            yield a, i
            a, size = i, 0
        size += n
    if a < len(texts):
        yield a, len(texts)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """The texts of ``column`` block by block, each with its first row; no more become Python objects at once."""
    for start in range(0, len(column), BLOCK_ROWS):
        texts = column.slice(start, BLOCK_ROWS).to_pylist()
        for a, b in blocks(texts):
            yield start + a, texts[a:b]


def joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, a line feed after each, and where each begins."""
    data = np.frombuffer(b"\n".join([t or b"" for t in texts]) + b"\n", np.uint8)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t or b"") + 1 for t in texts], out=starts[1:])
    return data, starts


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and where each text's words begin.

    Words are runs of bytes other than ASCII white space.
    """
    data, starts = joined(texts)
    inside = ~_SPACE[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False))
    begin, end = edge[::2], edge[1::2]
    power, inverse = _tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
    return hashes, np.searchsorted(begin, starts)


def word_shingles(texts: list[bytes | None], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than ``size`` has its whole word sequence as one
    shingle; a text without words has none.
    """
    words, at = word_hashes(texts)
    whole = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        whole += words[k: k + len(whole)] * _GRAM[k]
    whole = mix(whole)
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= size:
            out.append(distinct(whole[a: b - size + 1]))
        elif b > a:
            few = (words[a:b] * _GRAM[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([few], np.uint64)))
        else:
            out.append(whole[:0])
    return out


def runs(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` symbols that begin at each place of ``data``.

    Built by doubling: a run of 2m symbols is two runs of m.  ``data`` holds
    bytes or code points; the result is ``size - 1`` shorter.
    """
    part = _BYTE[data] if data.dtype == np.uint8 else mix((data.astype(np.uint64) + np.uint64(1)) * _ODD)
    have, done, out = 1, 0, None
    left = size
    while left:
        if left & 1:
            if out is None:
                out = part
            else:
                n = len(out) - have
                out = out[:max(n, 0)] * _GRAM[have.bit_length()] + part[done: done + max(n, 0)]
            done += have
        left >>= 1
        if left:
            n = max(len(part) - have, 0)
            part = part[:n] * _GRAM[have.bit_length() + 8 & 15] + part[have: have + n]
            have *= 2
    return mix(out)


def digest(values: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set of distinct hashes, as two signed numbers."""
    a = values.sum(dtype=np.uint64)
    b = mix(values ^ _ODD).sum(dtype=np.uint64)
    return int(a.astype(np.int64)), int(b.astype(np.int64))
