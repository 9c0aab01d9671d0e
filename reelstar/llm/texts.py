"""Words, word hashes and hashed word windows of whole texts, as numpy arrays.

Two splits are used.  *Alphanumeric* words are runs of digits, letters and
non-ASCII characters after lower-casing A-Z; *spaced* words are runs of
anything but ASCII white space.  Both work on UTF-8 bytes, where every byte of
a non-ASCII character is 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ALNUM = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)
#: Longest stretch of text hashed at once, in bytes; longer texts go piece by piece.
_PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def alnum_words(text: bytes) -> list[bytes]:
    return text.translate(_ALNUM).split()


def column_bytes(batch: pa.RecordBatch, name: str) -> Iterator[bytes]:
    """The texts of a column one by one as UTF-8; null gives an empty text."""
    for value in batch.column(name).cast(pa.large_binary()):
        yield value.as_py() or b""


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(line: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of a line of bytes, the same wherever the stretch stands."""
    up, down = _power_tables(len(line) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[line] * up[: len(line)])))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def _hashed(words: list[bytes], size: int) -> np.ndarray:
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    return span_hashes(joined, starts[: len(words) - size + 1], ends[size - 1 :])


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of each window of ``size`` consecutive words, in order.

    Equal windows have equal hashes wherever they stand; a text of fewer words
    has none.
    """
    if len(words) < size:
        return np.empty(0, np.uint64)
    if sum(map(len, words)) + len(words) <= _PIECE:
        return _hashed(words, size)
    parts, start = [], 0
    while start <= len(words) - size:
        end, held = start, 0
        while end < len(words) and (held < _PIECE or end - start < size):
            held += len(words[end]) + 1
            end += 1
        parts.append(_hashed(words[start:end], size))
        start = end - size + 1
    return np.concatenate(parts)
