"""Vectorised word and shingle hashing of whole texts.

A word is a run of bytes other than ASCII white space (``\\x20``, ``\\x09`` to
``\\x0D``), with ``A`` to ``Z`` lower-cased. Everything works on the UTF-8 bytes of
many texts at once, in pieces of bounded size, so a task's memory depends on
neither the number of texts nor the length of the longest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes hashed at a time; a piece grows beyond it only to finish a word. Hashing takes some 60 bytes of memory for each.
PIECE_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_BYTE = _byte_values()
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in ``data``."""
    inside = np.empty(len(data) + 2, dtype=np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64, out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _pieces(data: bytes) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        end = min(start + PIECE_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield start, end
        start = end


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word of all ``texts``, in order, and where each text's words begin.

    Words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    joined = b"\n".join(texts)
    data = np.frombuffer(joined, dtype=np.uint8)
    starts, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for a, b in _pieces(joined):
        at, h = _piece_hashes(data[a:b])
        starts.append(at + a)
        hashes.append(h)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        total *= _BASE
        total += words[k : k + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    fresh = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(texts)
    runs = shingle_hashes(words, size)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield distinct(runs[a : b - size + 1] if b - a >= size else shingle_hashes(words[a:b], size))


def in_groups(texts: Iterable[bytes | None], limit: int = PIECE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Splits ``texts`` into runs of about ``limit`` bytes: first index and texts (NULL as empty)."""
    first, group, held = 0, [], 0
    for i, text in enumerate(texts):
        group.append(text or b"")
        held += len(group[-1])
        if held >= limit:
            yield first, group
            first, group, held = i + 1, [], 0
    if group:
        yield first, group
