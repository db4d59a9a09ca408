"""Vectorised 64-bit hashes of the words of a text, for use inside tasks.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text is
hashed with a handful of numpy passes instead of one Python call per word, in blocks of
bounded size, so a very long text needs little memory beyond one number per word.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
#: Texts are hashed word by word in smaller blocks: workers keep tables of 16 bytes per byte of the largest.
WORD_BLOCK_BYTES = 1 << 16

_random = np.random.default_rng(20240601)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE_CODES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a xor-shift and multiply finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < size:
        size = max(size, min(2 * size, BLOCK_BYTES + 1))  # so that they seldom grow
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Running polynomial code of the bytes; one more entry than bytes."""
    up, _ = _power_tables(len(data) + 1)
    codes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=codes[1:])
    return codes


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end), equal for equal bytes wherever they stand."""
    _, down = _power_tables(len(codes))
    return mixed((codes[ends] - codes[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _blocks(data: bytes):
    """Cut at white space into blocks near WORD_BLOCK_BYTES; a longer word stays whole."""
    start = 0
    while start < len(data):
        end = min(start + WORD_BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        yield np.frombuffer(data, np.uint8, end - start, start)
        start = end


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    found = []
    for block in _blocks(text.encode().lower()):
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[block]
        turns = np.diff(inside)
        starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        found.append(range_hashes(prefix_codes(block), starts, ends))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    last = len(words) - size + 1
    total = np.full(last, size, np.uint64)
    for place in range(size):
        total += words[place : place + last] * _PLACE_CODES[place]
    return np.unique(mixed(total))


def combined(rows: np.ndarray) -> np.ndarray:
    """One hash per row of a two-dimensional array, depending on the row's number."""
    weights = _PLACE_CODES[: rows.shape[1]]
    return mixed((rows * weights).sum(axis=1, dtype=np.uint64) + np.arange(len(rows), dtype=np.uint64))
