"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
# Bytes hashed in one go; longer texts go alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A random number for each byte: capital and small A-Z share one, white space has none.
_VALUE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACE] = 0
BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts of ``data`` after white space, at most ``CHUNK_BYTES`` apart unless a word is longer."""
    begin = 0
    while begin < len(data):
        end = begin + CHUNK_BYTES
        if end < len(data):
            blanks = np.flatnonzero(_SPACE[data[begin:end]])
            if len(blanks):
                end = begin + int(blanks[-1]) + 1
            else:
                blank = _SPACE[data[end:]]
                end += int(blank.argmax()) + 1 if blank.any() else len(blank)
        yield begin, min(end, len(data))
        begin = end


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` (UTF-8 bytes) starts, and its hash.

    A long text is hashed piece by piece, so the tables of powers stay small.
    """
    found = [(begin, *_hashed_piece(data[begin:end])) for begin, end in _pieces(data)]
    if len(found) == 1:
        return found[0][1:]
    return (np.concatenate([np.empty(0, np.int64), *[begin + starts for begin, starts, _ in found]]),
            np.concatenate([np.empty(0, np.uint64), *[words for _, _, words in found]]))


def _hashed_piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blank = _SPACE[data]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    power, inverse = power_tables(len(data))
    return starts, mix(np.add.reduceat(_VALUE[data] * power[:len(data)], starts) * inverse[starts])


def _chunk_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, words = hashed_words(data)
    if not len(starts):
        yield from (np.empty(0, np.uint64) for _ in texts)
        return
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    word_ends = np.searchsorted(starts, text_ends)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined = joined * np.uint64(BASE) + words[k:k + len(joined)]
    joined = mix(joined)
    begin = 0
    for end in word_ends.tolist():
        if end - begin >= width:
            yield np.unique(joined[begin:end - width + 1])
        elif end > begin:  # too short for a shingle: the whole sequence is one
            whole = np.uint64(end - begin)
            for word in words[begin:end]:
                whole = mix(np.array([whole * np.uint64(BASE) ^ word]))[0]
            yield np.array([whole])
        else:
            yield np.empty(0, np.uint64)
        begin = end


def chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Texts in UTF-8, in lists that are hashed in one go.  Null texts are empty."""
    chunk, size = [], 0
    for text in texts:
        data = (text or "").encode()
        if chunk and size + len(data) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield chunk


def shingle_sets(texts: Iterable[str | None], width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A-Z lower-cased.

    Words are separated by ASCII white space.  Null texts and texts without
    words have no shingles.
    """
    with np.errstate(over="ignore"):
        for chunk in chunks(texts):
            yield from _chunk_sets(chunk, width)
