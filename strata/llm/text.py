"""Words and their hashes, computed a column at a time.

A word is a run of bytes other than the six ASCII white-space characters.
Hashing works on the raw Arrow buffers, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same words for Spark's and Python's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

_rng = np.random.default_rng(20240229)
_LETTER = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _LETTER.copy()
_FOLDED[65:91] = _LETTER[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def is_space(raw: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[raw]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, dtype=np.uint64)


_POWERS = powers(256)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and the n + 1 bounds of the texts. A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def hash_words(column: pa.Array, fold: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, and the n + 1 bounds of each text's words.

    ``fold`` treats A-Z as a-z.
    """
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    raw, bounds = text_bytes(column)
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = bounds[:-1][bounds[:-1] < len(raw)]
    first[opens] = inside[opens]
    starts = np.flatnonzero(first)
    words = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), words
    letters = (_FOLDED if fold else _LETTER)[raw[inside]]
    return _hash_runs(letters, np.flatnonzero(first[inside])), words


def _hash_runs(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash of each run of letters; ``at`` has the first letter of each."""
    global _POWERS
    lengths = np.diff(at, append=len(letters))
    if (longest := int(lengths.max(initial=0))) > len(_POWERS):
        _POWERS = powers(2 * longest)
    letters *= _POWERS[np.arange(len(letters)) - np.repeat(at, lengths)]
    return mix(np.add.reduceat(letters, at) + lengths.astype(np.uint64))


def hash_parts(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut after each word, so that a part is a word with the white space before it.

    Returns each part's hash and first byte, and the n + 1 bounds of each text's parts.
    """
    space = _SPACE[raw]
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[bounds[:-1][bounds[:-1] < len(raw)]] = True
    starts = np.flatnonzero(first)
    hashes = _hash_runs(_LETTER[raw], starts) if len(starts) else np.zeros(0, dtype=np.uint64)
    return hashes, starts, np.searchsorted(starts, bounds)


def hash_spans(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words, by its first word. The last length - 1 have none."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = out * _BASE + words[i: i + n]
    return mix(out)


def span_starts(bounds: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each span that ``hash_spans`` numbers: whether it lies within one text."""
    own = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = max(0, total - length + 1)
    return own[:n] == own[length - 1: length - 1 + n]


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text at most; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
