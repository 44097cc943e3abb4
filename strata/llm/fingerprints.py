"""Document fingerprints from prefix polynomial hashes.

For each text an array holds, at every position, a polynomial hash of the text
up to there, modulo a prime. The hash of any span follows from two entries, so
spans are compared without reading them, and the longest common extension of
two positions is found by binary search. A fingerprint is the hash of the whole
text followed by a sketch: the smallest hashes among all its windows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Primes below 2 ** 31 and a base for each.
FIELDS = ((2147483647, 911382323), (2147483629, 972663749))
WINDOW, SKETCH = 12, 64
ROWS_A_RANGE, MOST_RANGES = 4096, 10_000


class _Field:
    """Powers of a base and of its inverse modulo a prime, as far as the longest text so far needs them."""

    def __init__(self, prime: int, base: int):
        self.prime, self.steps = np.uint64(prime), (base, pow(base, prime - 2, prime))
        self.powers, self.inverses = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def reach(self, n: int) -> _Field:
        while len(self.powers) <= n:  # the second half is the first times base ** length
            size = len(self.powers)
            self.powers, self.inverses = (
                np.concatenate([t, t * np.uint64(pow(b, size, int(self.prime))) % self.prime])
                for t, b in zip((self.powers, self.inverses), self.steps, strict=True))
        return self


_FIELDS = [_Field(*f) for f in FIELDS]


class PrefixHashes:
    """Span hashes of one text. Two different spans agree in about one case in 2 ** 62."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = []
        for f in _FIELDS:
            # a running sum of terms below 2 ** 31 fits 64 bits for any text that fits memory
            terms = codes * f.reach(self.length).powers[: self.length] % f.prime
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % f.prime]))

    def _part(self, i: int, start: int, end: int) -> int:
        f, s = _FIELDS[i], self.sums[i]
        return (int(s[end]) - int(s[start])) * int(f.inverses[start]) % int(f.prime)

    def span(self, start: int, length: int) -> int:
        """The 62-bit hash of a span; it doesn't depend on where in a text the span lies."""
        return self._part(0, start, start + length) << 31 | self._part(1, start, start + length)

    def windows(self, length: int = WINDOW) -> np.ndarray:
        """31-bit hashes of all windows of so many characters; of a shorter text, the text as one."""
        length = min(length, self.length)
        f, s, n = _FIELDS[0], self.sums[0], self.length - length + 1
        return (s[length:] + f.prime - s[:n]) * f.inverses[:n] % f.prime

    def common_extension(self, at: int, other: PrefixHashes, there: int) -> int:
        """How many characters from ``at`` on equal those of ``other`` from ``there`` on."""
        low, high = 0, min(self.length - at, other.length - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(at, middle) == other.span(there, middle):
                low = middle
            else:
                high = middle - 1
        return low


def sketch(hashes: PrefixHashes, size: int = SKETCH) -> np.ndarray:
    """The smallest hashes of all windows, after mixing so that they are a fair sample. Empty for an empty text.

    A window that occurs again counts again: each occurrence is hashed with its number.
    """
    if not hashes.length:
        return np.zeros(0, np.uint32)
    found = np.sort(hashes.windows().astype(np.uint32))
    at = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    number = np.arange(len(found), dtype=np.uint64)
    number -= np.repeat(number[at], np.diff(at, append=len(found)))
    mixed = (found + (number << np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    return np.unique(np.partition(mixed, size)[:size] if len(mixed) > size else mixed)


def likeness(a: np.ndarray, b: np.ndarray, size: int = SKETCH) -> float:
    """The share of their windows that two texts have in common (Dice), estimated from their sketches."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    joint = np.union1d(a, b)[:size]
    both = np.isin(joint, a, assume_unique=True) & np.isin(joint, b, assume_unique=True)
    return 2 * both.sum() / (len(joint) + both.sum())


def as_text(hashes: PrefixHashes, small: np.ndarray) -> str:
    """The fingerprint: 16 hexadecimal digits for the whole text, then 8 for each hash of the sketch."""
    return f"{hashes.span(0, hashes.length):016x}" + small.astype(">u4").tobytes().hex()


_LEAST = np.iinfo(np.int64).min
_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, shared_prefix long")


def _compare(doc_id: int | None, text: str, following: str) -> tuple:
    """One result row: the text against its edited form and against the next text."""
    cut = len(text) // 3
    edited = text[: len(text) - cut] + following[:cut]
    own, new, after = PrefixHashes(text), PrefixHashes(edited), PrefixHashes(following)
    small, new_small = sketch(own), sketch(new)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), as_text(own, small),
            as_text(new, new_small), likeness(small, new_small), likeness(small, sketch(after)),
            own.common_extension(0, new, 0))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy whose last third is replaced by the start of the next text.

    The next text is that of the next smaller doc_id; the last is followed by
    the first. A null text is empty, a null doc_id comes last, and rows with the
    same doc_id follow each other by text. ``near_edited`` and ``near_next`` say
    how alike the fingerprints are, ``shared_prefix`` how many characters the
    text and its edited copy share from the start.

    Texts cross the network once: to ranges of doc_id, with the first text of
    each range sent also to the range before it.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(_LEAST)).alias("doc_id"))
    ranges = min(MOST_RANGES, max(1, math.ceil(ids.count() / ROWS_A_RANGE)))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = np.unique(ids.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] if shares else []).astype(np.int64)

    def of(doc_ids: pa.Array) -> np.ndarray:
        """Ranges count from the largest doc_id."""
        return len(cuts) - np.searchsorted(cuts, doc_ids.to_numpy(zero_copy_only=False), side="left")

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(of(batch.column(0)), pa.int32()), batch.column(0)], names=["range", "first"])

    held = {r["range"]: r["first"] for r in ids.mapInArrow(firsts, "range int, first long").groupBy("range").agg(
        F.max("first").alias("first")).collect()}
    order = sorted(held)
    guests = {held[r]: order[i - 1] for i, r in enumerate(order)}  # the very first also follows the last

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(list(guests), pa.int64())
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            yield pa.RecordBatch.from_arrays([pa.array(of(doc_ids), pa.int32()), pa.array(np.zeros(len(doc_ids), bool)), doc_ids, texts],
                                             names=["range", "guest", "doc_id", "text"])
            twice = batch.filter(pc.is_in(doc_ids, value_set=known))
            if twice.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([guests[i] for i in twice.column(0).to_pylist()], pa.int32()), pa.array([True] * twice.num_rows),
                     *twice.columns], names=["range", "guest", "doc_id", "text"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: tuple[int, str] | None = None
        for batch in batches:
            rows = []
            for guest, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                if waiting:
                    rows.append(_compare(None if waiting[0] == _LEAST else waiting[0], waiting[1], text))
                waiting = None if guest else (doc_id, text)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 names=[c.split()[0] for c in _RESULT.split(", ")])

    texts = docs.select(F.coalesce("doc_id", F.lit(_LEAST)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed = texts.mapInArrow(spread, "range int, guest boolean, doc_id long, text string")
    return placed.repartitionById(len(cuts) + 1, F.col("range")).sortWithinPartitions(
        "guest", F.col("doc_id").desc(), "text").mapInArrow(follow, _RESULT)
