"""Find credentials in texts: by known patterns, and by how random a string looks.

Keys are drawn at random, words and names are not. Each long run of letters and
digits is read in the narrowest alphabet that holds it (hexadecimal, base 32,
base 64 ...) and goes through three tests of randomness: whether all characters
are equally frequent (chi-squared), whether it changes between the lower and the
upper half of the alphabet as often as chance would (runs), and whether
neighbours are independent (serial correlation).

How often an ordinary string passes depends on its length and alphabet. So the
pairs of neighbouring characters in all texts give a model of ordinary strings,
and strings drawn from it show how likely one is to look as random as the run at
hand. Among all runs of about the same length and alphabet, as many are reported
as keep the expected share of ordinary ones low.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase as lower
from string import ascii_uppercase as upper
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.sums import summed_arrays
from strata.llm.text import in_pieces, text_bytes
from strata.session import scratch_path

#: Known forms of credentials: a pattern, the group that carries the secret, and how long that is at least.
KNOWN = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
#: What a text with such a form has in any case. These are cheap to look for in a whole column.
_HINTS = {"assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""", "access": "AKIA[A-Z0-9]{16}", "hex": "[0-9a-f]{24}"}
_COMPILED = {kind: re.compile(pattern) for kind, (pattern, _, _) in KNOWN.items()}
KINDS = [*KNOWN, "random"]

#: From narrow to wide. The two last signs of base 64 differ between its variants.
ALPHABETS = [digits + "abcdef", digits + "ABCDEF", upper + "234567", digits + lower, digits + upper, upper + lower + digits + "+/"]
_CODES = np.full((len(ALPHABETS), 256), 255, np.uint8)
for _i, _letters in enumerate(ALPHABETS):
    _CODES[_i, list(_letters.encode())] = range(len(_letters))
_CODES[-1, list(b"-_")] = 62, 63
#: A run is judged against ordinary strings of the next of these lengths below its own.
LENGTHS = np.array([16, 20, 24, 32, 40, 48, 64, 96, 128])
DRAWS = 20_000


def battery(codes: np.ndarray, size: int) -> np.ndarray:
    """How far each row of codes below ``size`` is from random: the sum of three squared standard scores."""
    rows, n = codes.shape
    codes = codes.astype(np.int64)
    counts = np.bincount((codes + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
    uneven = ((counts**2).sum(axis=1) * size / n - n - (size - 1)) / np.sqrt(2 * (size - 1) * (n - 1) / n)
    high = codes >= size // 2
    runs = ((high[:, 1:] != high[:, :-1]).sum(axis=1) - (n - 1) / 2) / np.sqrt((n - 1) / 4)
    centred = codes - (size - 1) / 2
    serial = (centred[:, 1:] * centred[:, :-1]).sum(axis=1) / ((size**2 - 1) / 12 * np.sqrt(n - 1))
    return np.maximum(uneven, 0) ** 2 + runs**2 + serial**2


def count_pairs(texts: pa.Array) -> dict[int, np.ndarray]:
    """For each alphabet how often one of its characters follows another, with all other characters taken out."""
    raw, _ = text_bytes(texts)
    found = {}
    for i, letters in enumerate(ALPHABETS):
        codes = _CODES[i][raw]
        codes, n = codes[codes < 255].astype(np.int64), len(letters)
        found[i] = np.bincount(codes[:-1] * n + codes[1:], minlength=n * n).reshape(n, n)
    return found


def draw_strings(pairs: np.ndarray, rows: int, length: int, seed: int) -> np.ndarray:
    """Random strings in which characters follow each other as often as counted."""
    rng, n = np.random.default_rng(seed), len(pairs)
    chances = pairs + 1.0
    steps = np.cumsum(chances / chances.sum(axis=1, keepdims=True), axis=1)
    steps[:, -1] = 1.0
    ladder = (steps + np.arange(n)[:, None]).ravel()
    out = np.empty((rows, length), np.int64)
    out[:, 0] = rng.choice(n, rows, p=chances.sum(axis=1) / chances.sum())
    for i in range(1, length):
        out[:, i] = np.minimum(np.searchsorted(ladder, out[:, i - 1] + rng.random(rows), side="right") - n * out[:, i - 1], n - 1)
    return out


def reference_scores(pairs: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each alphabet and length the sorted scores of ordinary strings, and the score that one random string in 1000 exceeds."""

    def scores(strings: np.ndarray, size: int) -> list[np.ndarray]:
        return [np.sort(battery(strings[:, :n], size)) for n in LENGTHS]

    sizes, longest = [len(letters) for letters in ALPHABETS], int(LENGTHS[-1])
    limits = {size: np.quantile(scores(np.random.default_rng(size).integers(0, size, (DRAWS, longest)), size), 0.999, axis=1)
              for size in set(sizes)}
    ordinary = [scores(draw_strings(pairs.get(i, np.zeros((size, size))), DRAWS, longest, i), size) for i, size in enumerate(sizes)]
    return np.array(ordinary), np.array([limits[size] for size in sizes])


def long_runs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of letters, digits and the signs of base 64 that may be keys.

    Yields, for all runs of one alphabet and length: the alphabet, a row of
    (text, start, end) for each, and their codes. Plain numbers are left out.
    """
    raw, bounds = text_bytes(texts)
    inside = np.concatenate([[False], _CODES[-1][raw] < 255, [False]])
    opens = np.zeros(len(raw) + 1, bool)
    opens[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | opens))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | opens))
    long = ends - starts >= LENGTHS[0]
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    text = np.searchsorted(bounds, starts, side="right") - 1
    places = np.stack([text, points[starts] - points[bounds[text]], points[ends] - points[bounds[text]]], axis=1)
    groups = defaultdict(list)
    for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        run = raw[a:b]
        if run.max() > 57:  # has a letter
            groups[next(k for k, codes in enumerate(_CODES) if codes[run].max() < 255), b - a].append(i)
    for (alphabet, length), rows in groups.items():
        yield alphabet, places[rows], _CODES[alphabet][raw[starts[rows][:, None] + np.arange(length)]]


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32())])
_RUN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("class", pa.int32()), ("rarity", pa.int32())])


def known_spans(texts: pa.Array) -> list[list[dict]]:
    """Per text the spans (in characters) of all known forms, by start and kind."""
    found = [[] for _ in texts]
    for number, (kind, (_, group, least)) in enumerate(KNOWN.items()):
        for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _HINTS[kind]), False).to_numpy(zero_copy_only=False)).tolist():
            found[i] += [{"start": m.start(), "end": m.end(), "kind": number} for m in _COMPILED[kind].finditer(texts[i].as_py())
                         if len(m.group(group)) >= least]
    return [sorted(spans, key=lambda s: (s["start"], s["kind"])) for spans in found]


def find_credentials(docs: DataFrame, key: str, false_share: float = 0.05) -> DataFrame:
    """The key of every row, and what its text holds: spans of (start, end, kind), in characters, by start.

    Kinds are those of ``KNOWN``, and ``random`` for strings that no known form
    covers but that look like keys. At most about ``false_share`` of those are
    expected to be ordinary strings, in every class of alphabet and length.

    A null or empty text holds nothing. Every row gets its own result, also one
    that is repeated or has no key.
    """
    texts = docs.select(F.col(f"`{key}`").alias("key"), "text")
    ordinary, limits = reference_scores(summed_arrays(texts.select("text"), count_pairs, np.int64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            runs = [[] for _ in range(batch.num_rows)]
            for alphabet, places, codes in long_runs(batch.column(1)):
                at = int(np.searchsorted(LENGTHS, codes.shape[1], side="right")) - 1
                scores = battery(codes, len(ALPHABETS[alphabet]))
                # how often an ordinary string looks as random, as a power of one half
                chance = (1 + np.searchsorted(ordinary[alphabet, at], scores, side="right")) / (1 + DRAWS)
                rarity = np.where(scores <= limits[alphabet, at], np.floor(-np.log2(chance)), 0).astype(int)
                for (text, start, end), r in zip(places.tolist(), rarity.tolist(), strict=True):
                    runs[text].append({"start": start, "end": end, "class": alphabet * len(LENGTHS) + at, "rarity": r})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(known_spans(batch.column(1)), pa.list_(_SPAN)), pa.array(runs, pa.list_(_RUN))],
                names=["key", "known", "runs"])

    path = scratch_path(docs.sparkSession, "runs")
    texts.mapInArrow(scan, f"key {dict(texts.dtypes)['key']}, known array<struct<start:long,end:long,kind:int>>, "
                           "runs array<struct<start:long,end:long,class:int,rarity:int>>").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    counts = found.select(F.inline("runs")).groupBy("class", "rarity").count().collect()  # a few hundred at most
    least = [_threshold({r["rarity"]: r["count"] for r in counts if r["class"] == c}, false_share)
             for c in range(len(ALPHABETS) * len(LENGTHS))]
    random = F.filter("runs", lambda r: (r["rarity"] >= F.get(F.lit(least), r["class"])) & ~F.exists(
        "known", lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])))
    kinds = F.lit(KINDS)
    spans = F.array_sort(F.concat(
        F.transform("known", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("number"), s["end"].alias("end"))),
        F.transform(random, lambda s: F.struct(s["start"].alias("start"), F.lit(len(KNOWN)).alias("number"), s["end"].alias("end")))))
    return found.select(F.col("key").alias(key), F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["number"]).alias("kind"))).alias("spans"))


def _threshold(counts: dict[int, int], false_share: float) -> int:
    """The least rarity at which the ordinary strings to be expected are at most ``false_share`` of all that are reported."""
    total, reported, best = sum(counts.values()), 0, 99
    for rarity in sorted(counts, reverse=True):
        reported += counts[rarity]
        if rarity > 0 and total * 0.5**rarity <= false_share * reported:
            best = rarity
    return best
