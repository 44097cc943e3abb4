"""An interpolated modified Kneser-Ney language model of word n-grams.

Spark first counts the words and numbers them, frequent ones first. Then it counts
the longest n-grams of these numbers, which cross the network in few bytes. Each
shorter length is counted from the one above it, by how many different words
stand before. Each shard of the counts is stored once, in the shared work folder,
as sorted arrays of hashes; the workers that score texts map these files into
memory and look words up by binary search.

Words are known by 48 bits of their hash. A text is its words and an end mark,
so probabilities add up to one over whole texts.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import hash_words, in_pieces, mix
from strata.session import scratch_path

#: The end mark among the hashes of words. Words have numbers from 1 on.
END = np.uint64(1)
START, UNKNOWN = 0, 2**62
#: Bytes of text whose n-grams are counted together before they are sent, and that make up a shard.
BYTES_TOGETHER = 12_000_000
#: Files that a process maps at a time. Linux allows 65,530 mappings.
MAPPED_FILES = 50_000


def pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers in few bytes. The first one is in ascending order."""
    columns = [np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:]]
    widths = [(int(c.max(initial=0)).bit_length() + 7) // 8 for c in columns]
    # all lowest bytes, then the next ones: small numbers compress well
    planes = [c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :w].T.tobytes() for c, w in zip(columns, widths, strict=True)]
    data = b"".join([np.array([len(columns[0]), *widths], "<i8").tobytes(), *planes])
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, columns: int) -> list[np.ndarray]:
    """The inverse of ``pack``."""
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    n, *widths = np.frombuffer(data, "<i8", columns + 1).tolist()
    out, at = [], 8 * (columns + 1)
    for width in widths:
        column = np.zeros((n, 8), np.uint8)
        column[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T
        out.append(column.view("<i8").ravel())
        at += n * width
    return [np.cumsum(out[0]), *out[1:]]


def received(packed: pa.ChunkedArray, columns: int) -> list[np.ndarray]:
    """The columns of all packed parts together."""
    return [np.concatenate(c) for c in zip(*(unpack(x, columns) for x in packed.to_pylist()), strict=True)]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and end mark, and the n + 1 bounds of the texts."""
    words, bounds = hash_words(texts, fold=True)
    bounds = bounds + np.arange(len(bounds))
    out = np.empty(bounds[-1], dtype=np.uint64)
    ends = np.zeros(len(out), dtype=bool)
    ends[bounds[1:] - 1] = True
    out[ends], out[~ends] = END, words >> np.uint64(16)
    return out, bounds


def ngrams(words: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """The n-gram that ends at each token: the words before, nearest first (START where the text has none), and the word."""
    grams, before = [], words
    for _ in range(order - 1):
        before = np.concatenate([[START], before[:-1]]) if len(words) else words
        before[bounds[:-1]] = START
        grams.append(before)
    return [*grams, words]


def gram_keys(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The key of the words before the last one, and that of the whole n-gram."""
    context = mix(grams[0].astype(np.uint64))
    for words in grams[1:-1]:
        context = mix(context * np.uint64(0x9E3779B97F4A7C15) + words.astype(np.uint64))
    return context, mix(context * np.uint64(0x9E3779B97F4A7C15) + grams[-1].astype(np.uint64))


def home(nearest: np.ndarray, contexts: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each context: near others that end in the same word, but a frequent word has several shards."""
    return (nearest + (contexts % np.uint64(1 + shards // 16)).astype(np.int64)) % shards


def distinct_grams(grams: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct n-grams in order, and the sum of the counts of each."""
    order = np.lexsort((*grams[:0:-1], grams[0]))
    grams = [g[order] for g in grams]
    new = np.ones(len(order), bool)
    new[1:] = np.any([g[1:] != g[:-1] for g in grams], axis=0)
    at = np.flatnonzero(new)
    return [g[at] for g in grams], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def by_shard(shard: np.ndarray, columns: list[np.ndarray], kinds: list[int]) -> Iterator[dict]:
    """One packed row for each shard that gets some of the rows. The first row carries ``kinds``."""
    order = shard_order(shard)
    shards, cuts = np.unique(shard[order], return_index=True)
    for s, rows in zip(shards.tolist(), np.split(order, cuts[1:]), strict=True) if len(order) else ():
        yield {"shard": s, "grams": pack(*(c[rows] for c in columns)), "kinds": kinds}
        kinds = [0] * len(kinds)


SENT = pa.schema([("shard", pa.int32()), ("grams", pa.binary()), ("kinds", pa.list_(pa.int64()))])
_SENT = "shard int, grams binary, kinds array<long>"


def every_shard(sent: DataFrame, shards: int, columns: int, kinds: int) -> DataFrame:
    """The same rows and an empty one for each shard, so that each stores its files."""
    nothing = pack(*[np.zeros(0, np.int64)] * columns)
    return sent.union(sent.sparkSession.range(shards).select(
        F.col("id").cast("int"), F.lit(nothing), F.array_repeat(F.lit(0).cast("long"), kinds)))


def grouped_sums(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each column over the rows of each key."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], *(np.add.reduceat(c[order], at) if len(at) else c[:0] for c in columns)


def shard_order(shard: np.ndarray) -> np.ndarray:
    """Rows by shard, otherwise in the order they are in. Small numbers sort much faster."""
    return np.argsort(shard.astype(np.min_scalar_type(int(shard.max(initial=0)))), kind="stable")


class SharedArrays:
    """Arrays in files that all workers reach. Files outside a mounted file system are copied before they are mapped."""

    def __init__(self, folder: str):
        self.files, self.path = (fs.LocalFileSystem(), folder.removeprefix("file:")) if folder.startswith(("file:", "/")) else (
            fs.FileSystem.from_uri(folder))
        self.mapped: dict[str, np.ndarray] = {}

    def write(self, name: str, array: np.ndarray) -> None:
        """A task that runs twice leaves the same whole file."""
        self.files.create_dir(self.path, recursive=True)
        draft = f"{self.path}/.{name}-{uuid.uuid4().hex}"
        with self.files.open_output_stream(draft) as out:
            out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
        self.files.move(draft, f"{self.path}/{name}")

    def write_keys(self, name: str, keys: np.ndarray) -> None:
        """Sorted keys as 32 bits each. The bits before them pick a bucket of some 16 keys, whose bounds are stored."""
        bits = max(1, (len(keys) // 16).bit_length())
        buckets = keys >> np.uint64(64 - bits)
        self.write(name, (keys >> np.uint64(32 - bits)).astype(np.uint32))
        self.write(f"{name}-at", np.searchsorted(buckets, np.arange(2**bits + 1, dtype=np.uint64)).astype(np.uint32))

    def find_keys(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is stored, and where."""
        stored = self.map(name, np.uint32)
        if not len(stored):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        starts = self.map(f"{name}-at", np.uint32)
        bits = (len(starts) - 1).bit_length() - 1
        bucket, wanted = (keys >> np.uint64(64 - bits)).astype(np.int64), (keys >> np.uint64(32 - bits)).astype(np.uint32)
        low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        size = end - low
        while size.any():  # binary search in all buckets at once
            half = size >> 1
            right = (size > 0) & (stored[np.minimum(low + half, len(stored) - 1)] < wanted)
            low, size = np.where(right, low + half + 1, low), np.where(right, size - half - 1, half)
        at = np.minimum(low, len(stored) - 1)
        return (low < end) & (stored[at] == wanted), at

    def write_numbers(self, name: str, numbers: np.ndarray) -> None:
        """Whole numbers in as many bytes as the largest needs."""
        self.write(name, numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))))

    def numbers(self, name: str, length: int) -> np.ndarray:
        """The inverse of ``write_numbers``; ``length`` says how many there are."""
        data = self.map(name, np.uint8)
        return data.view(f"<u{len(data) // length}") if length else data

    def find(self, name: str, keys: np.ndarray, shard: np.ndarray, *columns: str) -> list[np.ndarray]:
        """For each key whether it is stored and its columns (0 if not). Ascending keys are looked up in the order they are stored in."""
        order = shard_order(shard)
        shards, cuts = np.unique(shard[order], return_index=True)
        out = [np.zeros(len(keys), bool), *(np.zeros(len(keys), np.int64) for _ in columns)]
        for s, rows in zip(shards.tolist(), np.split(order, cuts[1:]), strict=True) if len(order) else ():
            hit, at = self.find_keys(f"{name}-{s}", keys[rows])
            out[0][rows] = hit
            for column, label in zip(out[1:], columns, strict=True):
                if hit.any():
                    column[rows[hit]] = self.numbers(f"{name}-{label}-{s}", len(self.map(f"{name}-{s}", np.uint32)))[at[hit]]
        return out

    def map(self, name: str, kind: type) -> np.ndarray:
        if name not in self.mapped:
            if len(self.mapped) >= MAPPED_FILES:
                del self.mapped[next(iter(self.mapped))]
            path = f"{self.path}/{name}"
            if isinstance(self.files, fs.LocalFileSystem):
                self.mapped[name] = mapped_array(path, kind)
            else:
                with tempfile.NamedTemporaryFile() as copy:  # what is mapped stays when the name is gone
                    with self.files.open_input_stream(path) as source:
                        while data := source.read(1 << 24):
                            copy.write(data)
                    copy.flush()
                    self.mapped[name] = mapped_array(copy.name, kind)
        return self.mapped[name]


def mapped_array(path: str, kind: type) -> np.ndarray:
    """The numbers in a file, mapped into memory. The file is closed again: a large model has more files than a process may keep open."""
    if not os.path.getsize(path):
        return np.zeros(0, kind)
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


_OPEN: dict[str, SharedArrays] = {}


def shared_arrays(folder: str) -> SharedArrays:
    """The arrays of a folder. Those of the folder used before are let go, as a worker may live through many models."""
    if folder not in _OPEN:
        _OPEN.clear()
        _OPEN[folder] = SharedArrays(folder)
    return _OPEN[folder]


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of the file system that Spark takes it to be on."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 0, 1, 2 and 3 or more, from how many n-grams occur 1 to 4 times."""
    if min(n) < 1 or n[0] + 2 * n[1] == 0:
        return np.array([0.0, 0.5, 0.75, 0.9])  # too few to estimate from
    y = n[0] / (n[0] + 2 * n[1])
    d = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
    return np.array([0.0, *(min(max(x, 0.05), i - 0.05) for i, x in zip((1, 2, 3), d, strict=True))])


def _times(counts: np.ndarray) -> list[int]:
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The texts of a one-column table, about BYTES_TOGETHER at a time."""
    held, n = [], 0
    for batch in in_pieces(batches, "text"):
        held.append(batch.column(0))
        n += pc.sum(pc.binary_length(batch.column(0))).as_py() or 0
        if n >= BYTES_TOGETHER:
            yield pa.concat_arrays(held)
            held, n = [], 0
    if held:
        yield pa.concat_arrays(held)


@dataclass(frozen=True)
class Vocabulary:
    """Where the words are, how many tokens were counted, and how many distinct ones."""

    folder: str
    shards: int
    tokens: int
    distinct: int

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word (UNKNOWN if it was not counted) and how often it was counted."""
        known, rank, count = shared_arrays(self.folder).find(
            "word", mix(words), (words % np.uint64(self.shards)).astype(np.int64), "rank", "count")
        return np.where(known, 1 + rank * self.shards + (words % np.uint64(self.shards)).astype(np.int64), UNKNOWN), count


def count_words(texts: DataFrame, folder: str, shards: int) -> Vocabulary:
    """Count all words and end marks, and number them within each shard, the most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in together(batches):
            words, times = np.unique(tokens(some)[0], return_counts=True)
            for row in by_shard((words % np.uint64(shards)).astype(np.int64), [words.astype(np.int64), times], []):
                yield pa.RecordBatch.from_pylist([row], schema=SENT)

    def store(table: pa.Table) -> pa.Table:
        s = table["shard"][0].as_py()
        words, times = received(table["grams"], 2)
        keys, times = grouped_sums(mix(words.astype(np.uint64)), times)
        rank = np.empty(len(keys), np.int64)
        rank[np.lexsort((keys, -times))] = np.arange(len(keys))
        files = SharedArrays(folder)
        files.write_keys(f"word-{s}", keys)
        files.write_numbers(f"word-rank-{s}", rank)
        files.write_numbers(f"word-count-{s}", times)
        return pa.Table.from_pydict({"tokens": [int(times.sum())], "words": [len(keys)]})

    sent = every_shard(texts.mapInArrow(count, _SENT), shards, 2, 0)
    total = sent.groupBy("shard").applyInArrow(store, "tokens long, words long").agg(F.sum("tokens"), F.sum("words")).first()
    return Vocabulary(folder, shards, *total)


#: What is stored of a context: how often it occurs, and after how many n-grams seen once, twice and more often.
CONTEXT = ("total", "ones", "twos", "more")


@dataclass(frozen=True)
class NgramModel:
    """The words, and what was counted of n-grams."""

    vocabulary: Vocabulary
    order: int
    pairs: int
    discounts: tuple[tuple[float, ...], ...]  # of words, pairs, and so on
    word_kinds: tuple[int, ...]

    @property
    def tokens(self) -> int:
        return self.vocabulary.tokens

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability under smoothed word frequencies and under the model."""
        words, bounds = tokens(texts)
        files, shards = shared_arrays(self.vocabulary.folder), self.vocabulary.shards
        distinct, each = np.unique(words, return_inverse=True)
        numbers, count = self.vocabulary.find(distinct)
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary.distinct + 1)))[each]
        follows = np.zeros(len(distinct), np.int64)
        known = np.flatnonzero(count)
        follows[known] = files.find("follows", mix(numbers[known].astype(np.uint64)), (numbers[known] - 1) % shards, "count")[1]
        d = np.array(self.discounts[0])
        left = float(d[1:] @ np.array(self.word_kinds)) if self.pairs else 1.0
        lower = ((follows - d[np.minimum(follows, 3)]) + left / (self.vocabulary.distinct + 1)) / max(1, self.pairs)
        chance = lower[each]

        grams = ngrams(numbers[each], bounds, self.order)
        for n in range(2, self.order + 1):
            before, keys = gram_keys([*grams[: n - 1], grams[-1]])
            contexts, sample, at = np.unique(before, return_index=True, return_inverse=True)
            shard = home(grams[0][sample], contexts, shards)
            lone = files.find(f"lone{n}", contexts, shard)[0]  # seen once
            total, ones, twos, more = lone.astype(np.int64), lone.astype(np.int64), *np.zeros((2, len(lone)), np.int64)
            rest = np.flatnonzero(~lone)
            total[rest], ones[rest], twos[rest], more[rest] = files.find(f"context{n}", contexts[rest], shard[rest], *CONTEXT)[1:]
            d = np.array(self.discounts[n - 1])
            back = np.where(total > 0, (d[1] * ones + d[2] * twos + d[3] * more) / np.maximum(total, 1), 1.0)
            seen, order = np.zeros(len(keys), np.int64), np.argsort(keys)
            order = order[total[at[order]] > 0]  # others can't have been seen
            once = files.find(f"once{n}", keys[order], shard[at[order]])[0]
            seen[order[once]] = 1
            order = order[~once]
            seen[order] = files.find(f"often{n}", keys[order], shard[at[order]], "count")[1]
            chance = (seen - d[np.minimum(seen, 3)]) / np.maximum(total[at], 1) + back[at] * chance
        score = np.log10(chance)

        def per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, bounds[:-1]) if len(bounds) > 1 else values[:0]

        return {"n_tokens": np.diff(bounds), "n_known": per_text((count > 0)[each].astype(np.int64)),
                "base_score": per_text(base), "score": per_text(score)}


def train(docs: DataFrame, order: int = 3) -> NgramModel:
    """Count all texts (null: empty) and store the model of n-grams of up to ``order`` words (2 or more).

    Repeated rows count as often as they occur. The model's size grows with the
    number of distinct n-grams.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    folder = qualified(docs.sparkSession, scratch_path(docs.sparkSession, "ngrams"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / BYTES_TOGETHER))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    vocabulary = count_words(texts, folder, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct n-grams of some texts, by shard."""
        for some in together(batches):
            words, bounds = tokens(some)
            distinct, each = np.unique(words, return_inverse=True)
            grams = ngrams(vocabulary.find(distinct)[0][each], bounds, order)
            grams, times = distinct_grams(grams, np.ones(len(words), np.int64))
            for row in by_shard(home(grams[0], gram_keys(grams)[0], shards), [*grams, times], []):
                yield pa.RecordBatch.from_pylist([row], schema=SENT)

    def storing(n: int) -> Callable[[pa.Table], pa.Table]:
        def store(table: pa.Table) -> pa.Table:
            """Store one shard's n-grams and contexts; hand on the n-grams without their first word."""
            s, kinds = table["shard"][0].as_py(), np.sum(table["kinds"].to_pylist(), axis=0, dtype=np.int64).tolist()
            *grams, total = received(table["grams"], n + 1)
            grams, total = distinct_grams(grams, total)
            contexts, keys = gram_keys(grams)
            files, order = SharedArrays(folder), np.argsort(keys)
            once = total[order] == 1
            files.write_keys(f"once{n}-{s}", keys[order[once]])
            files.write_keys(f"often{n}-{s}", keys[order[~once]])
            files.write_numbers(f"often{n}-count-{s}", total[order[~once]])
            contexts, *sums = grouped_sums(
                contexts, total, *((total == i).astype(np.int64) for i in (1, 2)), (total > 2).astype(np.int64))
            lone = sums[0] == 1
            files.write_keys(f"lone{n}-{s}", contexts[lone])
            files.write_keys(f"context{n}-{s}", contexts[~lone])
            for label, values in zip(CONTEXT, sums, strict=True):
                files.write_numbers(f"context{n}-{label}-{s}", values[~lone])
            shorter, before = distinct_grams([*grams[: n - 2], grams[-1]], np.ones_like(total))
            shard = home(shorter[0], gram_keys(shorter)[0], shards) if n > 2 else (shorter[0] - 1) % shards
            rows = list(by_shard(shard, [*shorter, before], [*kinds, *_times(total)]))
            return pa.Table.from_pylist(rows, schema=SENT)

        return store

    def store_words(table: pa.Table) -> pa.Table:
        """Store after how many different words each word of a shard stands."""
        s, kinds = table["shard"][0].as_py(), np.sum(table["kinds"].to_pylist(), axis=0, dtype=np.int64).tolist()
        words, follows = received(table["grams"], 2)
        keys, follows = grouped_sums(mix(words.astype(np.uint64)), follows)
        files = SharedArrays(folder)
        files.write_keys(f"follows-{s}", keys)
        files.write_numbers(f"follows-count-{s}", follows)
        return pa.Table.from_pylist([{"counted": [int(follows.sum()), int((follows > 2).sum()), *kinds, *_times(follows)]}],
                                    schema=pa.schema([("counted", pa.list_(pa.int64()))]))

    grams = texts.mapInArrow(count, _SENT)
    for n in range(order, 1, -1):
        grams = every_shard(grams, shards, n + 1, 4 * (order - n)).groupBy("shard").applyInArrow(storing(n), _SENT)
    rows = every_shard(grams, shards, 2, 4 * (order - 1)).groupBy("shard").applyInArrow(store_words, "counted array<long>")
    total = [r[0] for r in rows.select(F.posexplode("counted")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").select("sum").collect()]
    kinds = [total[i: i + 4] for i in range(4 * order - 2, 0, -4)]  # of words, pairs, and so on
    return NgramModel(vocabulary, order, total[0], tuple(tuple(discounts(k)) for k in kinds), (*kinds[0][:2], total[1]))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every text. A null text is an end mark alone."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 4_000_000):
            found = model.score(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], names=["doc_id", *found])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
