"""Find near copies with a chosen-path similarity join.

A document is the set of its distinct word shingles, and a sketch holds the
smallest hash of that set under many hash functions. In each of several
independent trees, documents start at the root and branch: the path so far
picks one or sometimes two of the sketch's entries, and a document follows its
own values there. Similar sets keep meeting, others part. The small nodes that
remain are compared exhaustively by sketch, and the groups that emerge are
checked on full shingle sets.

Documents with equal sets are joined as one class from the start, so thousands
of exact copies cost no more than one document. A node or group with more than
``MOST_TOGETHER`` members is compared in parts, see ``links_within``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import connected, whole_groups
from strata.llm.text import hash_spans, hash_words, in_pieces, mix
from strata.session import work_root

SHINGLE, SKETCH = 5, 64
TREES, DEPTH = 8, 3
MOST_TOGETHER = 4096
#: Sketches of 64 entries estimate a similarity of 0.85 with a standard error of 0.045.
SLACK = 0.16

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, length: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's set of shingles as sorted hashes. A text of fewer words has one shingle, one without words none."""
    words, bounds = hash_words(texts, fold=True)
    spans = hash_spans(words, length)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= length:
            yield np.unique(spans[a: b - length + 1])
        elif b > a:
            yield hash_spans(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield words[:0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the set's hashes under each hash function (32 bits each)."""
    least = np.full(SKETCH, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[at: at + 2048, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(16)).astype(np.uint32)


def describe_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two sums that name the set, and its sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            sizes, names, more, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                names.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                more.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)))
                sketches.append(sketch(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(more, pa.int64()),
                 pa.array(sketches, pa.binary())], names=["doc_id", "n_shingles", "key_a", "key_b", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, key_a long, key_b long, sketch binary")


def tree_nodes(sketches: np.ndarray, similarity: float, trees: int = TREES, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The nodes that documents reach in all trees, and the row of the document in each.

    A node splits on one entry of the sketch, and on a second with a
    probability that makes 1 / similarity on average: two documents at the
    threshold then share one child per shared node, as long as a tree may grow.
    """
    rows = np.tile(np.arange(len(sketches)), trees)
    path = mix(np.repeat(np.arange(1, trees + 1).astype(np.uint64), len(sketches)))
    second = np.uint64(int((1 / similarity - 1) * 2**64))
    for _ in range(depth):
        choices = mix(path)
        more = mix(path ^ np.uint64(0x5851F42D4C957F2D)) < second
        entry = np.concatenate([choices, (choices >> np.uint64(20))[more]]) % np.uint64(SKETCH)
        rows, path = np.concatenate([rows, rows[more]]), np.concatenate([path, path[more]])
        path = mix(path * np.uint64(0x9E3779B97F4A7C15) + (entry << np.uint64(32)) + sketches[rows, entry.astype(np.int64)])
    return path, rows


def links_within(members: DataFrame, key: str, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that ``compare`` finds between members of the same group, for groups of any size.

    ``compare`` takes rows of key, part and doc_id and compares all that share
    a key and a part. A group of up to ``MOST_TOGETHER`` members is one part. A
    larger one is first dealt to parts that all hold its smallest member, which
    joins a tight group in linear work. Members that stay apart from the
    smallest are then compared with the whole group, block by block, so no two
    members go uncompared unless links already join them.
    """
    groups = members.groupBy(key).agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1").checkpoint()
    parts = F.ceil(F.col("n") / MOST_TOGETHER)
    dealt = members.join(groups, key).withColumn("part", F.explode(
        F.when(F.col("doc_id") == F.col("least"), F.sequence(F.lit(0).cast("long"), parts - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("doc_id", key), parts)))))
    links = compare(dealt.select(key, "part", "doc_id")).distinct().checkpoint()
    large = groups.where(F.col("n") > MOST_TOGETHER)
    if large.isEmpty():
        return links
    reached = connected(links)
    apart = (members.join(large, key).join(reached.toDF("least", "home"), "least", "left")
             .join(reached.toDF("doc_id", "reach"), "doc_id", "left")
             .where(F.coalesce("reach", "doc_id") != F.coalesce("home", "least")).select(key, "doc_id").checkpoint())
    half = MOST_TOGETHER // 2
    blocks = apart.groupBy(key).agg(F.ceil(F.count("*") / half).alias("rows")).join(large, key).select(
        key, "rows", F.ceil(F.col("n") / half).alias("columns"))
    row, column = (F.pmod(F.xxhash64("doc_id", key), F.col(c)) for c in ("rows", "columns"))
    across = apart.join(blocks, key).select(key, "doc_id", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda c: row * F.col("columns") + c)).alias("part"))
    down = members.join(blocks, key).select(key, "doc_id", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda r: r * F.col("columns") + column)).alias("part"))
    return links.union(compare(across.union(down).distinct().select(key, "part", "doc_id"))).distinct()


def linked_roots(n: int, matches) -> np.ndarray:
    """For each of n members, the first member it is linked with, directly or through others.

    ``matches(i, rest)`` says which members of ``rest`` link with i. A member
    that has been reached is not compared again, so a tight group takes about
    one comparison per member.
    """
    roots, rest = np.arange(n), np.arange(n)
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            found = matches(queue.pop(), rest)
            roots[rest[found]] = root
            queue += rest[found].tolist()
            rest = rest[~found]
    return roots


def _edges(ids: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    joined = roots != np.arange(len(roots))
    return ids[joined], ids[roots[joined]]


def _edge_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def candidate_edges(sketched: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between documents whose sketches look similar enough, from all nodes of all trees."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketches = np.stack([np.frombuffer(s, np.uint32) for s in batch.column(1).to_pylist()])
                nodes, rows = tree_nodes(sketches, similarity)
                yield pa.RecordBatch.from_arrays([pa.array(nodes.view(np.int64)), batch.column(0).take(pa.array(rows))],
                                                 names=["node", "doc_id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = (similarity - SLACK) * SKETCH
        for table, bounds in whole_groups(batches, "node", "part"):
            ids, found = table["doc_id"].to_numpy(), []
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = sketches[a:b]
                roots = linked_roots(b - a, lambda i, rest, own=own: (own[rest] == own[i]).sum(axis=1) >= least)
                found.append(_edges(ids[a:b], roots))
            yield _edge_batch(found)

    nodes = sketched.select("doc_id", "sketch").mapInArrow(branch, "node long, doc_id long").distinct()
    return links_within(nodes, "node", lambda dealt: dealt.join(sketched.select("doc_id", "sketch"), "doc_id").repartition(
        "node", "part").sortWithinPartitions("node", "part", "doc_id").mapInArrow(compare, "a long, b long"))


class SetComparer:
    """Exact overlaps between one set and many, through lists of the sets that hold each shingle."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        self.listed = np.zeros(0, dtype=np.int64)

    def _list(self, rest: np.ndarray) -> None:
        terms = np.concatenate([self.sets[i] for i in rest])
        order = np.argsort(terms, kind="stable")
        self.terms, self.holders = terms[order], np.repeat(rest, self.sizes[rest])[order]
        self.listed = rest

    def __call__(self, i: int, rest: np.ndarray) -> np.ndarray:
        if not len(self.listed) or 2 * len(rest) < len(self.listed):
            self._list(rest)
        a, b = (np.searchsorted(self.terms, self.sets[i], side=s) for s in ("left", "right"))
        n = b - a
        at = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self.holders[at], minlength=len(self.sets))[rest]
        return 100 * shared >= self.percent * (self.sizes[i] + self.sizes[rest] - shared)


def confirmed_edges(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within groups (id, component), checked on full shingle sets."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "component", "part"):
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = table.slice(a, b - a)
                sets = [s for piece in in_pieces(own.select(["text"]).combine_chunks().to_batches(), "text")
                        for s in shingle_sets(piece.column(0))]
                found.append(_edges(own["doc_id"].to_numpy(), linked_roots(b - a, SetComparer(sets, percent))))
            yield _edge_batch(found)

    texts = docs.select("doc_id", "text")
    return links_within(groups.withColumnRenamed("id", "doc_id"), "component", lambda dealt: texts.join(
        dealt, "doc_id").repartition("component", "part").sortWithinPartitions("component", "part", "doc_id").mapInArrow(
        confirm, "a long, b long"))


def near_copy_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near copies that each document is in: doc_id, n_shingles, component_id, kept.

    Documents are linked if their shared shingles are at least ``percent`` % of
    all shingles of both; component_id is the smallest doc_id that links lead
    to, and only that document is kept. Null and empty texts, and those of
    white space alone, have no shingles and stay by themselves, as do rows
    without a doc_id. Rows with equal doc_id count as one document that has all
    their links.
    """
    work_root(docs.sparkSession)
    nameless = docs.where("doc_id is null")
    docs = docs.where("doc_id is not null")
    described = describe_sets(docs).checkpoint()
    key = ["n_shingles", "key_a", "key_b"]
    classes = described.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.min_by("sketch", "doc_id").alias("sketch")).checkpoint()
    loose = connected(candidate_edges(classes.select(F.col("first").alias("doc_id"), "sketch"), percent / 100))
    links = connected(confirmed_edges(docs, loose, percent))
    found = classes.join(links, classes["first"] == links["id"], "left").select(
        *key, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "doc_id")
    return described.drop("sketch").join(found, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    ).union(describe_sets(nameless).select("doc_id", "n_shingles", "doc_id", F.lit(True)))
