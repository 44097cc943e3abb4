"""Remove passages that repeat an earlier document.

Windows of consecutive words are counted across all documents to confirm which
of them recur. Documents are dealt to blocks, and each block compiles the
confirmed phrases that occur in it to one shard of an Aho-Corasick automaton.
All documents then stream through their block's shard, which locates every
occurrence; words that an earlier document already has are dropped.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from strata.llm.text import hash_parts, hash_spans, hash_words, span_starts, text_bytes

WINDOW = 13
#: Bytes of text in a block: its automaton takes some 30 times as much at most.
BLOCK_BYTES = 3_000_000
BLOCKS_A_SHARD = 8


def windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window of words, and the number of its text."""
    words, bounds = hash_words(texts)
    inside = span_starts(bounds, length, len(words))
    own = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return hash_spans(words, length)[inside], own[: len(inside)][inside]


def first_holders(block: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's distinct windows in order of hash, and the smallest doc_id that has each."""
    hashes, own = windows(block["_text"].combine_chunks(), length)
    ids = block["_id"].to_numpy()[own]
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    at = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[at], np.minimum.reduceat(ids, at) if len(at) else ids[:0]


def by_shard(hashes: np.ndarray, ids: np.ndarray, shards: int) -> list[np.ndarray]:
    """For each shard, the rows of its windows: by doc_id, so that ids are sent as runs."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    order = np.lexsort((ids, shard))
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    return [order[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _seven(hashes: np.ndarray) -> bytes:
    """56 bits of each hash; the shard fixes the rest closely enough."""
    return (hashes >> np.uint64(8)).view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _send_windows(block: pa.Table, length: int, shards: int) -> pa.Table:
    hashes, ids = first_holders(block, length)
    rows = []
    for s, at in enumerate(by_shard(hashes, ids, shards)):
        if len(at):
            own, runs = np.unique(ids[at], return_counts=True)
            rows.append({"shard": s, "block": block["_block"][0].as_py(), "hashes": _seven(hashes[at]),
                         "ids": own.tobytes(), "runs": runs.astype("<u4").tobytes()})
    return pa.Table.from_pylist(rows, schema=pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("ids", pa.binary()), ("runs", pa.binary())]))


def _find_earlier(shard: pa.Table) -> pa.Table:
    """For each block one bit per window that it sent: whether another block has it in an earlier document."""
    parts = [np.frombuffer(h, np.uint8).reshape(-1, 7) for h in shard["hashes"].to_pylist()]
    sizes = [len(p) for p in parts]
    wide = np.zeros((sum(sizes), 8), np.uint8)
    wide[:, :7] = np.concatenate(parts)
    hashes = wide.view("<u8").ravel()
    ids = np.concatenate([np.repeat(np.frombuffer(i, np.int64), np.frombuffer(r, "<u4"))
                          for i, r in zip(shard["ids"].to_pylist(), shard["runs"].to_pylist(), strict=True)])
    order = np.argsort(hashes)
    at = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    least = np.repeat(np.minimum.reduceat(ids[order], at), np.diff(at, append=len(ids)))
    earlier = np.zeros(len(ids), bool)
    earlier[order] = least < ids[order]
    cuts = np.cumsum([0, *sizes])
    return pa.table({"_block": shard["block"], "shard": shard["shard"],
                     "earlier": pa.array([np.packbits(earlier[a:b]).tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})


def spoken(text: bytes) -> tuple[str, np.ndarray]:
    """The words with one space around each, a character per byte, and where each space is."""
    line = b" %b " % b" ".join(text.split())
    return line.decode("latin-1"), np.flatnonzero(np.frombuffer(line, np.uint8) == 32)


def compile_phrases(lines: list[tuple[str, np.ndarray]], marks: list[tuple[np.ndarray, np.ndarray]], length: int):
    """An automaton of the phrases that cover all marked windows; each knows the first document that has it.

    ``marks`` gives, per text, the numbers of its marked windows and their first
    holders. Every ``length``-th window of a run covers the same words as all of them.
    """
    import ahocorasick

    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    for (line, spaces), (at, first) in zip(lines, marks, strict=True):
        start = 0
        for end in np.flatnonzero(np.diff(at, append=-1) != 1).tolist():
            for i in {*range(start, end, length), end}:
                phrase = line[spaces[at[i]]: spaces[at[i] + length] + 1]
                automaton.add_word(phrase, (int(first[i]), len(phrase)))
            start = end + 1
    automaton.make_automaton()
    return automaton


def _remove(block: pa.Table, replies: pa.Table, length: int, shards: int) -> pa.Table:
    """Drop repeated words from a block's documents."""
    texts, ids = block["_text"].combine_chunks(), block["_id"].to_numpy()
    hashes, first = first_holders(block, length)
    rows = by_shard(hashes, first, shards)
    first = first.copy()
    for s, bits in zip(replies["shard"].to_pylist(), replies["earlier"].to_pylist(), strict=True):
        earlier = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(rows[s])).astype(bool)
        first[rows[s][earlier]] = np.iinfo(np.int64).min  # an earlier document elsewhere
    found, own = windows(texts, length)
    holder = first[np.searchsorted(hashes, found)]
    repeated = holder < ids[own]
    cuts = np.searchsorted(own, np.arange(len(texts) + 1))
    number = np.arange(len(own)) - cuts[own]  # of the window in its text
    marks = [(number[a:b][repeated[a:b]], holder[a:b][repeated[a:b]]) for a, b in zip(cuts, cuts[1:], strict=False)]
    raw, bounds = text_bytes(texts)
    data = [raw[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
    kept, removed = texts.to_pylist(), np.zeros(len(texts), np.int64)
    lines = list(map(spoken, data))
    if repeated.any():
        automaton = compile_phrases(lines, marks, length)
        for i, (line, spaces) in enumerate(lines):
            change = np.zeros(len(spaces), np.int64)
            ends = [(end, size) for end, (holder_id, size) in automaton.iter(line) if holder_id < ids[i]]
            if ends:
                at = np.searchsorted(spaces, [end - size + 1 for end, size in ends])
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed[i] = gone.sum()
                kept[i] = _without(data[i], gone)
    n_words = np.array([len(line.strip()) and len(spaces) - 1 for line, spaces in lines], np.int64)
    return block.drop_columns(["_block", "_text", "_id"]).append_column("_kept", pa.array(kept, pa.string())).append_column(
        "n_words", pa.array(n_words)).append_column("n_removed", pa.array(removed))


def _without(text: bytes, gone: np.ndarray) -> str:
    """The text without some of its words; each word that stays keeps the white space before it."""
    raw = np.frombuffer(text, np.uint8)
    _, starts, _ = hash_parts(raw, np.array([0, len(raw)]))
    keep = np.append(~gone, [False] * (len(starts) - len(gone)))  # white space at the end is a part without a word
    turns = np.flatnonzero(np.diff(keep, prepend=False, append=False))
    edges = np.append(starts, len(raw))[turns].tolist()
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode().strip(" \t\n\v\f\r")


def remove_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """All columns of ``docs`` with repeated words removed from text, and n_words and n_removed.

    A word goes if it lies in a window of ``length`` words that also starts in
    a document with a smaller doc_id. What stays keeps its white space, except
    at the ends of a text that lost words. A null text has no words and stays
    null; rows with equal doc_id don't count as earlier than each other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    shards = max(1, math.ceil(blocks / BLOCKS_A_SHARD))
    placed = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("_block"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_id"),
        F.coalesce("text", F.lit("")).alias("_text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"),
                                                            F.col("text").isNull().alias("_none")).alias("_row"))

    def ordered(table: pa.Table) -> pa.Table:
        return table.sort_by([("_id", "ascending"), ("_text", "ascending")]).combine_chunks()

    sent = placed.groupBy("_block").applyInArrow(
        lambda t: _send_windows(ordered(t), length, shards), "shard int, block int, hashes binary, ids binary, runs binary")
    replies = sent.groupBy("shard").applyInArrow(_find_earlier, "_block int, shard int, earlier binary")
    result = StructType([placed.schema["_row"]]).add("_kept", StringType()).add("n_words", LongType()).add("n_removed", LongType())
    done = placed.groupBy("_block").cogroup(replies.groupBy("_block")).applyInArrow(
        lambda t, r: _remove(ordered(t), r, length, shards), result)
    columns = [F.when(~F.col("_row._none"), F.col("_kept")).alias(c) if c == "text" else F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    return done.select(*columns, "n_words", "n_removed")
