"""Pack token sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. Of
the examples that wait, the one whose needs point most in the direction of the
room that is left goes next (the dot-product rule of vector bin packing).
Examples may be cut, so the last one fills the sequence. Tasks pack their own
rows as they stream by and hold a bounded number of waiting examples.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.text import hash_parts, in_pieces, is_space, text_bytes

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, loss_tokens long")
_NAMES = [x.split()[0] for x in SCHEMA.split(", ")]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


#: How byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A white-space character beyond ASCII, before one that is ASCII.
_WIDE_SPACE = re.compile(rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[ \t-\r]")


class WordwiseTokenizer:
    """Byte-level BPE over columns of texts that remembers the ids of the words it has met.

    BPE never joins a word with the white space after it, so a text can be cut
    there and encoded in parts. ``path`` is a rank file as tiktoken reads it.
    The JSON file of the same name lists the tokens added to the vocabulary;
    where a text holds one, it is cut there and gets that token's id.
    """

    WORDS_KEPT = 2_000_000

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        lengths = {i: len(token) for token, i in ranks.items()} | {i: len(token.encode()) for token, i in added.items()}
        self.token_bytes = np.zeros(max(lengths) + 1, dtype=np.int64)
        self.token_bytes[list(lengths)] = list(lengths.values())
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, dtype=np.uint64)  # sorted hashes; the ids are flat[first: first + count]
        self.first = self.count = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(0, dtype="<u4")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4")

    def _learn(self, words: np.ndarray, raw: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        """Encode new words. Those that open with white space can't run into each other: one call encodes them all.

        The tokens' lengths then tell them apart. A text's first word may lack that space and is encoded alone.
        """
        if not len(words):
            return
        alone = ~is_space(raw[begin])
        order = np.argsort(alone, kind="stable")
        data = raw.tobytes()
        spans = [data[a:b] for a, b in zip(begin[order].tolist(), end[order].tolist(), strict=True)]
        joined = len(spans) - int(alone.sum())
        ids = np.concatenate([self._ids(b"".join(spans[:joined]).decode()), *(self._ids(x.decode()) for x in spans[joined:])])
        upto = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum((end - begin)[order])) + 1
        count = np.diff(upto, prepend=0)
        merged = np.concatenate([self.words, words[order]])
        by_hash = np.argsort(merged, kind="stable")
        self.first = np.concatenate([self.first, upto - count + len(self.flat)])[by_hash]
        self.count = np.concatenate([self.count, count])[by_hash]
        self.words, self.flat = merged[by_hash], np.concatenate([self.flat, ids])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids, as little-endian unsigned 32-bit integers. A null text has none."""
        raw, bounds = text_bytes(texts)
        if _WIDE_SPACE.search(raw):
            return [self._ids(x or "").tobytes() for x in texts.to_pylist()]
        hashes, starts, words = hash_parts(raw, bounds)
        distinct, sample, each = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > self.WORDS_KEPT:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        self._learn(distinct[new], raw, starts[sample[new]], np.append(starts[1:], len(raw))[sample[new]])
        at = np.searchsorted(self.words, distinct)[each]
        first, own = self.first[at], self.count[at]
        after = np.concatenate([[0], np.cumsum(own)])
        out = self.flat[np.repeat(first - after[:-1], own) + np.arange(after[-1])].tobytes()
        cuts = (4 * after[words]).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


class Packer:
    """Waiting examples and the sequences made of them.

    An example is its doc_id, its ids and the number of leading ids that bear
    no loss (the prompt of an instruction; 0 for plain text).
    """

    POOL = 512

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence, self.rows = limits, first_sequence, []
        self.waiting: list[tuple[int | None, bytes, int, int]] = []  # doc_id, ids, prompt, start
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)

    def add(self, doc_id: int | None, ids: bytes, prompt: int = 0) -> None:
        start, n, full = 0, len(ids) // 4, self.limits.tokens
        while n - start >= full and self._loss(prompt, start, full) <= self.limits.loss_tokens:
            self._emit([(doc_id, ids, prompt, start, full)])
            start += full
        if start < n:
            self.waiting.append((doc_id, ids, prompt, start))
        if len(self.waiting) >= self.POOL:
            self._pack(self.POOL // 2)

    @staticmethod
    def _loss(prompt: int, start: int, length: int) -> int:
        return max(0, start + length - max(start, prompt))

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, ids, prompt, start, length in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids[4 * start: 4 * (start + length)]), len(ids) // 4,
                              self.sequence, offset, self._loss(prompt, start, length)))
            offset += length
        self.sequence += 1

    def _needs(self) -> np.ndarray:
        return np.array([(len(i) // 4 - s, 1, self._loss(p, s, len(i) // 4 - s)) for _, i, p, s in self.waiting],
                        dtype=float).reshape(-1, 3)

    def _pack(self, leave: int) -> None:
        """Fill sequences until at most ``leave`` examples wait and no full sequence can be made for sure."""
        needs = self._needs()
        alive = np.ones(len(needs), dtype=bool)
        left = len(needs)
        while left > leave:
            room, pieces = self.room.copy(), []
            while left and room[0] >= 1 and room[1] >= 1:
                fit = alive & (needs <= room).all(axis=1)
                whole = bool(fit.any())
                among = np.flatnonzero(fit if whole else alive)
                value = (needs[among] / self.room) @ (room / self.room)
                k = int(among[np.argmax(value)])
                doc_id, ids, prompt, start = self.waiting[k]
                length = int(needs[k, 0])
                if not whole:  # cut what doesn't fit; of its head, the prompt bears no loss
                    length = int(min(length, room[0], max(0, prompt - start) + room[2]))
                    if length < 1:
                        break
                pieces.append((doc_id, ids, prompt, start, length))
                room -= (length, 1, self._loss(prompt, start, length))
                if length == needs[k, 0]:
                    alive[k], left = False, left - 1
                else:
                    start += length
                    self.waiting[k] = (doc_id, ids, prompt, start)
                    rest = len(ids) // 4 - start
                    needs[k] = (rest, 1, self._loss(prompt, start, rest))
            if not left and room[0] >= 1 or 32 * room[0] > self.limits.tokens:  # out of examples, or too many segments
                self._emit_unpadded(pieces)
            else:
                self._emit(pieces)
        self.waiting = [w for w, a in zip(self.waiting, alive, strict=True) if a]

    def _emit_unpadded(self, pieces: list[tuple]) -> None:
        """Lay tokens that don't fill a sequence out in sequences whose lengths are powers of two, which need no padding."""
        left = sum(p[4] for p in pieces)
        while left:
            size = room = 1 << (left.bit_length() - 1)
            row = []
            while room:
                doc_id, ids, prompt, start, length = pieces.pop(0)
                used = min(room, length)
                row.append((doc_id, ids, prompt, start, used))
                room -= used
                if used < length:
                    pieces.insert(0, (doc_id, ids, prompt, start + used, length - used))
            self._emit(row)
            left -= size

    def finish(self) -> None:
        if self.waiting:
            self._pack(0)

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 8)],
                                          names=_NAMES)


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), end_id: int = 1,
                   prompt_column: str | None = None) -> DataFrame:
    """Tokenise and pack documents. One row per piece of a document.

    Reads doc_id and text, and if named a column with the number of leading
    tokens that bear no loss. ``end_id`` closes each document. Returns where a
    piece lies in its document (start, length) and in its sequence (offset).
    A null text is empty and leaves the closing id alone; repeated rows are
    packed each on their own. Sequence ids are unique, not consecutive.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordwiseTokenizer(tokenizer_path)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        for batch in in_pieces(batches, "text", 6_000_000):
            prompts = batch.column(2).to_pylist() if prompt_column else [0] * batch.num_rows
            for doc_id, ids, prompt in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), prompts, strict=True):
                packer.add(doc_id, ids + end, max(0, prompt or 0))
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text", *[prompt_column] * bool(prompt_column)).mapInArrow(pack, SCHEMA)
