"""Select documents that resemble a target text by importance resampling.

Two generative models, one of the target text and one of all text, give each
hashed word and word pair a probability. A document's importance is the ratio
of the two models for its n-grams. Adding Gumbel noise to the log-importance
and keeping the k largest draws k documents without replacement, each with a
chance in proportion to its importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import hash_spans, hash_words, in_pieces, span_starts
from strata.session import work_root

BUCKETS = 10_000


def hashed_ngrams(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the number of the text it is in."""
    words, bounds = hash_words(texts)
    own = np.repeat(np.arange(len(texts)), np.diff(bounds))
    inside = span_starts(bounds, 2, len(words))
    pairs = hash_spans(words, 2)[inside]
    return (np.concatenate([words, pairs]) % np.uint64(buckets)).astype(np.int64), \
        np.concatenate([own, own[: len(inside)][inside]])


def count_ngrams(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in the column ``text``. Tasks add up their own rows, so little is sent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in in_pieces(batches, "text"):
            total += np.bincount(hashed_ngrams(batch.column(0), buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Each bucket's log-probability in the target text less that in the raw text."""
    def log_share(n: np.ndarray) -> np.ndarray:
        return np.log((n + smoothing) / (n.sum() + smoothing * len(n)))

    return log_share(target) - log_share(raw)


def weigh_documents(docs: DataFrame, ratios: np.ndarray, seed: int = 11) -> DataFrame:
    """doc_id, log_importance, and draw: the log-importance plus noise that depends on doc_id and seed."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            buckets, own = hashed_ngrams(batch.column(1), len(ratios))
            weights = np.bincount(own, weights=ratios[buckets], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], names=["doc_id", "log_importance"])

    uniform = (F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64) + 0.5) * (1 - 2e-16) + 1e-16
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_importance double").withColumn(
        "draw", F.col("log_importance") - F.log(-F.log(uniform)))


def kth_largest(table: DataFrame, column: str, k: int, bins: int = 4096) -> float | None:
    """The kth largest value of a column of finite doubles; None if there are at most k rows.

    Each pass counts rows in bins of the range that holds the answer, so only
    counts reach the driver.
    """
    row = table.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).first()
    if row["n"] <= k or k < 1:
        return None
    low, high, above = row["low"], row["high"], 0
    while low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = table.where(F.col(column).between(low, high)).groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for b in sorted(inside.collect(), key=lambda r: -r["bin"]):
            if above + b["n"] >= k:
                low, high = b["low"], b["high"]
                break
            above += b["n"]
    return high


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """Draw ``share`` of the documents by importance: doc_id, log_importance and draw of those selected.

    ``docs`` has doc_id and text, ``target`` has text. A null or empty text has
    importance 1 (log 0). Rows that tie with the last one drawn are kept too,
    so repeated rows stay together.
    """
    work_root(docs.sparkSession)
    ratios = log_ratios(count_ngrams(target), count_ngrams(docs))
    drawn = weigh_documents(docs, ratios, seed).checkpoint()
    k = round(share * drawn.count())
    if k < 1:
        return drawn.limit(0)
    least = kth_largest(drawn, "draw", k)
    return drawn if least is None else drawn.where(F.col("draw") >= least)
