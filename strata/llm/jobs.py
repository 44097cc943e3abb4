"""Jobs over landed tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    credentials,
    curriculum,
    fingerprints,
    main_text,
    manifest,
    near_copies,
    ngram_model,
    packing,
    repeated_phrases,
    resample,
    toxicity,
    vector_file,
    whitening,
)


#: The model of good text is counted over at most so many labelled documents; their ids alone are broadcast.
TARGET_ROWS = 50_000


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_file())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product of whole components, of every fiftieth vector."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", vector_file.whole_components(F.col("embedding")).alias("parts"))
    return vector_file.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the training mix takes, in training order."""
    return curriculum.plan_curriculum(_read(spark, folder, "documents"))


def remainder(doc_id: str, parts: int) -> Column:
    """A fixed split of documents: the checksum of the id's digits, modulo the number of parts."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of them. ``held_out`` is null without a doc_id."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    model = toxicity.fit_labelled(docs, labels.where(remainder("doc_id", 5) != 0))
    return toxicity.score_documents(docs, model, "doc_id").select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_pages(_read(spark, folder, "pages"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and of an edited copy, and how alike they are."""
    return fingerprints.fingerprint_edits(_read(spark, folder, "documents"))


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their importance for the text that labels call good, as many as the labels call good."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels").where("quality in (0, 1)")
    good = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(TARGET_ROWS).distinct()
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample.resample(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"), share)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies.near_copy_groups(_read(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of word triples trained on nine tenths of them.

    Documents without a doc_id are scored but not learned from; their ``held_out`` is null.
    """
    docs = _read(spark, folder, "documents")
    model = ngram_model.train(docs.where(remainder("doc_id", 10) != 0))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", (remainder("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def remove_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the words that stay."""
    done = repeated_phrases.remove_repeats(_read(spark, folder, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def verify_documents(docs: DataFrame) -> DataFrame:
    """Prove every document's place in a hash tree by language, and whether ``received_text`` is still its text."""
    record = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    hashed = docs.withColumn("leaf", manifest.record_hash(*record, F.col("text"))).withColumn("received", F.when(
        F.col("text").eqNullSafe(F.col("received_text")), F.col("leaf")).otherwise(manifest.record_hash(*record, F.col("received_text"))))
    return manifest.prove_records(hashed, "lang", "doc_id", "leaf", "received").select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 uncorrelated components of variance one for every vector, fitted on all of them."""
    parts = F.transform(vector_file.whole_components(F.col("embedding"), 64), lambda x: x + 1_000_000)
    vectors = _read(spark, folder, "embeddings").select("vec_id", parts.alias("x"))
    model = whitening.fit_whitening(vectors, "x")
    kept = min(32, len(model.sums))
    explained = model.variances[:kept] / (model.total_variance or float("nan"))
    n, sums = F.lit(model.count).cast("long"), F.lit([int(s) for s in model.sums]).cast("array<long>")
    # null where the number is too large for a long
    distances = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(distances, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    # the deviation is worked out once for each vector, before its components become rows
    return whitening.whiten(vectors, "x", model, kept).select("vec_id", deviation.alias("deviation"), "whitened").select(
        "vec_id", n.alias("n"), "deviation", F.posexplode_outer("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.nanvl(F.get(F.lit(explained.tolist()).cast("array<double>"), F.col("at")), F.lit(None)).alias("explained"),
        F.lit(whitening.identity_error(vectors, "x", model, kept)).cast("double").alias("identity_error"))


def scan_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, and how many of each known form."""
    found = credentials.find_credentials(_read(spark, folder, "documents"), "doc_id")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *(of(kind) for kind in credentials.KNOWN), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
