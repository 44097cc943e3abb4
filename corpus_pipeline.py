"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before it kept, and
the folder with the other tables. All but the last return documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import curriculum, near_copies, packing, repeated_phrases, toxicity
from strata.llm.groups import number_rows, row_key, unused_name
from strata.llm.jobs import tokenizer_file
from strata.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is below one half. The score is learned from the labelled ones among them."""
    model = toxicity.fit_labelled(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = unused_name(docs, "toxicity")
    return toxicity.score_documents(docs, model, *docs.columns, result=score).where(F.col(score) < 0.5).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies (80 % of shingles shared), that with the smallest id.

    Rows are told apart by all their values, so copies with equal or missing ids go as well. Texts without words stay.
    """
    keyed = docs.select("doc_id", "text", row_key(docs).alias("_row"))
    groups = near_copies.near_copy_groups(keyed.select(F.col("_row").alias("doc_id"), "text"), percent=80)
    named = groups.withColumnRenamed("doc_id", "_row").join(keyed.select("_row", "doc_id").distinct(), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "n_shingles")).alias("_first"))
    return number_rows(docs).join(first.select("_first._row", "_first.n_shingles"), "_row").where(
        "_copy = 1 or n_shingles = 0").select("_doc.*")


def drop_repeated_phrases(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has. n_chars follows the text."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]) if len(docs.columns) > 2 else F.lit(None)
    kept = repeated_phrases.remove_repeats(docs.select("doc_id", "text", others.alias("others"))).select(
        *[F.col(c if c in ("doc_id", "text") else f"others.`{c}`") for c in docs.columns])
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, in training order. One that its source's target cuts is taken whole."""
    plan = curriculum.plan_curriculum(docs.select("doc_id", "source", "text", row_key(docs).alias("_row")), row="_row")
    turns = plan.groupBy("_row").agg(F.collect_list(F.array_compact(F.array("position", "repeat_position"))).alias("_turns"))
    return number_rows(docs).join(turns, "_row").withColumn("_turn", F.explode(F.element_at("_turns", F.col("_copy")))).orderBy(
        "_turn", "_doc.doc_id", "_row").select("_doc.*")


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows of Parquet files in the order in which they were written, which readers don't keep. Others stay as they are."""
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    part = F.regexp_extract(file, r"part-(\d+)", 1).try_cast("long")
    try:
        placed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), part.alias("_part"),
                             file.alias("_file"), row.alias("_at"))
    except AnalysisException:  # not read from files
        return docs
    order = ["_part", "_file", "_at"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("_doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, which follow each other in training order."""
    return packing.pack_documents(in_written_order(docs), tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("drop_repeated_phrases", drop_repeated_phrases),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
