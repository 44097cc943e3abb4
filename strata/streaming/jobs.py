"""Continuous loads: plan fetches landed as they arrive, assessment tools upserted, plan history kept current.

Sources are read with ``readStream`` and a declared schema. Each micro-batch
only adds its own rows (``strata.streaming.upsert``), and the winning row of a
key is picked when a table is read. So the result does not depend on arrival
order, and a stop and restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import pick_per_key
from strata.plans.documents import PLAN_COLUMNS, parse_plans
from strata.plans.history import history_from_parsed
from strata.plans.landed import LANDED_SCHEMAS
from strata.plans.landing import LANDED_COLUMNS, QUARANTINE_COLUMNS, rejection_reason
from strata.plans.staging import latest_tool_rows, latest_tools
from strata.session import settle
from strata.sources.files import TableStore, is_file
from strata.streaming.upsert import AppendedTable, replace_batch_partition, run_available

DOCUMENTS = "snapshot_date date, plan_id bigint, fetched_at timestamp, document string"


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of Parquet files, with its declared schema.

    ``source`` is a folder of Parquet files; when it names a single file, its
    folder is watched for files of that name.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


# ------------------------------------------------------------------ document landing


def documents_table(spark: SparkSession, root: str) -> AppendedTable:
    return AppendedTable(TableStore(spark, root), "documents", DOCUMENTS, ["snapshot_date"])


def read_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid document of every (run, plan) that has arrived (ties: the greatest text)."""
    return pick_per_key(documents_table(spark, root).read(), ["snapshot_date", "plan_id"],
                        [F.col("fetched_at"), F.col("document")]).select(*LANDED_COLUMNS)


def land_documents_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Land one micro-batch: valid fetches are added to the documents, the others quarantined with a reason."""
    judged = batch.withColumn("reason", rejection_reason())
    documents_table(batch.sparkSession, root).add(judged.where("reason is null").select(*LANDED_COLUMNS))
    replace_batch_partition(judged.where("reason is not null").select(*QUARANTINE_COLUMNS), f"{root}/quarantine", batch_id)


def stream_document_landing(spark: SparkSession, source: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every fetch that has arrived under ``root``; returns the landed documents."""
    stream = read_stream(spark, source, "plan_documents", max_files_per_trigger)
    run_available(stream, lambda df, i: land_documents_batch(df, i, root), checkpoint)
    return read_landed_documents(spark, root)


# ------------------------------------------------------------------ assessment tools


def tools_table(spark: SparkSession, root: str) -> AppendedTable:
    return AppendedTable(TableStore(spark, root), "tools", LANDED_SCHEMAS["assessment_tools"])


def stream_tool_upsert(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed tool page that has arrived; returns the current tools table."""
    stream = read_stream(spark, source, "assessment_tools", max_files_per_trigger)
    tools = tools_table(spark, root)
    run_available(stream, lambda df, _: tools.add(df), checkpoint)
    return latest_tools(tools.read())


# ------------------------------------------------------------------ plan history


def parsed_fetches(documents: DataFrame) -> DataFrame:
    """The plan row of every landed fetch, with what decides which fetch wins."""
    order = ["fetched_at", "text_hash"]
    return parse_plans(documents.withColumn("text_hash", F.xxhash64("document")), *order).select(
        "snapshot_date", "plan_id", *order, *PLAN_COLUMNS)


def plan_rows_table(spark: SparkSession, root: str) -> AppendedTable:
    schema = parsed_fetches(spark.createDataFrame([], DOCUMENTS)).schema
    return AppendedTable(TableStore(spark, root), "plan_rows", schema, ["snapshot_date"])


def history_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Land one micro-batch, and add the plan rows of its valid fetches, so that no document is parsed again."""
    land_documents_batch(batch, batch_id, root)
    valid = batch.where(rejection_reason().isNull())
    plan_rows_table(batch.sparkSession, root).add(parsed_fetches(valid))


def winning_plan_rows(spark: SparkSession, root: str) -> DataFrame:
    """The plan row of the winning fetch of every (run, plan).

    Rows hold a hash of their document, not its text. Where different texts
    share the latest time, the greatest text wins, and only those are parsed again.
    """
    rows = plan_rows_table(spark, root).read()
    fields = [c for c in rows.columns if c not in ("snapshot_date", "plan_id")]
    best = settle(rows.groupBy("snapshot_date", "plan_id").agg(
        F.max(F.struct(*fields)).alias("_row"),
        F.max(F.struct("fetched_at", F.bitwise_not("text_hash").alias("turned"))).alias("_least")))
    tied = F.col("_row.text_hash") != F.bitwise_not(F.col("_least.turned"))
    found = best.where(~tied).select("snapshot_date", "plan_id", "_row.*")
    again = best.where(tied).select(F.col("snapshot_date").alias("_run"), F.col("plan_id").alias("_plan"))
    if again.isEmpty():
        return found
    same = F.col("snapshot_date").eqNullSafe(F.col("_run")) & F.col("plan_id").eqNullSafe(F.col("_plan"))
    texts = documents_table(spark, root).read().join(again, same, "left_semi")
    return found.unionByName(parsed_fetches(pick_per_key(texts, ["snapshot_date", "plan_id"],
                                                         [F.col("fetched_at"), F.col("document")])))


def stream_plan_history(spark: SparkSession, source: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every fetch that has arrived; returns the history of all plans over all snapshot runs."""
    stream = read_stream(spark, source, "plan_documents", max_files_per_trigger)
    run_available(stream, lambda df, i: history_batch(df, i, root), checkpoint)
    return history_from_parsed(winning_plan_rows(spark, root))


# ------------------------------------------------------------------ compaction


def compact(spark: SparkSession, root: str) -> None:
    """Rewrite the tables that streams keep under ``root`` with the winning row of each key alone.

    Later reads get cheaper; results stay the same. Run it now and then, while no stream writes there.
    """
    winners = {plan_rows_table: lambda _: winning_plan_rows(spark, root), tools_table: latest_tool_rows,
               documents_table: lambda _: read_landed_documents(spark, root)}
    for table_of, pick in winners.items():
        table = table_of(spark, root)
        if table.store.exists(table.name):
            table.replace(pick(table.read()))
