"""Landing of plan fetches: keep one valid document per (snapshot run, plan), quarantine the rest.

Valid documents are written partitioned by ``snapshot_date`` with dynamic
partition overwrite, so reloading one run replaces that run's folder only.
Invalid fetches go to a quarantine table with the reason they failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.json import json_is_object
from strata.plans.documents import latest_valid_documents
from strata.sources.files import read_snapshot, sink_dated_snapshot

LANDED_COLUMNS = ["snapshot_date", "plan_id", "fetched_at", "document"]
QUARANTINE_COLUMNS = ["snapshot_date", "plan_id", "fetched_at", "http_status", "reason"]


def rejection_reason(status: str = "http_status", document: str = "document") -> F.Column:
    """Why a fetch is unusable, or null when it is valid."""
    st, doc = F.col(status), F.col(document)
    return (F.when(st.isNull() | (st != 200), F.lit("http_status"))
            .when(doc.isNull(), F.lit("null_document"))
            .when(~json_is_object(doc), F.lit("unparsable_document")))


def _runs(documents: DataFrame, snapshot_dates: Sequence[str] | None) -> DataFrame:
    if snapshot_dates is None:
        return documents
    return documents.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in snapshot_dates]))


def quarantined_fetches(documents: DataFrame, snapshot_dates: Sequence[str] | None = None) -> DataFrame:
    rows = _runs(documents, snapshot_dates).withColumn("reason", rejection_reason())
    return rows.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def land_plan_documents(documents: DataFrame, target: str, quarantine: str,
                        snapshot_dates: Sequence[str] | None = None) -> None:
    """Write the chosen document of every (run, plan) under ``target`` and the rejects under ``quarantine``.

    The snapshot dates present in the load are replaced in both, also where no row is left.
    """
    valid = latest_valid_documents(documents, list(snapshot_dates) if snapshot_dates else None)
    dates = _runs(documents, snapshot_dates).select("snapshot_date")
    sink_dated_snapshot(valid.select(*LANDED_COLUMNS), target, dates=dates)
    sink_dated_snapshot(quarantined_fetches(documents, snapshot_dates), quarantine, dates=dates)


def read_landed_documents(spark, target: str, snapshot_dates: Sequence[str] | None = None) -> DataFrame:
    df = read_snapshot(spark, target)
    return _runs(df, snapshot_dates).select(*LANDED_COLUMNS)


# DuckDB SQL over the landed tables: the chosen valid document of every (run, plan).
LAND_PLAN_DOCUMENTS_SQL = """
SELECT snapshot_date, plan_id, fetched_at, document FROM plan_documents
WHERE http_status = 200 AND json_valid(document) AND json_type(document) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, plan_id ORDER BY fetched_at DESC, document DESC) = 1
"""
