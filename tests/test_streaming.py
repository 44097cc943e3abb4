"""Streams fed in pieces, out of order and across a restart end with the batch results."""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from comparing import bag
from strata import jobs
from strata.streaming import jobs as streams


def split_into_files(src, dest, parts, reverse):
    rows = pq.read_table(src)
    n = rows.num_rows
    order = list(range(n))[::-1] if reverse else list(range(n))
    chunks = [order[i::parts] for i in range(parts)]
    for i, idx in enumerate(chunks):
        pq.write_table(rows.take(idx), f"{dest}/part-{i:03d}.parquet")


@pytest.mark.parametrize("reverse", [False, True])
def test_document_landing_survives_restart(spark, data_root, reverse):
    folder = data_root / "sf0.01"
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    rows = pq.read_table(f"{folder}/plan_documents.parquet")
    half = rows.num_rows // 2
    order = list(range(rows.num_rows))[::-1] if reverse else list(range(rows.num_rows))
    pq.write_table(rows.take(order[:half]), f"{src}/part-000.parquet")
    streams.stream_document_landing(spark, src, out, f"{out}/_ck", max_files_per_trigger=1)
    pq.write_table(rows.take(order[half:]), f"{src}/part-001.parquet")
    streams.stream_document_landing(spark, src, out, f"{out}/_ck", max_files_per_trigger=1)
    again = streams.stream_document_landing(spark, src, out, f"{out}/_ck")
    expected = jobs.land_plan_documents(spark, str(folder))
    assert bag(again.collect()) == bag(expected.collect())


def test_tool_upsert_in_pieces(spark, data_root):
    folder = data_root / "sf0.01"
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    split_into_files(f"{folder}/assessment_tools.parquet", src, 3, reverse=True)
    got = streams.stream_tool_upsert(spark, src, out, f"{out}/_ck", max_files_per_trigger=1)
    expected = jobs.stage_assessment_tools(spark, str(folder))
    assert bag(got.collect()) == bag(expected.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_plan_history_stream_places_late_fetches(spark, data_root, name):
    folder = data_root / name
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    split_into_files(f"{folder}/plan_documents.parquet", src, 3, reverse=True)
    got = streams.stream_plan_history(spark, src, out, f"{out}/_ck", max_files_per_trigger=1)
    expected = jobs.scd_merge_plans(spark, str(folder))
    assert bag(got.collect()) == bag(expected.collect())


def test_plan_history_stream_survives_restart(spark, data_root):
    folder = data_root / "odd"
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    rows = pq.read_table(f"{folder}/plan_documents.parquet")
    order = list(range(rows.num_rows))[::-1]
    third = rows.num_rows // 3
    pq.write_table(rows.take(order[:third]), f"{src}/part-000.parquet")
    streams.stream_plan_history(spark, src, out, f"{out}/_ck")
    pq.write_table(rows.take(order[third:2 * third]), f"{src}/part-001.parquet")
    pq.write_table(rows.take(order[2 * third:]), f"{src}/part-002.parquet")
    streams.stream_plan_history(spark, src, out, f"{out}/_ck", max_files_per_trigger=1)
    got = streams.stream_plan_history(spark, src, out, f"{out}/_ck")
    expected = jobs.scd_merge_plans(spark, str(folder))
    assert bag(got.collect()) == bag(expected.collect())


def test_replayed_batch_changes_nothing(spark, data_root):
    from strata.plans.landed import Landed

    out = tempfile.mkdtemp(prefix="out-")
    docs = Landed(spark, str(data_root / "odd")).plan_documents
    first, second = docs.randomSplit([0.5, 0.5], seed=7)
    streams.land_documents_batch(first, 0, out)
    streams.land_documents_batch(second, 1, out)
    expected = bag(jobs.land_plan_documents(spark, str(data_root / "odd")).collect())
    assert bag(streams.read_landed_documents(spark, out).collect()) == expected
    streams.land_documents_batch(second, 1, out)
    assert bag(streams.read_landed_documents(spark, out).collect()) == expected


SCHEMA = "plan_id long, snapshot_date string, fetched_at string, http_status int, document string"


def write_fetches(spark, path, rows):
    """Plan fetches made up for the test: (plan_id, run, hour, document)."""
    table = spark.createDataFrame([(p, run, f"{run} {hour:02}:00:00", 200, doc) for p, run, hour, doc in rows], SCHEMA)
    table = table.withColumns({"snapshot_date": table.snapshot_date.cast("date"), "fetched_at": table.fetched_at.cast("timestamp")})
    table.coalesce(1).write.mode("append").parquet(path)


FIRST = [(1, "2024-01-01", 1, '{"id": 10, "year": 2020}'), (2, "2024-01-01", 1, '{"id": 20, "year": 2020}'),
         (3, "2024-01-01", 1, '{"id": 30, "year": 2020}')]
# Later, plan 1 turns out to have another id, and plan 2 has a second text of the same hour.
SECOND = [(1, "2024-01-01", 2, '{"id": 11, "year": 2020}'), (2, "2024-01-01", 1, '{"id": 20, "year": 2021}'),
          (3, "2024-01-02", 1, '{"id": 30, "year": 2022}')]
HISTORY = [(11, 2020, "2024-01-01", False), (20, 2021, "2024-01-01", False), (30, 2020, "2024-01-01", False),
           (30, 2022, "2024-01-02", True)]


def versions(history):
    return sorted((r.id, r.year, str(r.effective_date.date()), r.status) for r in history.collect())


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_history_is_right_after_a_stop_between_any_writes(spark, monkeypatch, stop_after):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    write_fetches(spark, src, FIRST)
    streams.stream_plan_history(spark, src, out, f"{out}/_ck")
    write_fetches(spark, src, SECOND)
    done = []

    def stopping(write):
        def step(*args):
            if len(done) == stop_after:
                raise RuntimeError("stopped for the test")
            write(*args)
            done.append(write)
        return step

    with monkeypatch.context() as patch:
        patch.setattr(streams.AppendedTable, "add", stopping(streams.AppendedTable.add))
        patch.setattr(streams, "replace_batch_partition", stopping(streams.replace_batch_partition))
        with pytest.raises(Exception, match="stopped for the test"):
            streams.stream_plan_history(spark, src, out, f"{out}/_ck")
    assert versions(streams.stream_plan_history(spark, src, out, f"{out}/_ck")) == HISTORY


def test_batches_leave_earlier_files_alone_and_compaction_keeps_results(spark):
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")

    def files():
        return {p: p.stat().st_mtime_ns for p in Path(out).glob("*/v=*/**/*.parquet")}

    write_fetches(spark, src, FIRST)
    streams.stream_plan_history(spark, src, out, f"{out}/_ck")
    before = files()
    write_fetches(spark, src, SECOND)
    streams.stream_plan_history(spark, src, out, f"{out}/_ck")
    assert before and before.items() < files().items()
    streams.compact(spark, out)
    assert streams.documents_table(spark, out).read().count() == 4
    write_fetches(spark, src, [(2, "2024-01-01", 1, '{"id": 20, "year": 1999}')])
    assert versions(streams.stream_plan_history(spark, src, out, f"{out}/_ck")) == HISTORY
