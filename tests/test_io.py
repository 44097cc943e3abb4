"""Sinks and sources: exact round trips, partition-scoped overwrites and upsert laws."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import bag
from strata import jobs
from strata.plans import staging
from strata.plans.landed import Landed
from strata.sources import files


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows: Cyrillic, quotes, commas, newlines, edge spaces, an empty string and a null.
    rows = [(1, "Математика, \"основы\"", 7, '[{"item": {"id": 1}}]', " lead and trail ", "2023-09-05 10:00:00.123456"),
            (2, "line one\nline two", None, "[]", "", "2023-09-05 10:00:00"),
            (2, "line one\nline two", None, "[]", "", "2023-09-05 10:00:00")]
    schema = "id bigint, title string, discipline_code bigint, prerequisites string, outcomes string, ts string"
    df = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.to_timestamp("ts")).drop("ts")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    files.sink_csv(df, path)
    back = files.scan_csv(spark, path, df.schema)
    expected = df.withColumn("outcomes", F.when(F.col("outcomes") != "", F.col("outcomes")))
    assert bag(back.collect()) == bag(expected.collect())


def test_csv_export_of_markup(spark, data_root):
    folder = str(data_root / "sf0.01")
    back = jobs.csv_export_roundtrip(spark, folder)
    src = Landed(spark, folder).course_markup
    src = src.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in src.dtypes])
    assert bag(back.collect()) == bag(src.collect())


def test_jsonl_export_equals_plans(spark, data_root):
    folder = str(data_root / "sf0.01")
    assert bag(jobs.export_plans_jsonl(spark, folder).collect()) == bag(jobs.extract_plans(spark, folder).collect())


def test_entity_folder_loads_every_table(spark, data_root):
    got = {r.table_name: (r.found, r.rows) for r in jobs.load_entity_folder(spark, str(data_root / "sf0.01")).collect()}
    assert len(got) == 13 and all(found for found, _ in got.values())
    missing, report = files.scan_table_folder(spark, tempfile.mkdtemp(), {"blocks": "id bigint"})[::-1]
    assert missing == ["blocks"] and report == {}


def test_dated_snapshot_replaces_only_loaded_dates(spark):
    path = tempfile.mkdtemp(prefix="dated-") + "/t"
    day = F.to_date(F.col("d"))
    first = spark.createDataFrame([("2023-01-01", 1), ("2023-01-02", 2)], "d string, v int").select(
        day.alias("snapshot_date"), "v")
    files.sink_dated_snapshot(first, path)
    again = spark.createDataFrame([("2023-01-02", 3)], "d string, v int").select(day.alias("snapshot_date"), "v")
    files.sink_dated_snapshot(again, path)
    got = sorted((str(r.snapshot_date), r.v) for r in files.read_snapshot(spark, path).collect())
    assert got == [("2023-01-01", 1), ("2023-01-02", 3)]


def test_json_document_file_becomes_rows(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # Made-up documents keyed by plan id.
    with open(os.path.join(folder, "all.json"), "w", encoding="utf-8") as fh:
        json.dump({"7": {"id": 7, "title": "а"}, "3": {"id": 3}}, fh, ensure_ascii=False)
    rows = files.scan_json_documents(spark, folder).orderBy("position").collect()
    assert [r.key for r in rows] == ["7", "3"]
    assert json.loads(rows[0].document)["title"] == "а"


def test_markup_upsert_is_idempotent(spark, data_root):
    landed = Landed(spark, str(data_root / "odd"))
    once = staging.stage_markup(landed.course_markup)
    twice = staging.stage_markup(landed.course_markup, once)
    assert bag(once.collect()) == bag(twice.collect())
    tools = staging.stage_assessment_tools(landed.assessment_tools)
    assert bag(staging.stage_assessment_tools(landed.assessment_tools, tools).collect()) == bag(tools.collect())


def test_table_store_never_overwrites_a_read_table(spark):
    store = files.TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    v1 = store.write("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    v2 = store.write("t", v1.withColumn("v", F.lit("b")))
    assert [r.v for r in v2.collect()] == ["b"] and store.path("t").endswith("v=2")


def test_table_store_skips_a_half_written_version(spark, tmp_path):
    store = files.TableStore(spark, str(tmp_path / "store"))
    store.write("t", spark.createDataFrame([(1,)], "id int"))
    (tmp_path / "store" / "t" / "v=2").mkdir()  # a write that stopped before committing
    assert store.path("t").endswith("v=1")
    store.write("t", spark.createDataFrame([(2,)], "id int"))
    assert store.path("t").endswith("v=3") and [r.id for r in store.read("t").collect()] == [2]


def test_appended_loads_leave_earlier_files_alone(spark, data_root):
    folder, root = str(data_root / "sf0.001"), tempfile.mkdtemp(prefix="append-")
    store = files.TableStore(spark, root)

    def written():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}

    first = bag(jobs.stage_plan_isu(spark, folder, store=store, load_id="1").collect())
    before = written()
    both = bag(jobs.stage_plan_isu(spark, folder, store=store, load_id="2").collect())
    assert first and both == bag([*first.elements(), *first.elements()])
    assert before.items() <= written().items()
    assert bag(jobs.stage_plan_isu(spark, folder, store=store, load_id="2").collect()) == both


def test_a_small_load_writes_only_its_buckets(spark, tmp_path):
    table = files.BucketedTable(files.TableStore(spark, str(tmp_path)), "t", ["id"], buckets=16)

    def rows(pairs):
        return spark.createDataFrame(pairs, "id int, v string")

    assert table.upsert(rows([])).count() == 0
    everything = {i: "a" for i in range(500)} | {None: None}
    table.upsert(rows(list(everything.items())))
    before = table.bucket_paths()
    got = table.upsert(rows([(3, "b"), (900, None), (4, "a")]))
    assert {r.id: r.v for r in got.collect()} == everything | {3: "b", 900: None} and got.count() == 502
    after = table.bucket_paths()
    assert len(before) == 16 and 1 <= sum(before[b] != after[b] for b in before) <= 2
    table.upsert(rows([(3, "b"), (900, None), (None, None)]))
    assert table.bucket_paths() == after  # a repeated load writes nothing
    assert {r.id: r.v for r in table.read(got, version=2).collect()} == everything
    with pytest.raises(ValueError):
        files.BucketedTable(table.store, "t", ["id"], buckets=8).bucket_paths()


def test_staged_tables_keep_rows_that_a_load_lacks(spark, data_root, tmp_path):
    store = files.TableStore(spark, str(tmp_path))
    small = jobs.stage_markup(spark, str(data_root / "sf0.001"), store=store)
    first = {r.id: tuple(r) for r in small.collect()}
    second = {r.id: tuple(r) for r in staging.stage_markup(Landed(spark, str(data_root / "odd")).course_markup).collect()}
    both = jobs.stage_markup(spark, str(data_root / "odd"), store=store)
    assert {r.id: tuple(r) for r in both.collect()} == first | second
