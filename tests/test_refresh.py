"""New data, repeated loads and changed payloads lead to the right tables within one session."""

import json
import tempfile
from datetime import date, datetime

import pytest

from strata import jobs
from strata.functions.json import json_is_object
from strata.operators.scd import scd_init, scd_merge
from strata.plans.field_rules import check_entity_rules
from strata.plans.landing import land_plan_documents, read_landed_documents
from strata.sources.files import read_snapshot

FETCH = "plan_id bigint, snapshot_date date, fetched_at timestamp, http_status int, document string"


def fetch(plan: int, day: int, document: str | None, status: int = 200):
    return plan, date(2023, 9, day), datetime(2023, 9, day), status, document


def plan(i: int, year: int) -> str:
    """A plan document made up for the test."""
    return json.dumps({"id": i, "year": year})


def test_a_new_run_shows_in_the_same_session(spark):
    folder = tempfile.mkdtemp(prefix="refresh-")
    first = [fetch(1, 5, plan(1, 2020))]
    spark.createDataFrame(first, FETCH).coalesce(1).write.parquet(f"{folder}/plan_documents.parquet")
    assert jobs.scd_merge_plans(spark, folder).count() == 1
    spark.createDataFrame([fetch(1, 6, plan(1, 2021))], FETCH).coalesce(1).write.mode("append").parquet(
        f"{folder}/plan_documents.parquet")
    assert sorted((r.year, r.status) for r in jobs.scd_merge_plans(spark, folder).collect()) == [(2020, False), (2021, True)]
    assert [r.change for r in jobs.snapshot_diff_plans(spark, folder).collect()] == ["changed"]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_only_whole_objects_are_valid(spark):
    texts = ['{"a":1}', ' {"a":[{}]}\n', '{"a":1}x', '{"a":1}{', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1}]x', '{"a":1},0]', '{"a":', "[1]", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_is_object("t").alias("ok")).collect()
    assert [r.ok for r in rows] == [True] * 2 + [False] * 9


def test_reloading_a_date_replaces_it_in_both_tables(spark):
    root = tempfile.mkdtemp(prefix="landing-")

    def load(rows):
        land_plan_documents(spark.createDataFrame(rows, FETCH), f"{root}/good", f"{root}/bad")
        return (sorted(r.plan_id for r in read_landed_documents(spark, f"{root}/good").collect()),
                sorted(r.plan_id for r in read_snapshot(spark, f"{root}/bad").collect()))

    assert load([fetch(1, 5, plan(1, 2020)), fetch(2, 5, None, 500), fetch(3, 6, plan(3, 2020))]) == ([1, 3], [2])
    assert load([fetch(1, 5, plan(1, 2020)), fetch(2, 5, plan(2, 2020))]) == ([1, 2, 3], [])
    assert load([fetch(1, 5, "{", 200)]) == ([3], [1])


HISTORY = "id int, part int, name string, extra string"


def test_merge_on_the_same_date_leaves_one_current_version(spark):
    start = scd_init(spark.createDataFrame([(1, None, "a", "x"), (2, 1, "b", "y")], HISTORY), "2023-01-01")
    changed = spark.createDataFrame([(1, None, "c"), (2, 1, "b")], "id int, part int, name string")
    out = scd_merge(start, changed, ["id", "part"], "2023-01-01").collect()
    assert sorted((r.id, r.part, r.name, r.extra, r.status) for r in out) == [(1, None, "c", "x", True), (2, 1, "b", "y", True)]


def test_merge_keeps_null_keys_and_columns_that_the_snapshot_lacks(spark):
    start = scd_init(spark.createDataFrame([(1, None, "a", "x")], HISTORY), "2023-01-01")
    changed = spark.createDataFrame([(1, None, "c")], "id int, part int, name string")
    for match in ("current", "history"):
        out = scd_merge(start, changed, ["id", "part"], "2023-01-02", match=match).collect()
        assert sorted((r.name, r.extra, r.status) for r in out) == [("a", "x", False), ("c", "x", True)]


def test_merge_refuses_an_older_time_given_as_a_column(spark):
    from pyspark.sql import functions as F

    start = scd_init(spark.createDataFrame([(1, 1, "a", "x")], HISTORY), "2023-01-02")
    with pytest.raises(ValueError):
        scd_merge(start, start.drop("effective_date", "status"), ["id"], F.lit("2023-01-01"))


def test_rules_count_missing_and_disallowed_values(spark):
    tables = {
        "fields_of_study": spark.createDataFrame(
            [(1, "09.03.01", "bachelor"), (2, "9.3.1", None), (None, None, "doctor")], "id int, number string, qualification string"),
        "academic_plans_in_field_of_study": spark.createDataFrame([(1, 2017), (2, 2018), (3, None)], "id int, year int")}
    got = {(r.table_name, r.field, r.rule): r.violations for r in check_entity_rules(tables).collect()}
    assert got == {
        ("fields_of_study", "id", "required"): 1, ("fields_of_study", "number", "required"): 1,
        ("fields_of_study", "number", "allowed"): 1, ("fields_of_study", "qualification", "allowed"): 1,
        ("academic_plans_in_field_of_study", "id", "required"): 0, ("academic_plans_in_field_of_study", "year", "required"): 1,
        ("academic_plans_in_field_of_study", "year", "allowed"): 1}


def test_history_files_show_each_run_as_it_stood(spark, tmp_path):
    rows = [fetch(1, 5, plan(1, 2020)), fetch(2, 5, plan(2, 2020)), fetch(2, 6, plan(2, 2021)),
            fetch(1, 7, plan(1, 2020)), fetch(2, 7, plan(2, 2021))]
    spark.createDataFrame(rows, FETCH).write.parquet(f"{tmp_path}/plan_documents.parquet")

    def saved(**chosen):
        out = jobs.dated_history_files(spark, str(tmp_path), target=f"{tmp_path}/files", **chosen).collect()
        return sorted((r.file_name[-10:], r.id, r.effective_date, r.status) for r in out)

    a, b = "2023-09-05 00:00:00", "2023-09-06 00:00:00"
    expected = [("05_09_2023", 1, a, True), ("05_09_2023", 2, a, True),
                ("06_09_2023", 1, a, False), ("06_09_2023", 2, a, False), ("06_09_2023", 2, b, True),
                ("07_09_2023", 1, a, True), ("07_09_2023", 2, a, False), ("07_09_2023", 2, b, True)]
    assert saved() == expected
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "files").rglob("*.csv")}
    assert saved(snapshot_dates=["2023-09-06"]) == expected
    kept = [p for p in files if p.exists() and p.stat().st_mtime_ns == files[p]]
    assert {p.parent.name[-10:] for p in files} - {p.parent.name[-10:] for p in kept} == {"06_09_2023"}
