"""Type-2 history laws on small snapshots built here, and the plan history over the real runs."""

import pytest
from pyspark.sql import functions as F

from comparing import bag
from strata import jobs
from strata.operators.scd import scd_as_of, scd_extend, scd_from_snapshots, scd_init, scd_merge
from strata.sources.files import TableStore

SCHEMA = "id int, v string, n array<int>"


def snap(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def merged(spark, runs, match):
    hist = scd_init(snap(spark, runs[0][1]), runs[0][0])
    for day, rows in runs[1:]:
        hist = scd_merge(hist, snap(spark, rows), ["id"], day, match=match)
    return hist


RUNS = [
    ("2023-01-01", [(1, "a", [1]), (2, "x", None), (3, "gone", [])]),
    ("2023-02-01", [(1, "b", [1]), (2, "x", None)]),
    ("2023-03-01", [(1, "a", [1]), (2, "x", None), (3, "gone", [])]),
]


def versions(df):
    return sorted((r.id, r.v, str(r.effective_date)[:10], r.status) for r in df.collect())


def test_current_mode_a_b_a_gives_three_versions(spark):
    got = versions(merged(spark, RUNS, "current"))
    assert got == [(1, "a", "2023-01-01", False), (1, "a", "2023-03-01", True), (1, "b", "2023-02-01", False),
                   (2, "x", "2023-01-01", True), (3, "gone", "2023-01-01", True)]


def test_history_mode_keeps_b_current(spark):
    got = versions(merged(spark, RUNS, "history"))
    assert got == [(1, "a", "2023-01-01", False), (1, "b", "2023-02-01", True), (2, "x", "2023-01-01", True),
                   (3, "gone", "2023-01-01", True)]


def test_deleted_key_loses_status_and_merge_is_idempotent(spark):
    hist = merged(spark, RUNS[:2], "current")
    assert [r.status for r in hist.where("id = 3").collect()] == [False]
    again = scd_merge(hist, snap(spark, RUNS[1][1]), ["id"], "2023-02-01")
    assert versions(again) == versions(hist)


def test_bulk_merge_equals_run_by_run(spark):
    rows = [(day, *r) for day, rs in RUNS for r in rs]
    runs = spark.createDataFrame(rows, "d string, " + SCHEMA).withColumn("d", F.to_date("d"))
    for match in ("current", "history"):
        bulk = scd_from_snapshots(runs, ["id"], "d", match=match)
        assert versions(bulk) == versions(merged(spark, RUNS, match))


def test_as_of_picks_version_in_force(spark):
    hist = merged(spark, RUNS, "current")
    got = sorted((r.id, r.v) for r in scd_as_of(hist, ["id"], "2023-02-15").collect())
    assert got == [(1, "b"), (2, "x"), (3, "gone")]
    assert scd_as_of(hist, ["id"], "2022-12-31").count() == 0


def test_plan_history_laws(spark, data_root):
    folder = str(data_root / "sf0.01")
    hist = jobs.scd_merge_plans(spark, folder)
    assert hist.groupBy("id").agg(F.count_if("status").alias("n")).where("n > 1").count() == 0
    last = jobs.extract_plans(spark, folder, "2023-11-21")
    current = hist.where("status").drop("effective_date", "status")
    assert bag(current.collect()) == bag(last.collect())
    assert hist.select("id", "effective_date").distinct().count() == hist.count()


def test_snapshot_diff_is_consistent_with_history(spark, data_root):
    folder = str(data_root / "sf0.01")
    diff = jobs.snapshot_diff_plans(spark, folder)
    bad = diff.where("(change = 'changed') <> (size(changed_columns) > 0)")
    assert bad.count() == 0
    changes = diff.where("change IN ('inserted', 'changed')").count()
    hist = jobs.scd_merge_plans_history_mode(spark, folder)
    first = hist.groupBy("id").agg(F.min("effective_date").alias("d"))
    assert hist.count() - first.count() <= changes


def test_history_as_of_and_init(spark, data_root):
    folder = str(data_root / "sf0.01")
    hist = jobs.scd_merge_plans(spark, folder)
    at = "2023-10-10 00:00:00"
    view = {r.id: r for r in jobs.history_as_of(spark, folder, at).collect()}
    expected = {}
    for r in hist.where(F.col("effective_date") <= F.lit(at).cast("timestamp")).collect():
        if r.id not in expected or r.effective_date > expected[r.id].effective_date:
            expected[r.id] = r
    assert {k: v.effective_date for k, v in view.items()} == {k: v.effective_date for k, v in expected.items()}
    members = {r.id for r in jobs.extract_plans(spark, folder, "2023-10-03").collect()}
    assert {k for k, v in view.items() if v.active} == members & set(view)
    assert jobs.history_as_of(spark, folder, "2023-01-01 00:00:00").count() == 0
    init = jobs.scd_init_plans(spark, folder)
    first = jobs.extract_plans(spark, folder, "2023-09-05")
    assert bag(init.drop("effective_date", "status").collect()) == bag(first.collect())
    assert {str(r.effective_date) for r in init.collect()} == {"2023-09-05 00:00:00"}


def test_state_ids_stay_stable(spark, data_root):
    from strata.plans import detail
    from strata.plans.landed import Landed

    courses = Landed(spark, str(data_root / "sf0.01")).plan_courses
    existing = spark.createDataFrame([(10, "AC", "одобрено"), (3, "XX", "ушло")], "id bigint, cop_state string, "
                                     "state_name string")
    got = {r.state_name: r.id for r in detail.dim_states(courses, existing).collect()}
    assert got["одобрено"] == 10 and got["ушло"] == 3
    assert all(v > 10 for k, v in got.items() if k not in ("одобрено", "ушло"))
    assert len(set(got.values())) == len(got)


def test_entity_history_as_of_agrees_with_plan_view(spark, data_root):
    folder = str(data_root / "sf0.01")
    at = "2023-10-10 00:00:00"
    plans = jobs.entity_history_as_of(spark, folder, "academic_plans", at)
    view = jobs.history_as_of(spark, folder, at).drop("active")
    assert bag(plans.collect()) == bag(view.collect())
    modules = jobs.entity_history_as_of(spark, folder, "modules", at)
    assert modules.groupBy("id").count().where("count > 1").count() == 0


def test_all_table_histories_agree_with_plan_history(spark, data_root):
    from strata.plans.documents import HISTORY_KEYS
    from strata.plans.history import entity_histories
    from strata.plans.landed import Landed

    folder = str(data_root / "sf0.01")
    tables = entity_histories(Landed(spark, folder).plan_documents)
    assert bag(tables["academic_plans"].collect()) == bag(jobs.scd_merge_plans(spark, folder).collect())
    for name, hist in tables.items():
        keys = HISTORY_KEYS[name]
        assert hist.groupBy(*keys).agg(F.count_if("status").alias("n")).where("n > 1").count() == 0, name
    latest_modules = tables["modules"].where("status").drop("effective_date", "status")
    assert latest_modules.exceptAll(jobs.extract_modules(spark, folder)).count() == 0


def test_merge_refuses_an_older_time(spark):
    hist = merged(spark, RUNS, "current")
    with pytest.raises(ValueError):
        scd_merge(hist, snap(spark, RUNS[0][1]), ["id"], "2023-02-15")


@pytest.mark.parametrize("match", ["current", "history"])
def test_adding_later_runs_equals_building_anew(spark, match):
    rows = spark.createDataFrame([(day, *r) for day, rs in RUNS for r in rs], "d string, " + SCHEMA).withColumn("d", F.to_date("d"))
    whole = versions(scd_from_snapshots(rows, ["id"], "d", match=match))
    for since in ("2023-01-01", "2023-02-01"):
        start = scd_from_snapshots(rows.where(F.col("d") <= since), ["id"], "d", match=match)
        later = rows.where(F.col("d") > since)
        more = scd_extend(start, later, ["id"], "d", since, match)
        assert versions(more) == whole
        assert versions(scd_extend(more, later, ["id"], "d", since, match)) == whole  # as after a stop


def test_a_merge_reads_only_new_runs(spark, data_root, tmp_path):
    from strata.plans.history import entity_histories, merge_new_runs
    from strata.plans.landed import Landed

    docs = Landed(spark, str(data_root / "sf0.001")).plan_documents
    days = sorted(r.snapshot_date for r in docs.select("snapshot_date").distinct().collect())
    store = TableStore(spark, str(tmp_path / "store"))
    merge_new_runs(docs.where(F.col("snapshot_date") < days[-1]), store)
    newest = docs.where(F.col("snapshot_date") == days[-1])
    got = merge_new_runs(newest, store)  # the earlier documents are not there to be read
    for name, whole in entity_histories(docs).items():
        assert bag(got[name].collect()) == bag(whole.collect()), name
    path = store.path("modules")
    merge_new_runs(docs, store)
    assert store.path("modules") == path  # no new run, nothing written
