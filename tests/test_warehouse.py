"""The daily refresh resumes after a stop and gives the same tables as an uninterrupted run."""

import tempfile

from comparing import bag
from strata import jobs
from strata.plans.warehouse import STEPS
from strata.sources.files import TableStore


def test_refresh_resumes_after_stop(spark, data_root):
    folder = str(data_root / "sf0.01")
    root = tempfile.mkdtemp(prefix="wh-")
    first = jobs.warehouse_refresh(spark, folder, root, "run1", stop_after="dim_units")
    assert {r.table_name for r in first.collect()} == {s.table for s in STEPS[:[s.table for s in STEPS].index("dim_units") + 1]}
    resumed = {r.table_name: r.status for r in jobs.warehouse_refresh(spark, folder, root, "run1").collect()}
    assert resumed["dim_units"] == "resumed" and resumed["mart_course_status"] == "written"
    assert len(resumed) == len(STEPS)
    clean_root = tempfile.mkdtemp(prefix="wh-")
    jobs.warehouse_refresh(spark, folder, clean_root, "run1")
    for table in ("mart_plan_editors", "mart_course_plans", "mart_evaluation_tools"):
        a = TableStore(spark, root).read(table).collect()
        b = TableStore(spark, clean_root).read(table).collect()
        assert bag(a) == bag(b)


def test_second_day_merges_histories(spark, data_root):
    folder = str(data_root / "sf0.01")
    root = tempfile.mkdtemp(prefix="wh-")
    jobs.warehouse_refresh(spark, folder, root, "day1", as_of="2024-01-01 00:00:00")
    jobs.warehouse_refresh(spark, folder, root, "day2", as_of="2024-01-02 00:00:00")
    store = TableStore(spark, root)
    hist = store.read("plans_history")
    assert hist.where("effective_date > '2024-01-01'").count() == 0
    states = store.read("dim_states")
    assert states.select("state_name").distinct().count() == states.count()


def test_a_resumed_run_reads_its_own_tables(spark, data_root, tmp_path):
    def counts(folder, run):
        report = jobs.warehouse_refresh(spark, str(data_root / folder), str(tmp_path), run, stop_after="stg_markup")
        return {r.table_name: (r.status, r.rows) for r in report.collect() if r.table_name != "stg_plan_isu"}

    first = counts("sf0.001", "monday")
    other = counts("odd", "tuesday")
    assert {t: n for t, (_, n) in first.items()} != {t: n for t, (_, n) in other.items()}
    assert counts("sf0.001", "monday") == {t: ("resumed", n) for t, (_, n) in first.items()}
