"""The daily warehouse refresh: staging loads, then dimensions, histories and bridges, then every mart.

Each step writes one table as a new version in a :class:`TableStore` and then
records a marker for the run. Running the same ``run_id`` again after a stop
skips the steps already marked and reads their tables back, so a refresh
resumes instead of starting over; a half-written version is never marked, so
it is never read. The marker names the version, so a resumed run reads its own
tables even if another run has written newer ones. Histories merge into their
previous version, which stays intact until the new one is complete; upserted
tables write only the buckets that change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.relational import union_by_name
from strata.plans import detail, marts, staging
from strata.plans.landed import Landed
from strata.sources.files import BucketedTable, TableStore


@dataclass
class Step:
    table: str
    layer: str
    build: Callable[["Refresh"], DataFrame]
    appends: bool = False
    upserts_by: tuple[str, ...] = ()


class Refresh:
    """One run of the refresh: the landed tables, the store, and the tables written so far."""

    def __init__(self, spark: SparkSession, landed: Landed, store: TableStore, as_of):
        self.spark, self.landed, self.store, self.as_of = spark, landed, store, as_of
        self.written: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        return self.written[table] if table in self.written else self.store.read(table)

    def previous(self, table: str) -> DataFrame | None:
        return self.store.read_or_none(table)


def _mart_inputs(r: Refresh) -> dict:
    return {"plans": r["dim_plan_descriptions"], "pairs": detail.course_plan_pairs(r.landed.plan_courses),
            "courses": r["courses_history"].where(F.col("status")), "markup": r["dim_course_markup"]}


STEPS = [
    Step("stg_course_lists", "staging", lambda r: staging.stage_course_lists(r.landed.plan_courses)),
    Step("stg_unit_courses", "staging", lambda r: staging.stage_unit_courses(r.landed.unit_courses)),
    Step("stg_plan_detail", "staging", lambda r: staging.stage_plan_detail(r.landed.plan_courses,
                                                                         r.landed.plan_details)),
    Step("stg_plan_descriptions", "staging", lambda r: staging.stage_plan_descriptions(
        r.landed.plan_courses, r.landed.plan_descriptions), upserts_by=("id",)),
    Step("stg_plan_isu", "staging", lambda r: staging.stage_plan_isu(r.landed.plan_courses, r.landed.plan_descriptions),
         appends=True),
    Step("stg_markup", "staging", lambda r: staging.stage_markup(r.landed.course_markup), upserts_by=("id",)),
    Step("stg_assessment_tools", "staging", lambda r: staging.stage_assessment_tools(r.landed.assessment_tools),
         upserts_by=("id",)),
    Step("stg_course_detail", "staging", lambda r: staging.stage_course_detail(r.landed.course_details)),
    Step("stg_courses_by_year", "staging", lambda r: staging.stage_courses_by_year(r.landed.year_courses)),
    Step("dim_editors", "dimension", lambda r: detail.dim_editors(r.landed.plan_details, r.previous("dim_editors"))),
    Step("dim_states", "dimension", lambda r: detail.dim_states(r.landed.plan_courses, r.previous("dim_states"))),
    Step("dim_units", "dimension", lambda r: detail.dim_units(r["stg_unit_courses"])),
    Step("dim_plan_descriptions", "dimension", lambda r: detail.dim_plan_descriptions(r.landed.plan_descriptions,
                                                                                    r.landed.levels)),
    Step("dim_course_markup", "dimension", lambda r: detail.dim_course_markup(r.landed.course_markup)),
    Step("plans_history", "history", lambda r: detail.dim_plans_scd(r.landed.plan_details, r.previous("plans_history"),
                                                                    r.as_of)),
    Step("courses_history", "history", lambda r: detail.dim_courses_scd(
        r.landed.plan_courses, r["stg_unit_courses"], r.previous("courses_history"), r.as_of)),
    Step("bridge_plan_editor", "bridge", lambda r: detail.bridge_plan_editor(r.landed.plan_details)),
    Step("bridge_course_plan", "bridge", lambda r: detail.bridge_course_plan(r.landed.plan_courses)),
    Step("mart_plan_editors", "mart", lambda r: marts.mart_plan_editors(
        r["plans_history"], r["bridge_plan_editor"], r["dim_editors"], r["dim_units"])),
    Step("mart_course_plans", "mart", lambda r: marts.mart_course_plans(
        r["courses_history"], r["dim_units"], r["bridge_course_plan"], r["plans_history"])),
    Step("mart_plan_status_counts", "mart", lambda r: marts.mart_plan_status_counts(
        **{k: v for k, v in _mart_inputs(r).items() if k != "markup"}, levels=r.landed.levels,
        unit_courses=r["stg_unit_courses"])),
    Step("mart_course_status", "mart", lambda r: marts.mart_course_status(
        _mart_inputs(r)["courses"], r["stg_unit_courses"], r.landed.course_editors)),
    Step("mart_office_report", "mart", lambda r: marts.mart_office_report(
        unit_courses=r["stg_unit_courses"], course_editors=r.landed.course_editors, **_mart_inputs(r))),
    Step("mart_online_courses", "mart", lambda r: marts.mart_online_courses(
        r.landed.online_courses, _mart_inputs(r)["courses"], _mart_inputs(r)["pairs"], _mart_inputs(r)["plans"])),
    Step("mart_evaluation_tools", "mart", lambda r: marts.mart_evaluation_tools(
        levels=r.landed.levels, unit_courses=r["stg_unit_courses"], course_editors=r.landed.course_editors,
        tools=r["stg_assessment_tools"], **_mart_inputs(r))),
    Step("mart_courses_by_year", "mart", lambda r: marts.mart_courses_by_year(r["stg_courses_by_year"],
                                                                              r["stg_course_detail"])),
]


def _mark(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def warehouse_refresh(spark: SparkSession, landed: Landed, root: str, run_id: str, as_of=None,
                      stop_after: str | None = None) -> DataFrame:
    """Run (or resume) refresh ``run_id``; returns one row per table: layer, status and rows.

    ``stop_after`` ends the run after the named step, as a stop would.
    """
    store = TableStore(spark, root)
    refresh = Refresh(spark, landed, store, as_of)
    report = []
    for step in STEPS:
        marker = f"_runs/{run_id}/{step.table}"
        done = store.versions(marker, complete_only=False)
        keyed = BucketedTable(store, step.table, step.upserts_by) if step.upserts_by else None
        if done:
            df = keyed.read(step.build(refresh), done[-1]) if keyed else store.read(step.table, done[-1])
            status = "resumed"
        else:
            built = step.build(refresh)
            if keyed:
                df = keyed.upsert(built)
            else:
                df = store.append(step.table, built, run_id) if step.appends else store.write(step.table, built)
            status = "written"
            _mark(spark, f"{store.root}/{marker}/v={store.versions(step.table)[-1]}")
        refresh.written[step.table] = df
        report.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step.layer).alias("layer"), F.lit(step.table).alias("table_name"), F.lit(status).alias("status"),
            "rows"))
        if step.table == stop_after:
            break
    return union_by_name(*report)
