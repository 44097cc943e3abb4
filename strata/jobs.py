"""Runnable jobs: each takes a session and the folder of landed tables and returns its result.

A job reads the landed Parquet tables of ``folder`` (``<folder>/<name>.parquet``)
with declared schemas, runs one load, mart, report or export, and returns a
DataFrame. Jobs whose result is a table of the warehouse write it to a
:class:`~strata.sources.files.TableStore` (a fresh one under the session's
checkpoint folder unless one is given) and return it read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.json import json_encode
from strata.functions.scalar import TIME_STAMP, date_stamp
from strata.operators import quality
from strata.operators.relational import clear_table as _clear_table
from strata.operators.relational import duplicate_rows, sample_rows, union_by_name
from strata.plans import detail, documents, field_rules, history, landing, marts, reports, staging
from strata.plans.documents import ENTITY_TABLES, Shredder, latest_valid_documents, module_tree_paths as _paths
from strata.plans.landed import LIST_RESPONSES, Landed
from strata.session import scratch_path
from strata.sources import files

LATEST_RUN = "2023-11-21"
FIRST_RUN = "2023-09-05"


def _store(spark: SparkSession, name: str, store: files.TableStore | None) -> files.TableStore:
    return store if store is not None else files.TableStore(spark, scratch_path(spark, name))


def _shredder(spark: SparkSession, folder: str, snapshot_date: str, persist_parents: bool = True) -> Shredder:
    chosen = latest_valid_documents(Landed(spark, folder).plan_documents, [snapshot_date])
    return Shredder(chosen, persist_parents=persist_parents)


# ------------------------------------------------------------------ staging loads


def stage_course_lists(spark, folder, store=None):
    st = _store(spark, "stage_course_lists", store)
    return st.write("course_lists", staging.stage_course_lists(Landed(spark, folder).plan_courses))


def stage_unit_courses(spark, folder, store=None):
    st = _store(spark, "stage_unit_courses", store)
    return st.write("unit_courses", staging.stage_unit_courses(Landed(spark, folder).unit_courses))


def stage_course_detail(spark, folder, store=None):
    st = _store(spark, "stage_course_detail", store)
    return st.write("course_detail", staging.stage_course_detail(Landed(spark, folder).course_details))


def stage_plan_detail(spark, folder, min_plan_id: int = 7290, store=None):
    ld = Landed(spark, folder)
    st = _store(spark, "stage_plan_detail", store)
    return st.write("plan_detail", staging.stage_plan_detail(ld.plan_courses, ld.plan_details, min_plan_id))


def stage_plan_descriptions(spark, folder, store=None):
    ld = Landed(spark, folder)
    st = _store(spark, "stage_plan_descriptions", store)
    rows = staging.stage_plan_descriptions(ld.plan_courses, ld.plan_descriptions)
    return files.BucketedTable(st, "plan_descriptions", ["id"]).upsert(rows)


def stage_plan_isu(spark, folder, one_id: int | None = None, store=None, load_id: str | None = None):
    """Append one load of plan descriptions. Running a load again under its ``load_id`` replaces only its own rows."""
    ld = Landed(spark, folder)
    st = _store(spark, "stage_plan_isu", store)
    rows = staging.stage_plan_isu(ld.plan_courses, ld.plan_descriptions, one_id)
    return st.append("plan_isu", rows, load_id or uuid.uuid4().hex).drop("load_id")


def stage_markup(spark, folder, store=None):
    st = _store(spark, "stage_markup", store)
    return files.BucketedTable(st, "markup", ["id"]).upsert(staging.stage_markup(Landed(spark, folder).course_markup))


def stage_assessment_tools(spark, folder, store=None):
    st = _store(spark, "stage_assessment_tools", store)
    rows = staging.stage_assessment_tools(Landed(spark, folder).assessment_tools)
    return files.BucketedTable(st, "assessment_tools", ["id"]).upsert(rows)


def stage_courses_by_year(spark, folder, academic_year: str = "2022/2023", store=None):
    st = _store(spark, "stage_courses_by_year", store)
    return st.write("courses_by_year", staging.stage_courses_by_year(Landed(spark, folder).year_courses,
                                                                     academic_year))


def _list_responses(spark, folder):
    return spark.read.schema(LIST_RESPONSES).parquet(f"{folder}/list_responses.parquet")


def stage_work_programs(spark, folder, store=None):
    st = _store(spark, "stage_work_programs", store)
    return st.write("work_programs", staging.stage_work_programs(_list_responses(spark, folder)))


def stage_practice(spark, folder, store=None):
    st = _store(spark, "stage_practice", store)
    return st.write("practice", staging.stage_practice(_list_responses(spark, folder)))


# ------------------------------------------------------------------ detail layer


def dim_editors(spark, folder, store=None):
    st = _store(spark, "dim_editors", store)
    return st.write("editors", detail.dim_editors(Landed(spark, folder).plan_details, st.read_or_none("editors")))


def dim_states(spark, folder, store=None):
    st = _store(spark, "dim_states", store)
    return st.write("states", detail.dim_states(Landed(spark, folder).plan_courses, st.read_or_none("states")))


def dim_units(spark, folder, store=None):
    st = _store(spark, "dim_units", store)
    return st.write("units", detail.dim_units(Landed(spark, folder).unit_courses))


def dim_plans_scd(spark, folder, as_of=None, store=None):
    st = _store(spark, "dim_plans_scd", store)
    return st.write("plans_history", detail.dim_plans_scd(Landed(spark, folder).plan_details,
                                                          st.read_or_none("plans_history"), as_of))


def dim_courses_scd(spark, folder, as_of=None, store=None):
    ld = Landed(spark, folder)
    st = _store(spark, "dim_courses_scd", store)
    return st.write("courses_history", detail.dim_courses_scd(ld.plan_courses, ld.unit_courses,
                                                              st.read_or_none("courses_history"), as_of))


def bridge_plan_editor(spark, folder, store=None):
    st = _store(spark, "bridge_plan_editor", store)
    return st.write("plan_editor", detail.bridge_plan_editor(Landed(spark, folder).plan_details))


def bridge_course_plan(spark, folder, store=None):
    st = _store(spark, "bridge_course_plan", store)
    return st.write("course_plan", detail.bridge_course_plan(Landed(spark, folder).plan_courses))


def dim_plan_descriptions(spark, folder, store=None):
    ld = Landed(spark, folder)
    st = _store(spark, "dim_plan_descriptions", store)
    return st.write("plan_descriptions", detail.dim_plan_descriptions(ld.plan_descriptions, ld.levels))


def dim_course_markup(spark, folder, store=None):
    st = _store(spark, "dim_course_markup", store)
    return st.write("course_markup", detail.dim_course_markup(Landed(spark, folder).course_markup))


# ------------------------------------------------------------------ marts


def mart_plan_editors(spark, folder, as_of=None, store=None):
    """Editors and units dimensions, plan history and bridge written, then the mart over them."""
    ld = Landed(spark, folder)
    st = _store(spark, "mart_plan_editors", store)
    editors = st.write("editors", detail.dim_editors(ld.plan_details, st.read_or_none("editors")))
    units = st.write("units", detail.dim_units(ld.unit_courses))
    plans = st.write("plans_history", detail.dim_plans_scd(ld.plan_details, st.read_or_none("plans_history"),
                                                           as_of))
    bridge = st.write("plan_editor", detail.bridge_plan_editor(ld.plan_details))
    return st.write("mart_plan_editors", marts.mart_plan_editors(plans, bridge, editors, units))


def mart_course_plans(spark, folder, as_of=None, store=None):
    ld = Landed(spark, folder)
    st = _store(spark, "mart_course_plans", store)
    out = marts.course_plans_from_landed(ld.plan_courses, ld.unit_courses, ld.plan_details, as_of)
    return st.write("mart_course_plans", out)


def mart_plan_status_counts(spark, folder, as_of=None, store=None):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld, as_of)
    st = _store(spark, "mart_plan_status_counts", store)
    return st.write("mart_plan_status_counts",
                    marts.mart_plan_status_counts(mi.plans, ld.levels, mi.pairs, mi.courses, ld.unit_courses))


def mart_course_status(spark, folder, as_of=None, store=None):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld, as_of)
    st = _store(spark, "mart_course_status", store)
    return st.write("mart_course_status", marts.mart_course_status(mi.courses, ld.unit_courses, ld.course_editors))


def mart_office_report(spark, folder, year: int = 2022, link_prefix: str = marts.DEFAULT_LINK_PREFIX, as_of=None):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld, as_of)
    return marts.mart_office_report(mi.plans, mi.pairs, mi.courses, ld.unit_courses, ld.course_editors, mi.markup,
                                    year, link_prefix)


def mart_online_courses(spark, folder, as_of=None):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld, as_of)
    return marts.mart_online_courses(ld.online_courses, mi.courses, mi.pairs, mi.plans)


def mart_evaluation_tools(spark, folder, as_of=None, distinct: bool = False, store=None):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld, as_of)
    tools = staging.stage_assessment_tools(ld.assessment_tools)
    st = _store(spark, "mart_evaluation_tools", store)
    return st.write("mart_evaluation_tools", marts.mart_evaluation_tools(
        mi.plans, ld.levels, mi.pairs, mi.courses, ld.unit_courses, ld.course_editors, mi.markup, tools, distinct))


def mart_courses_by_year(spark, folder, academic_year: str = "2022/2023", store=None):
    ld = Landed(spark, folder)
    st = _store(spark, "mart_courses_by_year", store)
    out = st.write("mart_courses_by_year", marts.courses_by_year_from_landed(ld.year_courses, ld.course_details,
                                                                             academic_year))
    return out.orderBy(F.col("ap_isu_id").asc_nulls_last())


# ------------------------------------------------------------------ audits and worklists


def audit_missing_markup(spark, folder, year: int = 2022):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld)
    return marts.audit_missing_markup(mi.markup, mi.plans, mi.pairs, year)


def worklist_missing_markup(spark, folder, year: int = 2022, exclude_state: str = "одобрено"):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld)
    return marts.worklist_missing_markup(mi.markup, mi.plans, mi.pairs, mi.courses, year, exclude_state)


def worklist_markup_refresh(spark, folder, after_year: int = 2018, exclude_state: str = "одобрено"):
    ld = Landed(spark, folder)
    mi = marts.MartInputs(ld)
    return marts.worklist_markup_refresh(mi.markup, mi.plans, mi.pairs, mi.courses, after_year, exclude_state)


def worklist_active_plans(spark, folder, below_id: int = 7256):
    ld = Landed(spark, folder)
    return marts.worklist_active_plans(ld.plan_courses, ld.plan_descriptions, below_id)


def worklist_isu_ids(spark, folder, one_id: int | None = None):
    return marts.worklist_isu_ids(Landed(spark, folder).plan_courses, one_id)


# ------------------------------------------------------------------ documents


def land_plan_documents(spark, folder, snapshot_dates: Sequence[str] | None = None, target: str | None = None):
    """Valid documents written by snapshot date (rejects quarantined), returned read back."""
    root = target or scratch_path(spark, "land_plan_documents")
    landing.land_plan_documents(Landed(spark, folder).plan_documents, f"{root}/documents", f"{root}/quarantine",
                                snapshot_dates)
    return landing.read_landed_documents(spark, f"{root}/documents", snapshot_dates)


def _extract(name: str):
    def job(spark, folder, snapshot_date: str = LATEST_RUN):
        return _shredder(spark, folder, snapshot_date, persist_parents=False).table(name)
    job.__name__ = f"extract_{name}"
    job.__doc__ = f"The {name} entity table of one snapshot run."
    return job


extract_plans = _extract("academic_plans")
extract_implementations = _extract("academic_plans_in_field_of_study")
extract_fields_of_study = _extract("fields_of_study")
extract_structural_units = _extract("structural_units")
extract_editors = _extract("editors")
extract_blocks = _extract("blocks")
extract_modules = _extract("modules")
extract_change_blocks = _extract("change_blocks_of_work_programs_in_modules")
extract_work_programs = _extract("work_programs")
extract_gia = _extract("gia")
extract_practice = _extract("practice")
extract_zuns_for_wp = _extract("zuns_for_wp")
extract_zuns_in_wp = _extract("zuns_in_wp")


def extract_all_implementations(spark, folder, snapshot_date: str = LATEST_RUN):
    """Every implementation of every plan of one snapshot run."""
    return documents.extract_all_implementations(_shredder(spark, folder, snapshot_date, persist_parents=False).plans)


def plan_curriculum(spark, folder, snapshot_date: str = LATEST_RUN):
    """Where each plan of one snapshot run lists its courses, practices and final examinations."""
    return documents.plan_curriculum(latest_valid_documents(Landed(spark, folder).plan_documents, [snapshot_date]))


def semester_load(spark, folder, snapshot_date: str = LATEST_RUN):
    """How many credit units each plan's courses carry in each semester."""
    return documents.semester_load(latest_valid_documents(Landed(spark, folder).plan_documents, [snapshot_date]))


def document_fields(spark, folder, snapshot_dates: Sequence[str] | None = None):
    """Every field that the plan documents of each run hold, so that a change of their form shows before loads drop it."""
    return documents.document_fields(latest_valid_documents(Landed(spark, folder).plan_documents, snapshot_dates))


def practice_semesters(spark, folder):
    """Each practice's credit units and evaluation tools, semester by semester."""
    return staging.practice_semesters(_list_responses(spark, folder))


def flat_plan_details(spark, folder):
    """Every implementation in the plan details, all fields of nested records as columns."""
    return staging.flat_plan_details(Landed(spark, folder).plan_details)


def saved_documents(spark, folder, target: str | None = None, snapshot_dates: Sequence[str] | None = None):
    """Valid plan documents saved as JSON files (a hundred plan ids each), read back entry by entry."""
    path = target or scratch_path(spark, "saved_documents")
    chosen = latest_valid_documents(Landed(spark, folder).plan_documents, snapshot_dates)
    files.sink_json_documents(chosen.withColumn("file_no", F.floor(F.col("plan_id") / 100)), path, "plan_id", "document",
                              ["snapshot_date", "file_no"])
    return files.scan_json_documents(spark, path).select(
        F.col("snapshot_date").cast("date"), F.col("file_no").cast("bigint"), "position",
        F.col("key").cast("bigint").alias("plan_id"), "document")


def prerequisite_coverage(spark, folder, snapshot_date: str = LATEST_RUN):
    """Whether each plan teaches what its courses require in an earlier semester."""
    markup = staging.stage_markup(Landed(spark, folder).course_markup)
    return marts.prerequisite_coverage(plan_curriculum(spark, folder, snapshot_date), markup)


def shred_plan_documents(spark, folder, snapshot_date: str = LATEST_RUN, store=None):
    """All thirteen entity tables of one run written to the store; returns (table_name, rows) per table."""
    sh = _shredder(spark, folder, snapshot_date)
    st = _store(spark, "shred_plan_documents", store)
    counts = []
    for name in ENTITY_TABLES:
        written = st.write(name, reports.with_dictionary(sh.table(name), name))
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return union_by_name(*counts)


def module_tree_paths(spark, folder, snapshot_date: str = LATEST_RUN):
    chosen = latest_valid_documents(Landed(spark, folder).plan_documents, [snapshot_date])
    return _paths(chosen)


# ------------------------------------------------------------------ history


def scd_init_plans(spark, folder, first_run: str = FIRST_RUN):
    return history.scd_init_plans(Landed(spark, folder).plan_documents, first_run)


def scd_merge_plans(spark, folder, store=None):
    st = _store(spark, "scd_merge_plans", store)
    return st.write("plans_history", history.plan_history(Landed(spark, folder).plan_documents, "current"))


def scd_merge_plans_history_mode(spark, folder):
    return history.plan_history(Landed(spark, folder).plan_documents, "history")


def history_as_of(spark, folder, at: str = "2023-10-15 00:00:00"):
    return history.history_as_of(Landed(spark, folder).plan_documents, at)


def dated_history_files(spark, folder, target: str | None = None, snapshot_dates: Sequence[str] | None = None):
    """The plan history after each run (or the given ones), saved as CSV files named by the run's date and read back.

    Saving a run again replaces its files only.
    """
    path = target or scratch_path(spark, "dated_history_files")
    rows = history.history_after_each_run(Landed(spark, folder).plan_documents, snapshot_dates)
    times = [c for c, t in rows.dtypes if t == "timestamp"]
    lists = [c for c, t in rows.dtypes if t.startswith("array")]
    text = rows.withColumns({c: date_stamp(c, TIME_STAMP) for c in times} | {c: json_encode(c) for c in lists})
    name = F.concat(F.lit("academic_plans_"), date_stamp("snapshot_date"))
    saved = text.withColumn("file_name", name).drop("snapshot_date")
    files.sink_csv(saved, path, by=["file_name"])
    return files.scan_csv(spark, path, saved.schema).select("file_name", "id", "effective_date", "status")


def scd_key_history(spark, folder, ids: Sequence | DataFrame | None = None):
    """Versions of the chosen plans; by default every plan that has more than one version."""
    docs = Landed(spark, folder).plan_documents
    hist = history.plan_history(docs)
    if ids is None:
        ids = hist.groupBy("id").count().where(F.col("count") > 1).select("id")
    if isinstance(ids, DataFrame):
        return hist.join(ids.select("id").where(F.col("id").isNotNull()).distinct(), "id", "left_semi")
    return history.plan_key_history(docs, ids)


def snapshot_diff_plans(spark, folder):
    return history.snapshot_diff_plans(Landed(spark, folder).plan_documents)


def stability_report(spark, folder):
    return history.stability_report(Landed(spark, folder).plan_documents)


def plan_history_merge(spark, folder, store=None, since=None):
    """History of all thirteen entity tables over every run; returns per-table version counts.

    A store that holds the histories already gains the runs after its last one, or after ``since``.
    """
    st = _store(spark, "plan_history_merge", store)
    counts = []
    for name, written in history.merge_new_runs(Landed(spark, folder).plan_documents, st, since=since).items():
        counts.append(written.agg(F.count(F.lit(1)).alias("versions"),
                                  F.count_if(F.col("status")).alias("current_rows"))
                      .select(F.lit(name).alias("table_name"), "versions", "current_rows"))
    return union_by_name(*counts)


# ------------------------------------------------------------------ quality


def profile_columns(spark, folder):
    return quality.profile_columns(Landed(spark, folder).assessment_tools)


def approx_profile_columns(spark, folder):
    return quality.approx_profile_columns(Landed(spark, folder).assessment_tools)


def profile_tables(spark, folder, sample_size: int = 5, seed: str = "profile", store=None):
    from strata.plans.landed import LANDED_TABLES

    ld = Landed(spark, folder)
    report, samples = reports.profile_tables({n: ld.table(n) for n in LANDED_TABLES}, sample_size, seed)
    st = _store(spark, "profile_tables", store)
    for name, sample in samples.items():
        st.write(f"sample_{name}", sample)
    return report


def completeness_matrix(spark, folder):
    tools = Landed(spark, folder).assessment_tools
    out = quality.completeness_matrix(tools, F.to_date("fetched_at"), exclude=["fetched_at"])
    return out.withColumnRenamed("bucket", "day")


def duplicate_report(spark, folder, snapshot_date: str = LATEST_RUN):
    sh = _shredder(spark, folder, snapshot_date)
    return reports.duplicate_report({n: sh.table(n) for n in reports.DUPLICATE_TABLES})


def duplicate_course_details(spark, folder):
    return duplicate_rows(Landed(spark, folder).course_details, count_col="copies")


def data_dictionary(spark, folder, snapshot_date: str = LATEST_RUN):
    sh = _shredder(spark, folder, snapshot_date)
    tables = {n: reports.with_dictionary(sh.table(n), n) for n in ENTITY_TABLES}
    return reports.data_dictionary(spark, tables)


def check_entity_rules(spark, folder, snapshot_date: str = LATEST_RUN):
    """Rows of the entity tables that break the declared field rules; the two knowledge-link tables have none."""
    sh = _shredder(spark, folder, snapshot_date)
    return field_rules.check_entity_rules({n: sh.table(n) for n in ENTITY_TABLES if not n.startswith("zuns_")})


def unmatched_keys(spark, folder):
    return reports.unmatched_keys(Landed(spark, folder))


def check_constraints(spark, folder):
    return reports.check_constraints(Landed(spark, folder))


def sample_course_details(spark, folder, n: int = 5, seed: str = "sample"):
    return sample_rows(Landed(spark, folder).course_details, n, seed, key="id")


def clear_table(spark, folder, unused_columns: Sequence[str] = ("disciplines_blocks", "fetched_at")):
    from strata.operators.relational import null_tokens

    return _clear_table(null_tokens(Landed(spark, folder).plan_descriptions), unused_columns)


# ------------------------------------------------------------------ exports


# DuckDB SQL over the landed tables: the markup rows as they read back from CSV (empty text reads as null).
CSV_EXPORT_ROUNDTRIP_SQL = """
SELECT id, nullif(title, '') AS title, discipline_code, nullif(prerequisites, '') AS prerequisites,
       nullif(outcomes, '') AS outcomes, fetched_at
FROM course_markup
"""


def csv_export_roundtrip(spark, folder, target: str | None = None):
    from strata.plans.landed import landed_schema

    path = target or scratch_path(spark, "course_markup_csv")
    files.sink_csv(Landed(spark, folder).course_markup, path)
    return files.scan_csv(spark, path, landed_schema("course_markup"))


def export_plans_jsonl(spark, folder, snapshot_date: str = LATEST_RUN, target: str | None = None):
    plans = _shredder(spark, folder, snapshot_date, persist_parents=False).table("academic_plans")
    path = target or scratch_path(spark, "academic_plans_jsonl")
    files.sink_json(plans, path)
    return files.scan_json_lines(spark, path, plans.schema)


def load_entity_folder(spark, folder, snapshot_date: str = LATEST_RUN, target: str | None = None):
    """Entity tables exported as CSV folders (lists as JSON text) and loaded back by name.

    Returns one row per known table: whether it was found and how many rows it holds.
    """
    sh = _shredder(spark, folder, snapshot_date)
    root = target or scratch_path(spark, "entity_csv")
    schemas = {}
    for name in ENTITY_TABLES:
        df = sh.table(name)
        nested = [f.name for f in df.schema.fields if f.dataType.typeName() in ("array", "struct", "map")]
        flat = df.withColumns({c: json_encode(c) for c in nested})
        files.sink_csv(flat, f"{root}/{name}")
        schemas[name] = flat.schema
    loaded, missing = files.scan_table_folder(spark, root, schemas)
    found = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), F.lit(True).alias("found"),
                                                           "rows") for n, t in loaded.items()]
    absent = [spark.range(1).select(F.lit(n).alias("table_name"), F.lit(False).alias("found"),
                                    F.lit(None).cast("bigint").alias("rows")) for n in missing]
    return union_by_name(*found, *absent)


# ------------------------------------------------------------------ streams


def _stream_job(spark, name: str):
    root = scratch_path(spark, name)
    return root, f"{root}/_checkpoint"


def stream_document_landing(spark, folder, max_files_per_trigger: int | None = None):
    from strata.streaming import jobs as streams

    root, ck = _stream_job(spark, "stream_document_landing")
    return streams.stream_document_landing(spark, f"{folder}/plan_documents.parquet", root, ck, max_files_per_trigger)


def stream_tool_upsert(spark, folder, max_files_per_trigger: int | None = None):
    from strata.streaming import jobs as streams

    root, ck = _stream_job(spark, "stream_tool_upsert")
    return streams.stream_tool_upsert(spark, f"{folder}/assessment_tools.parquet", root, ck, max_files_per_trigger)


def stream_plan_history(spark, folder, max_files_per_trigger: int | None = None):
    from strata.streaming import jobs as streams

    root, ck = _stream_job(spark, "stream_plan_history")
    return streams.stream_plan_history(spark, f"{folder}/plan_documents.parquet", root, ck, max_files_per_trigger)


# ------------------------------------------------------------------ the daily refresh


def warehouse_refresh(spark, folder, root: str | None = None, run_id: str = "daily", as_of=None,
                      stop_after: str | None = None):
    from strata.plans.warehouse import warehouse_refresh as refresh

    return refresh(spark, Landed(spark, folder), root or scratch_path(spark, "warehouse"), run_id, as_of, stop_after)


def entity_history_as_of(spark, folder, table: str = "modules", at: str = "2023-10-15 00:00:00"):
    """Point-in-time view of one entity table: per key, the version in force at ``at``."""
    from strata.operators.scd import scd_as_of
    from strata.plans.documents import HISTORY_KEYS

    hist = history.entity_histories(Landed(spark, folder).plan_documents)[table]
    return scd_as_of(hist, HISTORY_KEYS[table], at).drop("status")
