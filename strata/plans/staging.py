"""Staging loads: landed API responses -> staging tables.

Each load takes landed DataFrames and returns the staged table. Loads that
upsert take the existing staged table (or ``None``) and return its next
version; callers write it to a new path (see ``strata.sources.files.TableStore``),
never over the table they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import json_is_object, to_int, to_long, whole_numbers
from strata.operators.nested import flatten_structs, json_type, unnest_zip
from strata.operators.relational import group_collect, pick_per_key
from strata.sources.files import conform_schema, upsert_by_key

DESCRIPTION_COLUMNS = ["plan_type", "direction_id", "ns_id", "direction_code", "direction_name", "edu_program_id",
                       "edu_program_name", "faculty_id", "faculty_name", "training_period", "university_partner",
                       "up_country", "lang", "military_department", "total_intensity", "ognp_id", "ognp_name",
                       "selection_year"]

IMPLEMENTATION_REF = T.StructType([T.StructField("id", T.StringType()), T.StructField("ap_isu_id", T.StringType())])


def _whole_row(df: DataFrame) -> F.Column:
    """The whole row as a struct: a deterministic last tie breaker between equal-time rows."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def stage_course_lists(plan_courses: DataFrame) -> DataFrame:
    """Every landed plan-list row, page dropped; JSON text untouched."""
    return plan_courses.select("id", "academic_plan_in_field_of_study", "wp_in_academic_plan", "update_ts")


def stage_unit_courses(unit_courses: DataFrame) -> DataFrame:
    return unit_courses.select("id", "title", "work_programs")


def stage_course_detail(course_details: DataFrame) -> DataFrame:
    return course_details.select("id", "discipline_code", "title", "description", "structural_unit", "prerequisites",
                                 "discipline_sections", "bibliographic_reference", "outcomes",
                                 "certification_evaluation_tools", "expertise_status")


def listed_isu_ids(plan_courses: DataFrame) -> DataFrame:
    """Second-system ids of every implementation listed in the plan list (one row per element, nulls kept)."""
    elems = plan_courses.select(F.explode(F.from_json("academic_plan_in_field_of_study",
                                                      T.ArrayType(IMPLEMENTATION_REF))).alias("_e"))
    return elems.select(to_long(F.col("_e.ap_isu_id")).alias("ap_isu_id"))


def current_plan_details(plan_details: DataFrame) -> DataFrame:
    """Per plan id, the detail row with the latest fetch (ties: greatest implementation text)."""
    return pick_per_key(plan_details, ["id"], [F.col("fetched_at"), F.col("academic_plan_in_field_of_study")])


def stage_plan_detail(plan_courses: DataFrame, plan_details: DataFrame, min_plan_id: int = 7290) -> DataFrame:
    """Details of listed plans with id above ``min_plan_id``; plans without a second-system id are dropped."""
    worklist = plan_courses.where(F.col("id") > min_plan_id).select("id").distinct()
    cur = current_plan_details(plan_details.join(worklist, "id", "left_semi"))
    return cur.where(F.col("ap_isu_id").isNotNull()).select(
        "id", "ap_isu_id", "on_check", "laboriousness", "academic_plan_in_field_of_study")


def stage_plan_descriptions(plan_courses: DataFrame, plan_descriptions: DataFrame,
                            existing: DataFrame | None = None) -> DataFrame:
    """Latest description of every listed implementation, upserted by id (discipline blocks dropped)."""
    worklist = listed_isu_ids(plan_courses).where(F.col("ap_isu_id").isNotNull()).select(
        F.col("ap_isu_id").alias("id")).distinct()
    rows = plan_descriptions.join(worklist, "id", "left_semi")
    latest = pick_per_key(rows, ["id"], [F.col("fetched_at"), _whole_row(rows)])
    fresh = latest.select("id", *DESCRIPTION_COLUMNS)
    return fresh if existing is None else upsert_by_key(existing, fresh, ["id"])


def stage_plan_isu(plan_courses: DataFrame, plan_descriptions: DataFrame, one_id: int | None = None) -> DataFrame:
    """Every description row of the listed implementations (or of ``one_id``), to be appended; repeats kept."""
    if one_id is not None:
        rows = plan_descriptions.where(F.col("id") == F.lit(one_id))
    else:
        worklist = listed_isu_ids(plan_courses).where(F.col("ap_isu_id").isNotNull()).select(
            F.col("ap_isu_id").alias("id")).distinct()
        rows = plan_descriptions.join(worklist, "id", "left_semi")
    return rows.select("id", *DESCRIPTION_COLUMNS, "disciplines_blocks")


def stage_markup(course_markup: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Per course id, the latest markup fetch; upserted by id."""
    latest = pick_per_key(course_markup, ["id"], [F.col("fetched_at"), _whole_row(course_markup)])
    fresh = latest.select("id", "title", "discipline_code", "prerequisites", "outcomes")
    return fresh if existing is None else upsert_by_key(existing, fresh, ["id"])


TOOL_COLUMNS = ["id", "type", "name", "description", "check_point", "deadline", "semester", "min", "max",
                "descipline_sections", "evaluation_criteria", "wp_id"]


def latest_tool_rows(assessment_tools: DataFrame) -> DataFrame:
    """Per tool id, the landed row of the latest fetch (ties: the larger page, then the whole row)."""
    return pick_per_key(assessment_tools, ["id"], [F.col("fetched_at"), F.col("page"), _whole_row(assessment_tools)])


def latest_tools(assessment_tools: DataFrame) -> DataFrame:
    """The current tools: :func:`latest_tool_rows` without page and time."""
    return latest_tool_rows(assessment_tools).select(*TOOL_COLUMNS)


def stage_assessment_tools(assessment_tools: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    fresh = latest_tools(assessment_tools)
    return fresh if existing is None else upsert_by_key(existing, fresh, ["id"])


def complete_responses(list_responses: DataFrame, endpoint: str) -> DataFrame:
    return list_responses.where((F.col("endpoint") == endpoint) & (F.col("http_status") == 200) & json_is_object("body"))


def response_items(list_responses: DataFrame, endpoint: str) -> DataFrame:
    """(item, fetched_at): every result, as JSON text, in the complete responses of one paged endpoint."""
    return complete_responses(list_responses, endpoint).select(
        F.explode(F.from_json("body", "results array<string>")["results"]).alias("item"), "fetched_at")


def stage_work_programs(list_responses: DataFrame) -> DataFrame:
    """The plan list from raw responses, its two arrays kept as compact JSON text."""
    arrays = ("academic_plan_in_field_of_study", "wp_in_academic_plan")
    return response_items(list_responses, "academic_plan").select(
        to_long(F.get_json_object("item", "$.id")).alias("id"),
        *[F.get_json_object("item", f"$.{name}").alias(name) for name in arrays], F.col("fetched_at").alias("update_ts"))


#: The columns of the staged practice list; all but the id are text.
PRACTICE_FIELDS = """
id discipline_code title year authors op_leader language qualification kind_of_practice type_of_practice
way_of_doing_practice format_practice features_content_and_internship features_internship
additional_reporting_materials form_of_certification_tools passed_great_mark passed_good_mark
passed_satisfactorily_mark not_passed_mark evaluation_tools_current_control prac_isu_id ze_v_sem
evaluation_tools_v_sem number_of_semesters practice_base structural_unit editors bibliographic_reference
prerequisites outcomes
""".split()


def stage_practice(list_responses: DataFrame) -> DataFrame:
    """The practice list from raw responses; nested values stay JSON text, as sent."""
    sent = F.from_json("item", ", ".join(f"{name} string" for name in PRACTICE_FIELDS))
    rows = response_items(list_responses, "practice").select(sent.alias("_p")).select("_p.*")
    return conform_schema(rows, ", ".join(["id bigint", *(f"{name} string" for name in PRACTICE_FIELDS[1:])]))


def practice_semesters(list_responses: DataFrame) -> DataFrame:
    """Each practice by semester, from 1: its credit units beside its evaluation tools, as last sent.

    Both are lists by semester and are paired by position. Where one ends first, or is missing, its column is null.
    """
    rows = complete_responses(list_responses, "practice").select(
        "fetched_at", "response_id", F.posexplode(F.from_json("body", "results array<string>")["results"]).alias("_at", "_item"))
    sent = rows.select("*", to_long(F.get_json_object("_item", "$.id")).alias("id")).where(F.col("id").isNotNull())
    latest = pick_per_key(sent, ["id"], [F.col("fetched_at"), F.col("response_id"), F.col("_at")]).select(
        "id", F.from_json("_item", "ze_v_sem string, evaluation_tools_v_sem array<array<string>>").alias("_p"))
    rows = unnest_zip(latest, whole_numbers("_p.ze_v_sem"),
                      F.transform("_p.evaluation_tools_v_sem", lambda x: F.transform(x, to_int)),
                      ("credit_units", "evaluation_tools"), ["id"])
    return rows.select("id", (F.col("position") + 1).alias("semester"), "credit_units", "evaluation_tools")


def flat_plan_details(plan_details: DataFrame) -> DataFrame:
    """Every implementation in the plan details as one flat row, with all fields that the service sends.

    Fields of nested records get dotted names (``structural_unit.id``); lists stay lists. A field that the service
    adds shows up as a new column.
    """
    column = "academic_plan_in_field_of_study"
    kind = json_type(plan_details, column)
    if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType):  # no implementation at all
        kind = T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))
    rows = plan_details.select(F.col("id").alias("plan_id"), "fetched_at", F.explode(F.from_json(column, kind)).alias("implementation"))
    return flatten_structs(rows)


def stage_courses_by_year(year_courses: DataFrame, academic_year: str = "2022/2023") -> DataFrame:
    """Per (implementation, second-system id, title), the list of course texts for one academic year.

    Ordered by the id inside each JSON object (missing ids last), then by text.
    """
    rows = year_courses.where(F.col("academic_year") == academic_year)
    cid = to_long(F.get_json_object("work_programs", "$.id"))
    order = [cid.isNull(), cid, F.col("work_programs")]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col("work_programs").alias("_v"))
    out = rows.groupBy("id", "ap_isu_id", "title").agg(F.array_sort(F.collect_list(packed)).alias("_l"))
    return out.select("id", "ap_isu_id", "title", F.transform("_l", lambda x: x["_v"]).alias("work_programs"))


__all__ = [
    "stage_course_lists", "stage_unit_courses", "stage_course_detail", "stage_plan_detail",
    "stage_plan_descriptions", "stage_plan_isu", "stage_markup", "stage_assessment_tools",
    "stage_courses_by_year", "stage_practice", "stage_work_programs",
    "listed_isu_ids", "current_plan_details", "latest_tools", "group_collect",
]


# ------------------------------------------------------------------ SQL statements
# DuckDB SQL over the landed tables (registered as views under their names),
# stating what each load returns; tests compare the loads with them.


def sql_int(expr: str, kind: str = "BIGINT") -> str:
    """SQL for: integer text (after trimming spaces) cast to ``kind``, anything else null."""
    return f"(CASE WHEN regexp_full_match(trim(CAST({expr} AS VARCHAR)), '[+-]?[0-9]+') " \
           f"THEN TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS {kind}) END)"


def sql_json_list(expr: str, fields: str) -> str:
    """SQL for: a JSON array text parsed into a list of structs of text fields; junk is null."""
    spec = "{" + ",".join(f'"{f}":"VARCHAR"' for f in fields.split()) + "}"
    return f"(CASE WHEN json_valid({expr}) AND json_type({expr}) = 'ARRAY' THEN from_json({expr}, '[{spec}]') END)"


def sql_latest(table: str, key: str, order: str, columns: str) -> str:
    """SQL for: per key, the row with the greatest ``order``, then the greatest whole row."""
    whole = ", ".join(f"{c} DESC NULLS LAST" for c in columns.split())
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}, {whole}) = 1")


LANDED_DESCRIPTION_COLUMNS = ("id plan_type direction_id ns_id direction_code direction_name edu_program_id "
                              "edu_program_name faculty_id faculty_name training_period university_partner "
                              "up_country lang military_department total_intensity ognp_id ognp_name "
                              "selection_year disciplines_blocks fetched_at")
LANDED_MARKUP_COLUMNS = "id title discipline_code prerequisites outcomes fetched_at"
LANDED_TOOL_COLUMNS = ("id type name description check_point deadline semester min max descipline_sections "
                       "evaluation_criteria wp_id page fetched_at")
LANDED_DETAIL_COLUMNS = "id ap_isu_id on_check laboriousness academic_plan_in_field_of_study fetched_at"

STAGE_COURSE_LISTS_SQL = "SELECT id, academic_plan_in_field_of_study, wp_in_academic_plan, update_ts FROM plan_courses"
STAGE_UNIT_COURSES_SQL = "SELECT id, title, work_programs FROM unit_courses"
STAGE_COURSE_DETAIL_SQL = ("SELECT id, discipline_code, title, description, structural_unit, prerequisites, "
                           "discipline_sections, bibliographic_reference, outcomes, certification_evaluation_tools, "
                           "expertise_status FROM course_details")

CURRENT_PLAN_DETAILS_SQL = sql_latest("plan_details", "id",
                                      "fetched_at DESC, academic_plan_in_field_of_study DESC NULLS LAST",
                                      LANDED_DETAIL_COLUMNS)

STAGE_PLAN_DETAIL_SQL = f"""
WITH cur AS ({sql_latest("(SELECT * FROM plan_details WHERE id IN (SELECT id FROM plan_courses WHERE id > 7290))",
                         "id", "fetched_at DESC, academic_plan_in_field_of_study DESC NULLS LAST",
                         LANDED_DETAIL_COLUMNS)})
SELECT id, ap_isu_id, on_check, laboriousness, academic_plan_in_field_of_study FROM cur WHERE ap_isu_id IS NOT NULL
"""

LISTED_ISU_IDS_SQL = f"""
SELECT {sql_int("e.ap_isu_id")} AS ap_isu_id
FROM (SELECT unnest({sql_json_list("academic_plan_in_field_of_study", "id ap_isu_id")}) AS e FROM plan_courses)
"""

DESCRIPTION_OUT = ("id, plan_type, direction_id, ns_id, direction_code, direction_name, edu_program_id, "
                   "edu_program_name, faculty_id, faculty_name, training_period, university_partner, up_country, "
                   "lang, military_department, total_intensity, ognp_id, ognp_name, selection_year")

STAGE_PLAN_DESCRIPTIONS_SQL = f"""
WITH w AS (SELECT DISTINCT ap_isu_id AS id FROM ({LISTED_ISU_IDS_SQL}) WHERE ap_isu_id IS NOT NULL),
cur AS ({sql_latest("(SELECT * FROM plan_descriptions WHERE id IN (SELECT id FROM w))", "id", "fetched_at DESC",
                    LANDED_DESCRIPTION_COLUMNS)})
SELECT {DESCRIPTION_OUT} FROM cur
"""

STAGE_PLAN_ISU_SQL = f"""
WITH w AS (SELECT DISTINCT ap_isu_id AS id FROM ({LISTED_ISU_IDS_SQL}) WHERE ap_isu_id IS NOT NULL)
SELECT {DESCRIPTION_OUT}, disciplines_blocks FROM plan_descriptions WHERE id IN (SELECT id FROM w)
"""

STAGE_MARKUP_SQL = f"""
SELECT id, title, discipline_code, prerequisites, outcomes
FROM ({sql_latest("course_markup", "id", "fetched_at DESC", LANDED_MARKUP_COLUMNS)})
"""

STAGE_ASSESSMENT_TOOLS_SQL = f"""
SELECT id, type, name, description, check_point, deadline, semester, min, max, descipline_sections,
       evaluation_criteria, wp_id
FROM ({sql_latest("assessment_tools", "id", "fetched_at DESC, page DESC", LANDED_TOOL_COLUMNS)})
"""

STAGE_COURSES_BY_YEAR_SQL = f"""
WITH r AS (
  SELECT id, ap_isu_id, title, work_programs,
         {sql_int("(CASE WHEN json_valid(work_programs) THEN json_extract_string(work_programs, '$.id') END)")}
           AS cid
  FROM year_courses WHERE academic_year = '2022/2023')
SELECT id, ap_isu_id, title,
       list(work_programs ORDER BY (cid IS NULL), cid, work_programs NULLS FIRST) AS work_programs
FROM r GROUP BY id, ap_isu_id, title
"""
