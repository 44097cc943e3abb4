"""Detail layer: dimensions, type-2 histories and bridges built from staging.

Joins against the small, bounded tables (levels, status labels) are
broadcast; everything else is left to the optimizer, with adaptive
execution converting joins to broadcast when runtime sizes allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import json_array_count, to_int, to_long
from strata.functions.labels import status_label
from strata.operators.relational import null_tokens, pick_per_key, surrogate_keys
from strata.operators.scd import scd_init, scd_merge
from strata.plans.documents import EDITOR
from strata.plans.staging import (
    CURRENT_PLAN_DETAILS_SQL,
    current_plan_details,
    sql_int,
    sql_json_list,
    sql_latest,
    stage_markup,
)
from strata.sources.files import upsert_by_key

S = T.StringType()

DETAIL_IMPLEMENTATION = T.StructType([
    T.StructField("id", S), T.StructField("title", S), T.StructField("qualification", S), T.StructField("year", S),
    T.StructField("structural_unit", T.StructType([T.StructField("id", S)])),
    T.StructField("editors", T.ArrayType(EDITOR)),
])
LIST_IMPLEMENTATION = T.StructType([T.StructField("id", S), T.StructField("ap_isu_id", S)])
LIST_COURSE = T.StructType([T.StructField(n, S) for n in ("id", "title", "description", "discipline_code", "status")])
UNIT_COURSE = T.StructType([T.StructField("discipline_code", S), T.StructField("title", S)])


def _default_as_of(df: DataFrame, col: str) -> Column:
    """History time when none is given: the latest landing time of the input (a scalar subquery)."""
    return df.select(F.max(col)).scalar()


# ------------------------------------------------------------------ plan details


def _implementation_elements(plan_details: DataFrame) -> DataFrame:
    cur = current_plan_details(plan_details)
    return cur.select(
        F.col("id").alias("plan_id"), "on_check", "laboriousness", "fetched_at",
        F.posexplode(F.from_json("academic_plan_in_field_of_study", T.ArrayType(DETAIL_IMPLEMENTATION)))
        .alias("_ipos", "_i")).where(F.col("_i").isNotNull())


def dim_editors(plan_details: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per editor id of the current plan details; delivered ids overwrite existing ones."""
    impls = _implementation_elements(plan_details)
    eds = impls.select("plan_id", "fetched_at", "_ipos", F.posexplode("_i.editors").alias("_epos", "_e"))
    e = F.col("_e")
    rows = eds.where(e.isNotNull()).select(
        to_long(e.id).alias("id"), e.username.alias("username"), e.first_name.alias("first_name"),
        e.last_name.alias("last_name"), e.email.alias("email"), e.isu_number.alias("isu_number"),
        "fetched_at", "plan_id", (-F.col("_ipos")).alias("_ni"), (-F.col("_epos")).alias("_ne"),
    ).where(F.col("id").isNotNull())
    latest = pick_per_key(rows, ["id"], [F.col("fetched_at"), F.col("plan_id"), F.col("_ni"), F.col("_ne")])
    fresh = latest.select("id", "username", "first_name", "last_name", "email", "isu_number")
    return fresh if existing is None else upsert_by_key(existing, fresh, ["id"])


def bridge_plan_editor(plan_details: DataFrame) -> DataFrame:
    """(plan_id, up_id, editor_id) for every editor of every implementation in the current details."""
    impls = _implementation_elements(plan_details)
    eds = impls.select("plan_id", to_long(F.col("_i.id")).alias("up_id"), F.explode("_i.editors").alias("_e"))
    return eds.select("plan_id", "up_id", to_long(F.col("_e.id")).alias("editor_id"))


PLAN_HISTORY_COLUMNS = ["id", "title", "qualification", "on_check", "laboriousness", "unit_id", "year"]


def plan_snapshot(plan_details: DataFrame) -> DataFrame:
    """One payload per implementation id from the current details; unknown unit -> -1."""
    impls = _implementation_elements(plan_details)
    i = F.col("_i")
    rows = impls.select(
        to_long(i.id).alias("id"), i.title.alias("title"), i.qualification.alias("qualification"),
        "on_check", "laboriousness",
        F.coalesce(to_long(i.structural_unit.getField("id")), F.lit(-1).cast("bigint")).alias("unit_id"),
        to_int(i.year).alias("year"), "fetched_at", "plan_id").where(F.col("id").isNotNull())
    latest = pick_per_key(rows, ["id"], [F.col("fetched_at"), F.col("plan_id")])
    return latest.select(*PLAN_HISTORY_COLUMNS)


def dim_plans_scd(plan_details: DataFrame, history: DataFrame | None = None, as_of=None) -> DataFrame:
    """Implementations merged into the plan history (new versions for changed payloads)."""
    as_of = _default_as_of(plan_details, "fetched_at") if as_of is None else as_of
    snap = plan_snapshot(plan_details)
    if history is None:
        return scd_init(snap, as_of)
    return scd_merge(history, snap, ["id"], as_of)


# ------------------------------------------------------------------ plan list


def current_course_lists(plan_courses: DataFrame) -> DataFrame:
    """Per plan id, the list row with the latest update (ties: larger page, then greatest course text)."""
    return pick_per_key(plan_courses, ["id"], [F.col("update_ts"), F.col("page"), F.col("wp_in_academic_plan")])


def bridge_course_plan(plan_courses: DataFrame) -> DataFrame:
    """Every course of a plan's current list paired with every implementation of that list."""
    cur = current_course_lists(plan_courses)
    courses = F.from_json("wp_in_academic_plan", T.ArrayType(LIST_COURSE))
    impls = F.from_json("academic_plan_in_field_of_study", T.ArrayType(LIST_IMPLEMENTATION))
    rows = cur.select(F.explode(courses).alias("_c"), impls.alias("_is"))
    rows = rows.select(to_long(F.col("_c.id")).alias("wp_id"), F.explode("_is").alias("_i"))
    return rows.select("wp_id", to_long(F.col("_i.id")).alias("up_id")).where(
        F.col("wp_id").isNotNull() & F.col("up_id").isNotNull())


def course_plan_pairs(plan_courses: DataFrame) -> DataFrame:
    """(wp_id, up_id): each course of a current list with each second-system id of its implementations."""
    cur = current_course_lists(plan_courses)
    courses = F.from_json("wp_in_academic_plan", T.ArrayType(LIST_COURSE))
    impls = F.from_json("academic_plan_in_field_of_study", T.ArrayType(LIST_IMPLEMENTATION))
    rows = cur.select(F.explode(courses).alias("_c"), impls.alias("_is"))
    rows = rows.select(to_long(F.col("_c.id")).alias("wp_id"), F.explode("_is").alias("_i"))
    return rows.select("wp_id", to_long(F.col("_i.ap_isu_id")).alias("up_id")).where(F.col("up_id").isNotNull())


def _course_elements(plan_courses: DataFrame) -> DataFrame:
    return plan_courses.select(
        F.col("id").alias("plan_id"), "update_ts",
        F.posexplode(F.from_json("wp_in_academic_plan", T.ArrayType(LIST_COURSE))).alias("_pos", "_c"),
    ).where(F.col("_c").isNotNull())


def dim_states(plan_courses: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Course states: one row per label, its smallest code, and a surrogate id kept across runs."""
    codes = _course_elements(plan_courses).select(F.col("_c.status").alias("code")).distinct()
    labelled = codes.select("code", status_label(F.col("code")).alias("state_name"))
    states = labelled.groupBy("state_name").agg(F.min("code").alias("cop_state"))
    if existing is None:
        return surrogate_keys(states, 0, "id", order=["state_name"]).select("id", "cop_state", "state_name")
    old = existing.select("id", "state_name")
    known = states.join(old, "state_name", "inner").select("id", "cop_state", "state_name")
    new = states.join(old, "state_name", "left_anti")
    base = existing.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    fresh = known.unionByName(surrogate_keys(new, base, "id", order=["state_name"]).select("id", "cop_state",
                                                                                          "state_name"))
    kept = existing.join(states.select("state_name"), "state_name", "left_anti").select("id", "cop_state",
                                                                                      "state_name")
    return kept.unionByName(fresh)


def dim_units(unit_courses: DataFrame) -> DataFrame:
    """Distinct (id, title) of the unit list; the load does not know faculties."""
    return unit_courses.select("id", F.col("title").alias("unit_title")).distinct().withColumn(
        "faculty_id", F.lit(None).cast("bigint"))


def unit_by_code(unit_courses: DataFrame) -> DataFrame:
    """(discipline_code text, unit_id): the smallest unit listing each code."""
    rows = unit_courses.select("id", F.explode(F.from_json("work_programs", T.ArrayType(UNIT_COURSE))).alias("_w"))
    return (rows.select(F.col("_w.discipline_code").alias("discipline_code"), "id")
            .where(F.col("discipline_code").isNotNull())
            .groupBy("discipline_code").agg(F.min("id").alias("unit_id")))


COURSE_HISTORY_COLUMNS = ["id", "discipline_code", "wp_title", "wp_status", "unit_id", "wp_description"]


def course_snapshot(plan_courses: DataFrame, unit_courses: DataFrame) -> DataFrame:
    """One row per course id: the element of the latest list row, its unit (or -1) and status label."""
    c = F.col("_c")
    rows = _course_elements(plan_courses).select(
        to_long(c.id).alias("id"), c.discipline_code.alias("discipline_code"), c.title.alias("wp_title"),
        c.status.alias("_code"), c.description.alias("wp_description"), "update_ts", "plan_id",
        (-F.col("_pos")).alias("_npos")).where(F.col("id").isNotNull())
    latest = pick_per_key(rows, ["id"], [F.col("update_ts"), F.col("plan_id"), F.col("_npos")])
    units = unit_by_code(unit_courses)
    joined = latest.join(units, "discipline_code", "left")
    return joined.select(
        "id", "discipline_code", "wp_title", status_label(F.col("_code")).alias("wp_status"),
        F.coalesce(F.col("unit_id"), F.lit(-1).cast("bigint")).alias("unit_id"), "wp_description")


def dim_courses_scd(plan_courses: DataFrame, unit_courses: DataFrame, history: DataFrame | None = None,
                    as_of=None) -> DataFrame:
    as_of = _default_as_of(plan_courses, "update_ts") if as_of is None else as_of
    snap = course_snapshot(plan_courses, unit_courses)
    if history is None:
        return scd_init(snap, as_of)
    return scd_merge(history, snap, ["id"], as_of)


# ------------------------------------------------------------------ second system and markup

PLAN_DESCRIPTION_COLUMNS = ["id", "plan_type", "direction_id", "ns_id", "edu_program_id", "edu_program_name",
                            "unit_id", "level_id", "university_partner", "up_country", "lang",
                            "military_department", "selection_year"]


def _int_text(c: Column, kind: str) -> Column:
    s = F.trim(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(kind))


def dim_plan_descriptions(plan_descriptions: DataFrame, levels: DataFrame) -> DataFrame:
    """Latest description per id, placeholders nulled, numbers cast, level looked up by training period."""
    whole = F.struct(*[F.col(c) for c in plan_descriptions.columns])
    latest = pick_per_key(plan_descriptions, ["id"], [F.col("fetched_at"), whole])
    text_cols = [f.name for f in latest.schema.fields if isinstance(f.dataType, T.StringType)]
    cleaned = null_tokens(latest, ["None", ""], text_cols)
    typed = cleaned.select(
        "id", "plan_type", _int_text(F.col("direction_id"), "bigint").alias("direction_id"),
        _int_text(F.col("ns_id"), "bigint").alias("ns_id"),
        _int_text(F.col("edu_program_id"), "bigint").alias("edu_program_id"), "edu_program_name",
        _int_text(F.col("faculty_id"), "bigint").alias("unit_id"), "training_period", "university_partner",
        "up_country", "lang", "military_department",
        _int_text(F.col("selection_year"), "int").alias("selection_year"))
    # levels is a fixed lookup of a few training periods.
    lv = F.broadcast(levels.select(F.col("id").alias("level_id"), F.col("training_period").alias("_tp")))
    out = typed.join(lv, typed["training_period"] == lv["_tp"], "left")
    return out.select(*PLAN_DESCRIPTION_COLUMNS)


def dim_course_markup(course_markup: DataFrame) -> DataFrame:
    staged = stage_markup(course_markup)
    return staged.select("id", "title", "discipline_code", "prerequisites", "outcomes",
                         json_array_count("prerequisites").alias("prerequisites_cnt"),
                         json_array_count("outcomes").alias("outcomes_cnt"))


# ------------------------------------------------------------------ SQL statements
# DuckDB SQL over the landed tables, stating what each load returns.

STATUS_LABEL_SQL = ("CASE {c} WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив' WHEN 'EX' THEN 'на экспертизе' "
                    "WHEN 'RE' THEN 'на доработке' ELSE 'в работе' END")

DETAIL_IMPLEMENTATION_SPEC = ('[{"id":"VARCHAR","title":"VARCHAR","qualification":"VARCHAR","year":"VARCHAR",'
                              '"structural_unit":{"id":"VARCHAR"},"editors":[{"id":"VARCHAR","username":"VARCHAR",'
                              '"first_name":"VARCHAR","last_name":"VARCHAR","email":"VARCHAR",'
                              '"isu_number":"VARCHAR"}]}]')

IMPLEMENTATION_ELEMENTS_SQL = f"""
SELECT id AS plan_id, on_check, laboriousness, fetched_at, unnest(l) AS i, generate_subscripts(l, 1) AS ipos
FROM (SELECT *, CASE WHEN json_valid(academic_plan_in_field_of_study)
                      AND json_type(academic_plan_in_field_of_study) = 'ARRAY'
                     THEN from_json(academic_plan_in_field_of_study, '{DETAIL_IMPLEMENTATION_SPEC}') END AS l
      FROM ({CURRENT_PLAN_DETAILS_SQL}))
"""

DIM_EDITORS_SQL = f"""
WITH imp AS ({IMPLEMENTATION_ELEMENTS_SQL}),
ed AS (SELECT plan_id, fetched_at, ipos, unnest(i.editors) AS e, generate_subscripts(i.editors, 1) AS epos
       FROM imp WHERE i IS NOT NULL),
rows AS (SELECT {sql_int("e.id")} AS id, e.username, e.first_name, e.last_name, e.email, e.isu_number,
                fetched_at, plan_id, ipos, epos FROM ed WHERE e IS NOT NULL)
SELECT id, username, first_name, last_name, email, isu_number FROM rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, plan_id DESC, ipos, epos) = 1
"""

BRIDGE_PLAN_EDITOR_SQL = f"""
WITH imp AS ({IMPLEMENTATION_ELEMENTS_SQL})
SELECT plan_id, up_id, {sql_int("e.id")} AS editor_id
FROM (SELECT plan_id, {sql_int("i.id")} AS up_id, unnest(i.editors) AS e FROM imp WHERE i IS NOT NULL)
"""

DIM_PLANS_SCD_SQL = f"""
WITH imp AS ({IMPLEMENTATION_ELEMENTS_SQL}),
rows AS (SELECT {sql_int("i.id")} AS id, i.title, i.qualification, on_check, laboriousness,
                coalesce({sql_int("i.structural_unit.id")}, -1) AS unit_id, {sql_int("i.year", "INTEGER")} AS year,
                fetched_at, plan_id
         FROM imp WHERE i IS NOT NULL)
SELECT id, title, qualification, on_check, laboriousness, unit_id, year,
       (SELECT max(fetched_at) FROM plan_details) AS effective_date, true AS status
FROM rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, plan_id DESC) = 1
"""

CURRENT_COURSE_LISTS_SQL = sql_latest("plan_courses", "id",
                                      "update_ts DESC, page DESC, wp_in_academic_plan DESC NULLS LAST",
                                      "id academic_plan_in_field_of_study wp_in_academic_plan page update_ts")

BRIDGE_COURSE_PLAN_SQL = f"""
WITH cur AS ({CURRENT_COURSE_LISTS_SQL}),
c AS (SELECT unnest({sql_json_list("wp_in_academic_plan", "id title description discipline_code status")}) AS c,
             {sql_json_list("academic_plan_in_field_of_study", "id ap_isu_id")} AS imps FROM cur),
p AS (SELECT {sql_int("c.id")} AS wp_id, unnest(imps) AS i FROM c)
SELECT wp_id, {sql_int("i.id")} AS up_id FROM p WHERE wp_id IS NOT NULL AND {sql_int("i.id")} IS NOT NULL
"""

COURSE_PLAN_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_COURSE_LISTS_SQL}),
c AS (SELECT unnest({sql_json_list("wp_in_academic_plan", "id title description discipline_code status")}) AS c,
             {sql_json_list("academic_plan_in_field_of_study", "id ap_isu_id")} AS imps FROM cur),
p AS (SELECT {sql_int("c.id")} AS wp_id, unnest(imps) AS i FROM c)
SELECT wp_id, {sql_int("i.ap_isu_id")} AS up_id FROM p WHERE {sql_int("i.ap_isu_id")} IS NOT NULL
"""

UNIT_BY_CODE_SQL = f"""
SELECT w.discipline_code, min(id) AS unit_id
FROM (SELECT id, unnest({sql_json_list("work_programs", "discipline_code title")}) AS w FROM unit_courses)
WHERE w.discipline_code IS NOT NULL GROUP BY w.discipline_code
"""

DIM_COURSES_SCD_SQL = f"""
WITH e AS (SELECT id AS plan_id, update_ts, unnest(l) AS c, generate_subscripts(l, 1) AS pos
           FROM (SELECT *, {sql_json_list("wp_in_academic_plan", "id title description discipline_code status")} AS l
                 FROM plan_courses)),
rows AS (SELECT {sql_int("c.id")} AS id, c.discipline_code, c.title AS wp_title, c.status AS code,
                c.description AS wp_description, update_ts, plan_id, pos FROM e WHERE c IS NOT NULL),
latest AS (SELECT * FROM rows WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_ts DESC, plan_id DESC, pos) = 1),
u AS ({UNIT_BY_CODE_SQL})
SELECT l.id, l.discipline_code, l.wp_title, {STATUS_LABEL_SQL.format(c="l.code")} AS wp_status,
       coalesce(u.unit_id, -1) AS unit_id, l.wp_description,
       (SELECT max(update_ts) FROM plan_courses) AS effective_date, true AS status
FROM latest l LEFT JOIN u ON l.discipline_code = u.discipline_code
"""

DIM_UNITS_SQL = "SELECT DISTINCT id, title AS unit_title, CAST(NULL AS BIGINT) AS faculty_id FROM unit_courses"


def _null_token_sql(c: str) -> str:
    return f"(CASE WHEN {c} IN ('None', '') THEN NULL ELSE {c} END)"


DIM_PLAN_DESCRIPTIONS_SQL = f"""
WITH cur AS ({sql_latest("plan_descriptions", "id", "fetched_at DESC",
                         "id plan_type direction_id ns_id direction_code direction_name edu_program_id "
                         "edu_program_name faculty_id faculty_name training_period university_partner up_country "
                         "lang military_department total_intensity ognp_id ognp_name selection_year "
                         "disciplines_blocks fetched_at")}),
t AS (SELECT id, {_null_token_sql("plan_type")} AS plan_type,
             {sql_int(_null_token_sql("direction_id"))} AS direction_id,
             {sql_int(_null_token_sql("ns_id"))} AS ns_id,
             {sql_int(_null_token_sql("edu_program_id"))} AS edu_program_id,
             {_null_token_sql("edu_program_name")} AS edu_program_name,
             {sql_int(_null_token_sql("faculty_id"))} AS unit_id,
             {_null_token_sql("training_period")} AS training_period,
             {_null_token_sql("university_partner")} AS university_partner,
             {_null_token_sql("up_country")} AS up_country, {_null_token_sql("lang")} AS lang,
             military_department, {sql_int(_null_token_sql("selection_year"), "INTEGER")} AS selection_year
      FROM cur)
SELECT t.id, plan_type, direction_id, ns_id, edu_program_id, edu_program_name, unit_id, l.id AS level_id,
       university_partner, up_country, lang, military_department, selection_year
FROM t LEFT JOIN levels l ON t.training_period = l.training_period
"""

DIM_COURSE_MARKUP_SQL = """
SELECT id, title, discipline_code, prerequisites, outcomes,
       CAST(CASE WHEN json_valid(prerequisites) AND json_type(prerequisites) = 'ARRAY'
                 THEN json_array_length(prerequisites) END AS INTEGER) AS prerequisites_cnt,
       CAST(CASE WHEN json_valid(outcomes) AND json_type(outcomes) = 'ARRAY'
                 THEN json_array_length(outcomes) END AS INTEGER) AS outcomes_cnt
FROM ({sql})
""".replace("{sql}", sql_latest("course_markup", "id", "fetched_at DESC",
                                "id title discipline_code prerequisites outcomes fetched_at"))

DIM_STATES_SQL = f"""
WITH codes AS (SELECT DISTINCT c.status AS code
               FROM (SELECT unnest({sql_json_list("wp_in_academic_plan", "id title description discipline_code status")})
                              AS c FROM plan_courses) WHERE c IS NOT NULL),
s AS (SELECT {STATUS_LABEL_SQL.format(c="code")} AS state_name, min(code) AS cop_state FROM codes GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY state_name NULLS FIRST) AS BIGINT) AS id, cop_state, state_name FROM s
"""
