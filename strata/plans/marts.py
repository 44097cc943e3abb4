"""Marts, audits and refresh worklists over the detail layer.

Every mart is a composition of the dimension and bridge builders in
``strata.plans.detail``: equi-joins and grouped aggregates only. Small,
fixed lookups (levels) are broadcast explicitly; other joins are left to
adaptive execution, which broadcasts a side only after measuring it at
runtime and splits skewed partitions (one course can hold a tenth of all
assessment tools).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import to_long
from strata.functions.labels import status_label
from strata.functions.scalar import concat_nulls_as_empty, presence_flag
from strata.operators.relational import left_join_skew_safe, not_in, repeat_rows, sort_rows
from strata.plans import detail
from strata.plans.detail import (
    bridge_course_plan,
    course_plan_pairs,
    dim_course_markup,
    dim_courses_scd,
    dim_plan_descriptions,
    dim_plans_scd,
    dim_units,
)
from strata.plans.staging import (
    LISTED_ISU_IDS_SQL,
    STAGE_ASSESSMENT_TOOLS_SQL,
    STAGE_COURSES_BY_YEAR_SQL,
    sql_int,
    sql_json_list,
    stage_courses_by_year,
)
from strata.session import settle

DEFAULT_LINK_PREFIX = "work-program/"


def _unit_titles(unit_courses: DataFrame, id_alias: str, title_alias: str) -> DataFrame:
    return unit_courses.select(F.col("id").alias(id_alias), F.col("title").alias(title_alias))


def _levels(levels: DataFrame) -> DataFrame:
    # levels is a fixed lookup of a handful of training levels.
    return F.broadcast(levels.select(F.col("id").alias("level_id"), "level_name"))


# ------------------------------------------------------------------ plan editors and course plans


def mart_plan_editors(plans_history: DataFrame, bridge: DataFrame, editors: DataFrame, units: DataFrame) -> DataFrame:
    """Every plan version with each of its editors (or one row without), the unit title and editor name."""
    b = bridge.select(F.col("up_id").alias("_up"), "editor_id")
    e = editors.select(F.col("id").alias("_eid"), "isu_number", "first_name", "last_name")
    u = units.select(F.col("id").alias("_uid"), "unit_title")
    out = (plans_history.join(b, plans_history["id"] == b["_up"], "left")
           .join(e, F.col("editor_id") == e["_eid"], "left")
           .join(u, F.col("unit_id") == u["_uid"], "left"))
    fullname = concat_nulls_as_empty("isu_number", F.lit(" "), "first_name", F.lit(" "), "last_name")
    return out.select("id", "title", "qualification", "on_check", "laboriousness", "unit_id", "year",
                      "effective_date", "status", "unit_title", "editor_id", fullname.alias("editor_fullname"))


def mart_course_plans(courses_history: DataFrame, units: DataFrame, bridge: DataFrame,
                      plans_history: DataFrame) -> DataFrame:
    """Course versions x implementation versions through the bridge, keeping both unmatched sides."""
    u = units.select(F.col("id").alias("_uid"), "unit_title")
    c = courses_history.join(u, courses_history["unit_id"] == u["_uid"], "left").drop("_uid")
    c = c.join(bridge.select(F.col("wp_id").alias("_wp"), "up_id"), F.col("id") == F.col("_wp"), "left")
    p = plans_history.select(F.col("id").alias("_pid"), F.col("title").alias("up_title"), "qualification",
                             F.col("on_check").alias("up_on_check"), F.col("year").alias("up_year"))
    # Courses in no plan match nothing: spread them, as a full join can't be split while it runs.
    c = c.withColumn("_spread", F.when(F.col("up_id").isNull(), F.pmod(F.xxhash64("id"), F.lit(4096))).otherwise(0))
    p = p.withColumn("_part", F.when(F.col("_pid").isNull(), 1).otherwise(0).cast("long"))
    out = c.join(p, (c["up_id"] == p["_pid"]) & (c["_spread"] == p["_part"]), "full")
    return out.select("id", "discipline_code", "wp_title", "wp_status", "unit_id", "wp_description",
                      "effective_date", "status", "unit_title", "up_title", "qualification", "up_on_check",
                      "up_year")


def course_plans_from_landed(plan_courses: DataFrame, unit_courses: DataFrame, plan_details: DataFrame,
                             as_of) -> DataFrame:
    return mart_course_plans(dim_courses_scd(plan_courses, unit_courses, as_of=as_of), dim_units(unit_courses),
                             bridge_course_plan(plan_courses), dim_plans_scd(plan_details, as_of=as_of))


# ------------------------------------------------------------------ status marts


def mart_plan_status_counts(plans: DataFrame, levels: DataFrame, pairs: DataFrame, courses: DataFrame,
                            unit_courses: DataFrame) -> DataFrame:
    """Per (program, year, unit, level, plan, state): distinct discipline codes and described course rows."""
    p = plans.select(F.col("id").alias("up_id"), "edu_program_name", "selection_year", "level_id", "unit_id")
    j = (p.join(_levels(levels), "level_id", "inner")
         .join(pairs, "up_id", "inner")
         .join(courses.select(F.col("id").alias("wp_id"), "discipline_code", F.col("wp_status").alias("state_name"),
                              "wp_description"), "wp_id", "inner")
         .join(_unit_titles(unit_courses, "unit_id", "unit_title"), "unit_id", "left"))
    return j.groupBy("edu_program_name", "selection_year", "unit_title", "level_name", "up_id", "state_name").agg(
        F.count_distinct("discipline_code").alias("state_count"),
        F.count("wp_description").alias("annotated"))


def editor_counts(course_editors: DataFrame) -> DataFrame:
    """(wp_id, n): non-null editor rows per course, repeats counted; an aggregate before any join."""
    return course_editors.groupBy("wp_id").agg(F.count("editor_id").alias("_n"))


def mart_course_status(courses: DataFrame, unit_courses: DataFrame, course_editors: DataFrame) -> DataFrame:
    """Per course version: state, unit title, description flag and editor count."""
    j = (courses.join(_unit_titles(unit_courses, "unit_id", "unit_title"), "unit_id", "left")
         .join(editor_counts(course_editors).withColumnRenamed("wp_id", "id"), "id", "left"))
    return j.select(F.col("id").alias("wp_id"), "discipline_code", "wp_title", F.col("wp_status").alias("state_name"),
                    "unit_title", presence_flag("wp_description").alias("description_flag"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("number_of_editors"))


def mart_office_report(plans: DataFrame, pairs: DataFrame, courses: DataFrame, unit_courses: DataFrame,
                       course_editors: DataFrame, markup: DataFrame, year: int = 2022,
                       link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Courses of the plans of one intake year with unit, state, markup counts, editor count and a link."""
    p = plans.where(F.col("selection_year") == year).select(F.col("id").alias("up_id"), "edu_program_name")
    c = courses.select(F.col("id").alias("_cid"), "discipline_code", "wp_title", "unit_id",
                       F.col("wp_status").alias("state_name"), "wp_description")
    # Markup with equal counts repeats a course's editors, which a number says as well.
    m = markup.groupBy(F.col("discipline_code").cast("string").alias("_mcode"), "prerequisites_cnt", "outcomes_cnt").agg(
        F.count("*").alias("_marked"))
    ed = editor_counts(course_editors).withColumnRenamed("wp_id", "_ewp")
    j = (p.join(pairs, "up_id", "left")
         .join(c, F.col("wp_id") == F.col("_cid"), "left")
         .join(_unit_titles(unit_courses, "_uid", "unit_title"), F.col("unit_id") == F.col("_uid"), "left")
         .join(ed, F.col("_cid") == F.col("_ewp"), "left")
         .join(m, F.col("discipline_code") == F.col("_mcode"), "left"))
    link = F.concat(F.lit(link_prefix), F.col("wp_id").cast("string"))
    rows = j.select("up_id", "edu_program_name", "discipline_code", "wp_title", "unit_title", "state_name",
                    presence_flag("wp_description").alias("description_flag"), "prerequisites_cnt", "outcomes_cnt",
                    (F.col("_n") * F.coalesce("_marked", F.lit(1))).alias("_n"), link.alias("link"))
    keys = ["up_id", "edu_program_name", "discipline_code", "wp_title", "unit_title", "state_name",
            "description_flag", "prerequisites_cnt", "outcomes_cnt", "link"]
    out = rows.groupBy(*keys).agg(F.sum(F.coalesce("_n", F.lit(0))).alias("number_of_editors"))
    return out.select(*keys[:-1], "number_of_editors", "link")


def mart_online_courses(online_courses: DataFrame, courses: DataFrame, pairs: DataFrame,
                        plans: DataFrame) -> DataFrame:
    """Distinct plan x course x online counterpart (matched on discipline code), ordered by plan and code."""
    o = online_courses.select(F.col("discipline_code").cast("string").alias("_code"),
                              F.col("title").alias("online_course_title"), "institution")
    c = courses.select(F.col("id").alias("wp_id"), "discipline_code", "wp_title")
    p = plans.select(F.col("id").alias("up_id"), "edu_program_name", "selection_year")
    j = (o.join(c, o["_code"] == c["discipline_code"], "inner")
         .join(pairs, "wp_id", "inner")
         .join(p, "up_id", "inner"))
    out = j.select("up_id", "edu_program_name", "selection_year", "discipline_code", "wp_title",
                   "online_course_title", "institution").distinct()
    return sort_rows(out, ["up_id", "discipline_code"])


def current_intakes(plans: DataFrame, levels: DataFrame) -> DataFrame:
    """Plans of current intakes: bachelor after 2018, every specialist, master after 2020."""
    j = plans.join(_levels(levels), "level_id", "inner")
    lv, yr = F.col("level_name"), F.col("selection_year")
    keep = (((lv == "бакалавриат") & (yr > 2018)) | (lv == "специалитет") | ((lv == "магистратура") & (yr > 2020)))
    return j.where(keep)


def mart_evaluation_tools(plans: DataFrame, levels: DataFrame, pairs: DataFrame, courses: DataFrame,
                          unit_courses: DataFrame, course_editors: DataFrame, markup: DataFrame,
                          tools: DataFrame, distinct: bool = False) -> DataFrame:
    """Plan x course x assessment tool for current intakes, with the plan's and the course's unit.

    Editors and markup add no columns but repeat rows, as the warehouse
    always has; ``distinct=True`` removes those repeats. The repeats grow faster
    than the tables, so they are counted in the joins and made last.
    """
    p = current_intakes(plans, levels).select(F.col("id").alias("up_id"), "edu_program_name", "level_name",
                                              "selection_year", F.col("unit_id").alias("_pu"))
    c = courses.select(F.col("id").alias("_cid"), "discipline_code", "wp_title", F.col("unit_id").alias("_cu"),
                       F.col("wp_status").alias("state_name"))
    ed = course_editors.groupBy(F.col("wp_id").alias("_ewp")).agg(F.count("*").alias("_editors"))
    m = markup.groupBy(F.col("discipline_code").cast("string").alias("_mcode")).agg(F.count("*").alias("_marked"))
    t = settle(tools.select(F.col("wp_id").alias("_twp"), F.col("type").alias("tool_type"), F.col("id").alias("tool_id")))
    times = F.coalesce("_editors", F.lit(1)) * F.coalesce("_marked", F.lit(1))
    j = settle(p.join(pairs, "up_id", "left")
               .join(c, F.col("wp_id") == F.col("_cid"), "left")
               .join(ed, F.col("_cid") == F.col("_ewp"), "left")
               .join(m, F.col("discipline_code") == F.col("_mcode"), "left")
               .join(_unit_titles(unit_courses, "_pu", "up_unit"), "_pu", "left")
               .join(_unit_titles(unit_courses, "_cu", "disc_unit"), "_cu", "left")
               .select("up_id", "edu_program_name", "level_name", "selection_year", "up_unit", "discipline_code",
                       "wp_title", "disc_unit", "state_name", "_cid", times.alias("_times")))
    # One course can hold a large share of all tools: keep that join splittable.
    out = left_join_skew_safe(j, t, "_cid", "_twp", j.select("_cid")).drop("_cid", "_twp")
    if distinct:
        return out.drop("_times").distinct()
    held = t.groupBy("_twp").agg(F.count("*").alias("_n"))
    rows = j.groupBy("_cid").agg(F.sum("_times").alias("_times")).join(held, F.col("_cid") == F.col("_twp"), "left").agg(
        F.sum(F.col("_times") * F.coalesce("_n", F.lit(1)))).first()[0]
    out = repeat_rows(out, "_times", rows or 0)
    return out.select("up_id", "edu_program_name", "level_name", "selection_year", "up_unit", "discipline_code",
                      "wp_title", "disc_unit", "state_name", "tool_type", "tool_id")


# ------------------------------------------------------------------ courses by academic year

COURSE_REF = T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))


def course_ids_in(text) -> F.Column:
    """Course ids in a JSON text holding one course object or an array of them."""
    c = F.col(text) if isinstance(text, str) else text
    as_list = F.transform(F.from_json(c, COURSE_REF), lambda x: x.getField("id"))
    one = F.array(F.get_json_object(c, "$.id"))
    return F.when(F.ltrim(c).startswith("["), as_list).otherwise(one)


def mart_courses_by_year(staged_by_year: DataFrame, course_details: DataFrame) -> DataFrame:
    """Each program's courses of the year joined to their details, with unit title and state label."""
    ids = staged_by_year.select("ap_isu_id", F.col("title").alias("op_title"),
                                F.explode("work_programs").alias("_wp"))
    ids = ids.select("ap_isu_id", "op_title", F.explode(course_ids_in("_wp")).alias("_id"))
    ids = ids.select("ap_isu_id", "op_title", to_long("_id").alias("_cid")).where(F.col("_cid").isNotNull())
    d = course_details
    j = ids.join(d, ids["_cid"] == d["id"], "inner")
    out = j.select("ap_isu_id", "op_title", "discipline_code", F.col("title").alias("disc_title"), "description",
                   F.get_json_object("structural_unit", "$.title").alias("su_title"), "prerequisites",
                   "discipline_sections", "bibliographic_reference", "outcomes", "certification_evaluation_tools",
                   status_label("expertise_status").alias("state_name"))
    return sort_rows(out, ["ap_isu_id"])


def courses_by_year_from_landed(year_courses: DataFrame, course_details: DataFrame,
                                academic_year: str = "2022/2023") -> DataFrame:
    return mart_courses_by_year(stage_courses_by_year(year_courses, academic_year), course_details)


# ------------------------------------------------------------------ audits and worklists


def lacks_markup(markup: DataFrame) -> DataFrame:
    """Markup rows whose prerequisites or outcomes is an empty JSON array (null is not empty)."""
    return markup.where((F.json_array_length("prerequisites") == 0) | (F.json_array_length("outcomes") == 0))


def _courses_of_plans(pairs: DataFrame, plans: DataFrame) -> DataFrame:
    return pairs.join(plans.select(F.col("id").alias("up_id")), "up_id", "left_semi").select(
        F.col("wp_id").alias("id"))


def audit_missing_markup(markup: DataFrame, plans: DataFrame, pairs: DataFrame, year: int = 2022) -> DataFrame:
    """Number of distinct discipline codes of one intake year's courses that lack markup."""
    wp = _courses_of_plans(pairs, plans.where(F.col("selection_year") == year))
    rows = lacks_markup(markup).join(wp, "id", "left_semi")
    return rows.agg(F.count_distinct("discipline_code").alias("n"))


def _missing_markup_codes(markup: DataFrame, plans: DataFrame, pairs: DataFrame, courses: DataFrame,
                          exclude_state: str) -> DataFrame:
    wp = _courses_of_plans(pairs, plans)
    rows = lacks_markup(markup).join(wp, "id", "left_semi")
    excluded = courses.where(F.col("wp_status") == exclude_state).select("id")
    return not_in(rows, "id", excluded, "id").select("discipline_code").distinct()


def worklist_missing_markup(markup: DataFrame, plans: DataFrame, pairs: DataFrame, courses: DataFrame,
                            year: int = 2022, exclude_state: str = "одобрено") -> DataFrame:
    """Discipline codes of one intake year lacking markup, except courses in ``exclude_state``."""
    return _missing_markup_codes(markup, plans.where(F.col("selection_year") == year), pairs, courses,
                                 exclude_state)


def worklist_markup_refresh(markup: DataFrame, plans: DataFrame, pairs: DataFrame, courses: DataFrame,
                            after_year: int = 2018, exclude_state: str = "одобрено") -> DataFrame:
    """Codes to fetch markup for again, for every intake after ``after_year``, newest code first."""
    codes = _missing_markup_codes(markup, plans.where(F.col("selection_year") > after_year), pairs, courses,
                                  exclude_state)
    return sort_rows(codes, ["discipline_code"], [True])


MARKED_ITEMS = "array<struct<item: struct<id: string>>>"


def marked_items(markup: DataFrame, field: str) -> DataFrame:
    """(course_id, item_id): the distinct items that a course's markup lists as prerequisites or outcomes."""
    items = F.from_json(field, MARKED_ITEMS)["item"]["id"]
    rows = markup.select(F.col("id").alias("course_id"), F.explode(items).alias("_id"))
    return rows.select("course_id", to_long("_id").alias("item_id")).where("item_id is not null").distinct()


def prerequisite_coverage(curriculum: DataFrame, markup: DataFrame) -> DataFrame:
    """Per plan, course and prerequisite: when another course of the plan first teaches it, and if that is early enough."""
    courses = curriculum.where("kind = 'course' and item_id is not null").groupBy(
        "plan_id", F.col("item_id").alias("course_id")).agg(F.min(F.array_min("semester_start")).alias("semester"))
    courses = settle(courses.where("semester is not null"))
    # The two earliest courses that teach an item suffice: one of them is another course.
    earliest = Window.partitionBy("plan_id", "item_id").orderBy("semester", "course_id")
    taught = courses.join(marked_items(markup, "outcomes"), "course_id").withColumn(
        "_n", F.row_number().over(earliest)).where("_n <= 2").groupBy("plan_id", "item_id").agg(
        F.min_by("course_id", "_n").alias("_first"), F.min("semester").alias("_early"),
        F.max(F.when(F.col("_n") == 2, F.col("semester"))).alias("_next"))
    needed = courses.join(marked_items(markup, "prerequisites"), "course_id").join(taught, ["plan_id", "item_id"], "left")
    taught_in = F.when(F.col("_first") == F.col("course_id"), F.col("_next")).otherwise(F.col("_early"))
    return needed.select("plan_id", "course_id", "item_id", "semester", taught_in.alias("taught_in"),
                         F.coalesce(taught_in < F.col("semester"), F.lit(False)).alias("covered"))


LIST_IMPLEMENTATION = T.ArrayType(T.StructType([T.StructField("id", T.StringType()),
                                                T.StructField("ap_isu_id", T.StringType())]))


def worklist_active_plans(plan_courses: DataFrame, plan_descriptions: DataFrame, below_id: int = 7256) -> DataFrame:
    """Plan ids (one per matching implementation) of older plans that are current 2- or 4-year programs."""
    yr = F.trim(F.col("selection_year"))
    year = F.when(yr.rlike(r"^[+-]?[0-9]+$"), yr.try_cast("int"))
    active = plan_descriptions.where(((F.col("training_period") == "2") & (year > 2020))
                                     | ((F.col("training_period") == "4") & (year > 2018)))
    active = active.select(F.col("id").alias("_isu")).distinct()
    rows = plan_courses.where(F.col("id") < below_id).select(
        "id", F.explode(F.from_json("academic_plan_in_field_of_study", LIST_IMPLEMENTATION)).alias("_i"))
    rows = rows.select("id", to_long(F.col("_i.ap_isu_id")).alias("_isu"))
    return sort_rows(rows.join(active, "_isu", "left_semi").select("id"), ["id"])


def worklist_isu_ids(plan_courses: DataFrame, one_id: int | None = None) -> DataFrame:
    """Second-system ids of every listed implementation, sorted ascending with nulls last, repeats kept."""
    rows = plan_courses.select(F.explode(F.from_json("academic_plan_in_field_of_study", LIST_IMPLEMENTATION))
                               .alias("_i")).select(to_long(F.col("_i.ap_isu_id")).alias("ap_isu_id"))
    if one_id is not None:
        rows = rows.where(F.col("ap_isu_id") == F.lit(one_id))
    return sort_rows(rows, ["ap_isu_id"])


# ------------------------------------------------------------------ shared inputs


class MartInputs:
    """The detail tables the marts share, built once from the landed tables of one folder."""

    def __init__(self, landed, as_of=None):
        self.landed = landed
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def plans(self) -> DataFrame:
        return self._get("plans", lambda: dim_plan_descriptions(self.landed.plan_descriptions, self.landed.levels))

    @property
    def pairs(self) -> DataFrame:
        return self._get("pairs", lambda: course_plan_pairs(self.landed.plan_courses))

    @property
    def courses(self) -> DataFrame:
        return self._get("courses", lambda: dim_courses_scd(self.landed.plan_courses, self.landed.unit_courses,
                                                            as_of=self.as_of))

    @property
    def markup(self) -> DataFrame:
        return self._get("markup", lambda: dim_course_markup(self.landed.course_markup))


# ------------------------------------------------------------------ SQL statements
# DuckDB SQL over the landed tables, stating what each mart and worklist returns.

PLANS_SQL = detail.DIM_PLAN_DESCRIPTIONS_SQL
PAIRS_SQL = detail.COURSE_PLAN_PAIRS_SQL
COURSES_SQL = detail.DIM_COURSES_SCD_SQL
MARKUP_SQL = detail.DIM_COURSE_MARKUP_SQL

MART_PLAN_EDITORS_SQL = f"""
WITH p AS ({detail.DIM_PLANS_SCD_SQL}), b AS ({detail.BRIDGE_PLAN_EDITOR_SQL}), e AS ({detail.DIM_EDITORS_SQL}),
u AS ({detail.DIM_UNITS_SQL})
SELECT p.id, p.title, p.qualification, p.on_check, p.laboriousness, p.unit_id, p.year, p.effective_date, p.status,
       u.unit_title, b.editor_id,
       coalesce(e.isu_number, '') || ' ' || coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '')
         AS editor_fullname
FROM p LEFT JOIN b ON b.up_id = p.id LEFT JOIN e ON b.editor_id = e.id LEFT JOIN u ON p.unit_id = u.id
"""

MART_COURSE_PLANS_SQL = f"""
WITH c AS ({COURSES_SQL}), u AS ({detail.DIM_UNITS_SQL}), b AS ({detail.BRIDGE_COURSE_PLAN_SQL}),
p AS ({detail.DIM_PLANS_SCD_SQL}),
cu AS (SELECT c.*, u.unit_title, b.up_id FROM c LEFT JOIN u ON c.unit_id = u.id LEFT JOIN b ON b.wp_id = c.id)
SELECT cu.id, cu.discipline_code, cu.wp_title, cu.wp_status, cu.unit_id, cu.wp_description, cu.effective_date,
       cu.status, cu.unit_title, p.title AS up_title, p.qualification, p.on_check AS up_on_check, p.year AS up_year
FROM cu FULL JOIN p ON cu.up_id = p.id
"""

MART_PLAN_STATUS_COUNTS_SQL = f"""
WITH p AS ({PLANS_SQL}), pr AS ({PAIRS_SQL}), c AS ({COURSES_SQL})
SELECT p.edu_program_name, p.selection_year, uc.title AS unit_title, l.level_name, p.id AS up_id,
       c.wp_status AS state_name, count(DISTINCT c.discipline_code) AS state_count,
       count(c.wp_description) AS annotated
FROM p JOIN levels l ON p.level_id = l.id JOIN pr ON pr.up_id = p.id JOIN c ON pr.wp_id = c.id
LEFT JOIN unit_courses uc ON uc.id = p.unit_id
GROUP BY p.edu_program_name, p.selection_year, uc.title, l.level_name, p.id, c.wp_status
"""

MART_COURSE_STATUS_SQL = f"""
WITH c AS ({COURSES_SQL}), ed AS (SELECT wp_id, count(editor_id) AS n FROM course_editors GROUP BY wp_id)
SELECT c.id AS wp_id, c.discipline_code, c.wp_title, c.wp_status AS state_name, uc.title AS unit_title,
       CAST(CASE WHEN c.wp_description IS NULL THEN 0 ELSE 1 END AS INTEGER) AS description_flag,
       coalesce(ed.n, 0) AS number_of_editors
FROM c LEFT JOIN unit_courses uc ON uc.id = c.unit_id LEFT JOIN ed ON ed.wp_id = c.id
"""

MART_OFFICE_REPORT_SQL = f"""
WITH p AS ({PLANS_SQL}), pr AS ({PAIRS_SQL}), c AS ({COURSES_SQL}), m AS ({MARKUP_SQL}),
t AS (SELECT p.id AS up_id, p.edu_program_name, c.discipline_code, c.wp_title, uc.title AS unit_title,
             c.wp_status AS state_name,
             CAST(CASE WHEN c.wp_description IS NULL THEN 0 ELSE 1 END AS INTEGER) AS description_flag,
             m.prerequisites_cnt, m.outcomes_cnt, ce.editor_id,
             '{DEFAULT_LINK_PREFIX}' || CAST(pr.wp_id AS VARCHAR) AS link
      FROM p LEFT JOIN pr ON pr.up_id = p.id LEFT JOIN c ON c.id = pr.wp_id
      LEFT JOIN unit_courses uc ON uc.id = c.unit_id LEFT JOIN course_editors ce ON ce.wp_id = c.id
      LEFT JOIN m ON CAST(m.discipline_code AS VARCHAR) = c.discipline_code
      WHERE p.selection_year = 2022)
SELECT up_id, edu_program_name, discipline_code, wp_title, unit_title, state_name, description_flag,
       prerequisites_cnt, outcomes_cnt, count(editor_id) AS number_of_editors, link
FROM t GROUP BY up_id, edu_program_name, discipline_code, wp_title, unit_title, state_name, description_flag,
                prerequisites_cnt, outcomes_cnt, link
"""

MART_ONLINE_COURSES_SQL = f"""
WITH p AS ({PLANS_SQL}), pr AS ({PAIRS_SQL}), c AS ({COURSES_SQL})
SELECT DISTINCT p.id AS up_id, p.edu_program_name, p.selection_year, c.discipline_code, c.wp_title,
       o.title AS online_course_title, o.institution
FROM online_courses o JOIN c ON CAST(o.discipline_code AS VARCHAR) = c.discipline_code
JOIN pr ON pr.wp_id = c.id JOIN p ON p.id = pr.up_id
ORDER BY up_id, discipline_code
"""

MART_EVALUATION_TOOLS_SQL = f"""
WITH p AS ({PLANS_SQL}), pr AS ({PAIRS_SQL}), c AS ({COURSES_SQL}), m AS ({MARKUP_SQL}),
t AS ({STAGE_ASSESSMENT_TOOLS_SQL}),
pl AS (SELECT p.*, l.level_name FROM p JOIN levels l ON p.level_id = l.id
       WHERE (l.level_name = 'бакалавриат' AND p.selection_year > 2018) OR l.level_name = 'специалитет'
          OR (l.level_name = 'магистратура' AND p.selection_year > 2020))
SELECT pl.id AS up_id, pl.edu_program_name, pl.level_name, pl.selection_year, u1.title AS up_unit,
       c.discipline_code, c.wp_title, u2.title AS disc_unit, c.wp_status AS state_name, t.type AS tool_type,
       t.id AS tool_id
FROM pl LEFT JOIN pr ON pr.up_id = pl.id LEFT JOIN c ON c.id = pr.wp_id
LEFT JOIN course_editors ce ON ce.wp_id = c.id LEFT JOIN m ON CAST(m.discipline_code AS VARCHAR) = c.discipline_code
LEFT JOIN t ON t.wp_id = c.id LEFT JOIN unit_courses u1 ON u1.id = pl.unit_id
LEFT JOIN unit_courses u2 ON u2.id = c.unit_id
"""

MART_COURSES_BY_YEAR_SQL = f"""
WITH s AS ({STAGE_COURSES_BY_YEAR_SQL}),
w AS (SELECT ap_isu_id, title AS op_title, unnest(work_programs) AS wp FROM s),
ids AS (SELECT ap_isu_id, op_title,
               unnest(CASE WHEN NOT json_valid(wp) THEN []
                           WHEN json_type(wp) = 'ARRAY' THEN list_transform(from_json(wp, '[{{"id":"VARCHAR"}}]'),
                                                                             lambda x: x.id)
                           ELSE [json_extract_string(wp, '$.id')] END) AS cid FROM w)
SELECT ids.ap_isu_id, ids.op_title, d.discipline_code, d.title AS disc_title, d.description,
       CASE WHEN json_valid(d.structural_unit) THEN json_extract_string(d.structural_unit, '$.title') END AS su_title,
       d.prerequisites, d.discipline_sections, d.bibliographic_reference, d.outcomes,
       d.certification_evaluation_tools, {detail.STATUS_LABEL_SQL.format(c="d.expertise_status")} AS state_name
FROM ids JOIN course_details d ON d.id = {sql_int("ids.cid")}
ORDER BY ids.ap_isu_id
"""

LACKING_MARKUP_SQL = f"SELECT * FROM ({MARKUP_SQL}) WHERE prerequisites_cnt = 0 OR outcomes_cnt = 0"

AUDIT_MISSING_MARKUP_SQL = f"""
WITH p AS ({PLANS_SQL}), pr AS ({PAIRS_SQL})
SELECT count(DISTINCT discipline_code) AS n FROM ({LACKING_MARKUP_SQL})
WHERE id IN (SELECT wp_id FROM pr WHERE up_id IN (SELECT id FROM p WHERE selection_year = 2022))
"""

WORKLIST_MISSING_MARKUP_SQL = f"""
WITH p AS ({PLANS_SQL}), pr AS ({PAIRS_SQL}), c AS ({COURSES_SQL})
SELECT DISTINCT discipline_code FROM ({LACKING_MARKUP_SQL})
WHERE id IN (SELECT wp_id FROM pr WHERE up_id IN (SELECT id FROM p WHERE selection_year = 2022))
  AND id NOT IN (SELECT id FROM c WHERE wp_status = 'одобрено')
"""

WORKLIST_MARKUP_REFRESH_SQL = f"""
WITH p AS ({PLANS_SQL}), pr AS ({PAIRS_SQL}), c AS ({COURSES_SQL})
SELECT DISTINCT discipline_code FROM ({LACKING_MARKUP_SQL})
WHERE id IN (SELECT wp_id FROM pr WHERE up_id IN (SELECT id FROM p WHERE selection_year > 2018))
  AND id NOT IN (SELECT id FROM c WHERE wp_status = 'одобрено')
ORDER BY discipline_code DESC NULLS FIRST
"""

WORKLIST_ACTIVE_PLANS_SQL = f"""
WITH act AS (SELECT DISTINCT id FROM plan_descriptions
             WHERE (training_period = '2' AND {sql_int("selection_year", "INTEGER")} > 2020)
                OR (training_period = '4' AND {sql_int("selection_year", "INTEGER")} > 2018)),
e AS (SELECT id, unnest({sql_json_list("academic_plan_in_field_of_study", "id ap_isu_id")}) AS i
      FROM plan_courses WHERE id < 7256)
SELECT id FROM e WHERE {sql_int("i.ap_isu_id")} IN (SELECT id FROM act) ORDER BY id
"""

WORKLIST_ISU_IDS_SQL = f"SELECT ap_isu_id FROM ({LISTED_ISU_IDS_SQL}) ORDER BY ap_isu_id NULLS LAST"
