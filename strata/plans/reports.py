"""Data reports over the landed and entity tables: profiles, duplicates, constraints, dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.quality import (
    PROFILE_COLUMNS,
    column_stats,
    count_violations,
    duplicate_rows_total,
    length_over,
    null_or_not_in,
    profile_columns,
    unique_violations,
)
from strata.operators.relational import sample_rows, union_by_name
from strata.plans.detail import LIST_COURSE
from strata.plans.field_rules import is_required

# ------------------------------------------------------------------ profiles


def profile_tables(tables: dict[str, DataFrame], sample_size: int = 5,
                   seed: str = "profile") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Profile of every column of every table, plus a repeatable sample of each table."""
    reports = [profile_columns(df).select(F.lit(name).alias("table_name"), *PROFILE_COLUMNS)
               for name, df in tables.items()]
    samples = {name: sample_rows(df, sample_size, seed, key=df.columns[0]) for name, df in tables.items()}
    return union_by_name(*reports), samples


# ------------------------------------------------------------------ duplicates

DUPLICATE_TABLES = ("academic_plans", "academic_plans_in_field_of_study", "structural_units", "fields_of_study",
                    "editors", "blocks", "modules", "work_programs", "gia", "practice")


def duplicate_report(tables: dict[str, DataFrame], names=DUPLICATE_TABLES) -> DataFrame:
    """Per entity table, rows repeating another row in every column but the id (0 when none)."""
    parts = [duplicate_rows_total(tables[n]).select(F.lit(n).alias("table_name"), "duplicate_rows") for n in names]
    return union_by_name(*parts)


# ------------------------------------------------------------------ constraints

ON_CHECK_VALUES = ("in_work", "on_check", "verified")
STATUS_CODES = ("WK", "AC", "RE", "EX", "AR")


#: Keys that refer to another landed table.
REFERENCES = [
    ("plan_details.id", "plan_courses.id"),
    ("year_courses.request_plan_id", "plan_courses.id"),
    ("year_courses.ap_isu_id", "plan_descriptions.id"),
    ("course_markup.id", "course_details.id"),
    ("assessment_tools.wp_id", "course_details.id"),
    ("course_editors.wp_id", "course_details.id"),
    ("online_courses.discipline_code", "course_markup.discipline_code"),
    ("plan_descriptions.training_period", "levels.training_period"),
]


def unmatched_keys(landed) -> DataFrame:
    """Per reference between landed tables: rows with a key, and rows and distinct keys that match nothing."""
    found = []
    for child, parent in REFERENCES:
        (rows, key), (others, other_key) = child.split("."), parent.split(".")
        # Counted before the join, so that a key with many rows is one row there.
        keys = landed.table(rows).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_key is not null")
        known = landed.table(others).select(F.col(other_key).alias("_key"), F.lit(True).alias("_known")).distinct()
        lost = F.col("_known").isNull()
        found.append(keys.join(known, "_key", "left").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("filled_rows"),
            F.coalesce(F.sum(F.when(lost, F.col("_n"))), F.lit(0)).alias("unmatched_rows"),
            F.count_if(lost).alias("unmatched_values")).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*"))
    return union_by_name(*found)


UNMATCHED_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child, '{parent}' AS parent, count(k) AS filled_rows, count(k) FILTER (NOT known) AS unmatched_rows,
       count(DISTINCT k) FILTER (NOT known) AS unmatched_values
FROM (SELECT {child} AS k, EXISTS (SELECT 1 FROM {parent.split(".")[0]} p WHERE p.{parent.split(".")[1]} = {child}) AS known
      FROM {child.split(".")[0]})""" for child, parent in REFERENCES)


def check_constraints(landed) -> DataFrame:
    """Violations of the declared uniqueness, length, enumeration and bound rules, one row per rule."""
    details = landed.plan_details
    course_details = landed.course_details
    tools = landed.assessment_tools
    descriptions = landed.plan_descriptions
    year = F.trim(F.col("selection_year"))
    year_int = F.when(year.rlike(r"^[+-]?[0-9]+$"), year.try_cast("int"))
    elements = landed.plan_courses.select(
        F.explode(F.from_json("wp_in_academic_plan", T.ArrayType(LIST_COURSE))).alias("_c"))
    parts = [
        unique_violations(tools, "assessment_tools", "id"),
        unique_violations(landed.course_markup, "course_markup", "id"),
        unique_violations(descriptions, "plan_descriptions", "id"),
        count_violations(details, "plan_details", {
            "on_check_enum": null_or_not_in(F.col("on_check"), ON_CHECK_VALUES),
            "on_check_length": length_over(F.col("on_check"), 20)}),
        count_violations(course_details, "course_details", {
            "expertise_status_length": length_over(F.col("expertise_status"), 3),
            "discipline_code_length": length_over(F.col("discipline_code"), 20)}),
        count_violations(elements, "plan_courses", {
            "status_enum": null_or_not_in(F.col("_c.status"), STATUS_CODES)}),
        count_violations(descriptions, "plan_descriptions", {"year_min": year_int < 2018}),
        count_violations(tools, "assessment_tools", {
            "min_max": F.col("min").isNotNull() & F.col("max").isNotNull() & (F.col("min") > F.col("max"))}),
    ]
    return union_by_name(*parts)


# ------------------------------------------------------------------ data dictionary

# What each entity table holds, in this library's words.
TABLE_DESCRIPTIONS = {
    "academic_plans": "An academic plan, one row per plan; children replaced by their ids.",
    "academic_plans_in_field_of_study": "A plan as offered in one year and field of study (an implementation).",
    "structural_units": "A faculty or department that runs implementations.",
    "fields_of_study": "A field of study an implementation belongs to.",
    "editors": "A person who edits plan implementations.",
    "blocks": "A discipline block of a plan, holding top-level modules.",
    "modules": "A module of a block, at any depth of the module tree.",
    "change_blocks_of_work_programs_in_modules": "A choice group inside a module: courses, exams or internships.",
    "work_programs": "A course (work program) with its knowledge links.",
    "gia": "A final state examination.",
    "practice": "An internship.",
    "zuns_for_wp": "A group of knowledge and skill links of a course.",
    "zuns_in_wp": "One knowledge or skill link of a course, with its mastery level.",
}

# Descriptions of fields by name; the same name means the same thing in every table.
FIELD_DESCRIPTIONS = {
    "id": "Identifier in the curriculum service.",
    "ap_isu_id": "Identifier of the plan in the second university system.",
    "educational_profile": "First educational profile of the plan.",
    "approval_date": "When the document was approved (UTC).",
    "year": "Intake year.",
    "education_form": "Form of study.",
    "qualification": "Qualification awarded.",
    "author": "Identifier of the author.",
    "on_check": "Review state of the plan.",
    "laboriousness": "Workload in credit units.",
    "can_edit": "Whether the plan may be edited.",
    "can_validate": "Whether the plan may be validated.",
    "was_send_to_isu": "Whether the plan was sent to the second system.",
    "rating": "Rating flag of the plan.",
    "title": "Title as the service stores it.",
    "name": "Name as the service stores it.",
    "plan_type": "Kind of educational program.",
    "training_period": "Length of the program in years.",
    "total_intensity": "Total workload.",
    "military_department": "Whether military training is included.",
    "university_partner": "Partner universities.",
    "number": "Code of the field of study.",
    "faculty": "Identifier of the faculty.",
    "isu_id": "Identifier in the second university system.",
    "short_name": "Short name of the unit.",
    "username": "Login name.",
    "first_name": "Given name.",
    "last_name": "Family name.",
    "email": "E-mail address.",
    "isu_number": "Staff number in the second system.",
    "type": "Kind of module or examination.",
    "selection_rule": "Rule for choosing among the module's parts.",
    "selection_parametr": "Parameter of the selection rule.",
    "change_type": "Kind of choice group.",
    "discipline_block_module": "Identifier of the owning module.",
    "semester_start": "Semesters in which the group starts.",
    "credit_units": "Credit units per semester.",
    "wp_in_fs_id": "Identifier of the course within the field of study.",
    "authors": "Authors of the course.",
    "discipline_code": "Discipline code shared across systems.",
    "ze_v_sem": "Credit units per semester.",
    "number_of_semesters": "Number of semesters.",
    "wp_status": "Expertise status code of the course.",
    "description": "Free-text description.",
    "op_leader": "Leader of the educational program.",
    "gia_base": "Base examination identifier.",
    "structural_unit": "Identifier of the responsible unit.",
    "language": "Language of instruction.",
    "kind_of_practice": "Kind of internship.",
    "format_practice": "Format of the internship.",
    "evaluation_tools_v_sem": "Assessment tools per semester, as JSON text.",
    "indicator": "Competence indicator.",
    "items": "Identifiers of the knowledge items.",
    "masterylevel": "Required mastery level.",
    "editors": "Editors of the examination, as JSON text.",
}


def field_description(name: str) -> str:
    if name in FIELD_DESCRIPTIONS:
        return FIELD_DESCRIPTIONS[name]
    if name.endswith("_marks"):
        return "Points for one part of the examination."
    if name.endswith("_id"):
        return f"Identifier(s) of the referenced {name[:-3].replace('_', ' ')}."
    return ""


def with_dictionary(df: DataFrame, table: str) -> DataFrame:
    """Attach each field's description (and the table's) as column metadata, which Parquet keeps."""
    return df.withColumns({
        f.name: F.col(f"`{f.name}`").alias(f.name, metadata={"description": field_description(f.name),
                                                             "table": table,
                                                             "table_description": TABLE_DESCRIPTIONS.get(table, "")})
        for f in df.schema.fields})


CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False), T.StructField("table_description", T.StringType()),
    T.StructField("position", T.IntegerType(), False), T.StructField("field", T.StringType(), False),
    T.StructField("type", T.StringType(), False), T.StructField("nullable", T.BooleanType(), False),
    T.StructField("description", T.StringType())])


def data_dictionary(spark, tables: dict[str, DataFrame]) -> DataFrame:
    """The catalog: one row per (table, field) from each table's schema and metadata, with the
    number of null rows observed in the data next to the declared nullability."""
    rows = []
    for name, df in tables.items():
        for pos, f in enumerate(df.schema.fields):
            desc = (f.metadata or {}).get("description") or field_description(f.name)
            rows.append((name, TABLE_DESCRIPTIONS.get(name, ""), pos, f.name, f.dataType.simpleString(),
                         not is_required(name, f.name), desc))
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    observed = union_by_name(*[
        column_stats(df).select(F.lit(name).alias("table_name"), F.col("column").alias("field"),
                                (F.col("count") - F.col("notnull")).alias("null_rows"))
        for name, df in tables.items()])
    return catalog.join(observed, ["table_name", "field"], "left").orderBy("table_name", "position")


# ------------------------------------------------------------------ SQL statements
# DuckDB SQL over the landed tables, stating what the reports return.


def _int_sql(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS BIGINT) END)")


def _rule_sql(table: str, rule: str, condition: str, source: str | None = None) -> str:
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) FILTER (WHERE {condition}) AS violations "
            f"FROM {source or table}")


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join([
    "SELECT 'assessment_tools' AS table_name, 'unique_id' AS rule, count(*) - count(DISTINCT id) AS violations "
    "FROM assessment_tools",
    "SELECT 'course_markup', 'unique_id', count(*) - count(DISTINCT id) FROM course_markup",
    "SELECT 'plan_descriptions', 'unique_id', count(*) - count(DISTINCT id) FROM plan_descriptions",
    _rule_sql("plan_details", "on_check_enum",
              "on_check IS NULL OR on_check NOT IN ('in_work', 'on_check', 'verified')"),
    _rule_sql("plan_details", "on_check_length", "length(on_check) > 20"),
    _rule_sql("course_details", "expertise_status_length", "length(expertise_status) > 3"),
    _rule_sql("course_details", "discipline_code_length", "length(discipline_code) > 20"),
    _rule_sql("plan_courses", "status_enum", "c.status IS NULL OR c.status NOT IN ('WK', 'AC', 'RE', 'EX', 'AR')",
              "(SELECT unnest(CASE WHEN json_valid(wp_in_academic_plan) AND json_type(wp_in_academic_plan) = 'ARRAY' "
              "THEN from_json(wp_in_academic_plan, '[{\"status\":\"VARCHAR\"}]') END) AS c FROM plan_courses)"),
    _rule_sql("plan_descriptions", "year_min", f"{_int_sql('selection_year')} < 2018"),
    _rule_sql("assessment_tools", "min_max", "min > max"),
])

TOOL_FIELDS = ("id type name description check_point deadline semester min max descipline_sections "
               "evaluation_criteria wp_id page").split()

COMPLETENESS_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(fetched_at AS DATE) AS day, '{c}' AS \"column\", count(*) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_share "
    f"FROM assessment_tools GROUP BY 1"
    for c in TOOL_FIELDS)

COURSE_DETAIL_FIELDS = ("id, discipline_code, title, description, structural_unit, prerequisites, discipline_sections, "
                        "bibliographic_reference, outcomes, certification_evaluation_tools, expertise_status")

DUPLICATE_COURSE_DETAILS_SQL = f"""
SELECT {COURSE_DETAIL_FIELDS}, count(*) OVER (PARTITION BY {COURSE_DETAIL_FIELDS}) AS copies
FROM course_details QUALIFY copies > 1
"""

SAMPLE_COURSE_DETAILS_SQL = f"""
SELECT {COURSE_DETAIL_FIELDS} FROM course_details
ORDER BY md5('sample:' || CAST(id AS VARCHAR)) NULLS FIRST,
         {", ".join(f"{c.strip()} NULLS FIRST" for c in COURSE_DETAIL_FIELDS.split(","))}
LIMIT 5
"""


def _duplicate_sql(name: str) -> str:
    from strata.plans.documents import TABLE_COLUMNS
    from strata.plans.history import _entity_sql

    cols = ", ".join(c for c in TABLE_COLUMNS[name] if c != "id")
    return (f"SELECT '{name}' AS table_name, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows "
            f"FROM (SELECT count(*) AS n FROM ({_entity_sql(name)}) GROUP BY {cols})")


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_sql(n) for n in DUPLICATE_TABLES)


# Declared Spark SQL types of the landed assessment tools, as the profile reports them.
TOOL_TYPES = [("id", "bigint"), ("type", "string"), ("name", "string"), ("description", "string"),
              ("check_point", "boolean"), ("deadline", "int"), ("semester", "int"), ("min", "decimal(18,4)"),
              ("max", "decimal(18,4)"), ("descipline_sections", "string"), ("evaluation_criteria", "string"),
              ("wp_id", "bigint"), ("page", "int"), ("fetched_at", "timestamp")]


def _profile_sql(col: str, kind: str, table: str = "assessment_tools") -> str:
    ranged = kind in ("int", "bigint") or kind.startswith("decimal")
    lo = f"CAST(min({col}) AS VARCHAR)" if ranged else "CAST(NULL AS VARCHAR)"
    hi = f"CAST(max({col}) AS VARCHAR)" if ranged else "CAST(NULL AS VARCHAR)"
    full = ("CASE WHEN count(*) = 0 THEN NULL ELSE "
            f"CAST((20000 * count({col}) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 END")
    distinct = f"count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END)"
    text = f"CAST({col} AS TIMESTAMP)" if kind == "timestamp" else col
    listed = (f"(SELECT string_agg(coalesce(v, 'null'), '; ' ORDER BY v IS NOT NULL, v) "
              f"FROM (SELECT DISTINCT CAST({text} AS VARCHAR) AS v FROM {table}))")
    return (f"SELECT '{col}' AS \"column\", '{kind}' AS type, count(*) AS count, count({col}) AS notnull, "
            f"{full} AS fullness, CAST({distinct} AS BIGINT) AS unique_values_count, "
            f"CASE WHEN {distinct} <= 10 THEN {listed} ELSE 'too many values to show' END AS unique_values, "
            f"{lo} AS min_value, {hi} AS max_value FROM {table}")


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_profile_sql(c, k) for c, k in TOOL_TYPES)


def _declared_columns(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list; commas inside a type's parentheses are not separators."""
    import re

    return [tuple(part.strip().split(" ", 1)) for part in re.split(r",\s*(?![^()]*\))", ddl)]


def _profile_tables_sql() -> str:
    from strata.plans.landed import LANDED_SCHEMAS

    parts = []
    for table, ddl in LANDED_SCHEMAS.items():
        for col, kind in _declared_columns(ddl):
            parts.append(f"SELECT '{table}' AS table_name, * FROM ({_profile_sql(col, kind, table)})")
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = _profile_tables_sql()
