"""Plan documents: validate landed fetches and shred them into entity tables.

A plan document nests implementations, blocks, a recursive module tree,
change blocks, courses, exams, internships and knowledge links. Each entity
table keeps the first copy of every id in a fixed document order, so every
row carries an ``_ord`` array (``[plan_id, list positions...]``, or
``[depth, plan_id, positions...]`` for modules) and "first" is a ``min`` over
it - an aggregate, combined map-side, that never needs a global sort.

Leaves are parsed as text and cast afterwards, so a quoted number or an odd
value nulls one field instead of the whole document.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import json_is_object, to_int, to_long, whole_numbers
from strata.operators.nested import tree_type, walk_tree
from strata.operators.relational import pick_per_key
from strata.session import settle

S = T.StringType()
RAW_LIST = T.ArrayType(S)
# Entity rows are keyed by snapshot run and id, so one pass can shred many runs at once.
RUN_KEY = ["snapshot_date", "id"]


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


EDITOR = T.StructType(_text("id", "username", "first_name", "last_name", "email", "isu_number"))
FIELD_OF_STUDY = T.StructType(_text("id", "number", "title", "qualification", "faculty"))
UNIT = T.StructType(_text("id", "title", "isu_id", "short_name"))
IMPLEMENTATION = T.StructType(
    _text("id", "year", "qualification", "title", "plan_type", "training_period", "total_intensity",
          "military_department")
    + [T.StructField("university_partner", RAW_LIST), T.StructField("ap_isu_id", S),
       T.StructField("structural_unit", UNIT), T.StructField("field_of_study", T.ArrayType(FIELD_OF_STUDY)),
       T.StructField("editors", T.ArrayType(EDITOR))])
# Modules inside a block stay raw JSON: the module tree is recursive.
BLOCK = T.StructType(_text("id", "name", "laboriousness") + [T.StructField("modules_in_discipline_block", RAW_LIST)])
PLAN = T.StructType(
    _text("id", "ap_isu_id")
    + [T.StructField("educational_profile", RAW_LIST)]
    + _text("approval_date", "year", "education_form", "qualification", "author", "on_check", "laboriousness",
            "can_edit", "can_validate", "was_send_to_isu", "rating")
    + [T.StructField("academic_plan_in_field_of_study", T.ArrayType(IMPLEMENTATION)),
       T.StructField("discipline_blocks_in_academic_plan", T.ArrayType(BLOCK))])
# What is read of a module beside its ``childs``, which are modules again.
MODULE = (_text("id", "name", "type", "selection_rule", "selection_parametr", "laboriousness")
          + [T.StructField("change_blocks_of_work_programs_in_modules", RAW_LIST)])
MODULE_LINKS = _text("id")
ZUN_IN_WP = T.StructType(_text("id") + [T.StructField("items", RAW_LIST)] + _text("masterylevel"))
ZUNS_FOR_WP = T.StructType(_text("id", "indicator") + [T.StructField("zun_in_wp", T.ArrayType(ZUN_IN_WP))])
WORK_PROGRAM = T.StructType(
    _text("id", "wp_in_fs_id", "approval_date", "authors", "discipline_code", "title", "qualification", "ze_v_sem",
          "number_of_semesters", "wp_status", "description")
    + [T.StructField("zuns_for_wp", T.ArrayType(ZUNS_FOR_WP))])
GIA_MARKS = ("general_provisions_marks", "process_marks", "structure_marks", "content_marks", "optional_marks",
             "requirements_marks", "assessment_marks", "great_marks", "good_marks", "satisfactory_marks",
             "not_passed_marks")
GIA = T.StructType(_text("id", "discipline_code", "title", "year", "authors", "op_leader", "ze_v_sem", "type",
                         "gia_base", "structural_unit", "editors", *GIA_MARKS))
PRACTICE = T.StructType(_text("id", "discipline_code", "title", "year", "authors", "language", "qualification",
                              "kind_of_practice", "format_practice", "ze_v_sem", "evaluation_tools_v_sem"))
CHANGE_BLOCK = T.StructType(
    _text("id", "change_type", "discipline_block_module")
    + [T.StructField("semester_start", RAW_LIST)]
    + _text("credit_units")
    + [T.StructField("work_program", T.ArrayType(WORK_PROGRAM)), T.StructField("gia", T.ArrayType(GIA)),
       T.StructField("practice", T.ArrayType(PRACTICE))])


# ------------------------------------------------------------------ casting


def _bool(c: Column) -> Column:
    return F.lower(F.trim(c)).try_cast("boolean")


def _ts(c: Column) -> Column:
    return c.try_cast("timestamp")


def ids_of(items: Column) -> Column:
    """Ids of a parsed list of objects, in order; null when the list is empty/null or any id is missing."""
    ok = (F.size(items) > 0) & F.forall(items, lambda x: to_long(x.getField("id")).isNotNull())
    return F.when(items.isNotNull() & ok, F.transform(items, lambda x: to_long(x.getField("id"))))


def raw_ids_of(items: Column) -> Column:
    """Ids of a list of raw JSON objects, with the same null rule as :func:`ids_of`."""
    def rid(x):
        return to_long(F.get_json_object(x, "$.id"))
    ok = (F.size(items) > 0) & F.forall(items, lambda x: rid(x).isNotNull())
    return F.when(items.isNotNull() & ok, F.transform(items, rid))


def _ord_append(pos: str = "_pos") -> Column:
    return F.concat(F.col("_ord"), F.array(F.col(pos).cast("bigint")))


# ------------------------------------------------------------------ fetches


def valid_fetch(document: Column | str = "document", status: Column | str = "http_status") -> Column:
    """A fetch is valid when its status is 200 and its document parses as a JSON object."""
    st = F.col(status) if isinstance(status, str) else status
    return (st == 200) & json_is_object(document)


def latest_valid_documents(documents: DataFrame, snapshot_dates: list | None = None) -> DataFrame:
    """Per (snapshot_date, plan_id), the valid fetch with the latest ``fetched_at`` (ties: greatest text).

    A ``max(struct(fetched_at, document))`` aggregate: partial per partition,
    so the plan that is re-fetched hourly is reduced before the shuffle.
    A date filter is pushed into the Parquet scan.
    """
    docs = documents
    if snapshot_dates is not None:
        docs = docs.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in snapshot_dates]))
    valid = docs.where(valid_fetch())
    best = valid.groupBy("snapshot_date", "plan_id").agg(F.max(F.struct("fetched_at", "document")).alias("_w"))
    return best.select("snapshot_date", "plan_id", F.col("_w.fetched_at").alias("fetched_at"),
                       F.col("_w.document").alias("document"))


def chosen_documents(documents: DataFrame, snapshot_date: str) -> DataFrame:
    """The chosen document of every plan for one snapshot run."""
    return latest_valid_documents(documents, [snapshot_date])


# ------------------------------------------------------------------ plans

PLAN_COLUMNS = ["id", "ap_isu_id", "educational_profile", "approval_date", "year", "education_form",
                "qualification", "author", "on_check", "laboriousness", "can_edit", "can_validate",
                "was_send_to_isu", "rating", "academic_plan_in_field_of_study_id",
                "discipline_blocks_in_academic_plan_id"]


def parse_plans(chosen: DataFrame, *keep: str) -> DataFrame:
    """Typed plan columns of every chosen document (one row per fetch key; ``id`` may be null).

    Nested implementations and blocks ride along in ``_impls``/``_blocks`` for
    the child tables, and so do the columns to ``keep``.
    """
    p = F.col("_p")
    parsed = chosen.select("snapshot_date", "plan_id", *keep, F.from_json("document", PLAN).alias("_p"))
    typed = parsed.select(
        "snapshot_date",
        "plan_id",
        *keep,
        to_long(p.id).alias("id"),
        to_long(p.ap_isu_id).alias("ap_isu_id"),
        F.try_element_at(p.educational_profile, F.lit(1)).alias("educational_profile"),
        _ts(p.approval_date).alias("approval_date"),
        to_int(p.year).alias("year"),
        p.education_form.alias("education_form"),
        p.qualification.alias("qualification"),
        to_long(p.author).alias("author"),
        p.on_check.alias("on_check"),
        to_int(p.laboriousness).alias("laboriousness"),
        _bool(p.can_edit).alias("can_edit"),
        _bool(p.can_validate).alias("can_validate"),
        _bool(p.was_send_to_isu).alias("was_send_to_isu"),
        _bool(p.rating).alias("rating"),
        to_long(F.try_element_at(p.academic_plan_in_field_of_study, F.lit(1)).getField("id"))
        .alias("academic_plan_in_field_of_study_id"),
        ids_of(p.discipline_blocks_in_academic_plan).alias("discipline_blocks_in_academic_plan_id"),
        p.academic_plan_in_field_of_study.alias("_impls"),
        p.discipline_blocks_in_academic_plan.alias("_blocks"),
    )
    return typed


def first_plan_per_id(typed: DataFrame) -> DataFrame:
    """One row per (snapshot_date, document id): the one with the smallest plan_id."""
    return pick_per_key(typed.where(F.col("id").isNotNull()), ["snapshot_date", "id"], [F.col("plan_id")],
                        latest=False)


def plan_rows(chosen: DataFrame) -> DataFrame:
    """Parse chosen documents into typed plan rows, one per (snapshot_date, document id), first by plan_id."""
    return first_plan_per_id(parse_plans(chosen))


def extract_plans(chosen: DataFrame) -> DataFrame:
    return plan_rows(chosen).select(*PLAN_COLUMNS)


# ------------------------------------------------------------------ implementation children


def _first_implementations(plans: DataFrame) -> DataFrame:
    return (plans.select("snapshot_date", "plan_id", F.try_element_at("_impls", F.lit(1)).alias("_i"))
            .where(F.col("_i").isNotNull()))


IMPLEMENTATION_COLUMNS = ["id", "year", "qualification", "title", "plan_type", "training_period", "total_intensity",
                          "military_department", "university_partner", "ap_isu_id", "field_of_study_id",
                          "editors_id", "structural_unit_id"]


def _implementation_fields(field_of_study: Column) -> list[Column]:
    """The columns of an implementation ``_i``."""
    i = F.col("_i")
    return [
        to_long(i.id).alias("id"),
        to_int(i.year).alias("year"),
        i.qualification.alias("qualification"),
        i.title.alias("title"),
        i.plan_type.alias("plan_type"),
        to_int(i.training_period).alias("training_period"),
        to_int(i.total_intensity).alias("total_intensity"),
        _bool(i.military_department).alias("military_department"),
        i.university_partner.alias("university_partner"),
        to_long(i.ap_isu_id).alias("ap_isu_id"),
        field_of_study.alias("field_of_study_id"),
        ids_of(i.editors).alias("editors_id"),
        to_long(i.structural_unit.getField("id")).alias("structural_unit_id"),
    ]


def extract_implementations(plans: DataFrame) -> DataFrame:
    """Each plan's first implementation, one row per field of study (or one with a null field)."""
    i = F.col("_i")
    first = _first_implementations(plans)
    rows = first.select(
        "snapshot_date", "plan_id", "_i",
        F.explode_outer(F.when(F.size(i.field_of_study) > 0, i.field_of_study)).alias("_f"))
    return rows.select("snapshot_date", *_implementation_fields(to_long(F.col("_f.id"))))


def extract_all_implementations(plans: DataFrame) -> DataFrame:
    """Every implementation of every plan, by its place in the plan's list; those without an id are left out."""
    rows = plans.select(F.col("id").alias("plan_id"), F.posexplode("_impls").alias("position", "_i"))
    return rows.where(to_long(F.col("_i.id")).isNotNull()).select(
        "plan_id", "position", *_implementation_fields(ids_of(F.col("_i.field_of_study"))))


def extract_fields_of_study(plans: DataFrame) -> DataFrame:
    first = _first_implementations(plans)
    rows = first.select("snapshot_date", "plan_id", F.posexplode(F.col("_i.field_of_study")).alias("_pos", "_f"))
    f = F.col("_f")
    typed = rows.where(f.isNotNull()).select(
        "snapshot_date", to_long(f.id).alias("id"), f.number.alias("number"), f.title.alias("title"),
        f.qualification.alias("qualification"), to_long(f.faculty).alias("faculty"),
        F.array(F.col("plan_id"), F.col("_pos").cast("bigint")).alias("_ord")).where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False).drop("_ord")


def extract_structural_units(plans: DataFrame) -> DataFrame:
    first = _first_implementations(plans)
    u = F.col("_i.structural_unit")
    typed = first.where(u.isNotNull()).select(
        "snapshot_date", to_long(u.id).alias("id"), u.title.alias("title"), to_long(u.isu_id).alias("isu_id"),
        u.short_name.alias("short_name"), F.array(F.col("plan_id")).alias("_ord")).where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False).drop("_ord")


def extract_editors(plans: DataFrame) -> DataFrame:
    first = _first_implementations(plans)
    rows = first.select("snapshot_date", "plan_id", F.posexplode(F.col("_i.editors")).alias("_pos", "_e"))
    e = F.col("_e")
    typed = rows.where(e.isNotNull()).select(
        "snapshot_date", to_long(e.id).alias("id"), e.username.alias("username"), e.first_name.alias("first_name"),
        e.last_name.alias("last_name"), e.email.alias("email"), e.isu_number.alias("isu_number"),
        F.array(F.col("plan_id"), F.col("_pos").cast("bigint")).alias("_ord")).where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False).drop("_ord")


# ------------------------------------------------------------------ blocks and the module tree


def block_rows(plans: DataFrame) -> DataFrame:
    """Kept blocks (first copy per id), with their raw module lists and order."""
    rows = plans.select("snapshot_date", "plan_id", F.posexplode("_blocks").alias("_pos", "_b"))
    b = F.col("_b")
    typed = rows.where(b.isNotNull()).select(
        "snapshot_date", to_long(b.id).alias("id"), b.getField("name").alias("name"), to_int(b.laboriousness).alias("laboriousness"),
        raw_ids_of(b.modules_in_discipline_block).alias("modules_in_discipline_block_id"),
        "plan_id", F.col("_pos").cast("int").alias("block_pos"),
        b.modules_in_discipline_block.alias("_modules"),
        F.array(F.col("plan_id"), F.col("_pos").cast("bigint")).alias("_ord")).where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False)


def extract_blocks(plans: DataFrame) -> DataFrame:
    return block_rows(plans).select("id", "name", "laboriousness", "modules_in_discipline_block_id")


def module_occurrences(blocks: DataFrame, fields: list[T.StructField] = MODULE, max_depth: int | None = None) -> DataFrame:
    """Every module object under the given blocks, at every depth.

    ``blocks`` needs ``plan_id``, ``block_id``, ``block_pos`` and ``_modules``
    (raw JSON list); ``block_id`` may be of any type. Rows: plan_id, block_id, depth, position (block index
    down to the object), module_id, parent_id, root_id and ``_m``, the given fields and ``childs_id``.
    """
    node = tree_type(fields, "childs")

    def own(module: Column, kind: T.StructType) -> Column:
        """A module without what lies below it."""
        below = module["childs"]
        ids = ids_of(below) if isinstance(kind["childs"].dataType.elementType, T.StructType) else raw_ids_of(below)
        return F.struct(*[module[f.name].alias(f.name) for f in fields], ids.alias("childs_id"))

    roots = (blocks.select("snapshot_date", "plan_id", "block_id", "block_pos",
                           F.posexplode("_modules").alias("_pos", "_raw"))
             .where(F.col("_raw").startswith("{"))
             .select("*", F.from_json("_raw", node).alias("_root"))
             .select("snapshot_date", "plan_id", "block_id", F.lit(0).alias("depth"),
                     F.array(F.col("block_pos").cast("int"), F.col("_pos").cast("int")).alias("position"),
                     F.lit(None).cast("bigint").alias("parent_id"), own(F.col("_root"), node).alias("_m"),
                     to_long(F.col("_root.id")).alias("root_id"), F.col("_root.childs").alias("childs")))

    def child_columns(child: Column, pos: Column, kind: T.StructType) -> dict[str, Column]:
        return {
            "snapshot_date": F.col("snapshot_date"),
            "plan_id": F.col("plan_id"),
            "block_id": F.col("block_id"),
            "depth": F.col("depth") + 1,
            "position": F.concat(F.col("position"), F.array(pos.cast("int"))),
            "parent_id": to_long(F.col("_m.id")),
            "_m": own(child, kind),
            "root_id": F.col("root_id"),
        }

    occ = walk_tree(roots, "childs", child_columns, node, max_depth=max_depth)
    return occ.withColumn("module_id", to_long(F.col("_m.id")))


def module_rows(blocks_kept: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Kept modules: the shallowest, then first (plan_id, positions) copy of every module id."""
    src = blocks_kept.select("snapshot_date", "plan_id", F.col("id").alias("block_id"), "block_pos", "_modules")
    occ = module_occurrences(src, MODULE, max_depth=max_depth).where(F.col("module_id").isNotNull())
    m = F.col("_m")
    typed = occ.select(
        "snapshot_date", F.col("module_id").alias("id"), m.getField("name").alias("name"), m.type.alias("type"),
        m.selection_rule.alias("selection_rule"), to_int(m.selection_parametr).alias("selection_parametr"),
        to_int(m.laboriousness).alias("laboriousness"), m.childs_id.alias("childs_id"),
        raw_ids_of(m.change_blocks_of_work_programs_in_modules)
        .alias("change_blocks_of_work_programs_in_modules_id"),
        m.change_blocks_of_work_programs_in_modules.alias("_cbs"),
        F.concat(F.array(F.col("depth").cast("bigint"), F.col("plan_id")),
                 F.transform("position", lambda x: x.cast("bigint"))).alias("_ord"))
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False)


MODULE_COLUMNS = ["id", "name", "type", "selection_rule", "selection_parametr", "laboriousness", "childs_id",
                  "change_blocks_of_work_programs_in_modules_id"]


def change_block_rows(modules_kept: DataFrame) -> DataFrame:
    rows = modules_kept.select("snapshot_date", "_ord", F.posexplode("_cbs").alias("_pos", "_raw"))
    rows = rows.where(F.col("_raw").isNotNull()).select(
        "snapshot_date", _ord_append().alias("_ord"), F.from_json("_raw", CHANGE_BLOCK).alias("_c"))
    c = F.col("_c")
    typed = rows.select(
        "snapshot_date", to_long(c.id).alias("id"), c.change_type.alias("change_type"),
        to_long(c.discipline_block_module).alias("discipline_block_module"),
        F.transform(c.semester_start, lambda x: to_int(x)).alias("semester_start"),
        c.credit_units.alias("credit_units"), ids_of(c.practice).alias("practice_id"),
        ids_of(c.gia).alias("gia_id"), ids_of(c.work_program).alias("work_program_id"),
        c.work_program.alias("_wps"), c.gia.alias("_gias"), c.practice.alias("_practices"), "_ord",
    ).where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False)


CHANGE_BLOCK_COLUMNS = ["id", "change_type", "discipline_block_module", "semester_start", "credit_units",
                        "practice_id", "gia_id", "work_program_id"]


def _children_of(parent: DataFrame, list_col: str, alias: str) -> DataFrame:
    rows = parent.select("snapshot_date", "_ord", F.posexplode(list_col).alias("_pos", alias))
    return rows.where(F.col(alias).isNotNull()).select("snapshot_date", _ord_append().alias("_ord"), alias)


def work_program_rows(change_blocks_kept: DataFrame) -> DataFrame:
    w = F.col("_w")
    typed = _children_of(change_blocks_kept, "_wps", "_w").select(
        "snapshot_date", to_long(w.id).alias("id"), to_long(w.wp_in_fs_id).alias("wp_in_fs_id"),
        _ts(w.approval_date).alias("approval_date"), w.authors.alias("authors"),
        to_long(w.discipline_code).alias("discipline_code"), w.title.alias("title"),
        w.qualification.alias("qualification"), w.ze_v_sem.alias("ze_v_sem"),
        to_int(w.number_of_semesters).alias("number_of_semesters"), w.wp_status.alias("wp_status"),
        w.description.alias("description"), ids_of(w.zuns_for_wp).alias("zuns_for_wp_id"),
        w.zuns_for_wp.alias("_zfw"), "_ord").where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False)


WORK_PROGRAM_COLUMNS = ["id", "wp_in_fs_id", "approval_date", "authors", "discipline_code", "title",
                        "qualification", "ze_v_sem", "number_of_semesters", "wp_status", "description",
                        "zuns_for_wp_id"]


def extract_gia(change_blocks_kept: DataFrame) -> DataFrame:
    g = F.col("_g")
    typed = _children_of(change_blocks_kept, "_gias", "_g").select(
        "snapshot_date", to_long(g.id).alias("id"), to_long(g.discipline_code).alias("discipline_code"), g.title.alias("title"),
        to_int(g.year).alias("year"), g.authors.alias("authors"), g.op_leader.alias("op_leader"),
        g.ze_v_sem.alias("ze_v_sem"), to_int(g.type).alias("type"), to_long(g.gia_base).alias("gia_base"),
        to_long(g.structural_unit).alias("structural_unit"), g.editors.alias("editors"),
        *[to_int(g.getField(m)).alias(m) for m in GIA_MARKS], "_ord").where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False).drop("_ord")


def extract_practice(change_blocks_kept: DataFrame) -> DataFrame:
    p = F.col("_pr")
    typed = _children_of(change_blocks_kept, "_practices", "_pr").select(
        "snapshot_date", to_long(p.id).alias("id"), to_long(p.discipline_code).alias("discipline_code"), p.title.alias("title"),
        to_int(p.year).alias("year"), p.authors.alias("authors"), p.language.alias("language"),
        p.qualification.alias("qualification"), p.kind_of_practice.alias("kind_of_practice"),
        p.format_practice.alias("format_practice"), p.ze_v_sem.alias("ze_v_sem"),
        p.evaluation_tools_v_sem.alias("evaluation_tools_v_sem"), "_ord").where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False).drop("_ord")


def zuns_for_wp_rows(work_programs_kept: DataFrame) -> DataFrame:
    z = F.col("_z")
    typed = _children_of(work_programs_kept, "_zfw", "_z").select(
        "snapshot_date", to_long(z.id).alias("id"), z.indicator.alias("indicator"), ids_of(z.zun_in_wp).alias("zun_in_wp_id"),
        z.zun_in_wp.alias("_ziw"), "_ord").where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False)


def extract_zuns_in_wp(zuns_for_wp_kept: DataFrame) -> DataFrame:
    z = F.col("_z")
    typed = _children_of(zuns_for_wp_kept, "_ziw", "_z").select(
        "snapshot_date", to_long(z.id).alias("id"), F.transform(z["items"], lambda x: to_long(x)).alias("items"),
        to_int(z.masterylevel).alias("masterylevel"), "_ord").where(F.col("id").isNotNull())
    return pick_per_key(typed, RUN_KEY, [F.col("_ord")], latest=False).drop("_ord")


# ------------------------------------------------------------------ the whole shred


BLOCK_COLUMNS = ["id", "name", "laboriousness", "modules_in_discipline_block_id"]
GIA_COLUMNS = (["id", "discipline_code", "title", "year", "authors", "op_leader", "ze_v_sem", "type", "gia_base",
                "structural_unit", "editors"] + list(GIA_MARKS))
PRACTICE_COLUMNS = ["id", "discipline_code", "title", "year", "authors", "language", "qualification",
                    "kind_of_practice", "format_practice", "ze_v_sem", "evaluation_tools_v_sem"]
TABLE_COLUMNS = {
    "academic_plans": PLAN_COLUMNS,
    "academic_plans_in_field_of_study": IMPLEMENTATION_COLUMNS,
    "structural_units": ["id", "title", "isu_id", "short_name"],
    "fields_of_study": ["id", "number", "title", "qualification", "faculty"],
    "editors": ["id", "username", "first_name", "last_name", "email", "isu_number"],
    "blocks": BLOCK_COLUMNS,
    "modules": MODULE_COLUMNS,
    "change_blocks_of_work_programs_in_modules": CHANGE_BLOCK_COLUMNS,
    "work_programs": WORK_PROGRAM_COLUMNS,
    "gia": GIA_COLUMNS,
    "practice": PRACTICE_COLUMNS,
    "zuns_for_wp": ["id", "indicator", "zun_in_wp_id"],
    "zuns_in_wp": ["id", "items", "masterylevel"],
}
# Keys of each table's history: an implementation repeats once per field of study.
HISTORY_KEYS = {name: ["id"] for name in TABLE_COLUMNS}
HISTORY_KEYS["academic_plans_in_field_of_study"] = ["id", "field_of_study_id"]

ENTITY_TABLES = ("academic_plans", "academic_plans_in_field_of_study", "structural_units", "fields_of_study",
                 "editors", "blocks", "modules", "change_blocks_of_work_programs_in_modules", "work_programs",
                 "gia", "practice", "zuns_for_wp", "zuns_in_wp")


@dataclass
class Shredder:
    """Lazily builds the entity tables of one set of chosen documents, sharing parents.

    Parents that several tables read (plans, modules, change blocks, courses)
    are persisted once, so the documents are parsed once per level. A job
    that needs one table only sets ``persist_parents=False``: each parent is
    then read once and caching it would only add work.
    """

    chosen: DataFrame
    max_depth: int | None = None
    persist_parents: bool = True

    def __post_init__(self):
        self._cache: dict[str, DataFrame] = {}

    def _get(self, key, build, persist=False):
        if key not in self._cache:
            df = build()
            self._cache[key] = settle(df) if persist and self.persist_parents else df
        return self._cache[key]

    @property
    def plans(self) -> DataFrame:
        return self._get("plans", lambda: plan_rows(self.chosen), persist=True)

    @property
    def blocks(self) -> DataFrame:
        return self._get("blocks", lambda: block_rows(self.plans))

    @property
    def modules(self) -> DataFrame:
        return self._get("modules", lambda: module_rows(self.blocks, self.max_depth), persist=True)

    @property
    def change_blocks(self) -> DataFrame:
        return self._get("change_blocks", lambda: change_block_rows(self.modules), persist=True)

    @property
    def work_programs(self) -> DataFrame:
        return self._get("work_programs", lambda: work_program_rows(self.change_blocks), persist=True)

    @property
    def zuns_for_wp(self) -> DataFrame:
        return self._get("zuns_for_wp", lambda: zuns_for_wp_rows(self.work_programs))

    def _build(self, name: str) -> DataFrame:
        builders = {
            "academic_plans": lambda: self.plans,
            "academic_plans_in_field_of_study": lambda: extract_implementations(self.plans),
            "structural_units": lambda: extract_structural_units(self.plans),
            "fields_of_study": lambda: extract_fields_of_study(self.plans),
            "editors": lambda: extract_editors(self.plans),
            "blocks": lambda: self.blocks,
            "modules": lambda: self.modules,
            "change_blocks_of_work_programs_in_modules": lambda: self.change_blocks,
            "work_programs": lambda: self.work_programs,
            "gia": lambda: extract_gia(self.change_blocks),
            "practice": lambda: extract_practice(self.change_blocks),
            "zuns_for_wp": lambda: self.zuns_for_wp,
            "zuns_in_wp": lambda: extract_zuns_in_wp(self.zuns_for_wp),
        }
        return builders[name]()

    def table(self, name: str, with_run: bool = False) -> DataFrame:
        """One entity table; ``with_run`` keeps the ``snapshot_date`` each row came from."""
        cols = (["snapshot_date"] if with_run else []) + TABLE_COLUMNS[name]
        return self._build(name).select(*cols)

    def tables(self, with_run: bool = False) -> dict[str, DataFrame]:
        return {name: self.table(name, with_run) for name in ENTITY_TABLES}


def document_blocks(chosen: DataFrame) -> DataFrame:
    """Every block of the chosen documents; ``block_id`` holds its id and name."""
    block = T.StructType(_text("id", "name") + [T.StructField("modules_in_discipline_block", RAW_LIST)])
    plan = T.StructType([T.StructField("discipline_blocks_in_academic_plan", T.ArrayType(block))])
    rows = chosen.select("snapshot_date", "plan_id", F.posexplode(
        F.from_json("document", plan).getField("discipline_blocks_in_academic_plan")).alias("block_pos", "_b"))
    return rows.where(F.col("_b").isNotNull()).select(
        "snapshot_date", "plan_id", F.struct(to_long(F.col("_b.id")).alias("id"), F.col("_b.name").alias("name")).alias("block_id"),
        "block_pos", F.col("_b.modules_in_discipline_block").alias("_modules"))


def module_tree_paths(chosen: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every module occurrence of the chosen documents with its depth, parent, root and position."""
    occ = module_occurrences(document_blocks(chosen), MODULE_LINKS, max_depth=max_depth)
    return occ.select("plan_id", "position", F.col("block_id.id").alias("block_id"), "module_id", "parent_id", "root_id",
                      F.col("depth").cast("int").alias("depth"))


_ITEMS = T.ArrayType(T.StructType(_text("id", "discipline_code", "title", "ze_v_sem")))
TAUGHT_BLOCK = T.StructType(
    _text("change_type", "credit_units") + [T.StructField("semester_start", RAW_LIST)]
    + [T.StructField(name, _ITEMS) for name in ("work_program", "practice", "gia")])


def curriculum_items(chosen: DataFrame, max_depth: int | None = None) -> DataFrame:
    """The rows of ``plan_curriculum``, with the credit units by semester as the service sent them (``ze_v_sem``)."""
    occ = module_occurrences(document_blocks(chosen), MODULE, max_depth=max_depth)
    rows = occ.select("plan_id", "position", "block_id", "module_id", F.col("_m.name").alias("module_name"),
                      F.posexplode("_m.change_blocks_of_work_programs_in_modules").alias("_at", "_raw"))
    c = F.from_json("_raw", TAUGHT_BLOCK)

    def items(kind: str, field: str) -> Column:
        return F.transform(F.col("_c")[field], lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("_item"), x.isNotNull().alias("_there"), to_long(x["id"]).alias("item_id"),
            to_long(x["discipline_code"]).alias("discipline_code"), x["title"].alias("title"), x["ze_v_sem"].alias("ze_v_sem")))

    lists = F.array(items("course", "work_program"), items("practice", "practice"), items("gia", "gia"))
    listed = rows.select("*", c.alias("_c")).select("*", F.inline(F.flatten(F.array_compact(lists)))).where("_there")
    return listed.select(
        "plan_id", "kind", F.concat("position", F.array("_at", "_item")).alias("position"),
        F.col("block_id.id").alias("block_id"), F.col("block_id.name").alias("block_name"), "module_id", "module_name",
        F.col("_c.change_type").alias("change_type"),
        F.transform("_c.semester_start", lambda x: to_int(x)).alias("semester_start"),
        F.col("_c.credit_units").alias("credit_units"), "item_id", "discipline_code", "title", "ze_v_sem")


def plan_curriculum(chosen: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every course, practice and final examination in the chosen documents, with its block, module and semesters.

    One row per place where a plan lists it: ``position`` leads from the block
    down to the module, then to the change block and the item.
    """
    return curriculum_items(chosen, max_depth).drop("ze_v_sem")


def semester_load(chosen: DataFrame) -> DataFrame:
    """The credit units that each plan's courses carry in each semester, required and elective apart.

    A course counts once per plan, where the plan lists it earliest. Its first entry of credit units belongs to that
    semester, the next to the one after; an entry that is no number counts as 0 and keeps its place.
    """
    items = curriculum_items(chosen).where("kind = 'course' and item_id is not null").withColumn("_start", F.array_min("semester_start"))
    first = pick_per_key(items.where(F.col("_start").isNotNull()).select(
        "plan_id", "item_id", "position", "_start", "change_type", "ze_v_sem"), ["plan_id", "item_id"],
        [F.col("_start"), F.col("position")], latest=False)
    entries = first.select("plan_id", "_start", F.coalesce(F.col("change_type") == "Required", F.lit(False)).alias("_required"),
                           F.posexplode(whole_numbers("ze_v_sem")).alias("_at", "_entry"))
    units = F.coalesce("_entry", F.lit(0)).cast("bigint")
    return entries.groupBy("plan_id", (F.col("_start") + F.col("_at")).alias("semester")).agg(
        F.count("*").alias("courses"), F.sum(F.when(F.col("_required"), units).otherwise(0)).alias("required_units"),
        F.sum(F.when(F.col("_required"), 0).otherwise(units)).alias("elective_units"))


def _fields(value: object, path: tuple = ()) -> Iterator[tuple[tuple, str]]:
    """The path and type of every value in a parsed document."""
    for step, inner in value.items() if isinstance(value, dict) else (("[]", x) for x in value):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(inner), "number")
        yield (*path, step), kind
        if isinstance(inner, (dict, list)):
            yield from _fields(inner, (*path, step))


def document_fields(chosen: DataFrame) -> DataFrame:
    """Every field that occurs in the documents of each run, at any depth, with its types and how often it occurs.

    A path lists the keys that lead to a value, and ``[]`` for any element of a list. Each task first adds up
    its own documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict = {}
        for batch in batches:
            for run, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for field, n in Counter(_fields(json.loads(text))).items():
                    seen = found.setdefault((run, *field), [0, 0])
                    seen[0] += n
                    seen[1] += 1
        rows = [(run, list(path), kind, *n) for (run, path, kind), n in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), sent, strict=True)]
                                         if rows else [pa.array([], t.type) for t in sent], schema=sent)

    sent = pa.schema([("snapshot_date", pa.date32()), ("path", pa.list_(pa.string())), ("type", pa.string()),
                      ("occurrences", pa.int64()), ("documents", pa.int64())])
    rows = chosen.select("snapshot_date", "document").mapInArrow(
        count, "snapshot_date date, path array<string>, type string, occurrences long, documents long")
    return rows.groupBy("snapshot_date", "path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


# ------------------------------------------------------------------ SQL statements
# DuckDB SQL over the landed tables: the module tree walked with a recursive query.


def _sql_int(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim(CAST({expr} AS VARCHAR)), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS BIGINT) END)")


def _sql_json_list(expr: str) -> str:
    return f"(CASE WHEN json_type({expr}) = 'ARRAY' THEN CAST({expr} AS JSON[]) END)"


MODULE_TREE_PATHS_SQL = f"""
WITH RECURSIVE
c AS (SELECT * FROM plan_documents
      WHERE snapshot_date = DATE '2023-11-21' AND http_status = 200 AND json_valid(document)
        AND json_type(document) = 'OBJECT'
      QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC, document DESC) = 1),
bl AS (SELECT plan_id, {_sql_json_list("json_extract(document, '$.discipline_blocks_in_academic_plan')")} AS l FROM c),
b AS (SELECT plan_id, unnest(l) AS blk, generate_subscripts(l, 1) - 1 AS bpos FROM bl),
ml AS (SELECT plan_id, bpos, blk, {_sql_json_list("json_extract(blk, '$.modules_in_discipline_block')")} AS l
       FROM b WHERE json_type(blk) = 'OBJECT'),
r AS (SELECT plan_id, bpos, blk, unnest(l) AS m, generate_subscripts(l, 1) - 1 AS mpos FROM ml),
t(plan_id, position, block_id, m, parent_id, root_id, depth) AS (
  SELECT plan_id, [CAST(bpos AS INTEGER), CAST(mpos AS INTEGER)], {_sql_int("json_extract_string(blk, '$.id')")}, m,
         CAST(NULL AS BIGINT), {_sql_int("json_extract_string(m, '$.id')")}, 0
  FROM r WHERE json_type(m) = 'OBJECT'
  UNION ALL
  SELECT plan_id, list_append(position, CAST(cpos AS INTEGER)), block_id, child,
         {_sql_int("json_extract_string(m, '$.id')")}, root_id, depth + 1
  FROM (SELECT plan_id, position, block_id, m, root_id, depth, unnest(cl) AS child,
               generate_subscripts(cl, 1) - 1 AS cpos
        FROM (SELECT *, {_sql_json_list("json_extract(m, '$.childs')")} AS cl FROM t))
  WHERE json_type(child) = 'OBJECT')
SELECT plan_id, position, block_id, {_sql_int("json_extract_string(m, '$.id')")} AS module_id, parent_id, root_id,
       depth
FROM t
"""


def _sql_ids(list_expr: str) -> str:
    one = "json_extract_string(x, '$.id')"
    return (f"(CASE WHEN len({list_expr}) > 0 AND len(list_filter({list_expr}, lambda x: {_sql_int(one)} IS NULL)) = 0 "
            f"THEN list_transform({list_expr}, lambda x: {_sql_int(one)}) END)")


_KEPT_BLOCKS_SQL = f"""
c AS (SELECT * FROM plan_documents
      WHERE snapshot_date = DATE '2023-11-21' AND http_status = 200 AND json_valid(document)
        AND json_type(document) = 'OBJECT'
      QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY fetched_at DESC, document DESC) = 1),
kp AS (SELECT * FROM (SELECT *, {_sql_int("json_extract_string(document, '$.id')")} AS doc_id FROM c)
       WHERE doc_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY plan_id) = 1),
bl AS (SELECT plan_id, {_sql_json_list("json_extract(document, '$.discipline_blocks_in_academic_plan')")} AS l
       FROM kp),
b AS (SELECT plan_id, unnest(l) AS blk, generate_subscripts(l, 1) - 1 AS bpos FROM bl),
kb AS (SELECT *, {_sql_int("json_extract_string(blk, '$.id')")} AS block_id,
              {_sql_json_list("json_extract(blk, '$.modules_in_discipline_block')")} AS ml
       FROM b WHERE json_type(blk) = 'OBJECT' AND {_sql_int("json_extract_string(blk, '$.id')")} IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY plan_id, bpos) = 1)"""

EXTRACT_BLOCKS_SQL = f"""
WITH {_KEPT_BLOCKS_SQL}
SELECT block_id AS id, json_extract_string(blk, '$.name') AS name,
       CAST({_sql_int("json_extract_string(blk, '$.laboriousness')")} AS INTEGER) AS laboriousness,
       {_sql_ids("ml")} AS modules_in_discipline_block_id
FROM kb
"""

EXTRACT_MODULES_SQL = f"""
WITH RECURSIVE {_KEPT_BLOCKS_SQL},
r AS (SELECT plan_id, bpos, unnest(ml) AS m, generate_subscripts(ml, 1) - 1 AS mpos FROM kb),
t(plan_id, position, m, depth) AS (
  SELECT plan_id, [CAST(bpos AS BIGINT), CAST(mpos AS BIGINT)], m, 0 FROM r WHERE json_type(m) = 'OBJECT'
  UNION ALL
  SELECT plan_id, list_append(position, CAST(cpos AS BIGINT)), child, depth + 1
  FROM (SELECT plan_id, position, depth, unnest(cl) AS child, generate_subscripts(cl, 1) - 1 AS cpos
        FROM (SELECT *, {_sql_json_list("json_extract(m, '$.childs')")} AS cl FROM t))
  WHERE json_type(child) = 'OBJECT'),
k AS (SELECT *, {_sql_int("json_extract_string(m, '$.id')")} AS id,
             {_sql_json_list("json_extract(m, '$.childs')")} AS cl,
             {_sql_json_list("json_extract(m, '$.change_blocks_of_work_programs_in_modules')")} AS cbl
      FROM t)
SELECT id, json_extract_string(m, '$.name') AS name, json_extract_string(m, '$.type') AS type,
       json_extract_string(m, '$.selection_rule') AS selection_rule,
       CAST({_sql_int("json_extract_string(m, '$.selection_parametr')")} AS INTEGER) AS selection_parametr,
       CAST({_sql_int("json_extract_string(m, '$.laboriousness')")} AS INTEGER) AS laboriousness,
       {_sql_ids("cl")} AS childs_id, {_sql_ids("cbl")} AS change_blocks_of_work_programs_in_modules_id
FROM k WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth, plan_id, position) = 1
"""


def _sql_text(obj: str, key: str) -> str:
    return f"json_extract_string({obj}, '$.{key}')"


def _sql_typed(obj: str, key: str, kind: str = "BIGINT") -> str:
    return f"CAST({_sql_int(_sql_text(obj, key))} AS {kind})"


def _sql_bool(obj: str, key: str) -> str:
    return f"TRY_CAST(lower(trim({_sql_text(obj, key)})) AS BOOLEAN)"


_FIRST_IMPLEMENTATION_SQL = f"""{_KEPT_BLOCKS_SQL},
fi AS (SELECT plan_id, imp FROM (SELECT plan_id, json_extract(document, '$.academic_plan_in_field_of_study[0]') AS imp
                                 FROM kp) WHERE json_type(imp) = 'OBJECT')"""

EXTRACT_IMPLEMENTATIONS_SQL = f"""
WITH {_FIRST_IMPLEMENTATION_SQL},
f AS (SELECT *, {_sql_json_list("json_extract(imp, '$.field_of_study')")} AS fl FROM fi)
SELECT {_sql_typed("imp", "id")} AS id, {_sql_typed("imp", "year", "INTEGER")} AS year,
       {_sql_text("imp", "qualification")} AS qualification, {_sql_text("imp", "title")} AS title,
       {_sql_text("imp", "plan_type")} AS plan_type,
       {_sql_typed("imp", "training_period", "INTEGER")} AS training_period,
       {_sql_typed("imp", "total_intensity", "INTEGER")} AS total_intensity,
       {_sql_bool("imp", "military_department")} AS military_department,
       CASE WHEN json_type(json_extract(imp, '$.university_partner')) = 'ARRAY'
            THEN from_json(json_extract(imp, '$.university_partner'), '["VARCHAR"]') END AS university_partner,
       {_sql_typed("imp", "ap_isu_id")} AS ap_isu_id, {_sql_typed("fos", "id")} AS field_of_study_id,
       {_sql_ids(_sql_json_list("json_extract(imp, '$.editors')"))} AS editors_id,
       {_sql_typed("json_extract(imp, '$.structural_unit')", "id")} AS structural_unit_id
FROM (SELECT imp, unnest(CASE WHEN len(fl) > 0 THEN fl ELSE [CAST(NULL AS JSON)] END) AS fos FROM f)
"""


def _first_implementation_children(list_key: str, columns: str) -> str:
    return f"""
WITH {_FIRST_IMPLEMENTATION_SQL},
l AS (SELECT plan_id, {_sql_json_list(f"json_extract(imp, '$.{list_key}')")} AS l FROM fi),
e AS (SELECT plan_id, unnest(l) AS e, generate_subscripts(l, 1) AS pos FROM l)
SELECT {columns} FROM e WHERE json_type(e) = 'OBJECT' AND {_sql_int(_sql_text("e", "id"))} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_sql_int(_sql_text("e", "id"))} ORDER BY plan_id, pos) = 1
"""


EXTRACT_EDITORS_SQL = _first_implementation_children(
    "editors", ", ".join([f"{_sql_typed('e', 'id')} AS id"]
                         + [f"{_sql_text('e', k)} AS {k}" for k in
                            ("username", "first_name", "last_name", "email", "isu_number")]))

EXTRACT_FIELDS_OF_STUDY_SQL = _first_implementation_children(
    "field_of_study", f"{_sql_typed('e', 'id')} AS id, {_sql_text('e', 'number')} AS number, "
                      f"{_sql_text('e', 'title')} AS title, {_sql_text('e', 'qualification')} AS qualification, "
                      f"{_sql_typed('e', 'faculty')} AS faculty")

EXTRACT_STRUCTURAL_UNITS_SQL = f"""
WITH {_FIRST_IMPLEMENTATION_SQL},
u AS (SELECT plan_id, json_extract(imp, '$.structural_unit') AS u FROM fi)
SELECT {_sql_typed("u", "id")} AS id, {_sql_text("u", "title")} AS title, {_sql_typed("u", "isu_id")} AS isu_id,
       {_sql_text("u", "short_name")} AS short_name
FROM u WHERE json_type(u) = 'OBJECT' AND {_sql_int(_sql_text("u", "id"))} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_sql_int(_sql_text("u", "id"))} ORDER BY plan_id) = 1
"""


def _sql_children(parent: str, list_key: str, name: str) -> str:
    """CTEs keeping the first copy (in document order) of every object in ``parent``'s ``list_key`` lists."""
    one = _sql_int(_sql_text("e", "id"))
    return f"""{name}_e AS (SELECT ord AS pord, unnest(l) AS e, generate_subscripts(l, 1) - 1 AS pos
                 FROM (SELECT ord, {_sql_json_list(f"json_extract(obj, '$.{list_key}')")} AS l FROM {parent})),
{name} AS (SELECT list_append(pord, CAST(pos AS BIGINT)) AS ord, e AS obj, {one} AS id FROM {name}_e
           WHERE json_type(e) = 'OBJECT' AND {one} IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY {one} ORDER BY list_append(pord, CAST(pos AS BIGINT))) = 1)"""


_CHANGE_BLOCK_CHAIN_SQL = f"""
WITH RECURSIVE {_KEPT_BLOCKS_SQL},
r AS (SELECT plan_id, bpos, unnest(ml) AS m, generate_subscripts(ml, 1) - 1 AS mpos FROM kb),
t(plan_id, position, m, depth) AS (
  SELECT plan_id, [CAST(bpos AS BIGINT), CAST(mpos AS BIGINT)], m, 0 FROM r WHERE json_type(m) = 'OBJECT'
  UNION ALL
  SELECT plan_id, list_append(position, CAST(cpos AS BIGINT)), child, depth + 1
  FROM (SELECT plan_id, position, depth, unnest(cl) AS child, generate_subscripts(cl, 1) - 1 AS cpos
        FROM (SELECT *, {_sql_json_list("json_extract(m, '$.childs')")} AS cl FROM t))
  WHERE json_type(child) = 'OBJECT'),
km AS (SELECT list_concat([CAST(depth AS BIGINT), plan_id], position) AS ord, m AS obj FROM t
       WHERE {_sql_int(_sql_text("m", "id"))} IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY {_sql_int(_sql_text("m", "id"))}
                                  ORDER BY depth, plan_id, position) = 1),
{_sql_children("km", "change_blocks_of_work_programs_in_modules", "kcb")},
{_sql_children("kcb", "work_program", "kwp")},
{_sql_children("kcb", "gia", "kg")},
{_sql_children("kcb", "practice", "kpr")},
{_sql_children("kwp", "zuns_for_wp", "kzf")},
{_sql_children("kzf", "zun_in_wp", "kzi")}
"""


def _sql_list_of(obj: str, key: str, kind: str) -> str:
    lst = _sql_json_list(f"json_extract({obj}, '$.{key}')")
    return f"list_transform({lst}, lambda x: CAST({_sql_int('json_extract_string(x, ' + chr(39) + '$' + chr(39) + ')')} AS {kind}))"


def _sql_ids_of(obj: str, key: str) -> str:
    return _sql_ids(_sql_json_list(f"json_extract({obj}, '$.{key}')"))


EXTRACT_CHANGE_BLOCKS_SQL = _CHANGE_BLOCK_CHAIN_SQL + f"""
SELECT id, {_sql_text("obj", "change_type")} AS change_type,
       {_sql_typed("obj", "discipline_block_module")} AS discipline_block_module,
       {_sql_list_of("obj", "semester_start", "INTEGER")} AS semester_start,
       {_sql_text("obj", "credit_units")} AS credit_units, {_sql_ids_of("obj", "practice")} AS practice_id,
       {_sql_ids_of("obj", "gia")} AS gia_id, {_sql_ids_of("obj", "work_program")} AS work_program_id
FROM kcb
"""

EXTRACT_WORK_PROGRAMS_SQL = _CHANGE_BLOCK_CHAIN_SQL + f"""
SELECT id, {_sql_typed("obj", "wp_in_fs_id")} AS wp_in_fs_id,
       TRY_CAST({_sql_text("obj", "approval_date")} AS TIMESTAMPTZ) AS approval_date,
       {_sql_text("obj", "authors")} AS authors, {_sql_typed("obj", "discipline_code")} AS discipline_code,
       {_sql_text("obj", "title")} AS title, {_sql_text("obj", "qualification")} AS qualification,
       {_sql_text("obj", "ze_v_sem")} AS ze_v_sem,
       {_sql_typed("obj", "number_of_semesters", "INTEGER")} AS number_of_semesters,
       {_sql_text("obj", "wp_status")} AS wp_status, {_sql_text("obj", "description")} AS description,
       {_sql_ids_of("obj", "zuns_for_wp")} AS zuns_for_wp_id
FROM kwp
"""

EXTRACT_GIA_SQL = _CHANGE_BLOCK_CHAIN_SQL + f"""
SELECT id, {_sql_typed("obj", "discipline_code")} AS discipline_code, {_sql_text("obj", "title")} AS title,
       {_sql_typed("obj", "year", "INTEGER")} AS year, {_sql_text("obj", "authors")} AS authors,
       {_sql_text("obj", "op_leader")} AS op_leader, {_sql_text("obj", "ze_v_sem")} AS ze_v_sem,
       {_sql_typed("obj", "type", "INTEGER")} AS type, {_sql_typed("obj", "gia_base")} AS gia_base,
       {_sql_typed("obj", "structural_unit")} AS structural_unit, {_sql_text("obj", "editors")} AS editors,
       {", ".join(f"{_sql_typed('obj', m, 'INTEGER')} AS {m}" for m in GIA_MARKS)}
FROM kg
"""

EXTRACT_PRACTICE_SQL = _CHANGE_BLOCK_CHAIN_SQL + f"""
SELECT id, {_sql_typed("obj", "discipline_code")} AS discipline_code, {_sql_text("obj", "title")} AS title,
       {_sql_typed("obj", "year", "INTEGER")} AS year,
       {", ".join(f"{_sql_text('obj', k)} AS {k}" for k in PRACTICE_COLUMNS[4:])}
FROM kpr
"""

EXTRACT_ZUNS_FOR_WP_SQL = _CHANGE_BLOCK_CHAIN_SQL + f"""
SELECT id, {_sql_text("obj", "indicator")} AS indicator, {_sql_ids_of("obj", "zun_in_wp")} AS zun_in_wp_id FROM kzf
"""

EXTRACT_ZUNS_IN_WP_SQL = _CHANGE_BLOCK_CHAIN_SQL + f"""
SELECT id, {_sql_list_of("obj", "items", "BIGINT")} AS items,
       {_sql_typed("obj", "masterylevel", "INTEGER")} AS masterylevel
FROM kzi
"""


ENTITY_TABLE_SQL = {
    "academic_plans": None,
    "academic_plans_in_field_of_study": EXTRACT_IMPLEMENTATIONS_SQL,
    "structural_units": EXTRACT_STRUCTURAL_UNITS_SQL,
    "fields_of_study": EXTRACT_FIELDS_OF_STUDY_SQL,
    "editors": EXTRACT_EDITORS_SQL,
    "blocks": EXTRACT_BLOCKS_SQL,
    "modules": EXTRACT_MODULES_SQL,
    "change_blocks_of_work_programs_in_modules": EXTRACT_CHANGE_BLOCKS_SQL,
    "work_programs": EXTRACT_WORK_PROGRAMS_SQL,
    "gia": EXTRACT_GIA_SQL,
    "practice": EXTRACT_PRACTICE_SQL,
    "zuns_for_wp": EXTRACT_ZUNS_FOR_WP_SQL,
    "zuns_in_wp": EXTRACT_ZUNS_IN_WP_SQL,
}
