"""Declared rules for the fields of the entity tables: which must be filled, and which values they may hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import union_by_name

#: Fields that may be null in any table; all others are required.
OPTIONAL = {"education_form", "educational_profile", "author", "authors", "op_leader", "email", "ap_isu_id", "credit_units",
            "description", "childs_id", "practice_id", "gia_id", "change_type", "selection_rule", "selection_parametr",
            "kind_of_practice", "format_practice"}
#: Fields that may be null in one table only.
OPTIONAL_IN = {("academic_plans", "year"), ("academic_plans", "qualification"), ("fields_of_study", "qualification"),
               ("work_programs", "qualification")}
#: Allowed values by field.
ALLOWED = {
    "on_check": ["in_work", "on_check", "verified"],
    "plan_type": ["base", "Базовый"],
    "training_period": ["0", "2", "4"],
    "total_intensity": ["0", "120", "240"],
    "selection_rule": ["faculty_module", "all", "choose_n_from_m", "by_credit_units", "any_quantity"],
    "change_type": ["Required", "Optionally"],
    "wp_status": ["WK", "AC", "RE", "EX", "AR"],
    "language": ["ru", "en"],
    "kind_of_practice": ["educational", "production"],
    "format_practice": ["dedicated", "dispersed"],
}
#: Allowed values of fields whose values differ by table.
ALLOWED_IN = {
    ("modules", "type"): ["faculty_module"],
    ("academic_plans", "qualification"): ["bachelor", "master"],
    ("practice", "qualification"): ["bachelor", "master"],
    ("academic_plans_in_field_of_study", "qualification"): ["bachelor", "master", "specialist"],
    ("fields_of_study", "qualification"): ["bachelor", "master", "specialist"],
    ("work_programs", "qualification"): ["bachelor", "master", "specialist", "All_levels"],
}
FIRST_YEAR = 2018
NUMBER = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"


def is_required(table: str, field: str) -> bool:
    return field not in OPTIONAL and not field.endswith(("_mark", "_marks")) and (table, field) not in OPTIONAL_IN


def breaks_allowed(table: str, field: str) -> Column | None:
    """Whether a value is outside what its field allows (null: not); None for a field without such a rule."""
    c = F.col(field)
    if (table, field) == ("academic_plans_in_field_of_study", "year"):
        return c < FIRST_YEAR
    if (table, field) == ("fields_of_study", "number"):
        return ~c.rlike(NUMBER)
    values = ALLOWED_IN.get((table, field)) or ALLOWED.get(field)
    return ~c.cast("string").isin(values) if values else None


def check_entity_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break each rule: table_name, field, rule ('required' or 'allowed') and violations, 0 included.

    Each table is read once, whatever the number of its rules.
    """
    out = []
    for name, df in tables.items():
        rules = [(c, "required", F.col(c).isNull()) for c in df.columns if is_required(name, c)]
        rules += [(c, "allowed", b) for c in df.columns if (b := breaks_allowed(name, c)) is not None]
        counts = df.agg(F.array(*[F.struct(F.lit(c).alias("field"), F.lit(rule).alias("rule"), F.count_if(b).alias("violations"))
                                  for c, rule, b in rules]).alias("found"))
        out.append(counts.select(F.lit(name).alias("table_name"), F.explode("found").alias("_f")).select("table_name", "_f.*"))
    return union_by_name(*out)
