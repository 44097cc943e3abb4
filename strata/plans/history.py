"""Plan history across snapshot runs: init, merge, point-in-time, diff and stability.

Each snapshot run contributes the academic_plans rows of its chosen
documents. All runs are parsed in one pass (the chosen document per
(run, plan) is an aggregate), then history is built with keyed windows and
joins; nothing is looped per run on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.relational import pick_per_key
from strata.operators.scd import scd_as_of, scd_extend, scd_from_snapshots, scd_init, scd_key_history
from strata.plans.documents import (
    ENTITY_TABLES,
    HISTORY_KEYS,
    PLAN_COLUMNS,
    Shredder,
    first_plan_per_id,
    latest_valid_documents,
    plan_rows,
    valid_fetch,
)
from strata.session import settle
from strata.sources.files import TableStore

PAYLOAD = [c for c in PLAN_COLUMNS if c != "id"]


def plan_runs(documents: DataFrame, snapshot_dates: Sequence[str] | None = None) -> DataFrame:
    """academic_plans rows of every snapshot run (or the given ones), with ``snapshot_date``."""
    chosen = latest_valid_documents(documents, list(snapshot_dates) if snapshot_dates else None)
    # One small row per plan and run, read by several branches of each history job: parse the
    # documents once.
    return settle(plan_rows(chosen).select("snapshot_date", *PLAN_COLUMNS))


def _midnight(c) -> F.Column:
    return F.to_timestamp(c)


def scd_init_plans(documents: DataFrame, first_run: str = "2023-09-05") -> DataFrame:
    """The history started from one run: one current version per plan, dated that run at 00:00 UTC."""
    rows = plan_runs(documents, [first_run]).drop("snapshot_date")
    return scd_init(rows, F.to_timestamp(F.lit(first_run)))


def plan_history(documents: DataFrame, match: str = "current") -> DataFrame:
    """Every snapshot run merged into one type-2 history, in date order."""
    runs = plan_runs(documents)
    return scd_from_snapshots(runs, ["id"], "snapshot_date", match=match)


def history_from_parsed(parsed: DataFrame, match: str = "current") -> DataFrame:
    """The plan history from already parsed plan rows of every (run, fetch key)."""
    runs = first_plan_per_id(parsed).select("snapshot_date", *PLAN_COLUMNS)
    return scd_from_snapshots(runs, ["id"], "snapshot_date", match=match)


def history_as_of(documents: DataFrame, at: str) -> DataFrame:
    """Per plan, the version in force at ``at``; ``active`` when the plan is in the last run dated by then."""
    runs = plan_runs(documents)
    history = scd_from_snapshots(runs, ["id"], "snapshot_date")
    at_ts = F.lit(at).cast("timestamp")
    in_force = scd_as_of(history, ["id"], at_ts).drop("status")
    last_run = runs.where(F.col("snapshot_date").cast("timestamp") <= at_ts).select(F.max("snapshot_date")).scalar()
    members = runs.where(F.col("snapshot_date") == last_run).select("id").distinct().withColumn("_m", F.lit(True))
    out = in_force.join(members, "id", "left")
    return out.select(*PLAN_COLUMNS, "effective_date", F.coalesce(F.col("_m"), F.lit(False)).alias("active"))


def history_after_each_run(documents: DataFrame, snapshot_dates: Sequence[str] | None = None) -> DataFrame:
    """The plan history as it stood after every snapshot run (or the given ones), told apart by ``snapshot_date``.

    A version counts from its own run on. It is current in a run that has the plan, until the next version.
    """
    runs = plan_runs(documents)
    dates = runs.agg(F.sort_array(F.collect_set("snapshot_date"))).scalar()  # one date for each run
    history = scd_from_snapshots(runs, ["id"], "snapshot_date").drop("status")
    following = F.lead("effective_date").over(Window.partitionBy("id").orderBy("effective_date"))
    seen = history.withColumns({"_next": following, "_dates": dates}).withColumn(
        "snapshot_date", F.explode(F.filter("_dates", lambda d: d.cast("timestamp") >= F.col("effective_date"))))
    if snapshot_dates is not None:
        seen = seen.where(F.col("snapshot_date").isin([F.lit(d).cast("date") for d in snapshot_dates]))
    listed = runs.select("snapshot_date", "id", F.lit(True).alias("_listed"))
    newest = F.col("_next").isNull() | (F.col("_next") > F.col("snapshot_date").cast("timestamp"))
    return seen.join(listed, ["snapshot_date", "id"], "left").select(
        "snapshot_date", *PLAN_COLUMNS, "effective_date", (newest & F.col("_listed").isNotNull()).alias("status"))


def plan_key_history(documents: DataFrame, ids: Sequence) -> DataFrame:
    return scd_key_history(plan_history(documents), "id", ids)


def snapshot_diff_plans(documents: DataFrame) -> DataFrame:
    """Between consecutive runs, each plan as inserted, deleted, changed or unchanged, with changed fields."""
    runs = plan_runs(documents)
    dates = runs.select("snapshot_date").distinct()
    order = Window.orderBy("snapshot_date")
    # Run dates are one row per snapshot run: a tiny, bounded table.
    steps = dates.withColumn("previous_date", F.lag("snapshot_date").over(order))
    steps = F.broadcast(steps.where(F.col("previous_date").isNotNull()))
    cur = runs.join(steps, "snapshot_date")
    prev = runs.join(steps.withColumnRenamed("snapshot_date", "_next").withColumnRenamed("previous_date", "snapshot_date"),
                     "snapshot_date").withColumnRenamed("snapshot_date", "previous_date").withColumnRenamed("_next", "snapshot_date")
    a = cur.select("snapshot_date", "previous_date", "id", F.struct(*PAYLOAD).alias("_new"))
    b = prev.select("snapshot_date", F.col("previous_date").alias("_pd"), "id", F.struct(*PAYLOAD).alias("_old"))
    j = a.join(b, ["snapshot_date", "id"], "full")
    diffs = F.filter(F.array(*[F.when(~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(PAYLOAD)]),
                     lambda x: x.isNotNull())
    change = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(F.col("_new").isNull(), F.lit("deleted"))
              .when(F.size(diffs) > 0, F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    out = j.select("snapshot_date", F.coalesce("previous_date", "_pd").alias("previous_date"),
                   F.col("id").alias("plan_id"), change.alias("change"), diffs.alias("_diffs"))
    return out.select("snapshot_date", "previous_date", "plan_id", "change",
                      F.when(F.col("change") == "changed", F.col("_diffs"))
                      .otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def stability_report(documents: DataFrame) -> DataFrame:
    """Per plan field, the sum over plans of (distinct non-null values across runs - 1), when above 0.

    Fields are unpivoted to text (lists as JSON) so one keyed aggregate
    counts every field, instead of one distinct aggregate per column.
    """
    runs = plan_runs(documents)
    as_text = []
    for f in runs.schema.fields:
        if f.name in ("id", "snapshot_date"):
            continue
        c = F.col(f.name)
        txt = F.to_json(c) if f.dataType.typeName() == "array" else c.cast("string")
        as_text.append(F.struct(F.lit(f.name).alias("field"), txt.alias("value")))
    long = runs.select("id", F.explode(F.array(*as_text)).alias("_kv")).select("id", "_kv.field", "_kv.value")
    per_id = long.where(F.col("value").isNotNull()).groupBy("id", "field").agg(F.count_distinct("value").alias("n"))
    out = per_id.groupBy("field").agg(F.sum(F.greatest(F.col("n") - 1, F.lit(0))).cast("bigint").alias("changes"))
    return out.where(F.col("changes") > 0)


def entity_histories(documents: DataFrame, match: str = "current", earlier: dict[str, DataFrame] | None = None,
                     since=None) -> dict[str, DataFrame]:
    """Type-2 history of all thirteen entity tables over every snapshot run, from one shred pass.

    The chosen documents of all runs are shredded together (every entity row
    keeps its ``snapshot_date``), then each table's runs are merged by key.
    An implementation is keyed by (id, field of study); should a run still
    hold two rows for one key, the smallest payload is taken so the result
    is deterministic. With ``earlier`` histories that cover the runs up to
    ``since``, ``documents`` need only hold the runs after it.
    """
    chosen = settle(latest_valid_documents(documents))
    last_run = chosen.select(F.max("snapshot_date")).scalar()
    shredder = Shredder(chosen)
    out = {}
    for name in ENTITY_TABLES:
        keys = HISTORY_KEYS[name]
        runs = shredder.table(name, with_run=True)
        payload = [c for c in runs.columns if c not in set(keys) | {"snapshot_date"}]
        if name == "academic_plans_in_field_of_study":
            runs = pick_per_key(runs, ["snapshot_date", *keys], [F.struct(*payload)], latest=False)
        if earlier is None:
            out[name] = scd_from_snapshots(runs, keys, "snapshot_date", match=match, last_run=last_run)
        else:
            out[name] = scd_extend(earlier[name], runs, keys, "snapshot_date", since, match, last_run=last_run)
    return out


MERGED_RUNS = "merged_runs"


def merge_new_runs(documents: DataFrame, store: TableStore, match: str = "current", since=None) -> dict[str, DataFrame]:
    """Bring the stored histories of all entity tables up to the latest run; returns them read back.

    Only documents of runs after the last merged one are read and shredded. The store notes that run once every
    table is written, so a merge that stopped half-way is done again and gives the same tables. Documents that
    arrive late for a merged run are taken in by naming an earlier ``since``, the last run to leave as it is.
    """
    merged = store.read_or_none(MERGED_RUNS)
    if merged is not None:
        last = merged.first()["last_run"]
        since = last if since is None else min(last, date.fromisoformat(str(since)))
        documents = documents.where(F.col("snapshot_date") > F.lit(since))
    newest = documents.where(valid_fetch()).agg(F.max("snapshot_date").alias("last_run"))
    newest = settle(newest.where(F.col("last_run").isNotNull()))
    if merged is not None and newest.isEmpty():
        return {name: store.read(name) for name in ENTITY_TABLES}
    earlier = None if merged is None else {name: store.read(name) for name in ENTITY_TABLES}
    out = {name: store.write(name, df) for name, df in entity_histories(documents, match, earlier, since).items()}
    if not newest.isEmpty():
        store.write(MERGED_RUNS, newest)
    return out


# ------------------------------------------------------------------ SQL statements
# DuckDB SQL over the landed tables: plan rows of every run, and the histories built from them.


def _int(expr: str, kind: str = "BIGINT") -> str:
    return (f"(CASE WHEN regexp_full_match(trim(CAST({expr} AS VARCHAR)), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS {kind}) END)")


def _field(path: str) -> str:
    return f"json_extract_string(document, '{path}')"


def _bool(path: str) -> str:
    return f"TRY_CAST(lower(trim({_field(path)})) AS BOOLEAN)"


_BLOCKS = "from_json(json_extract(document, '$.discipline_blocks_in_academic_plan'), '[{\"id\":\"VARCHAR\"}]')"

PLAN_RUNS_SQL = f"""
WITH c AS (SELECT * FROM plan_documents
           WHERE http_status = 200 AND json_valid(document) AND json_type(document) = 'OBJECT'
           QUALIFY row_number() OVER (PARTITION BY snapshot_date, plan_id
                                      ORDER BY fetched_at DESC, document DESC) = 1),
p AS (SELECT snapshot_date, plan_id, {_int(_field('$.id'))} AS id, {_int(_field('$.ap_isu_id'))} AS ap_isu_id,
             {_field('$.educational_profile[0]')} AS educational_profile,
             TRY_CAST({_field('$.approval_date')} AS TIMESTAMPTZ) AS approval_date,
             {_int(_field('$.year'), 'INTEGER')} AS year, {_field('$.education_form')} AS education_form,
             {_field('$.qualification')} AS qualification, {_int(_field('$.author'))} AS author,
             {_field('$.on_check')} AS on_check, {_int(_field('$.laboriousness'), 'INTEGER')} AS laboriousness,
             {_bool('$.can_edit')} AS can_edit, {_bool('$.can_validate')} AS can_validate,
             {_bool('$.was_send_to_isu')} AS was_send_to_isu, {_bool('$.rating')} AS rating,
             {_int(_field('$.academic_plan_in_field_of_study[0].id'))} AS academic_plan_in_field_of_study_id,
             {_BLOCKS} AS blocks
      FROM c)
SELECT snapshot_date, id, ap_isu_id, educational_profile, approval_date, year, education_form, qualification,
       author, on_check, laboriousness, can_edit, can_validate, was_send_to_isu, rating,
       academic_plan_in_field_of_study_id,
       CASE WHEN len(blocks) > 0 AND len(list_filter(blocks, lambda x: x IS NULL OR {_int('x.id')} IS NULL)) = 0
            THEN list_transform(blocks, lambda x: {_int('x.id')}) END AS discipline_blocks_in_academic_plan_id
FROM p WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY plan_id) = 1
"""

_PAYLOAD_SQL = ", ".join(PAYLOAD)

EXTRACT_PLANS_SQL = (f"SELECT id, {_PAYLOAD_SQL} FROM ({PLAN_RUNS_SQL}) "
                     f"WHERE snapshot_date = DATE '2023-11-21'")

SCD_INIT_PLANS_SQL = (f"SELECT id, {_PAYLOAD_SQL}, CAST(TIMESTAMPTZ '2023-09-05 00:00:00+00' AS TIMESTAMPTZ) "
                      f"AS effective_date, true AS status FROM ({PLAN_RUNS_SQL}) "
                      f"WHERE snapshot_date = DATE '2023-09-05'")

_STATUS_SQL = """
SELECT v.id, {payload}, v.effective_date,
       (v.effective_date = max(v.effective_date) OVER (PARTITION BY v.id))
         AND v.id IN (SELECT id FROM runs WHERE snapshot_date = (SELECT max(snapshot_date) FROM runs)) AS status
FROM v
"""

SCD_MERGE_PLANS_SQL = f"""
WITH runs AS ({PLAN_RUNS_SQL}),
w AS (SELECT *, struct_pack({_PAYLOAD_SQL}) AS body,
             lag(struct_pack({_PAYLOAD_SQL})) OVER (PARTITION BY id ORDER BY snapshot_date) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY snapshot_date) AS n
      FROM runs),
v AS (SELECT id, {_PAYLOAD_SQL}, CAST(snapshot_date AS TIMESTAMPTZ) AS effective_date FROM w
      WHERE n = 1 OR body IS DISTINCT FROM prev)
{_STATUS_SQL.format(payload=_PAYLOAD_SQL)}
"""

SCD_MERGE_PLANS_HISTORY_MODE_SQL = f"""
WITH runs AS ({PLAN_RUNS_SQL}),
v AS (SELECT id, {_PAYLOAD_SQL}, CAST(min(snapshot_date) AS TIMESTAMPTZ) AS effective_date
      FROM runs GROUP BY id, {_PAYLOAD_SQL})
{_STATUS_SQL.format(payload=_PAYLOAD_SQL)}
"""

HISTORY_AS_OF_SQL = f"""
WITH h AS ({SCD_MERGE_PLANS_SQL}), runs AS ({PLAN_RUNS_SQL}),
v AS (SELECT * FROM h WHERE effective_date <= TIMESTAMPTZ '2023-10-15 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_date DESC) = 1)
SELECT id, {_PAYLOAD_SQL}, effective_date,
       id IN (SELECT id FROM runs WHERE snapshot_date = (SELECT max(snapshot_date) FROM runs
                                                          WHERE snapshot_date <= DATE '2023-10-15')) AS active
FROM v
"""

SCD_KEY_HISTORY_SQL = f"""
WITH h AS ({SCD_MERGE_PLANS_SQL})
SELECT * FROM h WHERE id IN (SELECT id FROM h GROUP BY id HAVING count(*) > 1)
"""

_DIFF_LIST = "list_filter([" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(PAYLOAD)) + "], lambda x: x IS NOT NULL)"

SNAPSHOT_DIFF_PLANS_SQL = f"""
WITH runs AS ({PLAN_RUNS_SQL}),
steps AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
          FROM (SELECT DISTINCT snapshot_date FROM runs)),
s AS (SELECT * FROM steps WHERE previous_date IS NOT NULL),
a AS (SELECT s.snapshot_date AS step, s.previous_date AS prior, r.* FROM s JOIN runs r ON r.snapshot_date = s.snapshot_date),
b AS (SELECT s.snapshot_date AS step, s.previous_date AS prior, r.* FROM s JOIN runs r ON r.snapshot_date = s.previous_date),
j AS (SELECT coalesce(a.step, b.step) AS snapshot_date, coalesce(a.prior, b.prior) AS previous_date,
             coalesce(a.id, b.id) AS plan_id, a.id IS NULL AS gone, b.id IS NULL AS new, {_DIFF_LIST} AS diffs
      FROM a FULL JOIN b ON a.step = b.step AND a.id = b.id)
SELECT snapshot_date, previous_date, plan_id,
       CASE WHEN new THEN 'inserted' WHEN gone THEN 'deleted' WHEN len(diffs) > 0 THEN 'changed'
            ELSE 'unchanged' END AS change,
       CASE WHEN NOT new AND NOT gone AND len(diffs) > 0 THEN diffs ELSE CAST([] AS VARCHAR[]) END
         AS changed_columns
FROM j
"""

STABILITY_REPORT_SQL = f"""
WITH runs AS ({PLAN_RUNS_SQL}),
t AS (SELECT id, {", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in PAYLOAD)} FROM runs),
long AS (UNPIVOT t ON COLUMNS(* EXCLUDE (id)) INTO NAME field VALUE value),
n AS (SELECT field, id, count(DISTINCT value) AS k FROM long GROUP BY field, id)
SELECT field, CAST(sum(greatest(k - 1, 0)) AS BIGINT) AS changes FROM n GROUP BY field HAVING sum(greatest(k - 1, 0)) > 0
"""


def _entity_sql(name: str) -> str:
    from strata.plans.documents import ENTITY_TABLE_SQL

    return ENTITY_TABLE_SQL[name] or EXTRACT_PLANS_SQL


SHRED_PLAN_DOCUMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({_entity_sql(name)})" for name in ENTITY_TABLES)

LOAD_ENTITY_FOLDER_SQL = f"SELECT table_name, true AS found, rows FROM ({SHRED_PLAN_DOCUMENTS_SQL})"
