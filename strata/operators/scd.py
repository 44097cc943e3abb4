"""Type-2 slowly changing dimensions.

A history table is the payload columns plus ``effective_date`` (timestamp)
and ``status`` (true on a key's current version while the key is live).
Payloads compare typed and null-safe (``<=>`` on a struct), so ``1`` and
``1.0`` or ``None`` and ``NaN`` text never differ by accident, and list order
matters.

Two matching rules are offered:

* ``match="current"``: a snapshot row is a new version when its payload
  differs from the key's latest version (active or not). A - B - A gives
  three versions.
* ``match="history"``: a row is new only when no earlier version of the key
  has the same payload. A - B - A gives two, with B current.

Every step is a join or an aggregate keyed by the business key, so nothing
about the keys is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.relational import all_true, pick_per_key

TIME_COL = "effective_date"
STATUS_COL = "status"


def _ts(as_of) -> Column:
    return as_of.cast("timestamp") if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def payload_columns(df: DataFrame, keys: Sequence[str], time_col: str = TIME_COL,
                    status_col: str = STATUS_COL) -> list[str]:
    return [c for c in df.columns if c not in set(keys) | {time_col, status_col}]


def scd_init(df: DataFrame, as_of, time_col: str = TIME_COL, status_col: str = STATUS_COL) -> DataFrame:
    """Start a history: every row is a current version dated ``as_of``."""
    return df.withColumns({time_col: _ts(as_of), status_col: F.lit(True)})


def _same_key(keys: Sequence[str]) -> Column:
    """Keys equal those of a table whose keys are renamed by ``_keyed``; a null key equals a null key."""
    return all_true([F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])


def _keyed(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).alias(f"_key_{k}") for k in keys]


def scd_mark_current(history: DataFrame, keys: Sequence[str], live_keys: DataFrame | None,
                     time_col: str = TIME_COL, status_col: str = STATUS_COL) -> DataFrame:
    """``status`` is true on each key's latest version, and false on every version of a key not live.

    The latest version per key is an aggregate joined back (combined map-side,
    so a key with many versions is not gathered into one window task). Of
    versions with one date, one is current. A null is a key like any other.
    ``live_keys=None`` treats every key as live.
    """
    keys = list(keys)
    cols = [c for c in history.columns if c != status_col]
    order = F.struct(F.col(time_col), F.xxhash64(*[F.col(c) for c in cols]))
    latest = history.groupBy(*_keyed(keys)).agg(F.max(order).alias("_latest"))
    out = history.select(*cols, order.alias("_order")).join(latest, _same_key(keys)).select(*cols, "_order", "_latest")
    live = F.lit(True)
    if live_keys is not None:
        out = out.join(live_keys.select(*_keyed(keys)).distinct().withColumn("_live", F.lit(True)), _same_key(keys), "left")
        live = F.col("_live").isNotNull()
    return out.select(*cols, (F.col("_order").eqNullSafe(F.col("_latest")) & live).alias(status_col))


def scd_merge(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], as_of, match: str = "current",
              time_col: str = TIME_COL, status_col: str = STATUS_COL) -> DataFrame:
    """Merge a full snapshot (one row per key) into a history; returns the whole new history.

    New keys and changed payloads gain a version dated ``as_of``, which takes
    the place of a version with the same date; unchanged rows keep their date;
    keys missing from the snapshot keep their rows, all with ``status = false``.
    An ``as_of`` older than the newest version is refused. Merging the same
    snapshot twice changes nothing. Columns new in the snapshot are carried and
    compared (absent in old versions, they read as null there); columns that
    only the history has stay, and a new version takes them from the last one.
    ``as_of`` is a time or a column that needs no row, such as a scalar subquery.
    """
    if match not in ("current", "history"):
        raise ValueError("match must be 'current' or 'history'")
    if history.select((F.max(time_col) > _ts(as_of)).alias("_older")).first()["_older"]:
        raise ValueError(f"as_of {as_of} is older than the newest version in the history")
    keys = list(keys)
    payload = payload_columns(snapshot, keys, time_col, status_col)
    carried = [c for c in payload_columns(history, keys, time_col, status_col) if c not in payload]
    hist = history.withColumns({c: F.lit(None).cast(snapshot.schema[c].dataType) for c in payload if c not in history.columns})
    body = F.struct(*payload)
    latest = pick_per_key(hist, keys, [F.col(time_col)], latest=True)
    old = latest.select(*_keyed(keys), body.alias("_old"), F.struct(F.lit(True), *carried).alias("_last"))
    new_rows = snapshot.select(*keys, *payload).join(old, _same_key(keys), "left")
    if match == "current":
        new_rows = new_rows.where(F.col("_last").isNull() | ~body.eqNullSafe(F.col("_old")))
    new_rows = new_rows.select(*keys, *payload, *[F.col("_last")[c].alias(c) for c in carried], _ts(as_of).alias(time_col))
    if match == "history":
        seen = hist.select(*_keyed(keys), body.alias("_seen"))
        new_rows = new_rows.join(seen, _same_key(keys) & body.eqNullSafe(F.col("_seen")), "left_anti")
    replaced = new_rows.select(*_keyed(keys), F.col(time_col).alias("_at"))
    kept = hist.join(replaced, _same_key(keys) & (F.col(time_col) == F.col("_at")), "left_anti")
    combined = kept.select(*keys, *payload, *carried, time_col).unionByName(new_rows)
    return scd_mark_current(combined, keys, snapshot.select(*keys), time_col, status_col)


def scd_from_snapshots(snapshots: DataFrame, keys: Sequence[str], run_col: str, match: str = "current",
                       time_col: str = TIME_COL, status_col: str = STATUS_COL, last_run=None) -> DataFrame:
    """History built from many snapshot runs at once, equal to merging them one by one in run order.

    ``snapshots`` holds one row per (key, run); ``run_col`` orders the runs
    and becomes the effective date. In ``current`` mode a row is a version
    when its payload differs from the key's previous row (a window over a
    key's runs - bounded by the number of runs); in ``history`` mode each
    distinct (key, payload) is a version dated by its first run. Status is
    true on the latest version of keys present in the last run (``last_run``,
    by default the latest run in ``snapshots``).
    """
    keys = list(keys)
    payload = [c for c in snapshots.columns if c not in set(keys) | {run_col}]
    body = F.struct(*[F.col(c) for c in payload])
    if match == "current":
        w = Window.partitionBy(*keys).orderBy(F.col(run_col))
        prev = F.lag(body).over(w)
        first = F.row_number().over(w) == 1
        versions = (snapshots.withColumn("_new", first | ~body.eqNullSafe(prev))
                    .where(F.col("_new")).select(*keys, *payload, F.col(run_col).cast("timestamp").alias(time_col)))
    elif match == "history":
        versions = (snapshots.groupBy(*keys, body.alias("_body"))
                    .agg(F.min(run_col).cast("timestamp").alias(time_col))
                    .select(*keys, "_body.*", time_col))
    else:
        raise ValueError("match must be 'current' or 'history'")
    if last_run is None:
        last_run = snapshots.select(F.max(run_col)).scalar()
    live = snapshots.where(F.col(run_col) == F.lit(last_run).cast(snapshots.schema[run_col].dataType)).select(*keys)
    return scd_mark_current(versions.withColumn(status_col, F.lit(None).cast("boolean")), keys, live,
                            time_col, status_col)


def scd_extend(history: DataFrame, snapshots: DataFrame, keys: Sequence[str], run_col: str, since, match: str = "current",
               time_col: str = TIME_COL, status_col: str = STATUS_COL, last_run=None) -> DataFrame:
    """Add the snapshot runs after ``since`` to a history that already covers the runs up to it.

    Equal to :func:`scd_from_snapshots` over all runs, without reading the earlier ones: each version stands for
    the run that brought it. Versions dated after ``since`` are left by a merge that stopped half-way, or are
    outdated by documents that came late; they are built anew.
    """
    earlier = history.where(F.col(time_col) <= _ts(since)).drop(status_col).withColumnRenamed(time_col, run_col)
    later = snapshots.withColumn(run_col, F.col(run_col).cast("timestamp")).where(F.col(run_col) > _ts(since))
    if last_run is None:
        last_run = later.select(F.max(run_col)).scalar()
    runs = earlier.unionByName(later, allowMissingColumns=True)
    return scd_from_snapshots(runs, keys, run_col, match, time_col, status_col, last_run)


def scd_key_history(history: DataFrame, key: str, ids: Sequence) -> DataFrame:
    """Every version of the listed keys; repeats in the list count once, null matches nothing."""
    wanted = sorted({i for i in ids if i is not None})
    return history.where(F.col(key).isin(wanted) if wanted else F.lit(False))


def scd_as_of(history: DataFrame, keys: Sequence[str], at, time_col: str = TIME_COL) -> DataFrame:
    """The version of each key in force at ``at``: its latest version dated at or before it."""
    visible = history.where(F.col(time_col) <= _ts(at))
    return pick_per_key(visible, keys, [F.col(time_col)], latest=True)
