"""Generic relational operators over DataFrames.

Every operator is a ``DataFrame -> DataFrame`` function that leaves planning
to Catalyst. "First"/"latest" row per key is an aggregate (``min``/``max`` of
a struct whose leading fields are the ordering), which Spark combines
map-side, so a hot key never lands whole in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def all_true(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def any_true(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


# ---------------------------------------------------------------- projections


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Iterable[str] = (),
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop (ignoring absent names) and rename columns."""
    out = df.select(*keep) if keep is not None else df
    present = set(out.columns)
    out = out.drop(*[c for c in drop if c in present])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in out.columns})
    return out


def null_tokens(df: DataFrame, tokens: Sequence[str] = ("None",), columns: Sequence[str] | None = None) -> DataFrame:
    """Turn placeholder strings (``'None'`` by default) into SQL null in text columns."""
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    targets = [c for c in (columns or df.columns) if c in text_cols]
    return df.withColumns({c: F.when(~F.col(c).isin(*tokens), F.col(c)) for c in targets})


def clear_table(df: DataFrame, unused_columns: Iterable[str] = ()) -> DataFrame:
    """Drop named columns, then columns null in every row, then rows null in every column.

    The all-null test is one aggregate pass (``count`` per column); NaN counts
    as null, as the profile does.
    """
    out = project_columns(df, drop=unused_columns)
    if not out.columns:
        return out
    floats = {f.name for f in out.schema.fields if f.dataType.typeName() in ("double", "float")}

    def value(c):
        col = F.col(f"`{c}`")
        return F.when(~F.isnan(col), col) if c in floats else col

    counts = out.agg(*[F.count(value(c)).alias(c) for c in out.columns]).first().asDict()
    kept = [c for c in out.columns if counts[c] > 0]
    out = out.select(*[F.col(f"`{c}`") for c in kept])
    if not kept:
        return out
    return out.where(any_true([value(c).isNotNull() for c in kept]))


# ------------------------------------------------------------ first / latest


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool = True) -> DataFrame:
    """One whole row per key: the one with the largest (``latest``) or smallest ``order``.

    ``order`` is a list of columns compared left to right; put a tie breaker
    last. Implemented as ``max``/``min`` of ``struct(order..., row)`` grouped by
    key: a partial aggregate, so a key holding a third of all rows is reduced
    map-side before the shuffle. Null keys form one group.
    """
    keys = _names(keys)
    others = [c for c in df.columns]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"))
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(keys)]).agg(agg.alias("_p"))
    return picked.select("_p._row.*")


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], ordinal: Column | str) -> DataFrame:
    """First row per key by an explicit ordinal (pandas ``drop_duplicates`` keeps file order)."""
    ordc = F.col(ordinal) if isinstance(ordinal, str) else ordinal
    return pick_per_key(df, keys, [ordc], latest=False)


def flag_last_per_key(df: DataFrame, keys: Sequence[str], order: Column | str, flag: str = "is_last") -> DataFrame:
    """Flag the row with the greatest ``order`` of each key (ties all flagged; null keys form one group).

    The per-key maximum is an aggregate joined back, so a key with many rows
    is reduced map-side instead of being gathered into one window task.
    """
    keys = _names(keys)
    ordc = F.col(order) if isinstance(order, str) else order
    tagged = df.withColumn("_o", ordc)
    top = tagged.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.max("_o").alias("_top"))
    cond = all_true([tagged[k].eqNullSafe(top[f"_k{i}"]) for i, k in enumerate(keys)])
    out = tagged.join(top, cond, "left")
    flagged = F.coalesce(F.col("_o") == F.col("_top"), F.lit(False)).alias(flag)
    return out.select(*[tagged[f"`{c}`"] for c in df.columns], flagged)


# ------------------------------------------------------------ duplicates, keys


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None, count_col: str = "copies") -> DataFrame:
    """Every member of each group of rows equal on ``columns`` (null equals null), with the group size.

    A group of k gives k rows. Sizes come from an aggregate joined back
    null-safely, so a huge group is counted map-side rather than gathered
    into one window partition.
    """
    cols = list(columns or df.columns)
    sizes = (df.groupBy(*[F.col(f"`{c}`").alias(f"_g{i}") for i, c in enumerate(cols)])
             .agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1))
    cond = [F.col(f"`{c}`").eqNullSafe(sizes[f"_g{i}"]) for i, c in enumerate(cols)]
    joined = df.join(sizes, cond, "inner")
    return joined.select(*[df[f"`{c}`"] for c in df.columns], F.col(count_col))


def surrogate_keys(new_rows: DataFrame, existing_max: int | Column, id_col: str = "id",
                   order: Sequence[str] | None = None) -> DataFrame:
    """Give new dimension rows increasing ids above ``existing_max``.

    Rows are numbered by ``order`` (all columns by default) with a global
    ``row_number``; dimensions that take surrogate keys are small (labels,
    states), so one ordered pass is the right tool.
    """
    order = list(order or new_rows.columns)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    base = existing_max if isinstance(existing_max, Column) else F.lit(existing_max)
    return new_rows.withColumn(id_col, (base + F.row_number().over(w)).cast("bigint"))


# ------------------------------------------------------------ set operations


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Bag union aligned by name; absent columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def not_in(df: DataFrame, column: str, subquery: DataFrame, sub_column: str) -> DataFrame:
    """SQL ``x NOT IN (subquery)``: a null in the subquery empties the result; a null x is dropped unless it is empty.

    Planned as a hash anti join on the non-null values plus a scalar
    "subquery has a null" flag, rather than Spark's null-aware anti join,
    which needs the subquery broadcast and degrades to a nested loop when
    it is large.
    """
    sub = subquery.select(F.col(sub_column).alias("_v"))
    has_null = sub.select(F.coalesce(F.max(F.col("_v").isNull()), F.lit(False))).scalar()
    is_empty = sub.select(F.count("*") == 0).scalar()
    kept = df.join(sub.where(F.col("_v").isNotNull()).distinct(), F.col(column) == F.col("_v"), "left_anti")
    return kept.where(is_empty | (F.col(column).isNotNull() & ~has_null))


def left_join_skew_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str, keys: DataFrame) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` for a right side with hot keys.

    ``keys`` has one column with every non-null value that ``left_key`` can
    take. Each of them that ``right`` lacks, and null, gets one empty row
    there, so an inner join gives the same rows. Adaptive execution can split
    that join on either side, a left outer join only on its left.
    """
    right = right.where(F.col(right_key).isNotNull()).withColumn("_match", F.col(right_key))
    key_type = right.schema["_match"].dataType
    known = keys.select(F.col(keys.columns[0]).cast(key_type).alias("_match")).where("_match is not null").distinct()
    lacking = known.join(right.select("_match"), "_match", "left_anti")
    no_key = left.sparkSession.range(1).select(F.lit(None).cast(key_type).alias("_match"))
    padded = right.unionByName(lacking.union(no_key), allowMissingColumns=True)
    return left.join(padded, F.col(left_key).eqNullSafe(F.col("_match"))).drop("_match")


def repeat_rows(df: DataFrame, times: str, total: int, together: int = 1_000_000) -> DataFrame:
    """Each row as often as its column ``times`` (at least 1) says, without that column; ``total`` is the sum of it.

    Rows are dealt out in shares of at most 1000 copies before they are copied,
    so the copies never cross the network and each partition makes about
    ``together`` of them.
    """
    share, size = F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / 1000)), F.lit(1000).cast("long")
    dealt = df.withColumn("_share", F.explode(share)).withColumn(
        times, F.least(size, F.col(times) - F.col("_share") * size).cast("int")).drop("_share")
    dealt = dealt.repartition(max(1, math.ceil(total / together)))
    return dealt.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col(times)))).drop("_copy", times)


# ------------------------------------------------------------ sort, sample


def sort_rows(df: DataFrame, by: Sequence[str], descending: Sequence[bool] | None = None) -> DataFrame:
    """Sort with PostgreSQL's null order: nulls last ascending, first descending."""
    descending = list(descending or [False] * len(by))
    keys = [F.col(c).desc_nulls_first() if d else F.col(c).asc_nulls_last() for c, d in zip(by, descending)]
    return df.orderBy(*keys)


def sample_rows(df: DataFrame, n: int, seed: str, key: str = "id") -> DataFrame:
    """A repeatable sample of ``n`` rows: rank by ``md5(seed:key)``, ties by the row's columns.

    ``orderBy(...).limit(n)`` is planned as a distributed top-k
    (``TakeOrderedAndProject``), so no partition sends more than n rows.
    """
    rank = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    keys = [rank.asc()] + [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
    return df.orderBy(*keys).limit(n)


def group_collect(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column]) -> DataFrame:
    """Collect ``value`` per group in a given order, keeping null values; null keys are dropped."""
    keys = _names(keys)
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))
    out = (df.where(all_true([F.col(k).isNotNull() for k in keys]))
           .groupBy(*keys).agg(F.array_sort(F.collect_list(packed)).alias("_l")))
    return out.select(*keys, F.transform("_l", lambda x: x["_v"]).alias(value))
