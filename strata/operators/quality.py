"""Data-quality measures over any DataFrame.

Column profiles unpivot every value to ``(column, text)`` once and count
distinct values with one grouped aggregate, instead of one distinct
aggregate per column (which Spark plans as an ``Expand`` copying each row
per column). Value lists are only collected for columns already known to
hold at most ``max_listed`` distinct values, so no task ever gathers an
unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.scalar import ratio_half_up

NUMERIC_RANGE_TYPES = (T.IntegerType, T.LongType, T.DecimalType, T.ShortType, T.ByteType)
TOO_MANY = "too many values to show"


def _value(df: DataFrame, name: str) -> Column:
    """A column's value with NaN read as null (pandas treats NaN as missing)."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    v = _value(df, name)
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return F.to_json(v)
    return v.cast("string")


def column_stats(df: DataFrame) -> DataFrame:
    """One pass: per column its type, rows, non-null values and (for integer/decimal columns) range."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        v = _value(df, f.name)
        aggs.append(F.count(v).alias(f"n{i}"))
        if isinstance(f.dataType, NUMERIC_RANGE_TYPES):
            aggs.append(F.min(v).cast("string").alias(f"lo{i}"))
            aggs.append(F.max(v).cast("string").alias(f"hi{i}"))
    wide = df.agg(*aggs)
    per_col = []
    for i, f in enumerate(df.schema.fields):
        ranged = isinstance(f.dataType, NUMERIC_RANGE_TYPES)
        per_col.append(F.struct(
            F.lit(i).alias("pos"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
            F.col("_rows").alias("count"), F.col(f"n{i}").alias("notnull"),
            (F.col(f"lo{i}") if ranged else F.lit(None).cast("string")).alias("min_value"),
            (F.col(f"hi{i}") if ranged else F.lit(None).cast("string")).alias("max_value")))
    return wide.select(F.inline(F.array(*per_col)))


def unpivot_text(df: DataFrame) -> DataFrame:
    """Every cell as ``(column, value)`` text; nested values as JSON, NaN as null."""
    cells = F.array(*[F.struct(F.lit(f.name).alias("column"), _as_text(df, f.name).alias("value"))
                      for f in df.schema.fields])
    return df.select(F.inline(cells))


def distinct_values(df: DataFrame, max_listed: int = 10) -> DataFrame:
    """Per column: distinct values (null counting as one) and, when there are at most ``max_listed``,
    the sorted values joined by ``'; '`` with null written ``null`` and first."""
    # Two hashes stand for each text, so that long texts are not shuffled just to be counted.
    text = unpivot_text(df)
    hashes = text.select("column", F.xxhash64("value").alias("_a"), F.xxhash64(F.lit(1), "value").alias("_b")).distinct()
    counts = hashes.groupBy("column").agg(F.count(F.lit(1)).alias("unique_values_count"))
    # One row per column of the input: bounded by the schema, safe to broadcast.
    small = F.broadcast(counts.where(F.col("unique_values_count") <= max_listed).select("column"))
    entry = F.struct(F.col("value").isNotNull().alias("_has"), F.coalesce("value", F.lit("")).alias("_v"))
    listed = (text.join(small, "column", "left_semi").distinct().groupBy("column")
              .agg(F.array_sort(F.collect_list(entry)).alias("_vals")))
    listed = listed.select("column", F.array_join(
        F.transform("_vals", lambda e: F.when(e["_has"], e["_v"]).otherwise(F.lit("null"))), "; ")
        .alias("unique_values"))
    out = counts.join(listed, "column", "left")
    return out.select("column", "unique_values_count",
                      F.coalesce("unique_values", F.lit(TOO_MANY)).alias("unique_values"))


PROFILE_COLUMNS = ["column", "type", "count", "notnull", "fullness", "unique_values_count", "unique_values",
                   "min_value", "max_value"]


def profile_columns(df: DataFrame, max_listed: int = 10) -> DataFrame:
    """One row per column: type, count, notnull, fullness, distinct values and integer/decimal range."""
    stats = column_stats(df)
    dv = distinct_values(df, max_listed)
    out = stats.join(dv, "column", "left")
    out = out.select(
        "pos", "column", "type", "count", "notnull", ratio_half_up("notnull", "count").alias("fullness"),
        F.coalesce("unique_values_count", F.lit(0)).cast("bigint").alias("unique_values_count"),
        F.coalesce("unique_values", F.lit("")).alias("unique_values"), "min_value", "max_value")
    return out.orderBy("pos").drop("pos")


def approx_profile_columns(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`profile_columns`, with HyperLogLog estimates instead of exact distinct counts.

    Values are unpivoted to text and sketched per column (one sketch per
    group, merged map-side), rather than one wide row of sketches per column.
    """
    approx = unpivot_text(df).groupBy("column").agg(F.approx_count_distinct("value", rsd).alias("_d"))
    stats = column_stats(df)
    out = stats.join(approx, "column", "left")
    has_null = F.col("notnull") < F.col("count")
    return out.orderBy("pos").select(
        "column", "type", "count", "notnull", ratio_half_up("notnull", "count").alias("fullness"),
        (F.coalesce(F.col("_d"), F.lit(0)) + has_null.cast("long")).cast("double").alias("approx_unique_values"),
        "min_value", "max_value")


def completeness_matrix(df: DataFrame, bucket: Column, exclude: Sequence[str] = ()) -> DataFrame:
    """Null share per (bucket, column): one grouped aggregate, then unpivoted."""
    cols = [f.name for f in df.schema.fields if f.name not in set(exclude)]
    grouped = df.groupBy(bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_value(df, c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"z{i}").alias("_z")) for i, c in enumerate(cols)])
    return grouped.select("_b", "_rows", F.inline(cells)).select(
        F.col("_b").alias("bucket"), "column", F.col("_rows").alias("rows"),
        (F.col("_z") / F.col("_rows")).cast("double").alias("null_share"))


def duplicate_rows_total(df: DataFrame, ignore: Sequence[str] = ("id", "status", "effective_date")) -> DataFrame:
    """One row, ``duplicate_rows``: the summed sizes of groups of at least two rows equal on the other
    columns. A grouped count, combined map-side, so huge groups never gather in one task."""
    cols = [c for c in df.columns if c not in set(ignore)]
    if not cols:
        return df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("duplicate_rows"))
    groups = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


# ------------------------------------------------------------------ constraint rules


def count_violations(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """``(table_name, rule, violations)`` for boolean rules, all counted in one aggregate pass."""
    names = list(rules)
    wide = df.agg(*[F.count_if(F.coalesce(rules[n], F.lit(False))).alias(f"r{i}") for i, n in enumerate(names)])
    cells = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations"))
                      for i, n in enumerate(names)])
    return wide.select(F.lit(table).alias("table_name"), F.inline(cells)).select(
        "table_name", "rule", F.col("violations").cast("bigint"))


def unique_violations(df: DataFrame, table: str, key: str, rule: str = "unique_id") -> DataFrame:
    """Rows minus distinct keys: 0 when ``key`` is unique."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def null_or_not_in(c: Column, allowed: Sequence[str]) -> Column:
    return c.isNull() | ~c.isin(*allowed)


def length_over(c: Column, n: int) -> Column:
    """True when the text has more than ``n`` characters (not bytes); null never violates."""
    return F.char_length(c) > n
