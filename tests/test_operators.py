"""Generic operators on small tables built here, including nulls, repeats and ties."""

from pyspark.sql import functions as F

from comparing import bag
from strata.functions.json import to_long
from strata.operators.nested import explode_columns, json_unnest, json_unnest_zip
from strata.operators.quality import approx_profile_columns, completeness_matrix, profile_columns
from strata.operators.relational import (
    clear_table,
    dedupe_keep_first,
    duplicate_rows,
    flag_last_per_key,
    left_join_skew_safe,
    not_in,
    null_tokens,
    pick_per_key,
    sample_rows,
    sort_rows,
    surrogate_keys,
)
from strata.sources.files import upsert_by_key


def test_pick_per_key_latest_and_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(500)] + [(2, 5, "a"), (2, 5, "b"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "k int, ts int, v string").repartition(7)
    out = pick_per_key(df, ["k"], [F.col("ts"), F.col("v")])
    assert bag(out.collect()) == bag([(1, 499, "v499"), (2, 5, "b"), (None, 1, "n")])


def test_dedupe_keep_first_uses_ordinal_not_partitioning(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b")], "k int, o int, v string")
    for n in (1, 3):
        assert dedupe_keep_first(df.repartition(n), ["k"], "o").collect()[0]["v"] == "a"


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    clean = spark.createDataFrame([(2,)], "y int")
    with_null = spark.createDataFrame([(2,), (None,)], "y int")
    assert [r.x for r in not_in(left, "x", clean, "y").collect()] == [1]
    assert not_in(left, "x", with_null, "y").count() == 0


def test_upsert_by_key_keeps_absent_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old", 10), (2, "keep", 20)], "id int, v string, extra int")
    source = spark.createDataFrame([(1, "new"), (3, "add")], "id int, v string")
    once = upsert_by_key(target, source, ["id"])
    twice = upsert_by_key(once, source, ["id"])
    expected = [(1, "new", 10), (2, "keep", 20), (3, "add", None)]
    assert bag(once.select("id", "v", "extra").collect()) == bag(expected)
    assert bag(twice.select("id", "v", "extra").collect()) == bag(expected)


def test_duplicate_rows_returns_every_member(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x"), (3, "y"), (3, "y")], "a int, b string")
    out = duplicate_rows(df, count_col="copies")
    assert bag(out.collect()) == bag([(1, None, 3)] * 3 + [(3, "y", 2)] * 2)


def test_clear_table_drops_named_then_empty(spark):
    df = spark.createDataFrame([(1, None, "x", None), (None, None, None, None)], "a int, b string, c string, d double")
    out = clear_table(df, ["c"])
    assert out.columns == ["a"]
    assert [tuple(r) for r in out.collect()] == [(1,)]


def test_null_tokens(spark):
    df = spark.createDataFrame([("None", "1.0"), ("x", None)], "t string, k string")
    assert bag(null_tokens(df).collect()) == bag([(None, "1.0"), ("x", None)])


def test_null_is_not_in_an_empty_subquery(spark):
    left = spark.createDataFrame([(None,), (1,)], "x int")
    assert not_in(left, "x", spark.createDataFrame([], "y int"), "y").count() == 2


def test_surrogate_keys_above_existing(spark):
    df = spark.createDataFrame([("b",), ("a",)], "name string")
    out = surrogate_keys(df, 7, "id", ["name"])
    assert sorted((r.name, r.id) for r in out.collect()) == [("a", 8), ("b", 9)]


def test_sort_rows_postgres_null_order(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "x int")
    assert [r.x for r in sort_rows(df, ["x"]).collect()] == [1, 2, None]
    assert [r.x for r in sort_rows(df, ["x"], [True]).collect()] == [None, 2, 1]


def test_sample_is_repeatable_across_partitioning(spark):
    df = spark.range(200).withColumnRenamed("id", "id")
    a = [r.id for r in sample_rows(df.repartition(1), 5, "s", "id").collect()]
    b = [r.id for r in sample_rows(df.repartition(9), 5, "s", "id").collect()]
    assert a == b and len(a) == 5
    assert sample_rows(df.limit(3), 5, "s", "id").count() == 3


def test_to_long_reads_quoted_numbers_only(spark):
    df = spark.createDataFrame([("7",), (" 8 ",), ("7.5",), ("x",), (None,)], "s string")
    assert [r.v for r in df.select(to_long("s").alias("v")).collect()] == [7, 8, None, None, None]


def test_explode_columns_keeps_empty_as_null(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a"]), (2, [], None)], "k int, x array<int>, y array<string>")
    out = explode_columns(df, ["x", "y"])
    assert bag(out.collect()) == bag([(1, 1, "a"), (1, 2, "a"), (2, None, None)])


def test_json_unnest_and_zip(spark):
    df = spark.createDataFrame([(1, '[{"id":"1"},{"id":2}]', '[{"id":"a"}]'), (2, "[]", None), (3, None, "[")],
                               "k int, a string, b string")
    from pyspark.sql import types as T

    elem = T.StructType.fromDDL("id string")
    assert bag(json_unnest(df, "a", elem, ["k"]).collect()) == bag([(1, "1"), (1, "2")])
    zipped = json_unnest_zip(df, "a", elem, "b", elem, ["k"]).select("k", "a.id", "b.id")
    assert bag(zipped.collect()) == bag([(1, "1", "a"), (1, "2", None)])


def test_profile_columns_counts_null_as_value(spark):
    df = spark.createDataFrame([(1, "b", 1.0), (None, "a", float("nan")), (3, None, 2.0), (3, "a", None)],
                               "n int, s string, d double")
    rows = {r.column: r for r in profile_columns(df).collect()}
    assert rows["n"].type == "int" and rows["n"].notnull == 3 and rows["n"]["count"] == 4
    assert rows["n"].unique_values_count == 3 and rows["n"].unique_values == "null; 1; 3"
    assert rows["n"].min_value == "1" and rows["n"].max_value == "3" and rows["n"].fullness == 0.75
    assert rows["s"].unique_values == "null; a; b" and rows["s"].min_value is None
    assert rows["d"].notnull == 2
    approx = {r.column: r for r in approx_profile_columns(df).collect()}
    assert approx["n"].approx_unique_values == 3.0


def test_profile_lists_only_small_columns(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("s"))
    row = profile_columns(df).collect()[0]
    assert row.unique_values_count == 50 and row.unique_values == "too many values to show"


def test_completeness_matrix(spark):
    df = spark.createDataFrame([("d1", None, "x"), ("d1", 1, ""), ("d2", 2, None)], "day string, a int, b string")
    out = completeness_matrix(df, F.col("day"), exclude=["day"])
    got = {(r.bucket, r.column): (r.rows, r.null_share) for r in out.collect()}
    assert got == {("d1", "a"): (2, 0.5), ("d1", "b"): (2, 0.0), ("d2", "a"): (1, 0.0), ("d2", "b"): (1, 1.0)}


def test_flag_last_per_key(spark):
    df = spark.createDataFrame([(1, 1), (1, 3), (2, 2), (None, 5)], "k int, t int")
    out = flag_last_per_key(df, ["k"], "t")
    assert sorted((r.k or 0, r.t, r.is_last) for r in out.collect()) == [(0, 5, True), (1, 1, False), (1, 3, True),
                                                                          (2, 2, True)]


def test_left_join_skew_safe_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "x")] * 50 + [(3, "y"), (None, "z")], "rk int, w string")
    plain = left.join(right, left.k == right.rk, "left")
    assert bag(left_join_skew_safe(left, right, "k", "rk", left.select("k")).select(*plain.columns).collect()) == bag(plain.collect())
