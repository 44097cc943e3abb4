"""Mix sources to target weights along a curriculum.

Each source has a weight and a schedule that says how its weight changes over
the training run. The schedule is integrated to the source's cumulative demand
for words; inverting that demand gives each document the moment of training at
which the mix reaches it. Sorting by that moment yields the training order.

Everything runs as DataFrame expressions on one narrow row per document. The
running totals that a source needs are taken in two levels, so a source that
holds most rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.text import WORD
from strata.session import work_root

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: For each weight, its relative height at evenly spaced moments of the run, straight in between.
SCHEDULES = ((1.0, 1.0), (0.5, 1.0, 1.5), (1.5, 1.0, 0.5))
ROWS_PER_RANGE = 4096


def moment_of(share: Column, heights: Sequence[float]) -> Column:
    """The moment (0 to 1) by which a schedule has asked for this share of its words."""
    step = 1 / (len(heights) - 1)
    areas = [(a + b) / 2 * step for a, b in zip(heights, heights[1:], strict=False)]
    total, before, out = sum(areas), 0.0, None
    for i, (a, b, area) in enumerate(zip(heights, heights[1:], areas, strict=False)):
        need, slope = F.greatest(share * total - before, F.lit(0.0)), (b - a) / step
        # the area under a straight line from a, solved for its width in a form that also holds at slope 0
        width = 2 * need / (a + F.sqrt(F.greatest(F.lit(a * a) + 2 * slope * need, F.lit(0.0))))
        moment = F.least(i * step + F.coalesce(width, F.lit(0.0)), F.lit((i + 1) * step))
        before += area
        out = F.when(share * total <= before, moment) if out is None else out.when(share * total <= before, moment)
    return out.otherwise(F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source: source, source_size, n_rows, phase, target.

    ``sizes`` has source and size. Sources share ``total_share`` of all words by
    weight; none gets over ``most_repeats`` times its own words, and what is cut
    off is shared again by weight. There is one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    everything = Window.partitionBy()
    ranked = per_source.withColumn(
        "phase", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("phase") + 1))
    ranked = ranked.withColumn("most", most_repeats * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight. The level at which the rest share what is left
    # rises until the first source that stays below its limit, and falls after it: the answer is its maximum.
    upto = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = upto.rowsBetween(Window.unboundedPreceding, -1)
    level = (total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
             ) / F.sum("weight").over(upto.rowsBetween(0, Window.unboundedFollowing))
    return ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", "n_rows", "phase",
        F.least(F.col("weight") * F.col("level"), F.col("most")).alias("target"))


def plan_curriculum(docs: DataFrame, weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES,
                    total_share: float = 1.5, seed: int = 17, row: str | None = None) -> DataFrame:
    """How much of each document the mix takes, and when. One row per document, in training order.

    Reads doc_id, source and text. Within a source, documents follow each other
    in a random order that depends on ``seed`` and doc_id only; the source
    starts again from its first document when its words run out, and stops,
    inside a document if need be, at its target. Returns doc_id, source, size,
    source_size, target, taken, position and repeat_position; the positions are
    null for a pass that doesn't reach the document. A null text has size 0, a
    null source is a source of its own, and repeated rows each count. ``row``
    names a column that tells apart rows with equal or missing doc_id: it is
    returned as well, and settles their order.
    """
    spark = docs.sparkSession
    work_root(spark)
    own = [row] if row else []
    nameless = [F.when(F.col("doc_id").isNull(), F.col(c)) for c in own]
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", *nameless).alias("draw"), *own,
    ).checkpoint()
    targets = source_targets(sized, weights, total_share)
    spread = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source).withColumn(
        "range", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("n_rows") / ROWS_PER_RANGE)))
    ranges = spread.groupBy("source", "range").agg(F.sum("size").alias("held"))
    ranges = ranges.select(
        F.col("source").alias("of"), F.col("range").alias("at"),
        (F.sum("held").over(Window.partitionBy("source").orderBy("range")) - F.col("held")).alias("before"))
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size", *own).rowsBetween(Window.unboundedPreceding, 0)
    placed = spread.withColumn("upto", F.sum("size").over(within) - F.col("size")).join(
        ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))
    ).withColumn("start", F.col("before") + F.col("upto"))

    def taken(start: Column) -> Column:
        return F.least(F.greatest(F.floor("target") - start, F.lit(0)), F.col("size"))

    def position(start: Column) -> Column:
        share, out = start / F.col("target"), None
        for i in range(len(weights)):
            moment = moment_of(share, schedules[i % len(schedules)])
            out = F.when(F.col("phase") == i, moment) if out is None else out.when(F.col("phase") == i, moment)
        return F.when(taken(start) > 0, out)

    first, again = F.col("start"), F.col("start") + F.col("source_size")
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", (taken(first) + taken(again)).cast("long").alias("taken"),
        position(first).alias("position"), position(again).alias("repeat_position"), *own,
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")
