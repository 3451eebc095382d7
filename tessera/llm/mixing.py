"""Mix sources to target weights with nested hash thresholds instead of a sort.

Every row has a repeatable hash. Sizes are summed per source and hash bucket;
the running sum over a source's buckets shows in which bucket its budget ends.
Only that boundary bucket is summed again at a finer grain. A row is then
taken when its hash lies under its source's threshold, so no row is sorted or
moved, and a larger budget only ever adds rows (the selections are nested).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12
SEED = 7


def source_targets(totals: DataFrame, source: str, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                   budget_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Add ``target``: each source's part of ``budget_share`` times all sizes.

    ``totals`` has one row per source with ``source_size``. Sources in order
    of code points, null last, take the weights in turn. No target exceeds
    ``max_repeats`` times its source's size; what is cut is shared again by
    weight among the rest. Capped sources are those with the smallest ratio of
    cap to weight, so one running sum in that order finds the final level.
    The windows here see one row per source, never the documents.
    """
    ranked = totals.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col(source).isNull(), F.col(source))) - 1)
    values = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (ranked.withColumn("_weight", F.get(values, F.col("_rank") % len(weights)))
              .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats))))
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy(F.lit(1))) * F.lit(float(budget_share))
    level = (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    ranked = ranked.withColumn("_level", level)
    # From the first source whose cap lies above its level on, levels only fall: that first one holds for all.
    ranked = ranked.withColumn("_level", F.max(F.when(F.col("_cap") >= F.col("_level") * F.col("_weight"),
                                                      F.col("_level"))).over(Window.partitionBy(F.lit(1))))
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
    return ranked.withColumn("target", target).drop("_rank", "_weight", "_cap", "_level")


def _last_fitting(sums: DataFrame, bucket: str) -> DataFrame:
    """Per source: the bucket in which its ``_budget`` ends and what is left of it before that bucket."""
    upto = Window.partitionBy("_source").orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sums.withColumn("_upto", F.sum("_size").over(upto))
            .filter(F.col("_upto") > F.col("_budget"))
            .groupBy("_source").agg(F.min(F.struct(
                bucket, (F.col("_budget") - F.col("_upto") + F.col("_size")).alias("left"))).alias("_cut"))
            .select("_source", F.col(f"_cut.{bucket}").alias("_at"), F.col("_cut.left").alias("_budget")))


def _thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: ``_under``, the spot below which its rows fit into ``_budget``, and ``_left`` of it.

    Both are null when all rows fit. Sums over all rows go by the upper half
    of the spot, those over the one boundary bucket by the lower half.
    """
    half = 1 << BUCKET_BITS
    coarse = (rows.groupBy("_source", F.floor(F.col("_spot") / half).cast("int").alias("_bucket"))
              .agg(F.sum("_size").alias("_size")).join(budgets, "_source"))
    outer = _last_fitting(coarse, "_bucket")
    fine = (rows.join(outer, "_source").filter(F.floor(F.col("_spot") / half) == F.col("_at"))
            .groupBy("_source", "_budget", "_spot").agg(F.sum("_size").alias("_size")))
    return _last_fitting(fine, "_spot").select("_source", F.col("_at").alias("_under"), F.col("_budget").alias("_left"))


def mix_sources(docs: DataFrame, key: str, source: str, size: str, weights: tuple[float, ...] = (3.0, 1.0, 2.0),
                budget_share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    Every row of a source is taken ``floor(target / source_size)`` times; the
    remainder goes to the rows under the source's hash threshold. What a large
    row at the threshold leaves open is filled the same way from the later
    rows that are small enough, so a target is missed by less than one row's size.

    A null source is a source of its own; null sizes count as 0; rows with
    equal keys are taken alike; an empty table gives an empty one. Columns
    other than the three named are kept and may have any name not starting
    with an underscore. ``docs`` is read several times: pass narrow rows.
    """
    spot = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(SEED)), 64 - 2 * BUCKET_BITS).cast("int")
    rows = docs.select("*", F.struct(F.col(source).alias("name")).alias("_source"), spot.alias("_spot"),
                       F.coalesce(F.col(size), F.lit(0)).alias("_size"))
    totals = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    plan = source_targets(totals.withColumn("_name", F.col("_source.name")), "_name", weights, budget_share,
                          max_repeats).drop("_name")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (plan.withColumn("_whole", whole.cast("long"))
            .withColumn("_budget", F.col("target") - F.col("_whole") * F.col("source_size")))

    first = _thresholds(rows, plan.select("_source", "_budget"))
    small_later = (F.col("_spot") >= F.col("_under")) & (F.col("_size") <= F.col("_left"))
    later = rows.join(first, "_source").filter(small_later).select("_source", "_spot", "_size")
    second = _thresholds(later, first.select("_source", F.col("_left").alias("_budget"))).select(
        "_source", F.col("_under").alias("_later_under"))
    plan = plan.join(first, "_source", "left").join(second, "_source", "left")

    taken = F.when(F.col("_under").isNull(), F.col("_budget") > 0).otherwise(
        (F.col("_spot") < F.col("_under"))
        | (small_later & (F.col("_later_under").isNull() | (F.col("_spot") < F.col("_later_under")))))
    return (rows.join(plan, "_source")
            .withColumn("copies", F.least(F.col("_whole") + taken.cast("long"), F.lit(max_repeats)))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "source_size", "target", "copies"))
