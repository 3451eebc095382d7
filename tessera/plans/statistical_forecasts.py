"""Forecast every weekly series with the simple statistical method that did best on its past.

Each method forecasts a week from a series' training rows:

- ``drift``: the line through the first and the last row;
- ``seasonal_naive``: the latest value a whole number of 52-week years before the week, else the last value;
- ``trend_season``: the least-squares line, plus the mean residual of the rows whole years before the week.

All are aggregates of the series' own rows, so all series and folds are
scored together in grouped Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import timeseries as ts
from tessera.plans import sales

SERIES = sales.SERIES
TARGET = sales.TARGET
FOLDS = 5
MIN_ROWS = FOLDS + 1
TRAIN_SHARE = 0.8
YEAR_DAYS = 364
METHODS = ("drift", "seasonal_naive", "trend_season")


def observed_rows(clean: DataFrame) -> DataFrame:
    """Rows with sales of all series long enough to select a method, with ``day`` and position ``_pos`` of ``_n``."""
    rows = clean.where(F.col(TARGET).isNotNull()).select(*SERIES, "week_date", TARGET)
    return (ts.with_position(rows, SERIES, "week_date").where(F.col("_n") >= MIN_ROWS)
            .withColumn("day", F.datediff("week_date", F.lit("1970-01-01")).cast("double")))


def forecasts(train: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``wanted`` (keys and ``day``) with one column per method, forecast from the ``train`` rows of equal keys."""
    day, y = F.col("day"), F.col(TARGET)
    line = train.groupBy(*keys).agg(
        F.min_by(F.struct("day", TARGET), day).alias("_first"), F.max_by(F.struct("day", TARGET), day).alias("_last"),
        F.coalesce(F.regr_slope(y, day), F.lit(0.0)).alias("_slope"), F.avg(day).alias("_day"), F.avg(y).alias("_mean"))
    trend = lambda at: F.col("_mean") + F.col("_slope") * (at - F.col("_day"))
    phase = (day % YEAR_DAYS).alias("_phase")
    same_week = (train.join(line, keys).groupBy(*keys, phase)
                 .agg(F.collect_list(F.struct("day", y.alias("y"), (y - trend(day)).alias("rest"))).alias("_same")))
    joined = wanted.withColumn("_phase", day % YEAR_DAYS).join(line, keys).join(same_week, [*keys, "_phase"], "left")
    earlier = F.filter(F.coalesce("_same", F.array().cast(same_week.schema["_same"].dataType)), lambda r: r["day"] < day)
    rests = F.aggregate("_earlier", F.lit(0.0), lambda total, r: total + r["rest"])
    span = F.col("_last.day") - F.col("_first.day")
    step = F.coalesce(F.try_divide(F.col(f"_last.{TARGET}") - F.col(f"_first.{TARGET}"), span), F.lit(0.0))
    return joined.withColumn("_earlier", earlier).select(
        *wanted.columns,
        (F.col(f"_last.{TARGET}") + step * (day - F.col("_last.day"))).alias("drift"),
        F.coalesce(F.array_max("_earlier")["y"], F.col(f"_last.{TARGET}")).alias("seasonal_naive"),
        (trend(day) + F.coalesce(F.try_divide(rests, F.size("_earlier")), F.lit(0.0))).alias("trend_season"))


def select_methods(rows: DataFrame) -> DataFrame:
    """One row per series and method: mean fold RMSE, holdout RMSE, and whether it has the least fold RMSE."""
    # Fold 0 is the holdout; folds 1 to 5 each validate the next block of rows.
    fold, n, block = F.col("fold"), F.col("_n"), F.floor(F.col("_n") / (FOLDS + 1))
    trained = F.when(fold == 0, F.floor(n * TRAIN_SHARE)).otherwise(n - (FOLDS + 1 - fold) * block)
    until = F.when(fold == 0, n).otherwise(n - (FOLDS - fold) * block)
    role = F.when(F.col("_pos") <= trained, "train").when(F.col("_pos") <= until, "valid")
    parts = (rows.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))))
             .select(*SERIES, "fold", "day", TARGET, role.alias("role")))
    keys = [*SERIES, "fold"]
    scored = forecasts(parts.where("role = 'train'").drop("role"), parts.where("role = 'valid'").drop("role"), keys)
    errors = (scored.select(*keys, TARGET, F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("forecast"))
                                                              for m in METHODS])).alias("_m"))
              .groupBy(*keys, F.col("_m.method").alias("method"))
              .agg(F.sqrt(F.avg(F.pow(F.col("_m.forecast") - F.col(TARGET), F.lit(2)))).alias("rmse")))
    per = errors.groupBy(*SERIES, "method").agg(F.avg(F.when(F.col("fold") > 0, F.col("rmse"))).alias("cv_rmse"),
                                                F.max(F.when(F.col("fold") == 0, F.col("rmse"))).alias("holdout_rmse"))
    best = per.groupBy(*SERIES).agg(F.min(F.struct(F.round("cv_rmse", 6), "method")).alias("_best"))
    return per.join(best, SERIES).select(*SERIES, "method", "cv_rmse", "holdout_rmse",
                                         (F.col("method") == F.col("_best.method")).alias("selected"))


def statistical_method_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the three methods on every series' past, and the one selected."""
    return select_methods(observed_rows(sales.clean_sales(spark, data_dir)))


def forecast_sales(clean: DataFrame) -> DataFrame:
    """Twelve weeks per clean series by the method that did best on its past, trained on all its rows."""
    rows = observed_rows(clean)
    chosen = select_methods(rows).where("selected").select(*SERIES, "method")
    weeks = ts.future_week_dates(clean, SERIES, "week_date").select(
        *SERIES, "horizon", "week_date", F.datediff("week_date", F.lit("1970-01-01")).cast("double").alias("day"))
    value = F.coalesce(*[F.when(F.col("method") == m, F.col(m)) for m in METHODS])
    return forecasts(rows, weeks, SERIES).join(chosen, SERIES).select(
        *SERIES, "horizon", "week_date", "method", value.alias("forecast"))


def statistical_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve weeks of sales per series by its selected method, trained on all its rows."""
    return forecast_sales(sales.clean_sales(spark, data_dir))


def timeline(clean: DataFrame) -> DataFrame:
    """The history of each clean series with its trend, season and remainder, then its forecast, told apart by ``kind``.

    A series too short to forecast has history only.
    """
    parts = ("trend", "seasonal", "resid")
    history = sales.decompose_sales(clean).select(
        *SERIES, "week_date", F.lit("history").alias("kind"), F.col("observed").alias("value"), *parts)
    ahead = forecast_sales(clean).select(*SERIES, "week_date", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"),
                                         *[F.lit(None).cast("double").alias(p) for p in parts])
    return history.unionByName(ahead)


def chosen_series_timeline(spark: SparkSession, data_dir: str, store_id: int | None = None,
                           dept_id: int | None = None) -> DataFrame:
    """One series' decomposed history and forecast; without a store or department, those of the longest series.

    Only this series is read from the table of clean sales sorted by series. An unknown series gives no rows.
    """
    table = sales.series_table(spark, data_dir)
    if store_id is None or dept_id is None:
        longest = ts.longest_series(ts.series_sizes(table, SERIES, "week_date"), SERIES).first()
        store_id, dept_id = (longest.store_id, longest.dept_id) if longest else (None, None)
    return timeline(table.where((F.col("store_id") == F.lit(store_id)) & (F.col("dept_id") == F.lit(dept_id))))
