"""Weekly sales jobs: clean history, features, series diagnostics and splits.

A series is one (store_id, dept_id) ordered by week_date. Every job reads
the raw tables from a folder given as an argument, cleans them with the
shared cleaners, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.calendar import CALENDAR_COLUMNS, CALENDAR_SQL_COLUMNS, calendar_columns
from tessera.operators import timeseries as ts
from tessera.operators.metrics import regression_metrics
from tessera.operators.windows import (
    EMA_SPANS, LAGS, PCT_PERIODS, ROLL_WINDOWS, WINDOW_FEATURES, ema_columns, lag_columns, lag_names,
    pct_change_columns, rolling_columns, series_window, window_feature_columns)
from tessera.sources import ingest
from tessera.sources.tables import kept_table, read_table

SERIES = ["store_id", "dept_id"]
SALES_KEY = ["store_id", "dept_id", "week_date"]
TARGET = "weekly_sales"
# Most distinct store types a store table may have; the encoder keeps them in a literal map.
MAX_STORE_TYPES = 10_000


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.load_weekly_sales(spark, data_dir)


def _window():
    return series_window(SERIES, "week_date")


# ------------------------------------------------------------- row features

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen calendar and holiday-band columns of every clean sales row."""
    sales = clean_sales(spark, data_dir)
    cols = calendar_columns("week_date")
    return sales.select(*SALES_KEY, *[cols[c].alias(c) for c in CALENDAR_COLUMNS])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales 1, 2, 3, 4, 5, 12 and 52 rows earlier in the same series."""
    cols = lag_columns(TARGET, _window())
    return clean_sales(spark, data_dir).select(*SALES_KEY, *[c.alias(n) for n, c in cols.items()])


def rolling_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, min and max of the previous 4, 8, 12 and 26 sales values."""
    cols = rolling_columns(TARGET, _window())
    return clean_sales(spark, data_dir).select(*SALES_KEY, *[c.alias(n) for n, c in cols.items()])


def pct_change_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of forward-filled sales against 1, 4 and 12 rows earlier."""
    cols = pct_change_columns(TARGET, _window())
    return clean_sales(spark, data_dir).select(*SALES_KEY, *[c.alias(n) for n, c in cols.items()])


def ema_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential moving averages (spans 4 and 12) of the previous sales values."""
    cols = ema_columns(TARGET, _window())
    return clean_sales(spark, data_dir).select(*SALES_KEY, *[c.alias(n) for n, c in cols.items()])


# --------------------------------------------------------------- enrichment

def store_type_encoder(stores: DataFrame) -> Column:
    """Zero-based position of each distinct store type in ascending order, as a literal map.

    Fitting collects the distinct types, which are few (like a label encoder's classes).
    """
    types = sorted(r["store_type"] for r in stores.select("store_type").where(F.col("store_type").isNotNull())
                   .distinct().limit(MAX_STORE_TYPES + 1).collect())
    if len(types) > MAX_STORE_TYPES:
        raise ValueError("too many store types to encode")
    if not types:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[x for i, t in enumerate(types) for x in (F.lit(t), F.lit(i))])
    return F.element_at(mapping, F.col("store_type")).cast("int")


def enrich_sales(sales: DataFrame, covariates: DataFrame, stores: DataFrame) -> DataFrame:
    """Left-join clean sales to clean covariates and stores; add calendar columns and type code.

    Both sides carry a holiday flag, renamed before the join: ``is_holiday_x``
    from sales, ``is_holiday_y`` from covariates. Join strategies are left to
    adaptive execution, which broadcasts the store dimension when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    cov = covariates.withColumnRenamed("is_holiday", "is_holiday_y")
    dim = stores.select("store_id", "store_type", "store_size", store_type_encoder(stores).alias("type_encoded"))
    base = sales.select(*SALES_KEY, TARGET, F.col("is_holiday").cast("int").alias("is_holiday_x"))
    joined = base.join(cov, ["store_id", "week_date"], "left").join(dim, "store_id", "left")
    cal = calendar_columns("week_date")
    return joined.select(
        *SALES_KEY, TARGET, "is_holiday_x", "temperature", "fuel_price", *ingest.MARKDOWN_COLUMNS, "cpi",
        "unemployment", "is_holiday_y", "store_type", "store_size", "type_encoded",
        *[cal[c].alias(c) for c in CALENDAR_COLUMNS])


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_sales(clean_sales(spark, data_dir), ingest.load_store_features(spark, data_dir),
                        read_table(spark, data_dir, "stores"))


def enrich_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales joined to covariates and stores, with calendar columns and store-type code."""
    return enriched_sales(spark, data_dir)


def enrich_rows_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to forecast, enriched exactly like the history, with a null target."""
    future = read_table(spark, data_dir, "sales_to_score").withColumn(TARGET, F.lit(None).cast("double"))
    return enrich_sales(future, ingest.load_store_features(spark, data_dir), read_table(spark, data_dir, "stores"))


# ----------------------------------------------------------- modelling table

def with_window_features(df: DataFrame) -> DataFrame:
    return df.withColumns(window_feature_columns(TARGET, _window()))


def drop_warmup(df: DataFrame) -> DataFrame:
    """Drop rows with any null lag: each series' first 52 rows and rows after a null value."""
    return df.dropna(subset=lag_names())


def series_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows: enriched clean sales with the 28 window features, warm-up rows dropped."""
    return drop_warmup(with_window_features(enriched_sales(spark, data_dir)))


def feature_columns(df: DataFrame, exclude=(TARGET, *SALES_KEY)) -> list[str]:
    """Numeric columns other than the target and the key."""
    return [f.name for f in df.schema
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def union_history_future(history: DataFrame, future: DataFrame) -> DataFrame:
    """History and rows to score as one table, tagged by ``origin``, before window features."""
    return (history.withColumn("origin", F.lit("history"))
            .unionByName(future.withColumn("origin", F.lit("future")), allowMissingColumns=True))


def training_matrix(history: DataFrame, future: DataFrame) -> DataFrame:
    """Window features over history and future rows together, so a future row's lags reach
    back into history. History rows without a target are dropped after the features."""
    full = with_window_features(union_history_future(history, future))
    return full.where((F.col("origin") == "future") | F.col(TARGET).isNotNull())


def global_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring rows of the global model with their 28 window features."""
    history = clean_sales(spark, data_dir).select(*SALES_KEY, TARGET)
    future = read_table(spark, data_dir, "sales_to_score").select(
        *SALES_KEY, F.lit(None).cast("double").alias(TARGET))
    return training_matrix(history, future).select(*SALES_KEY, "origin", TARGET, *WINDOW_FEATURES)


def fit_standardizer(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean and population std per column (a zero std becomes 1), one row per column."""
    stats = df.agg(*[F.struct(F.lit(c).alias("column_name"), F.avg(c).cast("double").alias("mean"),
                              F.stddev_pop(c).cast("double").alias("std")).alias(f"s{i}")
                     for i, c in enumerate(columns)])
    rows = stats.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))])).alias("s"))
    return rows.select("s.column_name", "s.mean",
                       F.when(F.col("s.std") == 0, F.lit(1.0)).otherwise(F.col("s.std")).alias("scale"))


def apply_standardizer(df: DataFrame, stats_rows: list) -> DataFrame:
    """``(x - mean) / scale`` with fitted statistics; nulls stay null."""
    return df.withColumns({r["column_name"]: (F.col(r["column_name"]) - F.lit(r["mean"])) / F.lit(r["scale"])
                           for r in stats_rows if r["mean"] is not None and r["scale"] is not None})


def standardize_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardisation statistics of every numeric feature of the modelling table."""
    table = series_feature_table(spark, data_dir)
    return fit_standardizer(table, feature_columns(table))


def latest_row_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last modelling row: the state a forecast starts from."""
    table = series_feature_table(spark, data_dir).select(*SALES_KEY, TARGET, *WINDOW_FEATURES)
    return ts.latest_row(table, SERIES, "week_date")


# ---------------------------------------------------------- series structure

def series_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per series with first and last week."""
    return ts.series_sizes(clean_sales(spark, data_dir), SERIES, "week_date")


def choose_longest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series with the most history rows (ties: smallest store, then department)."""
    return ts.longest_series(series_sizes(spark, data_dir), SERIES)


def future_week_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12 weekly dates after each series' last history week."""
    return ts.future_week_dates(clean_sales(spark, data_dir), SERIES, "week_date", horizon=12)


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales sorted by series, written once for each state of the raw table.

    A filter on store and department reads only the row groups that hold the series.
    """
    return kept_table(spark, data_dir, "sales-by-series", ["weekly_sales"],
                      lambda: clean_sales(spark, data_dir).orderBy(*SALES_KEY))


def regularized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.regularize_weekly(clean_sales(spark, data_dir), SERIES, "week_date", TARGET)


def regularize_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series on a complete Friday grid; missing weeks have null sales."""
    return regularized_sales(spark, data_dir)


def interpolated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.interpolate_linear(regularized_sales(spark, data_dir), SERIES, "week_date", TARGET)


def interpolate_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps on the weekly grid filled by linear interpolation over position."""
    return interpolated_sales(spark, data_dir)


def decompose_sales(clean: DataFrame, period: int = 52) -> DataFrame:
    """Trend, yearly seasonal and residual parts of the clean series after filling their gaps."""
    grid = ts.regularize_weekly(clean, SERIES, "week_date", TARGET)
    return ts.seasonal_decompose(ts.interpolate_linear(grid, SERIES, "week_date", TARGET), SERIES, "week_date", TARGET, period)


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly seasonal and residual parts of every interpolated weekly series."""
    return decompose_sales(clean_sales(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five expanding-window folds of each series' modelling rows."""
    table = series_feature_table(spark, data_dir).select(*SALES_KEY)
    return ts.time_series_folds(table, SERIES, "week_date", k).select(*SERIES, "fold", "week_date", "role")


def chronological_holdout(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """First 80% of each series' modelling rows train, the rest are held out."""
    table = series_feature_table(spark, data_dir).select(*SALES_KEY)
    return ts.chronological_holdout(table, SERIES, "week_date", train_share).select(*SALES_KEY, "role")


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the last-value forecast (previous row's sales) per series."""
    sales = clean_sales(spark, data_dir)
    paired = sales.withColumn("_pred", F.lag(TARGET, 1).over(_window()))
    return regression_metrics(paired, TARGET, "_pred", SERIES)


# ---------------------------------------------------------------- SQL checks

CLEAN_SALES_CTE = f"clean AS ({ingest.CLEAN_WEEKLY_SALES_SQL})"

CALENDAR_FEATURES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT store_id, dept_id, week_date, {CALENDAR_SQL_COLUMNS} FROM clean
"""

_W = "PARTITION BY store_id, dept_id ORDER BY week_date"

LAG_COLUMNS_SQL = ",\n".join(f"lag(weekly_sales, {n}) OVER ({_W}) AS lag_{n}" for n in LAGS)

ROLLING_COLUMNS_SQL = ",\n".join(
    f"avg(weekly_sales) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_mean_{n},\n"
    f"coalesce(stddev_samp(weekly_sales) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING), 0) "
    f"AS roll_std_{n},\n"
    f"min(weekly_sales) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_min_{n},\n"
    f"max(weekly_sales) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS roll_max_{n}"
    for n in ROLL_WINDOWS)

_CUR = f"last_value(weekly_sales IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
PCT_COLUMNS_SQL = ",\n".join(
    f"CASE WHEN ({_CUR}) IS NULL OR (last_value(weekly_sales IGNORE NULLS) OVER ({_W} ROWS BETWEEN "
    f"UNBOUNDED PRECEDING AND {n} PRECEDING)) IS NULL THEN 0.0 "
    f"WHEN ({_CUR}) = 0 AND (last_value(weekly_sales IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED "
    f"PRECEDING AND {n} PRECEDING)) = 0 THEN 0.0 "
    f"WHEN (last_value(weekly_sales IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND {n} "
    f"PRECEDING)) = 0 THEN NULL "
    f"ELSE ({_CUR}) / (last_value(weekly_sales IGNORE NULLS) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING "
    f"AND {n} PRECEDING)) - 1 END AS pct_change_{n}"
    for n in PCT_PERIODS)


def _ema_recursion(a: float) -> str:
    return (f"CASE WHEN b.x IS NULL THEN r.e{{s}} WHEN r.e{{s}} IS NULL THEN b.x "
            f"ELSE (pow(1 - {a}, r.g{{s}} + 1) * r.e{{s}} + {a} * b.x) / (pow(1 - {a}, r.g{{s}} + 1) + {a}) END")


# Exact EMA by full recursion over each series (no frame truncation).
EMA_TEMPLATE_SQL = """
ema_base AS (SELECT store_id, dept_id, week_date, row_number() OVER (PARTITION BY store_id, dept_id
             ORDER BY week_date) AS pos, lag(weekly_sales) OVER (PARTITION BY store_id, dept_id
             ORDER BY week_date) AS x FROM {source}),
ema_rec AS (
  SELECT store_id, dept_id, pos, week_date, x AS e4, 0 AS g4, x AS e12, 0 AS g12 FROM ema_base WHERE pos = 1
  UNION ALL
  SELECT b.store_id, b.dept_id, b.pos, b.week_date,
    """ + _ema_recursion(0.4).format(s=4) + """,
    CASE WHEN b.x IS NULL AND r.e4 IS NOT NULL THEN r.g4 + 1 ELSE 0 END,
    """ + _ema_recursion(2.0 / 13.0).format(s=12) + """,
    CASE WHEN b.x IS NULL AND r.e12 IS NOT NULL THEN r.g12 + 1 ELSE 0 END
  FROM ema_rec r JOIN ema_base b ON b.store_id = r.store_id AND b.dept_id = r.dept_id AND b.pos = r.pos + 1)
"""

LAG_FEATURES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT store_id, dept_id, week_date, {LAG_COLUMNS_SQL} FROM clean"
ROLLING_WINDOW_STATS_SQL = (f"WITH {CLEAN_SALES_CTE} SELECT store_id, dept_id, week_date, {ROLLING_COLUMNS_SQL} "
                            f"FROM clean")
PCT_CHANGE_FEATURES_SQL = (f"WITH {CLEAN_SALES_CTE} SELECT store_id, dept_id, week_date, {PCT_COLUMNS_SQL} "
                           f"FROM clean")
EMA_FEATURES_SQL = (f"WITH RECURSIVE {CLEAN_SALES_CTE}, {EMA_TEMPLATE_SQL.format(source='clean')} "
                    f"SELECT store_id, dept_id, week_date, e4 AS ema_4, e12 AS ema_12 FROM ema_rec")

WINDOW_FEATURES_SQL_COLUMNS = f"{LAG_COLUMNS_SQL},\n{ROLLING_COLUMNS_SQL},\n{PCT_COLUMNS_SQL}"

ENRICH_WEEKLY_SALES_SQL = f"""
WITH {CLEAN_SALES_CTE}, cov AS ({ingest.CLEAN_STORE_FEATURES_SQL}),
types AS (SELECT store_type, (row_number() OVER (ORDER BY store_type) - 1)::INT AS type_encoded
          FROM (SELECT DISTINCT store_type FROM stores)),
dim AS (SELECT store_id, stores.store_type, store_size, type_encoded FROM stores JOIN types USING (store_type))
SELECT clean.store_id, dept_id, clean.week_date, weekly_sales, clean.is_holiday::INT AS is_holiday_x,
       temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi, unemployment,
       cov.is_holiday AS is_holiday_y, store_type, store_size, type_encoded,
       {CALENDAR_SQL_COLUMNS.replace('week_date', 'clean.week_date')}
FROM clean LEFT JOIN cov ON clean.store_id = cov.store_id AND clean.week_date = cov.week_date
LEFT JOIN dim ON clean.store_id = dim.store_id
"""

SERIES_FEATURE_TABLE_SQL = f"""
WITH RECURSIVE enriched AS ({ENRICH_WEEKLY_SALES_SQL}),
{EMA_TEMPLATE_SQL.format(source='enriched')},
feat AS (SELECT enriched.*, {WINDOW_FEATURES_SQL_COLUMNS} FROM enriched)
SELECT feat.*, ema_rec.e4 AS ema_4, ema_rec.e12 AS ema_12
FROM feat JOIN ema_rec USING (store_id, dept_id, week_date)
WHERE {' AND '.join(f'lag_{n} IS NOT NULL' for n in LAGS)}
"""

GLOBAL_TRAINING_MATRIX_SQL = f"""
WITH RECURSIVE {CLEAN_SALES_CTE},
u AS (SELECT store_id, dept_id, week_date, 'history' AS origin, weekly_sales FROM clean
      UNION ALL
      SELECT store_id, dept_id, week_date, 'future', NULL::DOUBLE FROM sales_to_score),
{EMA_TEMPLATE_SQL.format(source='u')},
feat AS (SELECT u.*, {WINDOW_FEATURES_SQL_COLUMNS} FROM u)
SELECT feat.*, ema_rec.e4 AS ema_4, ema_rec.e12 AS ema_12
FROM feat JOIN ema_rec USING (store_id, dept_id, week_date)
WHERE origin = 'future' OR weekly_sales IS NOT NULL
"""

SERIES_SIZES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT store_id, dept_id, count(*) AS n_rows, min(week_date) AS first_date, max(week_date) AS last_date
FROM clean GROUP BY store_id, dept_id
"""

CHOOSE_LONGEST_SERIES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT store_id, dept_id, count(*) AS n_rows FROM clean GROUP BY store_id, dept_id
ORDER BY n_rows DESC, store_id, dept_id LIMIT 1
"""

FUTURE_WEEK_DATES_SQL = f"""
WITH {CLEAN_SALES_CTE}, last AS (SELECT store_id, dept_id, max(week_date) AS d FROM clean GROUP BY ALL)
SELECT store_id, dept_id, h::INT AS horizon, (d + (7 * h)::INT)::DATE AS week_date,
       strftime(d + (7 * h)::INT, '%Y-%m-%d') AS date_text
FROM last, range(1, 13) t(h)
"""

REGULARIZE_WEEKLY_SERIES_SQL = f"""
WITH {CLEAN_SALES_CTE},
b AS (SELECT store_id, dept_id, min(week_date) AS f, max(week_date) AS l FROM clean GROUP BY ALL),
grid AS (SELECT store_id, dept_id, unnest(generate_series(f, l, INTERVAL 7 DAY))::DATE AS week_date FROM b)
SELECT grid.store_id, grid.dept_id, grid.week_date, clean.weekly_sales, clean.store_id IS NOT NULL AS observed
FROM grid LEFT JOIN clean USING (store_id, dept_id, week_date)
"""

INTERPOLATE_WEEKLY_SERIES_SQL = f"""
WITH reg AS ({REGULARIZE_WEEKLY_SERIES_SQL}),
p AS (SELECT *, epoch(week_date) / 604800.0 AS pos FROM reg),
n AS (SELECT *,
  last_value(CASE WHEN weekly_sales IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY store_id, dept_id
    ORDER BY week_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
  last_value(weekly_sales IGNORE NULLS) OVER (PARTITION BY store_id, dept_id
    ORDER BY week_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
  first_value(CASE WHEN weekly_sales IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY store_id, dept_id
    ORDER BY week_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
  first_value(weekly_sales IGNORE NULLS) OVER (PARTITION BY store_id, dept_id
    ORDER BY week_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM p)
SELECT store_id, dept_id, week_date,
  CASE WHEN weekly_sales IS NOT NULL THEN weekly_sales WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
       ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS weekly_sales
FROM n
"""

SEASONAL_DECOMPOSITION_SQL = f"""
WITH i AS ({INTERPOLATE_WEEKLY_SERIES_SQL}),
s1 AS (SELECT *, row_number() OVER (PARTITION BY store_id, dept_id ORDER BY week_date) - 1 AS pos,
         count(*) OVER (PARTITION BY store_id, dept_id) AS m,
         count(*) FILTER (WHERE weekly_sales IS NULL) OVER (PARTITION BY store_id, dept_id) AS nulls,
         (sum(weekly_sales) OVER (PARTITION BY store_id, dept_id ORDER BY week_date
            ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
          - 0.5 * (lag(weekly_sales, 26) OVER (PARTITION BY store_id, dept_id ORDER BY week_date)
                   + lead(weekly_sales, 26) OVER (PARTITION BY store_id, dept_id ORDER BY week_date))) / 52 AS c
       FROM i),
s2 AS (SELECT *, CASE WHEN pos >= 26 AND pos <= m - 27 THEN c END AS tc FROM s1),
s3 AS (SELECT *,
  regr_slope(CASE WHEN pos >= 26 AND pos < least(78, m - 27) THEN tc END,
             CASE WHEN pos >= 26 AND pos < least(78, m - 27) THEN pos END) OVER (PARTITION BY store_id, dept_id) AS hs,
  regr_intercept(CASE WHEN pos >= 26 AND pos < least(78, m - 27) THEN tc END,
             CASE WHEN pos >= 26 AND pos < least(78, m - 27) THEN pos END) OVER (PARTITION BY store_id, dept_id) AS hi,
  regr_slope(CASE WHEN pos >= greatest(26, m - 79) AND pos < m - 27 THEN tc END,
             CASE WHEN pos >= greatest(26, m - 79) AND pos < m - 27 THEN pos END)
             OVER (PARTITION BY store_id, dept_id) AS tsl,
  regr_intercept(CASE WHEN pos >= greatest(26, m - 79) AND pos < m - 27 THEN tc END,
             CASE WHEN pos >= greatest(26, m - 79) AND pos < m - 27 THEN pos END)
             OVER (PARTITION BY store_id, dept_id) AS ti
  FROM s2),
s4 AS (SELECT *, CASE WHEN nulls = 0 AND m >= 104 THEN
          CASE WHEN tc IS NOT NULL THEN tc WHEN pos < 26 THEN hi + hs * pos ELSE ti + tsl * pos END END AS trend,
          pos % 52 AS phase FROM s3),
s5 AS (SELECT *, avg(weekly_sales - trend) OVER (PARTITION BY store_id, dept_id, phase) AS pm,
              count(*) OVER (PARTITION BY store_id, dept_id, phase) AS pc FROM s4),
s6 AS (SELECT *, sum(pm / pc) OVER (PARTITION BY store_id, dept_id) / 52 AS centre FROM s5)
SELECT store_id, dept_id, week_date, weekly_sales AS observed, trend,
       CASE WHEN nulls = 0 AND m >= 104 THEN pm - centre END AS seasonal,
       weekly_sales - trend - (CASE WHEN nulls = 0 AND m >= 104 THEN pm - centre END) AS resid
FROM s6
"""

_MODEL_ROWS_CTE = f"mrows AS (SELECT store_id, dept_id, week_date FROM ({SERIES_FEATURE_TABLE_SQL}))"

TIME_SERIES_FOLDS_SQL = f"""
WITH {_MODEL_ROWS_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY store_id, dept_id ORDER BY week_date) AS pos,
             count(*) OVER (PARTITION BY store_id, dept_id) AS n FROM mrows),
f AS (SELECT p.*, fold, n // 6 AS b FROM p, range(1, 6) t(fold))
SELECT store_id, dept_id, fold::INT AS fold, week_date,
       CASE WHEN pos <= n - (6 - fold) * b THEN 'train' ELSE 'valid' END AS role
FROM f WHERE b > 0 AND pos <= n - (5 - fold) * b
"""

CHRONOLOGICAL_HOLDOUT_SQL = f"""
WITH {_MODEL_ROWS_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY store_id, dept_id ORDER BY week_date) AS pos,
             count(*) OVER (PARTITION BY store_id, dept_id) AS n FROM mrows)
SELECT store_id, dept_id, week_date, CASE WHEN pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS role FROM p
"""

NAIVE_FORECAST_ERRORS_SQL = f"""
WITH {CLEAN_SALES_CTE},
p AS (SELECT store_id, dept_id, weekly_sales AS y,
             lag(weekly_sales) OVER (PARTITION BY store_id, dept_id ORDER BY week_date) AS p FROM clean),
q AS (SELECT * FROM p WHERE y IS NOT NULL AND p IS NOT NULL),
a AS (SELECT store_id, dept_id, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
             100 * avg(CASE WHEN y <> 0 THEN abs((y - p) / y) END) AS mape,
             count(*) FILTER (WHERE y = 0) AS mape_skipped, sum((y - p) * (y - p)) AS sse,
             var_pop(y) * count(*) AS sst
      FROM q GROUP BY ALL)
SELECT store_id, dept_id, n, mae, mse, sqrt(mse) AS rmse, mape, mape_skipped,
       CASE WHEN n < 2 THEN NULL WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - sse / sst END AS r2
FROM a
"""
