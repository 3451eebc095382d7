import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.plans import sales
from tests.helpers import assert_matches_sql

KEY = ["store_id", "dept_id", "week_date"]
SERIES = ["store_id", "dept_id"]


def _series(spark, values, store=1, start=dt.date(2021, 1, 1)):
    rows = [(store, 1, start + dt.timedelta(days=7 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_id long, dept_id int, week_date date, weekly_sales double")


@pytest.mark.parametrize("name", [
    "calendar_features", "lag_features", "rolling_window_stats", "pct_change_features", "ema_features",
    "series_sizes", "choose_longest_series", "future_week_dates", "regularize_weekly_series",
    "interpolate_weekly_series", "naive_forecast_errors",
])
def test_sales_queries_match_sql(spark, odd_dir, name):
    key = {"series_sizes": SERIES, "choose_longest_series": SERIES, "naive_forecast_errors": SERIES,
           "future_week_dates": SERIES + ["horizon"]}.get(name, KEY)
    df = getattr(sales, name)(spark, odd_dir)
    assert_matches_sql(df, getattr(sales, name.upper() + "_SQL"), odd_dir, key)


@pytest.mark.parametrize("name", [
    "enrich_weekly_sales", "global_training_matrix", "seasonal_decomposition", "time_series_folds",
    "chronological_holdout",
])
def test_modelling_tables_match_sql(spark, sf_mid, name):
    key = KEY + (["fold"] if name == "time_series_folds" else [])
    df = getattr(sales, name)(spark, sf_mid)
    assert_matches_sql(df, getattr(sales, name.upper() + "_SQL"), sf_mid, key)


def test_series_feature_table_matches_sql(spark, sf_mid):
    df = sales.series_feature_table(spark, sf_mid)
    assert_matches_sql(df, sales.SERIES_FEATURE_TABLE_SQL, sf_mid, KEY)
