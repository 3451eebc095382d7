"""Features as seen from a distance, and the boosted model over all series."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import sales


@pytest.fixture(scope="module")
def weekly(spark):
    """Made-up sales of ten series with a yearly wave, and the last eight weeks to score."""
    rows = [(s, d, dt.date(2021, 1, 1) + dt.timedelta(7 * t), 100.0 * s + 10 * d + 20 * math.sin(t / 8) + (7 * t * s) % 5)
            for s in range(1, 6) for d in (1, 2) for t in range(80)]
    df = spark.createDataFrame(rows, "store_id long, dept_id int, week_date date, weekly_sales double").withColumn(
        "weekofyear", F.weekofyear("week_date"))
    start = F.lit(dt.date(2021, 1, 1) + dt.timedelta(7 * 72))
    return df.where(F.col("week_date") < start), df.where(F.col("week_date") >= start)


def test_files_state_follows_the_files(spark, tmp_path):
    from tessera.sources.tables import files_state
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    first = files_state(spark, str(tmp_path), ["t"])
    assert files_state(spark, str(tmp_path), ["t"]) == first
    spark.range(4).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert files_state(spark, str(tmp_path), ["t"]) != first
