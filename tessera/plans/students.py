"""Exam-score regression jobs: linear and quadratic least squares on study hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import splits
from tessera.operators.metrics import regression_metrics
from tessera.operators.profiling import column_profile
from tessera.operators.regression import PolyFit, fit_polynomial
from tessera.sources.tables import read_table

KEY, X, Y = "student_id", "study_hours", "exam_scores"
SEED = 42


def complete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students with both study hours and an exam score; outlying hours are kept."""
    return (read_table(spark, data_dir, "student_scores")
            .where(F.col(X).isNotNull() & F.col(Y).isNotNull()).select(KEY, X, Y))


def _fit_row(spark: SparkSession, fit: PolyFit, degree: int) -> DataFrame:
    if degree == 1:
        return spark.createDataFrame([(fit.n, fit.intercept, fit.coef_x)], "n bigint, intercept double, slope double")
    return spark.createDataFrame([(fit.n, fit.intercept, fit.coef_x, fit.coef_x2)],
                                 "n bigint, intercept double, coef_x double, coef_x2 double")


def student_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of exam score on study hours over all complete rows."""
    return _fit_row(spark, fit_polynomial(complete_students(spark, data_dir), X, Y, 1), 1)


def student_quadratic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares quadratic of exam score on study hours over all complete rows."""
    return _fit_row(spark, fit_polynomial(complete_students(spark, data_dir), X, Y, 2), 2)


def student_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's score beside the linear and quadratic in-sample predictions."""
    rows = complete_students(spark, data_dir)
    line, quad = fit_polynomial(rows, X, Y, 1), fit_polynomial(rows, X, Y, 2)
    x = F.col(X).cast("double")
    return rows.select(KEY, X, F.col(Y).alias("actual"), line.predict(x).alias("pred_linear"),
                       quad.predict(x).alias("pred_quadratic"))


def student_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MAE, MSE, RMSE and R² of both fits."""
    scored = student_actual_vs_predicted(spark, data_dir)
    long = (scored.select(F.lit(1).alias("degree"), F.col("actual").cast("double").alias("y"),
                          F.col("pred_linear").alias("p"))
            .unionByName(scored.select(F.lit(2).alias("degree"), F.col("actual").cast("double").alias("y"),
                                       F.col("pred_quadratic").alias("p"))))
    m = regression_metrics(long, "y", "p", ["degree"], single_pair_r2=True)
    return m.select("degree", "n", "mae", "mse", "rmse", "r2")


def split_students(rows: DataFrame, seed: int = SEED) -> DataFrame:
    return splits.random_split(rows, KEY, seed=seed, test_share=0.2)


def student_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 split of complete students."""
    return split_students(complete_students(spark, data_dir)).select(KEY, "split")


def student_score_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and quadratic fits on one shared training split, scored on the test rows.

    The raw table is profiled first; the fit refuses to run when the
    measures are missing from the schema or hold no values.
    """
    raw = read_table(spark, data_dir, "student_scores", declared=False)
    profile = {r["column_name"]: r for r in column_profile("student_scores", raw).collect()}
    for col in (X, Y):
        if col not in profile or profile[col]["non_null"] == 0:
            raise ValueError(f"student_scores has no values in {col}")
    split = split_students(complete_students(spark, data_dir)).cache()
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()
    parts = []
    for degree in (1, 2):
        fit = fit_polynomial(train, X, Y, degree)
        scored = test.select(F.lit(degree).alias("degree"), F.col(Y).cast("double").alias("y"),
                             fit.predict(F.col(X).cast("double")).alias("p"))
        m = regression_metrics(scored, "y", "p", ["degree"])
        parts.append(m.select("degree", F.lit(n_train).cast("bigint").alias("train_rows"),
                              F.lit(n_test).cast("bigint").alias("test_rows"),
                              F.lit(fit.intercept).cast("double").alias("intercept"),
                              F.lit(fit.coef_x).cast("double").alias("coef_x"),
                              F.lit(fit.coef_x2).cast("double").alias("coef_x2"), "mae", "mse", "rmse", "r2"))
    return parts[0].unionByName(parts[1])


_COMPLETE = "s AS (SELECT student_id, study_hours AS x, exam_scores AS y FROM student_scores " \
            "WHERE study_hours IS NOT NULL AND exam_scores IS NOT NULL)"

STUDENT_LINEAR_FIT_SQL = f"""
WITH {_COMPLETE}
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM s
"""

_QUAD = f"""{_COMPLETE},
m AS (SELECT avg(x) AS m, count(*) AS n, count(DISTINCT x) AS k FROM s),
z AS (SELECT sum(x - m) AS s1, sum((x - m) ^ 2) AS s2, sum((x - m) ^ 3) AS s3, sum((x - m) ^ 4) AS s4,
             sum(y) AS t0, sum((x - m) * y) AS t1, sum((x - m) ^ 2 * y) AS t2 FROM s, m),
d AS (SELECT *, n * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det FROM z, m),
c AS (SELECT n, m, k,
        (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det AS a,
        (n * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det AS b,
        (n * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det AS cc FROM d),
q AS (SELECT n, CASE WHEN k >= 3 THEN a - b * m + cc * m * m END AS intercept,
             CASE WHEN k >= 3 THEN b - 2 * cc * m END AS coef_x, CASE WHEN k >= 3 THEN cc END AS coef_x2 FROM c)"""

STUDENT_QUADRATIC_FIT_SQL = f"WITH {_QUAD} SELECT n, intercept, coef_x, coef_x2 FROM q"

STUDENT_ACTUAL_VS_PREDICTED_SQL = f"""
WITH {_QUAD},
l AS (SELECT regr_intercept(y, x) AS li, regr_slope(y, x) AS ls FROM s)
SELECT student_id, x AS study_hours, y AS actual, li + ls * x AS pred_linear,
       q.intercept + q.coef_x * x + q.coef_x2 * x * x AS pred_quadratic
FROM s, l, q
"""

STUDENT_FIT_METRICS_SQL = f"""
WITH p AS ({STUDENT_ACTUAL_VS_PREDICTED_SQL}),
long AS (SELECT 1 AS degree, actual::DOUBLE AS y, pred_linear AS p FROM p
         UNION ALL SELECT 2, actual::DOUBLE, pred_quadratic FROM p),
a AS (SELECT degree, count(*) AS n, avg(abs(y - p)) AS mae, avg((y - p) ^ 2) AS mse, sum((y - p) ^ 2) AS sse,
             var_pop(y) * count(*) AS sst FROM long GROUP BY degree)
SELECT degree, n, mae, mse, sqrt(mse) AS rmse,
       CASE WHEN sst = 0 THEN (CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - sse / sst END AS r2
FROM a
"""
