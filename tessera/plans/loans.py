"""Loan approval jobs: feature roles, fitted preprocessing, splits, rule metrics.

Clean loans come from :func:`tessera.sources.ingest.clean_loan_applications`:
one row per loan with ``label_text`` and an integer ``label``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import encoding as enc
from tessera.operators import metrics as M
from tessera.operators import splits
from tessera.session import checkpoint_path
from tessera.sources import ingest
from tessera.sources.tables import read_csv, read_table, write_csv

KEY = "loan_id"
TARGET = "loan_status"
SEED = 42
ONE_HOT_CUTOFF = dt.datetime(2024, 1, 1)
CREDIT_CUTOFF = 550


def raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def feature_roles(df: DataFrame, target: str = TARGET) -> list[tuple[str, str, str]]:
    return [(f.name, f.dataType.simpleString(), enc.feature_role(f, target)) for f in df.schema]


def numeric_and_categorical(df: DataFrame) -> tuple[list[str], list[str]]:
    roles = feature_roles(df)
    return ([n for n, _, r in roles if r == "numeric"], [n for n, _, r in roles if r == "categorical"])


def loan_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan application column with its type name and modelling role, in table order."""
    roles = feature_roles(read_table(spark, data_dir, "loan_applications", declared=False))
    return spark.createDataFrame(roles, "column_name string, data_type string, role string")


def loan_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan applications as written to CSV files and read back, for exchange with tools that take only CSV."""
    loans, path = raw_loans(spark, data_dir), checkpoint_path(spark, f"loans-csv-{uuid.uuid4().hex}")
    write_csv(loans, path)
    return read_csv(spark, path, loans.schema)


def clean_loans(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, int]]:
    cleaned, codes = ingest.clean_loan_applications(raw_loans(spark, data_dir))
    return cleaned.clean, codes


def impute_loan_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and null count of every numeric loan feature."""
    loans, _ = clean_loans(spark, data_dir)
    numeric, _ = numeric_and_categorical(raw_loans(spark, data_dir))
    return enc.medians_and_missing(loans, numeric)


def impute_loan_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value and null count of every categorical loan feature."""
    loans, _ = clean_loans(spark, data_dir)
    _, categorical = numeric_and_categorical(raw_loans(spark, data_dir))
    return enc.modes_and_missing(loans, categorical)


def scale_loan_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-variance scale of every numeric loan feature after median imputation."""
    loans, _ = clean_loans(spark, data_dir)
    numeric, _ = numeric_and_categorical(raw_loans(spark, data_dir))
    medians = {r["column_name"]: r["median"] for r in enc.medians_and_missing(loans, numeric).collect()}
    return enc.unit_scales(loans, medians)


def one_hot_loan_categories(spark: SparkSession, data_dir: str, cutoff: dt.datetime = ONE_HOT_CUTOFF) -> DataFrame:
    """Indicators over categories seen before ``cutoff``, for every loan; unseen values give 0."""
    loans, _ = clean_loans(spark, data_dir)
    _, categorical = numeric_and_categorical(raw_loans(spark, data_dir))
    fitted = enc.fit_categories(loans.where(F.col("applied_at") < F.lit(cutoff)), categorical)
    return enc.one_hot_long(loans, KEY, fitted)


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights ``n / (classes * n_c)`` per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the per-class counts, one row per class.
    classes = Window.partitionBy()
    n, m = F.sum("n_rows").over(classes), F.count(F.lit(1)).over(classes)
    return counts.select(label, "n_rows", (n / (m * F.col("n_rows"))).cast("double").alias("weight"))


def loan_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the clean loan labels."""
    loans, _ = clean_loans(spark, data_dir)
    return class_weights(loans)


def loan_preprocessor(df: DataFrame, raw: DataFrame) -> enc.Preprocessor:
    numeric, categorical = numeric_and_categorical(raw)
    return enc.Preprocessor(numeric=numeric, categorical=categorical).fit(df)


def loan_preprocessed_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready vectors: imputed, scaled numeric columns, then one-hot categories."""
    loans, _ = clean_loans(spark, data_dir)
    prep = loan_preprocessor(loans, raw_loans(spark, data_dir))
    return prep.transform(loans).select(KEY, "features", "label")


def split_loans(loans: DataFrame, seed: int = SEED) -> DataFrame:
    return splits.stratified_split(loans, KEY, "label", seed=seed, test_share=0.2)


def stratified_loan_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of clean loans that keeps class shares, repeatable for the seed."""
    loans, _ = clean_loans(spark, data_dir)
    return split_loans(loans).select(KEY, "label", "split")


def stratified_loan_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five class-balanced folds of the training loans."""
    loans, _ = clean_loans(spark, data_dir)
    train = split_loans(loans).where(F.col("split") == "train")
    return splits.stratified_folds(train, KEY, "label", k=k, seed=SEED).select(KEY, "label", "fold")


def credit_rule_predictions(spark: SparkSession, data_dir: str, cutoff: int = CREDIT_CUTOFF) -> DataFrame:
    """Stand-in classifier: 'approved' at or above the credit-score cut-off, else 'rejected'."""
    loans, codes = clean_loans(spark, data_dir)
    approved, rejected = codes.get("approved"), codes.get("rejected")
    pred = F.when(F.col("credit_score") >= cutoff, F.lit(approved)).otherwise(F.lit(rejected)).cast("int")
    return loans.select(KEY, F.col("label").alias("actual"), pred.alias("predicted"))


def credit_rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the credit-score rule against the loan decisions."""
    return M.confusion_matrix(credit_rule_predictions(spark, data_dir), "actual", "predicted")


def credit_rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the credit-score rule."""
    return M.classification_report(credit_rule_confusion_matrix(spark, data_dir))


def credit_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the raw credit score as a ranking of the label."""
    loans, _ = clean_loans(spark, data_dir)
    return M.roc_auc(loans, "label", "credit_score")


def credit_score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the raw credit score against the label."""
    loans, _ = clean_loans(spark, data_dir)
    return M.roc_curve(loans, "label", "credit_score")


# ---------------------------------------------------------------- SQL checks

_CLEAN = f"c AS ({ingest.CLEAN_LOANS_SQL})"
_NUMERIC = ["dependents", "annual_income", "loan_amount", "loan_term", "credit_score", "residential_assets",
            "commercial_assets", "luxury_assets", "bank_assets"]
_CATEGORICAL = ["education", "self_employed"]

IMPUTE_LOAN_MEDIANS_SQL = f"WITH {_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{col}' AS column_name, median({col})::DOUBLE AS median, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS n_missing FROM c" for col in _NUMERIC)

IMPUTE_LOAN_MODES_SQL = f"WITH {_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{col}' AS column_name, (SELECT {col} FROM c WHERE {col} IS NOT NULL GROUP BY {col} "
    f"ORDER BY count(*) DESC, {col} LIMIT 1) AS mode, "
    f"(SELECT count(*) FROM c WHERE {col} IS NULL) AS n_missing" for col in _CATEGORICAL)

SCALE_LOAN_UNIT_VARIANCE_SQL = f"WITH {_CLEAN} " + " UNION ALL ".join(
    f"SELECT '{col}' AS column_name, CASE WHEN s = 0 THEN 1.0 ELSE s END AS scale FROM "
    f"(SELECT stddev_pop(coalesce({col}, (SELECT median({col}) FROM c))) AS s FROM c)" for col in _NUMERIC)

ONE_HOT_LOAN_CATEGORIES_SQL = f"""
WITH {_CLEAN},
cats AS ({' UNION ALL '.join(f"SELECT DISTINCT '{col}' AS column_name, {col} AS category FROM c "
                              f"WHERE applied_at < TIMESTAMP '2024-01-01' AND {col} IS NOT NULL"
                              for col in _CATEGORICAL)}),
vals AS ({' UNION ALL '.join(f"SELECT loan_id, '{col}' AS column_name, {col} AS v FROM c" for col in _CATEGORICAL)})
SELECT loan_id, vals.column_name, category, coalesce((v = category)::INT, 0) AS indicator
FROM vals JOIN cats USING (column_name)
"""

LOAN_CLASS_WEIGHTS_SQL = f"""
WITH {_CLEAN}
SELECT label, count(*) AS n_rows,
       (SELECT count(*) FROM c) / ((SELECT count(DISTINCT label) FROM c) * count(*)) AS weight
FROM c GROUP BY label
"""

LOAN_LABEL_MAPPING_SQL = f"""
WITH {_CLEAN}
SELECT label_text, any_value(label) AS label, count(*) AS n, min(applied_at) AS first_seen FROM c GROUP BY 1
"""

_RULE = f"""{_CLEAN},
codes AS (SELECT max(label) FILTER (WHERE label_text = 'approved') AS ap,
                 max(label) FILTER (WHERE label_text = 'rejected') AS rj FROM c),
r AS (SELECT label AS actual, (CASE WHEN credit_score >= 550 THEN ap ELSE rj END)::INT AS predicted FROM c, codes)"""

CREDIT_RULE_CONFUSION_MATRIX_SQL = f"""
WITH {_RULE},
l AS (SELECT actual AS x FROM r UNION SELECT predicted FROM r),
counts AS (SELECT actual, predicted, count(*) AS n FROM r GROUP BY ALL)
SELECT a.x AS actual, p.x AS predicted, coalesce(n, 0) AS n
FROM l a, l p LEFT JOIN counts ON counts.actual = a.x AND counts.predicted = p.x
WHERE a.x IS NOT NULL AND p.x IS NOT NULL
"""

CREDIT_RULE_CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CREDIT_RULE_CONFUSION_MATRIX_SQL}),
per AS (SELECT l.label,
          sum(n) FILTER (WHERE actual = l.label AND predicted = l.label) AS tp,
          sum(n) FILTER (WHERE actual = l.label) AS support,
          sum(n) FILTER (WHERE predicted = l.label) AS pred
        FROM (SELECT DISTINCT actual AS label FROM cm) l, cm GROUP BY l.label),
s AS (SELECT label, coalesce(tp / nullif(pred, 0), 0) AS p, coalesce(tp / nullif(support, 0), 0) AS r,
             support, tp FROM per),
f AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1 FROM s),
t AS (SELECT sum(support) AS total, sum(tp) / sum(support) AS acc FROM f)
SELECT label::VARCHAR AS row_name, p AS precision, r AS recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, total::BIGINT FROM t
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), (SELECT total FROM t)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f
"""

_SCORES = f"""{_CLEAN},
sc AS (SELECT credit_score::DOUBLE AS score, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label <> 1) AS neg
       FROM c WHERE credit_score IS NOT NULL GROUP BY 1)"""

CREDIT_SCORE_ROC_AUC_SQL = f"""
WITH {_SCORES},
a AS (SELECT *, coalesce(sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
          AS above FROM sc)
SELECT sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (above + pos / 2.0)) / (sum(pos) * sum(neg)) END
         AS roc_auc
FROM a
"""

CREDIT_SCORE_ROC_CURVE_SQL = f"""
WITH {_SCORES},
pts AS (SELECT NULL::DOUBLE AS threshold, 0 AS pos, 0 AS neg UNION ALL SELECT score, pos, neg FROM sc),
cum AS (SELECT *, sum(pos) OVER o AS tp, sum(neg) OVER o AS fp,
               lead(pos) OVER (ORDER BY threshold DESC NULLS FIRST) AS np,
               lead(neg) OVER (ORDER BY threshold DESC NULLS FIRST) AS nn,
               row_number() OVER (ORDER BY threshold DESC NULLS FIRST) AS i
        FROM pts WINDOW o AS (ORDER BY threshold DESC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
kept AS (SELECT * FROM cum WHERE i <= 2 OR np IS NULL OR np <> pos OR nn <> neg)
SELECT (row_number() OVER (ORDER BY threshold DESC NULLS FIRST) - 1)::INT AS point, threshold,
       fp / (SELECT sum(neg) FROM sc) AS fpr, tp / (SELECT sum(pos) FROM sc) AS tpr
FROM kept
"""
