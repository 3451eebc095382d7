"""Cleaning of the raw feeds into keyed, deduplicated tables.

Each cleaner returns the clean rows and a quarantine of rejected rows with a
reason. Deduplication is one hash aggregate on the table key with a partial
(map-side) step, so repeated and restated rows collapse before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

SALES_KEY = ["store_id", "dept_id", "week_date"]
RATING_KEY = ["user_id", "movie_id"]
MARKDOWN_COLUMNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
COVARIATE_MEDIAN_COLUMNS = ["temperature", "fuel_price", "cpi", "unemployment"]

# Accepted spellings of a covariate week date, tried in this order.
COVARIATE_DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "MMM dd yyyy"]

# Decision vocabularies tried in order; in each pair the first word is the positive class.
LABEL_VOCABULARIES = [("y", "n"), ("yes", "no"), ("approve", "reject"), ("approved", "not approved")]

# Valid ratings: 0.5 to 5.0 in steps of one half.
VALID_RATINGS = [i / 2 for i in range(1, 11)]

# Most distinct decisions a label column may have before it is treated as free text.
MAX_LABELS = 10_000


@dataclass
class Cleaned:
    """Clean rows and quarantined rows (with a ``reason`` column)."""

    clean: DataFrame
    quarantine: DataFrame

    def write(self, clean_path: str, quarantine_path: str, partition_by: list[str] | None = None) -> None:
        writer = self.clean.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(clean_path)
        self.quarantine.write.mode("overwrite").parquet(quarantine_path)


def _split_by_reason(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- weekly sales

def sales_rejection_reason() -> Column:
    """Why a raw sales row is unusable, or null when it is valid."""
    return (F.when(F.col("dept_id").isNull(), F.lit("null dept_id"))
            .when(F.col("week_date").isNull(), F.lit("null week_date"))
            .when(F.dayofweek("week_date") != 6, F.lit("week_date is not a Friday")))


def latest_version(df: DataFrame, key: list[str], version: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version`` value.

    One hash aggregate of ``max_by`` per column (a null value of the winning
    row is kept): partial aggregation combines copies map-side, and no sort
    or window is needed. Rows equal in key and version must be identical.
    """
    others = [c for c in df.columns if c not in key and c != version]
    return (df.groupBy(*key)
            .agg(*[F.max_by(F.col(c), F.col(version)).alias(c) for c in others], F.max(version).alias(version))
            .select(*df.columns))


def sales_valid() -> Column:
    """A plain predicate for valid sales rows, so null checks reach the Parquet scan."""
    return F.col("dept_id").isNotNull() & F.col("week_date").isNotNull() & (F.dayofweek("week_date") == 6)


def clean_weekly_sales(raw: DataFrame, series_keys: list[str] | None = ("store_id", "dept_id")) -> Cleaned:
    """Validate raw sales rows and keep the latest loaded version per store-department-week.

    Valid rows are hash-partitioned by series before deduplication; that
    partitioning also satisfies the per-series windows and aggregates that
    follow, so the whole chain needs one shuffle.
    """
    _, quarantine = _split_by_reason(raw, sales_rejection_reason())
    valid = raw.where(sales_valid())
    if series_keys:
        valid = valid.repartition(*series_keys)
    clean = latest_version(valid, SALES_KEY, "loaded_at").select(*raw.columns)
    return Cleaned(clean, quarantine)


def load_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales history: valid rows, latest loaded version per store, department and week."""
    return clean_weekly_sales(read_table(spark, data_dir, "weekly_sales")).clean


CLEAN_WEEKLY_SALES_SQL = """
SELECT store_id, dept_id, week_date, weekly_sales, is_holiday, loaded_at
FROM weekly_sales
WHERE dept_id IS NOT NULL AND week_date IS NOT NULL AND isodow(week_date) = 5
QUALIFY row_number() OVER (PARTITION BY store_id, dept_id, week_date ORDER BY loaded_at DESC) = 1
"""


# ------------------------------------------------------------- store features

def parse_covariate_date(col: Column) -> Column:
    """Parse a week date written in any of the accepted formats; null when none fits."""
    text = F.trim(col)
    return F.coalesce(*[F.call_function("try_to_date", text, F.lit(fmt)) for fmt in COVARIATE_DATE_FORMATS])


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values, in one aggregate.

    The median of an even count is the mean of the two middle values.
    """
    row = df.agg(*[F.median(c).alias(c) for c in columns]).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def fill_values(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Replace nulls with a fitted value per column; a null fitted value leaves nulls alone."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items() if v is not None})


def parse_store_features(raw: DataFrame) -> Cleaned:
    """Parse dates and keep one row per store and week, before any filling."""
    parsed = raw.withColumn("_parsed", parse_covariate_date(F.col("week_date")))
    good, quarantine = _split_by_reason(
        parsed, F.when(F.col("_parsed").isNull(), F.lit("unparseable week_date")))
    measures = [c for c in raw.columns if c not in ("store_id", "week_date")]
    one_per_week = (good.groupBy("store_id", F.col("_parsed").alias("week_date"))
                    .agg(F.min_by(F.struct(*measures), F.col("week_date")).alias("_row"))
                    .select("store_id", "week_date", *[F.col(f"_row.{c}").alias(c) for c in measures]))
    return Cleaned(one_per_week, quarantine.drop("_parsed"))


def clean_store_features(raw: DataFrame) -> Cleaned:
    """Clean covariates: markdown nulls become 0, other measures take whole-table medians."""
    parsed = parse_store_features(raw)
    kept = parsed.clean
    medians = column_medians(kept, COVARIATE_MEDIAN_COLUMNS)
    clean = (fill_values(kept.fillna(0.0, subset=MARKDOWN_COLUMNS), medians)
             .withColumn("is_holiday", F.col("is_holiday").cast("int")))
    return Cleaned(clean, parsed.quarantine)


def load_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weekly store covariates, one row per store and week."""
    return clean_store_features(read_table(spark, data_dir, "store_features")).clean


PARSED_STORE_FEATURES_SQL = """
SELECT store_id, d AS week_date, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4,
       markdown5, cpi, unemployment, is_holiday
FROM (SELECT *, coalesce(try_strptime(trim(week_date), '%Y-%m-%d'), try_strptime(trim(week_date), '%m/%d/%Y'),
                         try_strptime(trim(week_date), '%b %d %Y'))::DATE AS d
      FROM store_features)
WHERE d IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, d ORDER BY week_date) = 1
"""

CLEAN_STORE_FEATURES_SQL = f"""
WITH parsed AS ({PARSED_STORE_FEATURES_SQL}),
med AS (SELECT median(temperature) AS mt, median(fuel_price) AS mf, median(cpi) AS mc,
               median(unemployment) AS mu FROM parsed)
SELECT store_id, week_date, coalesce(temperature, mt) AS temperature, coalesce(fuel_price, mf) AS fuel_price,
       coalesce(markdown1, 0.0) AS markdown1, coalesce(markdown2, 0.0) AS markdown2,
       coalesce(markdown3, 0.0) AS markdown3, coalesce(markdown4, 0.0) AS markdown4,
       coalesce(markdown5, 0.0) AS markdown5, coalesce(cpi, mc) AS cpi,
       coalesce(unemployment, mu) AS unemployment, is_holiday::INT AS is_holiday
FROM parsed, med
"""


# ---------------------------------------------------------- loan applications

def normalize_text(col: Column) -> Column:
    """Strip surrounding white space (spaces, tabs, newlines) and lower-case."""
    return F.lower(F.regexp_replace(col.cast("string"), r"^\s+|\s+$", ""))


def label_dictionary(df: DataFrame, text_col: str = "label_text",
                     order_cols: tuple[str, ...] = ("applied_at", "loan_id")) -> DataFrame:
    """Distinct label texts with their counts and first appearance."""
    return (df.groupBy(text_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(order_cols[0]).alias("first_seen"),
                 F.min(F.struct(*order_cols)).alias("_first")))


def label_codes(dictionary_rows: list) -> dict[str, int]:
    """Map label texts to 0/1 by vocabulary, or to first-appearance order otherwise.

    A vocabulary applies when every text belongs to it; its first word is 1.
    """
    texts = {r["label_text"] for r in dictionary_rows}
    for positive, negative in LABEL_VOCABULARIES:
        if texts <= {positive, negative}:
            return {t: (1 if t == positive else 0) for t in texts}
    ordered = sorted(dictionary_rows, key=lambda r: (r["_first"][0] is None, r["_first"][0], r["_first"][1]))
    return {r["label_text"]: i for i, r in enumerate(ordered)}


def clean_loan_applications(raw: DataFrame) -> tuple[Cleaned, dict[str, int]]:
    """One row per loan, normalised decision text and integer label; null decisions quarantined."""
    one_per_loan = raw.dropDuplicates(["loan_id"])
    with_text = one_per_loan.withColumn("label_text", normalize_text(F.col("loan_status")))
    labelled, quarantine = _split_by_reason(
        with_text, F.when(F.col("loan_status").isNull(), F.lit("null loan_status")))
    dictionary = label_dictionary(labelled).limit(MAX_LABELS + 1).collect()
    if len(dictionary) > MAX_LABELS:
        raise ValueError("the decision column has too many distinct values to be a class label")
    codes = label_codes(dictionary)
    mapping = F.create_map(*[x for t, c in sorted(codes.items()) for x in (F.lit(t), F.lit(c))]) \
        if codes else F.create_map().cast("map<string,int>")
    clean = (labelled.withColumn("label", F.element_at(mapping, F.col("label_text")).cast("int"))
             .drop("loan_status"))
    return Cleaned(clean, quarantine), codes


def load_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans: one row per loan, decision normalised into ``label_text`` and ``label``."""
    return clean_loan_applications(read_table(spark, data_dir, "loan_applications"))[0].clean


def loan_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each normalised decision maps to its label code, with counts and first appearance."""
    clean = load_loan_applications(spark, data_dir)
    return (clean.groupBy("label_text")
            .agg(F.first("label").alias("label"), F.count(F.lit(1)).alias("n"),
                 F.min("applied_at").alias("first_seen"))
            .select("label_text", "label", "n", "first_seen"))


LOAN_COLUMNS = ("loan_id, applied_at, dependents, education, self_employed, annual_income, loan_amount, "
                "loan_term, credit_score, residential_assets, commercial_assets, luxury_assets, bank_assets")

CLEAN_LOANS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loan_applications WHERE loan_status IS NOT NULL),
t AS (SELECT *, lower(regexp_replace(loan_status, '^\\s+|\\s+$', '', 'g')) AS label_text FROM d),
texts AS (SELECT label_text, min((applied_at, loan_id)) AS first FROM t GROUP BY 1),
vocab AS (
  SELECT CASE
    WHEN bool_and(label_text IN ('y', 'n')) THEN 1
    WHEN bool_and(label_text IN ('yes', 'no')) THEN 2
    WHEN bool_and(label_text IN ('approve', 'reject')) THEN 3
    WHEN bool_and(label_text IN ('approved', 'not approved')) THEN 4 END AS v FROM texts),
codes AS (
  SELECT label_text, CASE
    WHEN v IS NOT NULL THEN (label_text IN ('y', 'yes', 'approve', 'approved'))::INT
    ELSE (row_number() OVER (ORDER BY first) - 1)::INT END AS label
  FROM texts, vocab)
SELECT {LOAN_COLUMNS}, t.label_text, codes.label
FROM t JOIN codes USING (label_text)
"""


# -------------------------------------------------------------------- ratings

def rating_rejection_reason() -> Column:
    return (F.when(F.col("rating").isNull(), F.lit("null rating"))
            .when(~F.col("rating").isin(VALID_RATINGS), F.lit("rating out of range")))


def clean_ratings(raw: DataFrame) -> Cleaned:
    """Valid ratings only, each user's latest rating of each movie."""
    _, quarantine = _split_by_reason(raw, rating_rejection_reason())
    valid = raw.where(F.col("rating").isNotNull() & F.col("rating").isin(VALID_RATINGS))
    clean = latest_version(valid, RATING_KEY, "rated_at").select(*raw.columns)
    return Cleaned(clean, quarantine)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings keyed by user and movie."""
    return clean_ratings(read_table(spark, data_dir, "ratings")).clean


def uncatalogued_ratings(clean: DataFrame, movies: DataFrame) -> DataFrame:
    """Clean ratings whose movie is missing from the catalogue."""
    return clean.join(movies.select("movie_id"), "movie_id", "left_anti")


CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at
FROM ratings
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC) = 1
"""
