"""Raw table schemas and readers.

Tables are read with declared schemas, so a file whose columns drift fails at
the scan instead of flowing on with inferred types. Parquet scans prune
columns and push filters down by themselves; nothing here reads eagerly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_path

WEEKLY_SALES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("dept_id", T.IntegerType()),
    T.StructField("week_date", T.DateType()),
    T.StructField("weekly_sales", T.DoubleType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SALES_TO_SCORE_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("dept_id", T.IntegerType()),
    T.StructField("week_date", T.DateType()),
    T.StructField("is_holiday", T.BooleanType()),
])

STORE_FEATURES_SCHEMA = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("week_date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        "temperature", "fuel_price", "markdown1", "markdown2", "markdown3", "markdown4",
        "markdown5", "cpi", "unemployment")]
    + [T.StructField("is_holiday", T.BooleanType())]
)

STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("store_size", T.IntegerType()),
])

LOAN_APPLICATIONS_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("applied_at", T.TimestampNTZType()),
    T.StructField("dependents", T.IntegerType()),
    T.StructField("education", T.StringType()),
    T.StructField("self_employed", T.StringType()),
    T.StructField("annual_income", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("loan_term", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("residential_assets", T.DoubleType()),
    T.StructField("commercial_assets", T.DoubleType()),
    T.StructField("luxury_assets", T.DoubleType()),
    T.StructField("bank_assets", T.DoubleType()),
    T.StructField("loan_status", T.StringType()),
])

STUDENT_SCORES_SCHEMA = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("study_hours", T.DoubleType()),
    T.StructField("exam_scores", T.IntegerType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "stores": STORES_SCHEMA,
    "store_features": STORE_FEATURES_SCHEMA,
    "weekly_sales": WEEKLY_SALES_SCHEMA,
    "sales_to_score": SALES_TO_SCORE_SCHEMA,
    "loan_applications": LOAN_APPLICATIONS_SCHEMA,
    "student_scores": STUDENT_SCORES_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table of ``data_dir`` as Parquet, with its declared schema when known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def files_state(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """A checksum of the names, sizes and times of the files behind ``tables``; it changes when they do."""
    sums = []
    for table in tables:
        files = spark.read.parquet(table_path(data_dir, table)).select(F.xxhash64(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")).distinct()
        sums.append(files.select(F.sum(F.col("file").cast("decimal(20,0)"))).first()[0])
    return hashlib.sha256(repr((data_dir, sums)).encode()).hexdigest()[:16]


def kept_table(spark: SparkSession, data_dir: str, name: str, tables: Iterable[str], build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` returns, written to the shared checkpoint folder once for each state of ``tables`` and read from there."""
    path = checkpoint_path(spark, f"{name}-{files_state(spark, data_dir, tables)}")
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        build().write.parquet(path)
        return spark.read.parquet(path)


# Text as other CSV tools write and read it: fields in double quotes where needed, quotes inside doubled, missing
# values as NA. With a fixed line separator, line breaks inside fields stay as they are.
CSV_FORMAT = {"header": True, "nullValue": "NA", "quote": '"', "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
ROWS_IN_CSV_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headed CSV files with a declared schema; ``NA`` and empty fields are null in every column.

    Text keeps its spaces, quotes and line breaks. As a line break may lie inside
    a field, each file is read by one task. A field that doesn't fit its type fails the read.
    """
    read = spark.read.options(**CSV_FORMAT, multiLine=True, mode="FAILFAST", emptyValue="NA").schema(schema).csv(path)
    return read.select(*[F.when(F.col(f"`{f.name}`") != "NA", F.col(f"`{f.name}`")).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in read.schema])


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` to a new folder of headed CSV files that ``read_csv`` reads back unchanged.

    Nulls are written as ``NA``; so is empty text, which therefore comes back
    as null. With ``order_by``, rows are in that order within files and
    from file to file; the sort is a range-partitioned shuffle, so no task holds the
    whole output. Files have a bounded number of rows.
    """
    rows = df.orderBy(*order_by) if order_by else df
    rows.write.options(**CSV_FORMAT, emptyValue="NA", maxRecordsPerFile=ROWS_IN_CSV_FILE).csv(path)
