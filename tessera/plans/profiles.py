"""Profiles of the raw input tables: shapes, column types and missing counts,
and approximate medians for imputation on very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import profiling
from tessera.plans import loans
from tessera.sources import ingest
from tessera.sources.tables import TABLE_NAMES, read_table


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight raw tables as stored (their own schemas, repeats included)."""
    return {name: read_table(spark, data_dir, name, declared=False) for name in TABLE_NAMES}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every input table."""
    return profiling.union_all([profiling.table_shape(n, df) for n, df in raw_tables(spark, data_dir).items()])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null and missing counts of every column of every input table."""
    return profiling.union_all([profiling.column_profile(n, df) for n, df in raw_tables(spark, data_dir).items()])


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of the numeric covariates (before filling) and loan features."""
    covariates = ingest.parse_store_features(read_table(spark, data_dir, "store_features")).clean
    cov_cols = [f.name for f in covariates.schema
                if isinstance(f.dataType, (T.IntegralType, T.FractionalType)) and f.name != "store_id"]
    clean_loans, _ = loans.clean_loans(spark, data_dir)
    numeric, _ = loans.numeric_and_categorical(loans.raw_loans(spark, data_dir))
    return profiling.approx_medians("store_features", covariates, cov_cols).unionByName(
        profiling.approx_medians("loan_applications", clean_loans, numeric))


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {n}))::INT AS n_columns "
    f"FROM {n}" for n in TABLE_NAMES)
