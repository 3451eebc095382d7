"""Table profiling: shapes, per-column types and missing counts, approximate medians.

Each table is profiled in one aggregate pass, whatever its width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _present(field_: T.StructField) -> Column:
    c = F.col(f"`{field_.name}`")
    if isinstance(field_.dataType, (T.FloatType, T.DoubleType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def table_shape(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                  F.lit(len(df.columns)).alias("n_columns"))


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Position, type name, non-null and missing counts (NaN counts as missing) per column."""
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(_present(f)).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_c{i}").alias("non_null"), (F.col("_rows") - F.col(f"_c{i}")).alias("missing"))
               for i, f in enumerate(fields)]
    return stats.select(F.lit(name).alias("table_name"), F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.column_name", "e.position", "e.data_type", "e.non_null", "e.missing")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_medians(name: str, df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact non-null count and approximate median per column.

    ``percentile_approx`` keeps a bounded sketch per partition, so the rank
    error is at most ``n / accuracy`` at any data size.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("n"),
                        F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias("approx_median"))
               for c in columns]
    return df.agg(F.array(*entries).alias("a")).select(
        F.lit(name).alias("table_name"), F.explode("a").alias("e")).select(
        "table_name", "e.column_name", "e.n", "e.approx_median")


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    shapes = union_all([table_shape(n, df) for n, df in tables.items()])
    profiles = union_all([column_profile(n, df) for n, df in tables.items()])
    return shapes, profiles
