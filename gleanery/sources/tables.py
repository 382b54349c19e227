"""Parquet readers and helpers for conforming DataFrames to a declared schema."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from gleanery.sources.folders import Folder

# Below this size, shuffling the input is cheaper than counting its non-empty partitions.
_TINY_BYTES = 32 * 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_parquet(spark: SparkSession, path: str, *, spread: bool = False) -> DataFrame:
    """Read Parquet from a local or distributed path.

    Set ``spread`` before expensive per-row work. Input with too few row groups to use the available
    cores is then repartitioned, after filter pushdown and column pruning. Input that already has
    enough parallelism is not shuffled.
    """
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and _needs_repartition(df, Folder(spark, path), num_cores):
        return df.repartition(num_cores)
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``, either a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), spread=spread)


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Cast ``rows`` to ``schema``, dropping extra columns and filling missing ones with nulls."""
    input_cols = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in input_cols else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in _declared_columns(schema)
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def create_single_row_df(spark: SparkSession, **values: str | int) -> DataFrame:
    return spark.sql("VALUES (0)").select(
        *(lit(v).alias(name) for name, v in values.items())
    )


def _needs_repartition(rows: DataFrame, folder: Folder, num_cores: int) -> bool:
    if not folder.exists() or (size := folder.size()) >= num_cores * _ROW_GROUP_BYTES:
        return False
    return (
        size < _TINY_BYTES
        or rows.select(spark_partition_id()).distinct().count() <= num_cores / 2
    )


@cache
def _declared_columns(schema: str) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
