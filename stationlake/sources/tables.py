"""Readers for source tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stationlake.errors import DataQualityError
from stationlake.session import apply_defaults
from stationlake.sources.schemas import SCHEMAS


def table_path(data_dir: str | None, table_name: str) -> str:
    """Return the path of a source table."""
    if data_dir is None:
        raise ValueError(
            f"give a data folder, or a path for the input that stands in for {table_name}"
        )
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the table's declared schema. Columns missing from the files are null."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one source table."""
    return read_parquet(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several source tables."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def is_parquet(path: str) -> bool:
    """Return whether the path has a Parquet extension, for inputs that may also be CSV or JSON."""
    return path.rstrip("/").endswith(".parquet")


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``DataQualityError`` if the input is missing any required column."""
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise DataQualityError(f"{source} lacks required columns: {', '.join(missing)}")
