"""Read the declared input tables from a folder, in Parquet or CSV format."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnloom.schemas import Table
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import read_csv, replace_nan_with_null
from churnloom.storage import files


def locate(spark: SparkSession, input_dir: str, table: Table) -> str:
    """Return the path of the file or folder ``<name>.parquet``, ``<name>.csv`` or ``<name>`` in ``input_dir``.

    The setting ``spark.churnloom.table.<name>`` overrides the name, or the whole path if it contains a slash.
    """
    override = spark.conf.get(f"spark.churnloom.table.{table.name}", None)
    names = (
        [override.rstrip("/")]
        if override
        else [f"{table.name}{suffix}" for suffix in (".parquet", ".csv", "")]
    )
    candidates = [
        name if "/" in name else f"{input_dir.rstrip('/')}/{name}" for name in names
    ]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"Table {table.name} is at none of {', '.join(candidates)}")


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a CSV file or a folder of CSV files, as opposed to Parquet."""
    if path.endswith(".parquet"):
        return False
    return ".csv" in path.rpartition("/")[2] or bool(
        files.glob_sizes(spark, path, "*.{csv,csv.*}")
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet file or folder. An empty folder may be neither Parquet nor CSV."""
    return path.endswith(".parquet") or bool(files.glob_sizes(spark, path, "*.parquet"))


def read_table(
    spark: SparkSession, input_dir: str, table: Table, keep_nan: bool = False
) -> DataFrame:
    """Read a table and conform it to its declared schema. NaN becomes null unless ``keep_nan`` is set."""
    path = locate(spark, input_dir, table)
    if is_csv(spark, path):
        alias_types = {
            alias: table.types[name] for name, alias in table.aliases.items()
        }
        raw_df = read_csv(spark, path, {**table.types, **alias_types})
    else:
        raw_df = spark.read.parquet(path)
    df = conform_to_schema(raw_df, table)
    return df if keep_nan else replace_nan_with_null(df)


def read_tables(
    spark: SparkSession, input_dir: str, *tables: Table, keep_nan: bool = False
) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark,
        [partial(read_table, spark, input_dir, table, keep_nan) for table in tables],
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select a table's columns by name or alias and cast them. Raise on missing columns instead of filling nulls."""
    input_columns = set(df.columns)
    source_columns = {
        name: name if name in input_columns else table.aliases.get(name)
        for name in table.types
    }
    missing_columns = [
        name for name, source in source_columns.items() if source not in input_columns
    ]
    if missing_columns:
        raise ValueError(
            f"Table {table.name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({source_columns[name]} AS {dtype}) AS {name}"
            for name, dtype in table.types.items()
        )
    )
