"""Reading the collection tables: one table, the whole run history, one run, CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bgmart import schemas


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data root (`{root}/{name}.parquet`)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds a path, which can be any that Spark can open, and the path as its methods take it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    system, found = hadoop_path(spark, path)
    return system.exists(found)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A collection table by name, with its declared schema when it has one.

    Columns are resolved by name, so batches missing a column read it as null.
    """
    path = table_path(root, name)
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_all_runs(spark: SparkSession, path: str, schema: T.StructType = schemas.GUARANTEES) -> DataFrame:
    """Every stored run of a table unioned by column name.

    Parquet columns are matched by name against `schema`, so a run that lacks a
    column gives nulls there, and an absent location gives an empty table with
    the schema. Rows are not deduplicated. Of a collection with commits, only
    committed rows are read.
    """
    from bgmart.sources.runs import read_run_table

    root, table = path.rstrip("/").rsplit("/", 1)
    return read_run_table(spark, root, table, schema=schema)


def read_run(guarantees: DataFrame, run_id: int | None = None) -> DataFrame:
    """Rows of one run, by default the greatest run_id present.

    The default is a scalar subquery, so the plan stays lazy and a table
    partitioned by run_id is pruned to the one run.
    """
    if run_id is None:
        target = guarantees.select(F.max("run_id")).scalar()
    else:
        target = F.lit(run_id).cast("long")
    return guarantees.filter(F.col("run_id") == target)


def read_run_tables(guarantees: DataFrame, attributes: DataFrame, files: DataFrame, run_id: int | None = None):
    """One run of all three tables; the run found in guarantees is used for all three."""
    if run_id is None:
        target = guarantees.select(F.max("run_id")).scalar()
    else:
        target = F.lit(run_id).cast("long")
    return tuple(t.filter(F.col("run_id") == target) for t in (guarantees, attributes, files))


IDENTIFIER_COLUMNS = ("bank_inn", "pcpl_inn", "bene_inn", "ikz", "currency_from_value", "sha256")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A CSV export read back under an explicit schema.

    Identifiers (tax ids, procurement codes, hashes) are declared as strings in
    the schema, so leading zeros survive; dates and timestamps are parsed by
    the schema; a null run_id becomes 0.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if "run_id" in df.columns:
        df = df.fillna({"run_id": 0})
    return df
