"""Collection runs whose tables become visible together.

Under a collection's root, each write of a run has folders of its own:

    {table}/run_id={run}/write={write}/    the rows of one table
    _commits/{run}.{number}.{write}.{tables}    an empty file that makes the write visible

Readers take the write with the greatest number of each run, with the tables that its commit names. A job that stops before
its commit therefore shows nothing, and a replayed run replaces all tables of the earlier write at once. Writes
that were replaced or never committed stay on disk; whoever keeps the collection may delete them.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bgmart import schemas
from bgmart.sources.tables import hadoop_path, path_exists

RUN_TABLES = ("attributes", "guarantee_files", "guarantees")
TABLE_SCHEMAS = {"guarantees": schemas.GUARANTEES, "attributes": schemas.ATTRIBUTES, "guarantee_files": schemas.FILES,
                 "fetch_log": schemas.FETCH_LOG, "fetch_hours": schemas.FETCH_HOURS,
                 "datamart": schemas.KEPT_DATAMART, "datamart_ids": schemas.KEPT_IDS}
COMMITS = "_commits"


class Commit(NamedTuple):
    """One visible write of a run: its place among the run's commits, its folders' name and its tables that have rows."""

    run_id: int
    number: int
    write: str
    tables: tuple[str, ...]

    @property
    def file_name(self) -> str:
        return f"{self.run_id}.{self.number}.{self.write}.{'+'.join(self.tables)}"

    @classmethod
    def from_file_name(cls, name: str) -> "Commit":
        run_id, number, write, tables = name.split(".")
        return cls(int(run_id), int(number), write, tuple(filter(None, tables.split("+"))))


def commits(spark: SparkSession, root: str) -> dict[int, Commit]:
    """The commit that counts for each run."""
    system, folder = hadoop_path(spark, f"{root}/{COMMITS}")
    names = [status.getPath().getName() for status in system.listStatus(folder)] if system.exists(folder) else []
    return {commit.run_id: commit for commit in sorted(map(Commit.from_file_name, names))}


class RunWriter:
    """Writes the tables of one run, which nobody else sees before `commit`."""

    def __init__(self, spark: SparkSession, root: str, run_id: int):
        self.spark, self.root, self.run_id = spark, root.rstrip("/"), run_id
        self.name = uuid.uuid4().hex
        self.rows: dict[str, int] = {}
        system, log = hadoop_path(spark, f"{self.root}/{COMMITS}")
        if not system.exists(log):
            if any(path_exists(spark, f"{self.root}/{table}") for table in RUN_TABLES):
                raise FileExistsError(f"{self.root} holds runs without commits, which a commit would hide; write them to a new root first")
            system.mkdirs(log)  # from now on, only what is committed is read

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Writes one table, stamped with the run id, and returns its rows as read back."""
        schema, seen = TABLE_SCHEMAS[table], Observation()
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema if f.name != "run_id"])
        path = _folder(self.root, table, self.run_id, self.name)
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        self.rows[table] = seen.get.get("rows", 0)
        return _read(self.spark, self.root, table, [path])

    def commit(self) -> None:
        """Makes all tables visible at once, in place of any earlier write of the run."""
        last = commits(self.spark, self.root).get(self.run_id)
        commit = Commit(self.run_id, last.number + 1 if last else 1, self.name, tuple(t for t, n in self.rows.items() if n))
        system, path = hadoop_path(self.spark, f"{self.root}/{COMMITS}/{commit.file_name}")
        if not system.createNewFile(path):
            raise FileExistsError(path.toString())


def _folder(root: str, table: str, run_id: int, write: str) -> str:
    return f"{root}/{table}/run_id={run_id}/write={write}"


def _read(spark: SparkSession, root: str, table: str, paths: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Rows of some writes; the run id comes from their folders."""
    schema = schema or TABLE_SCHEMAS[table]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*paths).select(*schema.fieldNames())


def read_run_table(spark: SparkSession, root: str, table: str, run_id: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """All committed rows of one collection table, or those of one run. A run that lacks a column gives nulls there.

    A folder without commits, as other tools write it, is read whole.
    """
    root = root.rstrip("/")
    if path_exists(spark, f"{root}/{COMMITS}"):
        found = [c for c in commits(spark, root).values() if table in c.tables and run_id in (None, c.run_id)]
        return _read(spark, root, table, [_folder(root, table, c.run_id, c.write) for c in found], schema)
    if not path_exists(spark, f"{root}/{table}"):
        return _read(spark, root, table, [], schema)
    rows = spark.read.schema(schema or TABLE_SCHEMAS[table]).parquet(f"{root}/{table}")
    return rows if run_id is None else rows.where(F.col("run_id") == run_id)
