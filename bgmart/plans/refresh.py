"""A kept datamart that each collection run brings up to date.

The latest version of a record that a new run holds is in that run, so its datamart row needs the rows of that run alone.
The datamart is therefore kept in layers, one for each refresh: the rows of the records that were collected since
the refresh before, and their ids, which hide the rows of the same records in earlier layers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart import schemas
from bgmart.operators import datamart as DM
from bgmart.sources import store as ST
from bgmart.sources.runs import RunWriter, commits, read_run_table

COLUMNS = [name for name, _ in schemas.WIDE_COLUMNS]
COMPARED = [name for name in COLUMNS if name not in ("id", "run_id")]


def _layers(spark: SparkSession, kept: str, below: int | None = None) -> DataFrame:
    """The datamart rows that no later layer hides, of all layers or of those below a run."""
    rows, ids = (read_run_table(spark, kept, table) for table in ("datamart", "datamart_ids"))
    if below is not None:
        rows, ids = (x.where(F.col("run_id") < below) for x in (rows, ids))
    ids = ids.select("id", F.col("run_id").alias("layer"))
    hidden = (rows["id"] == ids["id"]) & (ids["layer"] > rows["run_id"])
    return rows.join(ids, hidden, "left_anti").drop("run_id").withColumnRenamed("version", "run_id").select(*COLUMNS)


def read_datamart(spark: SparkSession, kept: str) -> DataFrame:
    """The kept datamart as of its last refresh."""
    return _layers(spark, kept)


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for each id whose datamart row was added, removed or updated, with the columns that differ beside the run."""
    def differing(name: str) -> Column:
        return F.when(~F.col(f"before.{name}").eqNullSafe(F.col(f"after.{name}")), F.lit(name))

    was, is_now = F.col("before.id").isNotNull(), F.col("after.id").isNotNull()
    columns = F.array_compact(F.array(*map(differing, COMPARED)))
    change = F.when(~was, "added").when(~is_now, "removed").otherwise("updated")
    return before.alias("before").join(after.alias("after"), F.col("before.id") == F.col("after.id"), "full").select(
        F.coalesce("before.id", "after.id").alias("id"), change.alias("change"),
        F.col("before.run_id").alias("previous_run_id"), F.col("after.run_id").alias("run_id"),
        F.when(was & is_now, columns).alias("changed_columns"),
    ).where((F.col("change") != "updated") | (F.size("changed_columns") > 0) | ~F.col("previous_run_id").eqNullSafe(F.col("run_id")))


def refresh_datamart(spark: SparkSession, guarantees: DataFrame, attributes: DataFrame, files: DataFrame, blobs: DataFrame,
                     kept: str) -> DataFrame:
    """Brings the datamart kept at `kept` up to date with all runs since its last refresh, and returns what changed.

    Of the history, only the rows of these runs are read, and only rows of records in them are written; without a kept
    datamart, these are all. Attachments that were stored later for records outside these runs don't count. Refreshing again with the
    same newest run writes the same layer anew and returns the same changes, so a delivery that failed can be repeated.
    Columns: id, change (added, removed or updated), previous_run_id, run_id, changed_columns (null unless updated).
    """
    newest = guarantees.agg(F.max("run_id")).first()[0]
    if newest is None:
        return changed_rows(*[spark.createDataFrame([], schemas.ddl(schemas.WIDE_COLUMNS))] * 2)
    since = max((run for run in commits(spark, kept) if run < newest), default=None)
    tables = [guarantees, attributes, files]
    if since is not None:
        tables = [x.where(F.col("run_id") > since) for x in tables]
    layer = RunWriter(spark, kept, newest)
    wide = DM.wide_columns(DM.build_wide_table(*tables, ST.store_index(blobs)))
    after = layer.write("datamart", wide.withColumnRenamed("run_id", "version"))
    ids = layer.write("datamart_ids", tables[0].select("id").distinct())
    layer.commit()
    before = _layers(spark, kept, below=newest).join(ids, "id", "left_semi")
    return changed_rows(before, after.drop("run_id").withColumnRenamed("version", "run_id").select(*COLUMNS))
