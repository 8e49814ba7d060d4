"""Fetches of a running collection, counted by the hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart import config, schemas
from bgmart.sources.runs import RunWriter, commits, read_run_table


def count_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches of each hour of `fetched_at`, each with one outcome: timeouts, errors, empty, missing or usable."""
    page = F.col("general_html")
    outcome = (F.when(F.col("fetch_status") == "TIMEOUT", "timeouts").when(F.col("fetch_status") != "OK", "errors")
               .when(page.isNull() | (page == ""), "empty").when(page.contains(config.MISSING_PAGE_PHRASE), "missing").otherwise("usable"))
    return fetches.select(F.window("fetched_at", "1 hour")["start"].alias("hour"), outcome.alias("outcome")).groupBy("hour").agg(
        F.count("*").alias("fetches"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("timeouts", "errors", "empty", "missing", "usable")])


def watch_fetches(spark: SparkSession, landing_dir: str, out: str, checkpoint: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Counts everything that has landed since the last call, and returns the hours of the whole stream.

    There is no watermark, so a fetch counts however late it arrives; what is kept between calls is one row for each hour.
    Each batch replaces the table of hours in one commit, and a batch that is repeated after a stop writes the same table again.
    """
    stream = spark.readStream.schema(schemas.LANDING).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)

    def keep(hours: DataFrame, batch: int) -> None:
        table = RunWriter(hours.sparkSession, out, batch)
        table.write("fetch_hours", hours)
        table.commit()

    count_fetches(stream).writeStream.outputMode("complete").foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()
    last = max(commits(spark, out), default=-1)
    return read_run_table(spark, out, "fetch_hours", last).drop("run_id")


# Reference SQL (DuckDB) over the landed pages.
WATCH_FETCHES_SQL = f"""
WITH f AS (
  SELECT date_trunc('hour', fetched_at) AS hour, CASE WHEN fetch_status = 'TIMEOUT' THEN 1 WHEN fetch_status <> 'OK' THEN 2
    WHEN coalesce(general_html, '') = '' THEN 3 WHEN contains(general_html, '{config.MISSING_PAGE_PHRASE}') THEN 4 ELSE 5 END AS k
  FROM landing_pages)
SELECT hour, count(*) AS fetches, count(*) FILTER (WHERE k = 1) AS timeouts, count(*) FILTER (WHERE k = 2) AS errors,
  count(*) FILTER (WHERE k = 3) AS empty, count(*) FILTER (WHERE k = 4) AS missing, count(*) FILTER (WHERE k = 5) AS usable
FROM f GROUP BY hour
"""
