"""Incremental ingest of landed card pages as a checkpointed file stream.

Each micro-batch of landed fetches becomes one collection run whose id is a
fixed base plus the batch id. A batch replayed after a failure gets the same
run id, and all tables of a run are committed at once, so a replay replaces
its own run: no fetch is lost or written twice. Both pages of a record arrive in one landed row, so no stream state
is needed; late rows (older fetched_at) are ingested like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart import schemas
from bgmart.plans.collection import ingest
from bgmart.sources.runs import read_run_table
from bgmart.sources.store import refresh_fingerprints

FINGERPRINTS = "store_fingerprints"


def ingest_stream(spark: SparkSession, landing_dir: str, responses: DataFrame, blobs: DataFrame, out_root: str,
                  checkpoint: str, base_run_id: int = 1000, max_files_per_trigger: int | None = None,
                  archive_path: str | None = None) -> None:
    """Runs the stream over everything landed so far (`availableNow`) and returns when done.

    Restarting with the same checkpoint resumes after the last committed
    batch. Besides the three collection tables, a fetch log (fetch_id, id,
    run_id) records which run each landed fetch went into.
    """
    reader = spark.readStream.schema(schemas.LANDING)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = base_run_id + batch_id
        session = batch.sparkSession
        low, high = batch.agg(F.min("id"), F.max("id")).first()
        own = responses.where(F.col("id").between(low, high))  # reaches the scan, so other responses are not hashed
        store = refresh_fingerprints(blobs, f"{out_root.rstrip('/')}/{FINGERPRINTS}")
        ingest(session, batch, own, store, out_root, run_id, archive_path=archive_path)

    query = (
        stream.writeStream.foreachBatch(one_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_result(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per ingested fetch: fetch_id, id, run_id and the status of its id in that run."""
    log = read_run_table(spark, out_root, "fetch_log")
    guarantees = read_run_table(spark, out_root, "guarantees").select("id", "run_id", "status")
    return log.join(guarantees, ["id", "run_id"], "left").select("fetch_id", "id", "run_id", "status")
