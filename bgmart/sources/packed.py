"""Many small stored files packed into few large ones that hold each content once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of stored content for each packed file.
FILE_BYTES = 512 << 20


def pack_store(blobs: DataFrame, out: str) -> DataFrame:
    """Packs all non-empty files of a store, and returns its distinct contents: content_sha256, size_bytes, files, first_path.

    `{out}/index` names the content of every path, `{out}/contents` holds each content once, by its hash. Contents leave
    the scan as hashes; only one file of each content is moved. The packed bytes are hashed again before the
    job ends, so every path can be restored as it was (`restore`), or the job fails.
    """
    spark = blobs.sparkSession
    stored = blobs.where(F.length("content") > 0)
    stored.select("path", F.sha2("content", 256).alias("content_sha256"), F.length("content").cast("long").alias("size_bytes")).write.parquet(f"{out}/index")
    index = spark.read.parquet(f"{out}/index")
    contents = index.groupBy("content_sha256").agg(
        F.first("size_bytes").alias("size_bytes"), F.count("*").alias("files"), F.min("path").alias("first_path"))
    total = contents.agg(F.sum("size_bytes")).first()[0] or 0
    firsts = contents.select("content_sha256", F.col("first_path").alias("path"))
    stored.select("path", "content").join(firsts, "path").select("content_sha256", "content").repartition(
        total // FILE_BYTES + 1, "content_sha256").write.parquet(f"{out}/contents")
    packed = spark.read.parquet(f"{out}/contents").select("content_sha256", F.sha2("content", 256).alias("found"))
    lost = contents.join(packed.where("found = content_sha256"), "content_sha256", "left_anti")
    if not lost.isEmpty():
        raise OSError(f"{lost.count()} contents of the store were not packed as they are")
    return contents


def restore(spark: SparkSession, packed: str) -> DataFrame:
    """Every packed file under its own path: path, content."""
    return spark.read.parquet(f"{packed}/index").join(spark.read.parquet(f"{packed}/contents"), "content_sha256").select("path", "content")
