"""Token counts of documents in flat token files that have no index.

The files hold ids of a fixed width and nothing else; an id ends each document, and documents may run across files.
Files are read in blocks of a fixed size, each by itself, so a file may be of any size. One pass sums up each block: its ids, its document ends and the ids after the last
end. A prefix scan over these few numbers, first within each file and then over the files, gives what each block continues,
and a second pass returns the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bgmart.llm.tables import materialize

#: Ids that a task reads at once.
BLOCK = 1 << 19


def _ends(content: bytes, separator: int, kind: str) -> tuple[int, np.ndarray]:
    """How many ids a block has, and the positions of those that end a document."""
    ids = np.frombuffer(content, kind)
    return len(ids), np.flatnonzero(ids == separator)


def _read(path: str, offset: int, size: int) -> bytes:
    """A range of a file, by a path as Spark gives it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        store, name = fs.LocalFileSystem(), "/" + rest.lstrip("/")
    else:
        store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    with store.open_input_file(name) as file:
        return file.read_at(size, offset)


def _placed(files: pa.Table) -> pa.Table:
    """What comes before each file, given the files' sums in order: documents, ids, and where the document that it continues began.

    `final` is the offset of the last block of all, and null for the other files.
    """
    ids, ends = files["ids"].to_numpy(), files["ends"].to_numpy()
    starts = np.cumsum(ids) - ids
    after = np.where(ends > 0, starts + files["after"].fill_null(0).to_numpy(), 0)
    opened = np.maximum.accumulate(np.concatenate([[0], after]))[:-1]
    final = [None] * (len(files) - 1) + files["last"].to_pylist()[-1:]
    return pa.table({"path": files["path"], "file_document": np.cumsum(ends) - ends, "file_start": starts, "file_open": opened,
                     "final": pa.array(final, pa.int64())})


def count_tokens(spark: SparkSession, path: str, separator: int, kind: str = "<u2", block: int = BLOCK) -> DataFrame:
    """The documents in the token files of the folder `path`, in the order of the files' names.

    `separator` ends a document and counts as one of its ids; `kind` is NumPy's name of how ids are
    stored, such as "<u2" for two bytes, the low one first; `block` is how many ids are read at once. Returns document (from 0),
    start (the ids before it) and n_tokens. Ids after the last separator are a document without an end. Empty
    files and folders without ids have no documents. Tasks read the files through Arrow, which has to know their store.
    """
    size = block * np.dtype(kind).itemsize
    blocks = spark.read.format("binaryFile").load(path).where("length > 0").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("offset"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(partitions, "path", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], int, np.ndarray]]:
        for key in (key for b in batches for key in zip(b["path"].to_pylist(), b["offset"].to_pylist())):
            yield key, *_ends(_read(*key, size), separator, kind)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name, offset), n, ends in read(batches):
            yield pa.RecordBatch.from_pydict(
                {"path": [name], "offset": [offset], "ids": [n], "ends": [len(ends)], "after": [int(ends[-1]) + 1 if len(ends) else None]},
                schema=pa.schema([("path", pa.string()), *((k, pa.int64()) for k in ("offset", "ids", "ends", "after"))]))

    sums = materialize(blocks.mapInArrow(summed, "path string, offset long, ids long, ends long, after long"), "block-sums")
    earlier = Window.partitionBy("path").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = sums.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0))).withColumn(
        "document", F.coalesce(F.sum("ends").over(earlier), F.lit(0))).withColumn("after", F.col("start") + F.col("after"))
    within = materialize(within.withColumn("open", F.max("after").over(earlier)), "block-places")
    files = _placed(within.groupBy("path").agg(F.sum("ids").alias("ids"), F.sum("ends").alias("ends"), F.max("after").alias("after"),
                                               F.max("offset").alias("last")).toArrow().sort_by("path"))  # a row for each file
    placed = within.join(spark.createDataFrame(files), "path").select(
        "path", "offset", (F.col("document") + F.col("file_document")).alias("document"), (F.col("start") + F.col("file_start")).alias("start"),
        F.coalesce(F.col("open") + F.col("file_start"), "file_open").alias("open"), (F.col("offset") == F.col("final")).alias("final"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            n, ends = _ends(_read(row["path"], row["offset"], size), separator, kind)
            stops = ends + 1
            if row["final"] and (not len(stops) or stops[-1] < n):
                stops = np.append(stops, n)
            starts = np.concatenate([[row["open"] - row["start"]], stops[:-1]]) if len(stops) else stops
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["document"] + np.arange(len(stops))), pa.array(row["start"] + starts, pa.int64()),
                 pa.array(stops - starts, pa.int64())], ["document", "start", "n_tokens"])

    return placed.repartition(partitions, "path", "offset").mapInArrow(found, "document long, start long, n_tokens long")
