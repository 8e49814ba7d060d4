"""Token files: ids of a corpus under one canonical Huffman code.

The files are a folder with two Parquet tables. `codebook` has the code length of each id, at most
LONGEST bits or what the number of distinct ids needs, computed from the counts of the whole corpus; the codes follow from the lengths. `blocks` has the documents in
ascending order of doc_id. Each block can be read alone, and holds the bit offset of every STRIDE-th id, so that
many places of it are decoded in step.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart.llm.tables import materialize
from bgmart.llm.tokens import encoder
from bgmart.llm.words import slices, utf8_bytes

LONGEST = 16
STRIDE = 512
END = 2


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The lengths of an optimal prefix code with codes of at most `longest` bits (package-merge). Counts are positive."""
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} ids don't fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.int64), np.empty(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([leaves, packages])
        place = np.argsort(merged, kind="stable")
        levels.append(place < len(leaves))
        merged = merged[place][:len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    lengths, taken = np.zeros(len(counts), np.int64), 2 * len(counts) - 2
    for leaf in reversed(levels):  # each leaf among those taken adds a bit; each package takes two below
        chosen = int(leaf[:taken].sum())
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in ascending order of length, then of position."""
    order = np.argsort(lengths, kind="stable")
    unused = lengths.max(initial=1) - lengths[order]
    steps = np.int64(1) << unused
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> unused
    return codes


def pack_bits(codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Writes codes one after another, highest bit first; also the bit at which every STRIDE-th begins."""
    if not len(codes):
        return b"", np.empty(0, np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    word = starts >> 5
    shifted = codes.astype(np.uint64) << (64 - (starts & 31) - lengths).astype(np.uint64)
    new = np.flatnonzero(np.concatenate([[True], np.diff(word) > 0]))  # a code begins in every word of 32 bits
    out = np.zeros(int(word[-1]) + 2, np.uint64)
    out[:-1] = np.add.reduceat(shifted >> np.uint64(32), new)
    out[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), new)
    return out.astype(">u4").tobytes()[:int(ends[-1] + 7) // 8], starts[::STRIDE]


def decoding_table(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For any bits as long as the longest code: the id whose code they begin with, times 32, plus its length."""
    order, width = np.argsort(lengths, kind="stable"), int(lengths.max(initial=1))
    entries = np.repeat(ids[order].astype(np.int64) * 32 + lengths[order], 1 << (width - lengths[order]))
    return np.concatenate([entries, np.zeros((1 << width) - len(entries), np.int64)])


def unpack_bits(payload: bytes, offsets: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The n ids of a payload, decoded from all its checkpoints in step. Codes have at most 25 bits."""
    data = np.frombuffer(payload + b"\0\0\0\0", np.uint8).astype(np.int64)
    windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    unread = 32 - (len(table).bit_length() - 1)
    out, at = np.empty((STRIDE, len(offsets)), np.uint32), offsets.astype(np.int64)
    for step in range(min(STRIDE, n)):
        if step == n - (len(offsets) - 1) * STRIDE:
            at = at[:-1]  # the last checkpoint has fewer ids
        entry = table[(windows[at >> 3] >> (unread - (at & 7))) & (len(table) - 1)]
        out[step, :len(at)] = entry >> 5
        at = at + (entry & 31)
    return out.T.ravel()[:n]


def _with_ends(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.insert(ids, np.cumsum(sizes), END)


def _encoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Each document's ids, with END: doc_id, low and high, the halves of 16 bits of all ids on end.

    Few vocabularies use the high halves, which are then zeros that take hardly any room.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, sizes = encoder(tokenizer).encode(batch["text"])
            ids, offsets = _with_ends(ids, sizes), pa.py_buffer(np.concatenate([[0], np.cumsum(sizes + 1)]) * 2)
            low, high = (pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(half.astype("<u2"))]).cast(pa.binary())
                         for half in (ids & 0xFFFF, ids >> 16))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], low, high], ["doc_id", "low", "high"])

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id long, low binary, high binary")


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents on end, and how many each has."""
    (low, offsets), (high, _) = utf8_bytes(batch["low"]), utf8_bytes(batch["high"])
    return low.view("<u2") | high.view("<u2").astype(np.uint32) << 16, np.diff(offsets) // 2


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Encodes every row of `documents` (doc_id, text) and writes token files to the new folder `path`.

    Each document ends with the id END; null texts have that alone. Repeated rows are all written.
    """
    spark = documents.sparkSession
    documents = materialize(_encoded(documents, tokenizer), "ids")  # encoding costs most, so it is done once

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(END + 1, np.int64)
        for batch in slices(batches, "low"):
            found = np.bincount(_ids(batch)[0], minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "count"])

    counts = documents.mapInArrow(counted, "id long, count long").groupBy("id").agg(
        F.sum("count").alias("count")).toArrow().sort_by("id")  # a row for each id of the vocabulary
    ids = counts["id"].to_numpy()
    lengths = code_lengths(counts["count"].to_numpy(), max(LONGEST, (len(ids) - 1).bit_length()))
    spark.createDataFrame(pa.table({"id": ids, "bits": lengths})).coalesce(1).write.parquet(f"{path}/codebook")
    by_id = np.zeros((2, int(ids.max(initial=0)) + 1), np.int64)
    by_id[:, ids] = canonical_codes(lengths), lengths
    code = spark.sparkContext.broadcast(by_id)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for number, batch in enumerate(slices(batches, "low")):
            found, sizes = _ids(batch)
            payload, offsets = pack_bits(code.value[0][found], code.value[1][found])
            row = {"part": TaskContext.get().partitionId(), "block": number, "start": start, "payload": payload,
                   "offsets": offsets, "doc_ids": batch["doc_id"].to_pylist(), "sizes": sizes}
            start += len(found)
            yield pa.RecordBatch.from_pylist([row], schema=blocks)

    blocks = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("payload", pa.binary()),
                        ("offsets", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64()))])
    documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        coded, "part int, block int, start long, payload binary, offsets array<long>, doc_ids array<long>, "
               "sizes array<long>").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """The documents of token files: doc_id, start (ids before the document), n_tokens and its ids.

    With `digest`, ids_crc32 takes the place of ids: the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    codebook = spark.read.parquet(f"{path}/codebook").toArrow().sort_by("id")
    table = spark.sparkContext.broadcast(decoding_table(codebook["id"].to_numpy(), codebook["bits"].to_numpy()))
    blocks = spark.read.parquet(f"{path}/blocks")
    ends = blocks.groupBy("part").agg(F.max(F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))
                                      .alias("n")).orderBy("part").collect()  # a row for each file
    before = dict(zip([r["part"] for r in ends], np.cumsum([0, *(r["n"] for r in ends)]).tolist()))
    kind = ("ids_crc32", pa.int64()) if digest else ("ids", pa.list_(pa.int32()))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1).to_pydict() for batch in batches for k in range(len(batch))):
            sizes = np.array(row["sizes"][0], np.int64)
            ids = unpack_bits(row["payload"][0], np.array(row["offsets"][0]), int(sizes.sum()), table.value)
            ends = np.cumsum(sizes)
            each = [ids[a:b] for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"][0], pa.int64()), pa.array(ends - sizes + row["start"][0] + before[row["part"][0]]),
                 pa.array(sizes), pa.array([zlib.crc32(x.astype("<u4").tobytes()) if digest else x.astype(np.int32) for x in each], kind[1])],
                ["doc_id", "start", "n_tokens", kind[0]])

    return blocks.mapInArrow(decoded, "doc_id long, start long, n_tokens long, "
                             + ("ids_crc32 long" if digest else "ids array<int>"))
