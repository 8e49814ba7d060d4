"""Near-duplicate documents: banded MinHash candidates checked by odd sketches, then on full shingle sets.

1. One scan gives every document the digest of its set of word shingles, a MinHash signature and an
   odd sketch (a bitmap of parities, into which the signature is folded). Documents with equal sets
   are represented by the one with the least id.
2. Each band of signatures that several representatives share has a centre, the one that shares most
   bands with others. The others are compared with it alone: by sketch, whose XOR has a population count
   that gives the similarity, then on whole sets. This joins most groups at a cost that grows with their size.
3. What is left are bands whose members, centre aside, are still in different components. They form loose
   clusters, in which all pairs across components are compared. A cluster whose sets pass a fixed size is
   cut into parts, and each pair of parts is a group of its own; a large component has parts to itself,
   which are never compared with each other.
4. The links found make up the components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bgmart.llm.components import connected_components
from bgmart.llm.words import hash_words, mix, shingle, slices
from bgmart.session import materialize

SHINGLE_WORDS = 5
#: Two documents are linked if 100 * shared shingles >= PERCENT * all shingles of both.
PERCENT = 75
#: A pair at the threshold shares no band with a probability of (1 - 0.75**4)**32, or 5 in a million.
BANDS, ROWS = 32, 4
SAMPLES = 256
SKETCH_BITS = 1024
#: Pairs whose sketches show less than this similarity are not compared in full. It lies six standard
#: deviations of the estimate below the threshold.
SKETCH_FLOOR = 0.55
#: Shingles in one part of a cluster.
PART_SHINGLES = 400_000

_SEEDS = np.random.default_rng(20)
_FLIP = _SEEDS.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_FACTOR = _SEEDS.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
#: Sketches that differ in more bits than this lie below SKETCH_FLOOR.
_MOST_BITS = SKETCH_BITS / 2 * (1 - math.exp(-2 * (2 * SAMPLES * (1 - SKETCH_FLOOR)) / SKETCH_BITS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of SAMPLES hash functions."""
    low = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 512):
        hashed = values[start:start + 512, None] ^ _FLIP
        hashed *= _FACTOR
        np.minimum(low, hashed.min(axis=0), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One key for each band of a signature; the band's number is part of it."""
    rows = low[:BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def odd_sketch(low: np.ndarray) -> np.ndarray:
    """Each sample of a signature flips one bit."""
    place = mix(low.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    parity = np.bincount(place.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    words, first = hash_words(texts)
    for start, end in zip(first[:-1], first[1:]):
        yield np.unique(shingle(words[start:end], SHINGLE_WORDS))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sizes, digests, bands, sketches = [], [], [], []
        for found in _shingle_sets(batch["text"]):
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found, digest_size=16).digest() if len(found) else None)
            low = signature(found) if len(found) else None
            bands.append(None if low is None else band_keys(low))
            sketches.append(None if low is None else odd_sketch(low).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts are similar on their whole sets."""
    for batch in slices(batches, "text"):
        others = batch["other"].dictionary_encode()  # many rows have the same centre
        known = list(_shingle_sets(others.dictionary))
        similar = []
        for own, k in zip(_shingle_sets(batch["text"]), others.indices.to_pylist()):
            shared = len(np.intersect1d(own, known[k], assume_unique=True))
            similar.append(100 * shared >= PERCENT * (len(own) + len(known[k]) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = list(_shingle_sets(batch["text"]))
        columns = [batch[k] for k in ("id", "cluster", "component", "part", "others")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([x.tobytes() for x in sets], pa.binary()),
             pa.array([odd_sketch(signature(x)).tobytes() for x in sets], pa.binary())],
            ["id", "cluster", "component", "part", "others", "shingles", "sketch"])


def linked_pairs(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray,
                 parts: np.ndarray, components: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever the similar pairs of one group connect.

    Pairs that other links or `components` already connect are skipped. If the group spans two parts, only pairs
    across them are compared, since each part is also a group of its own.
    """
    across = len(np.unique(parts)) > 1
    group = np.arange(len(ids)) if components is None else np.unique(components, return_inverse=True)[1]
    sizes, links = np.array([len(x) for x in sets]), []
    for u in range(len(ids) - 1):
        rest = np.arange(u + 1, len(ids))
        if across:
            rest = rest[parts[rest] != parts[u]]
        rest = rest[group[rest] != group[u]]
        rest = rest[100 * np.minimum(sizes[rest], sizes[u]) >= PERCENT * np.maximum(sizes[rest], sizes[u])]
        rest = rest[np.bitwise_count(sketches[rest] ^ sketches[u]).sum(axis=1) <= _MOST_BITS]
        if not len(rest):
            continue
        joined = np.concatenate([sets[v] for v in rest])
        place = np.minimum(np.searchsorted(sets[u], joined), sizes[u] - 1)
        ends = np.cumsum(sizes[rest])
        shared = np.add.reduceat((sets[u][place] == joined).astype(np.int64), ends - sizes[rest])
        for v in rest[100 * shared >= PERCENT * (sizes[rest] + sizes[u] - shared)]:
            if group[v] != group[u]:
                group[group == group[v]] = group[u]
                links.append((int(ids[u]), int(ids[v])))
    return links


def _compare(table: pa.Table) -> pa.Table:
    table = table.sort_by("id").combine_chunks()
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(table), -1)
    sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
    links = linked_pairs(table["id"].to_numpy(), sets, sketches, table["part"].to_numpy(),
                         table["component"].to_numpy())
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def _centred_bands(signed: DataFrame) -> DataFrame:
    """Every band that several representatives share: one row (band, id, centre) for each of them."""
    banded = signed.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = materialize(banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n"))
                         .where("low != high").select("band", "n"), "shared-bands")
    banded = materialize(banded.join(shared, "band"), "banded")
    weights = materialize(banded.groupBy("id").agg(F.sum("n").alias("weight")), "weights")
    banded = materialize(banded.join(weights, "id").select("band", "id", "weight"), "weighted-bands")
    centres = materialize(banded.groupBy("band").agg(
        F.max(F.struct("weight", F.bitwise_not("id").alias("id"))).alias("most")).select("band", F.bitwise_not("most.id").alias("centre")), "centres")
    return materialize(banded.join(centres, "band").select("band", "id", "centre"), "centred-bands")


def _links_to_centres(banded: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The components (id, component) that links between members of bands and their centres make."""
    known = signed.where("bands is not null")
    one, other = (known.select(F.col("doc_id").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("sketch").alias(f"sketch_{k}"))
                  for k in "ab")
    unlike = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    pairs = materialize(banded.where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), "pairs")
    pairs = materialize(pairs.join(one, "a").join(other, "b").where(
        100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")).where(unlike <= _MOST_BITS).select("a", "b").distinct(), "near-pairs")
    return materialize(connected_components(
        pairs.hint("merge").join(texts.withColumnRenamed("id", "a"), "a").hint("merge")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
        .select("a", "b", "text", "other").mapInArrow(_confirmed, "a long, b long")), "near-centres")


def _links_among_the_rest(banded: DataFrame, signed: DataFrame, texts: DataFrame, near: DataFrame) -> DataFrame:
    """Links (a, b) between members of a band, its centre aside, that are in different components of `near`."""
    banded = materialize(banded.where("id != centre").join(near, "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component")), "compared-bands")
    mixed = materialize(banded.groupBy("band").agg(
        F.min("id").alias("b"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high").select("band", "b"), "mixed-bands")
    loose = connected_components(banded.join(mixed, "band").select(F.col("id").alias("a"), "b"))
    loose = loose.withColumnRenamed("component", "cluster")
    sizes = signed.where("bands is not null").groupBy(F.col("doc_id").alias("id")).agg(F.sum("n_shingles").alias("n_shingles"))
    loose = materialize(loose.join(banded.select("id", "component").distinct(), "id").join(sizes, "id"), "loose-clusters")

    # Components larger than a part own theirs; all others of a cluster share parts.
    owners = materialize(loose.groupBy("cluster", "component").agg(F.sum("n_shingles").alias("size")).withColumn(
        "owner", F.when(F.col("size") > PART_SHINGLES, F.col("component"))), "part-owners")
    cluster = Window.partitionBy("cluster")
    parts = owners.groupBy("cluster", F.col("owner").alias("of")).agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("parts")).select(
        "cluster", "of", "parts", (F.sum("parts").over(cluster.orderBy("of")) - F.col("parts")).alias("start"),
        F.sum("parts").over(cluster).alias("all"))
    places = materialize(owners.join(parts, "cluster").where(F.col("owner").eqNullSafe(F.col("of"))).drop("of", "size"), "parts")
    outside = F.filter(F.sequence(F.lit(0).cast("long"), F.col("all") - 1), lambda x: F.col("owner").isNull() | (x < F.col("start")) | (
        x >= F.col("start") + F.col("parts")))
    members = materialize(loose.join(places, ["cluster", "component"]).select(
        "id", "cluster", "component", (F.col("start") + F.pmod(F.xxhash64("id"), "parts")).alias("part"), outside.alias("others")), "members")
    groups = (members.hint("merge").join(texts, "id")
              .mapInArrow(_with_sets, "id long, cluster long, component long, part long, others array<long>, shingles binary, sketch binary")
              .withColumn("other", F.explode("others")).drop("others")
              .groupBy("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    return groups.applyInArrow(_compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """The near-duplicate component of every row of `documents` (doc_id long, text string).

    Returns doc_id, n_shingles, component_id (the least doc_id reached over links) and kept
    (whether the row is the one that stands for its component). Texts that are null or without words
    link with nothing and are kept. Rows that repeat a doc_id are one document: they share
    a component, and are kept or not together. Rows without a doc_id are never kept if they link with
    another document, and otherwise have no component. Other columns are not read.
    """
    documents = documents.select("doc_id", "text")
    signed = materialize(documents.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"), "signatures")
    first = materialize(signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first")),
                        "equal-sets")
    stands = F.col("first") == F.col("doc_id")
    signed = materialize(
        signed.join(first, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"),
            F.when(stands, F.col("bands")).alias("bands"), F.when(stands, F.col("sketch")).alias("sketch")), "representatives")

    banded = _centred_bands(signed)
    members = banded.select("id").distinct()
    # A merge join at every size: the members grow with the documents, and a hot partition can be split.
    texts = materialize(members.hint("merge").join(documents, members["id"] == documents["doc_id"]).select("id", "text")
                        .distinct(), "member-texts")
    near = _links_to_centres(banded, signed, texts)
    rest = _links_among_the_rest(banded, signed, texts, near)
    several = signed.groupBy("doc_id").agg(F.min("first").alias("b"), F.max("first").alias("most")).where("b != most")
    same_id = signed.join(several, "doc_id").select(F.col("first").alias("a"), "b")
    components = materialize(connected_components(
        near.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(rest).unionByName(same_id)), "components")
    component = F.coalesce("component", "first")
    return signed.join(components, signed["first"] == components["id"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that `near_duplicates` keeps, with all their columns. Rows without a doc_id are kept."""
    dropped = materialize(near_duplicates(documents).where("doc_id is not null and not kept").select("doc_id").distinct(),
                          "dropped")
    return documents.join(dropped.hint("merge"), "doc_id", "left_anti").select(*documents.columns)
