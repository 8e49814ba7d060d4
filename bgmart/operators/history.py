"""Collection-history queries: retries, pending ids, worklists, field catalogue and lookups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bgmart import config
from bgmart.functions.text import collapse_whitespace, record_url, warnings_json
from bgmart.session import checkpoint_root


def status_per_run(guarantees: DataFrame) -> DataFrame:
    """One status per (id, run_id): that of the run's latest fetched_at row (status breaks ties)."""
    return guarantees.groupBy("id", "run_id").agg(
        F.max(F.struct("fetched_at", "status"))["status"].alias("status")
    )


def retry_candidates(guarantees: DataFrame, max_retries: int = 3) -> DataFrame:
    """Records to collect again with their attempt count.

    Walking a record's runs in order, ERROR, PARTIAL and TIMEOUT add an
    attempt; OK or MISSING reset to zero, and reaching `max_retries` resets to
    zero. The final count is therefore the trailing failure streak modulo
    `max_retries`; records with a non-zero count are listed. Runs per record
    are few, so the per-id window holds a handful of rows.
    """
    per_run = status_per_run(guarantees)
    failed = F.col("status").isin(config.FAILED_STATUSES)
    reset = F.col("status").isin("OK", "MISSING")
    w = Window.partitionBy("id")
    streak = per_run.withColumn("_last_reset", F.max(F.when(reset, F.col("run_id"))).over(w)).filter(
        failed & (F.col("run_id") > F.coalesce("_last_reset", F.lit(-1)))
    )
    counts = streak.groupBy("id").agg(F.count("*").alias("streak"))
    return counts.select("id", F.pmod("streak", F.lit(max_retries)).cast("int").alias("attempts")).filter(
        F.col("attempts") > 0
    )


def pending_ids(spark: SparkSession, guarantees: DataFrame, start: int, end: int, force: bool = False,
                retries: DataFrame | None = None) -> DataFrame:
    """Ids of [start, end] with no guarantees row (every id if forced), plus every retry id."""
    ids = spark.range(start, end + 1).select(F.col("id").cast("long"))
    if not force:
        ids = ids.join(guarantees.select("id"), "id", "left_anti")
    if retries is not None:
        ids = ids.unionByName(retries.select(F.col("id").cast("long")))
    return ids.distinct()


def build_worklist(spark: SparkSession, retries: DataFrame, max_ids: int, start: int | None = None,
                   end: int | None = None, ids: list[int] | None = None,
                   exclude: DataFrame | None = None) -> DataFrame:
    """Retry ids first (ascending, outside the cap), then the base list cut to `max_ids`.

    The base list is the explicit ids in their given order (duplicates once,
    first position) or the inclusive range ascending, minus retry ids (and
    minus `exclude` ids when given). Positions count from 1 over the whole
    list. The cut is a top-`max_ids`, so only the capped list is numbered.
    """
    retry_ids = retries.select(F.col("id").cast("long")).distinct()
    if ids is not None:
        base = spark.createDataFrame([(int(i), n) for n, i in enumerate(ids)], "id long, _order long")
        base = base.groupBy("id").agg(F.min("_order").alias("_order"))
    else:
        base = spark.range(start, end + 1).select(F.col("id").cast("long"), F.col("id").cast("long").alias("_order"))
    base = base.join(retry_ids, "id", "left_anti")
    if exclude is not None:
        base = base.join(exclude.select("id"), "id", "left_anti")
    capped = base.orderBy("_order").limit(max_ids)
    r = retry_ids.withColumn("_grp", F.lit(0)).withColumn("_order", F.col("id"))
    b = capped.withColumn("_grp", F.lit(1))
    both = number_rows(r.unionByName(b), ["_grp", "_order"], "position")
    return both.select("id", (F.col("_grp") == 0).alias("is_retry"), F.col("position").cast("int"))


def number_rows(df: DataFrame, order: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Dense 1-based positions in `order`, computed without gathering rows into one task.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the row count of all earlier partitions. The numbered rows
    are checkpointed once (range boundaries come from sampling, so both uses
    must read the same materialised rows). The offset table has one row per
    partition, a bound known before the job runs, so it is broadcast.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ).checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    return local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_part", "_local", "_offset")


def _quantile_name(p: float) -> str:
    return f"q_{str(p).replace('.', '_')}"


#: A counting pass cuts a range of values at SPLITS quantiles, known to 1 / ACCURACY of its values. FEW values are sorted at once.
SPLITS, ACCURACY, FEW = 500, 10_000, 10_000


def _count_ranges(df: DataFrame, ranges: list[tuple[str, float, float]]) -> dict[tuple[str, float, float], Row]:
    """For each range (column, least, greatest): values below it, in it and at both of its ends; the least, the greatest and cuts of those in it."""
    exprs = []
    for k, (column, least, greatest) in enumerate(ranges):
        x = F.col(f"`{column}`").cast("double")
        x = F.when(~F.isnan(x), x)
        inside = F.when(x.between(least, greatest), x)
        exprs.append(F.struct(
            F.count_if(x < least).alias("below"), F.count(inside).alias("n"),
            F.count_if(x == least).alias("at_least"), F.count_if(x == greatest).alias("at_greatest"),
            F.min(inside).alias("least"), F.max(inside).alias("greatest"),
            F.percentile_approx(inside, [i / SPLITS for i in range(SPLITS + 1)], ACCURACY).alias("cuts")).alias(f"r{k}"))
    return dict(zip(ranges, df.agg(*exprs).first())) if ranges else {}


def _narrow(found: Row, rank: int) -> tuple[float, float]:
    """The cuts between which the value of a rank (from 0, over the whole column) lies for certain, both included."""
    share, error = (rank - found["below"]) / found["n"], 2 / ACCURACY
    low, high = math.floor((share - error) * SPLITS), math.ceil((share + error + 1 / found["n"]) * SPLITS)
    return (found["cuts"][low] if low > 0 else found["least"], found["cuts"][high] if high < SPLITS else found["greatest"])


def select_ranks(df: DataFrame, ranks: dict[str, set[int]], found: dict) -> dict[tuple[str, int], float]:
    """The values at some ranks of each column, from 0, without sorting the column.

    Each pass counts the values around the wanted ones and narrows their ranges a few hundredfold, so passes grow with the
    logarithm of the rows. `found` holds the counts over whole columns. Only counts and cuts leave the tasks, until a range holds FEW values.
    """
    where = {(column, rank): (column, -math.inf, math.inf) for column, wanted in ranks.items() for rank in wanted}
    values: dict[tuple[str, int], float] = {}
    few: dict[tuple[str, int], tuple] = {}
    while where:
        for (column, rank), held in list(where.items()):
            here, (_, least, greatest) = found[held], held
            if rank - here["below"] < here["at_least"]:
                values[column, rank] = least
            elif rank - here["below"] >= here["n"] - here["at_greatest"]:
                values[column, rank] = greatest
            elif here["n"] <= FEW:
                few[column, rank] = held
            else:
                low, high = _narrow(here, rank)
                if (low, high) == (least, greatest):  # values that repeat very often at the ends; the wanted one is between them
                    low, high = math.nextafter(low, math.inf), math.nextafter(high, -math.inf)
                where[column, rank] = (column, low, high)
                continue
            del where[column, rank]
        found = found | _count_ranges(df, sorted(set(where.values()) - found.keys()))
    ranges = sorted(set(few.values()))
    lists = [F.sort_array(F.collect_list(F.when(F.col(f"`{c}`").cast("double").between(*held) & ~F.isnan(F.col(f"`{c}`").cast("double")),
                                                F.col(f"`{c}`").cast("double")))) for c, *held in ranges]
    wanted = [lists[ranges.index(held)][rank - found[held]["below"]] for (_, rank), held in few.items()]
    return values | (dict(zip(few, df.agg(*[x.alias(f"v{k}") for k, x in enumerate(wanted)]).first())) if few else {})


def exact_column_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of several columns' values: (column_name, q_<p>...).

    Nulls and NaN are left out; columns without values get nulls. The values next to each quantile are found by
    `select_ranks`, which reads `df` a few times, so pass a written table.
    """
    found = _count_ranges(df, [(c, -math.inf, math.inf) for c in dict.fromkeys(cols)])
    at = {c: [(here["n"] - 1) * p for p in probs] for (c, _, _), here in found.items() if here["n"]}
    values = select_ranks(df, {c: {r for h in places for r in (math.floor(h), math.ceil(h))} for c, places in at.items()}, found)

    def quantile(column: str, h: float) -> float:
        low, high = values[column, math.floor(h)], values[column, math.ceil(h)]
        return low + (h - math.floor(h)) * (high - low) if high != low else low

    rows = [(c, *([quantile(c, h) for h in at[c]] if c in at else [None] * len(probs))) for c in cols]
    return df.sparkSession.createDataFrame(rows, ", ".join(["column_name string", *[f"{_quantile_name(p)} double" for p in probs]]))


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of one column's non-null values, as one row q_<p>."""
    return exact_column_quantiles(df, [col], probs).drop("column_name")


def recollect_worklist(spark: SparkSession, guarantees: DataFrame, start: int, end: int, max_ids: int,
                       max_retries: int = 3) -> DataFrame:
    """Next collection worklist: retries first, then the lowest `max_ids` unprocessed ids of the range."""
    retries = retry_candidates(guarantees, max_retries)
    return build_worklist(spark, retries, max_ids, start, end, exclude=guarantees.select("id").distinct())


def field_catalogue(attributes: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Sorted distinct non-blank labels per non-blank section, merged with an earlier catalogue.

    Distinct (section, label) pairs are reduced first, so the per-section
    collection holds each label once. Sorting is by code point.
    """
    pairs = attributes.select("section", "field_name").filter(
        (collapse_whitespace("section") != "") & (collapse_whitespace("field_name") != "")
    )
    if previous is not None:
        pairs = pairs.unionByName(previous.select("section", F.explode("fields").alias("field_name")))
    return (
        pairs.distinct()
        .groupBy("section")
        .agg(F.sort_array(F.collect_list("field_name")).alias("fields"))
    )


def lookup_records(df: DataFrame, ids: list[int], section: str | None = None) -> DataFrame:
    """Every row of the given ids (and section, exact match, when given), repeats kept."""
    rows = df.filter(F.col("id").isin([int(i) for i in ids]))
    if section is not None:
        rows = rows.filter(F.col("section") == section)
    return rows


def record_urls(guarantees: DataFrame, general_template: str = config.GENERAL_URL_TEMPLATE,
                documents_template: str = config.DOCUMENTS_URL_TEMPLATE) -> DataFrame:
    """The two card URLs of every distinct record id."""
    ids = guarantees.select("id").distinct()
    return ids.select(
        "id", record_url("id", general_template).alias("general_url"),
        record_url("id", documents_template).alias("documents_url"),
    )


def warnings_as_json(guarantees: DataFrame) -> DataFrame:
    """Each guarantees row's warnings as JSON array text ('[]' for null or empty)."""
    return guarantees.select("run_id", "id", warnings_json("warnings").alias("warnings_json"))


def column_mapping(df: DataFrame, required: tuple[str, ...] = ("id",)) -> list[tuple[int, str, str]]:
    """(position, original name, normalized name) of a table's columns.

    Names are trimmed; id and run_id are matched case-insensitively and renamed
    lower case. With no id column, the first 'unnamed*', 'index' or '_c0'
    column holding any number is adopted (one aggregate decides). Raises when
    a required column is still missing.
    """
    names = [c.strip() for c in df.columns]
    keys = {"id", "run_id"}
    normalized = [n.lower() if n.lower() in keys else n for n in names]
    if "id" not in normalized:
        candidates = [i for i, n in enumerate(names) if n.lower().startswith("unnamed") or n.lower() in ("index", "_c0")]
        if candidates:
            probe = df.agg(*[F.count(F.col(f"`{df.columns[i]}`").try_cast("long")).alias(str(i)) for i in candidates]).first()
            for i in candidates:
                if probe[str(i)] > 0:
                    normalized[i] = "id"
                    break
    missing = [r for r in required if r not in normalized]
    if missing:
        raise ValueError(f"table is missing required column(s) {missing}; columns: {df.columns}")
    return [(i + 1, original, name) for i, (original, name) in enumerate(zip(df.columns, normalized))]


def normalize_columns(df: DataFrame, required: tuple[str, ...] = ("id",)) -> DataFrame:
    """The table with its key column names normalized (see `column_mapping`)."""
    return df.toDF(*[name for _, _, name in column_mapping(df, required)])
