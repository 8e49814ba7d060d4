"""Profiles and distributions of a table: overview, column profile, histograms, top-N, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bgmart import config
from bgmart.functions.text import WHITESPACE_RUN, file_extension
from bgmart.operators.snapshot import metric_rows

MB = 1024.0 ** 2
GB = 1024.0 ** 3


def _unpivot_as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows, values cast to text; a narrow stack, no shuffle."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(cells))


def dataset_overview(wide: DataFrame, size_col: str = "_size_bytes", columns: list[str] | None = None) -> DataFrame:
    """Rows, distinct ids, columns, mean missing %, files present %, total GB, mean and median MB.

    All values rounded half-even to two decimals. The median is exact, and found
    by counting (see `exact_quantiles`).
    """
    from bgmart.operators.history import exact_quantiles

    columns = columns or [c for c in wide.columns if not c.startswith("_")]
    n = F.count(F.lit(1))
    missing = sum((F.count_if(F.col(f"`{c}`").isNull()) for c in columns), F.lit(0))
    size = F.col(size_col)
    agg = wide.agg(
        n.cast("double").alias("rows"),
        F.count_distinct("id").cast("double").alias("distinct_ids"),
        F.lit(float(len(columns))).alias("columns"),
        F.try_divide(F.lit(100.0) * missing, n * F.lit(len(columns))).alias("mean_missing_pct"),
        F.try_divide(F.lit(100.0) * F.count_if(size.isNotNull()), n).alias("files_present_pct"),
        (F.coalesce(F.sum(size), F.lit(0)) / F.lit(GB)).alias("total_gb"),
        (F.avg(size) / F.lit(MB)).alias("mean_mb"),
    )
    median = F.lit(exact_quantiles(wide, size_col, [0.5]).first()["q_0_5"]).cast("double")
    agg = agg.withColumn("median_mb", median / F.lit(MB))
    rows = metric_rows(agg, ["rows", "distinct_ids", "columns", "mean_missing_pct", "files_present_pct",
                             "total_gb", "mean_mb", "median_mb"], "double")
    return rows.select("metric", F.bround("value", 2).alias("value"))


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: non_null, missing, missing_pct (2 decimals, half-even), n_unique as text; most-missing first."""
    columns = columns or [c for c in df.columns if not c.startswith("_")]
    cells = _unpivot_as_text(df, columns)
    # Cells are counted per (column, value) first, so a value held by many rows
    # collapses map-side; the per-column summary then reads one row per value.
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value").isNotNull()
    prof = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("non_null"),
        F.coalesce(F.sum(F.when(~filled, F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("n_unique"),
        F.sum("n").alias("_rows"),
    )
    return prof.select(
        "column_name",
        F.col("non_null").cast("long").alias("non_null"),
        F.col("missing").cast("long").alias("missing"),
        F.bround(F.lit(100.0) * F.col("missing") / F.col("_rows"), 2).alias("missing_pct"),
        F.col("n_unique").cast("long").alias("n_unique"),
    ).orderBy(F.desc("missing"), "column_name")


def histograms(df: DataFrame, specs: dict[str, tuple[str, int, bool]]) -> DataFrame:
    """Several equal-width histograms of one table in one pass: (histogram, bin, lo, hi, count).

    `specs` maps a histogram name to (column, bins, log10). Values are the
    column's non-null values (in log mode only those > 0, then log10). Bins
    split [min, max] into equal widths, the last closed; when all values are
    equal the range is [v - 0.5, v + 0.5]; empty bins are kept. The values of
    all histograms are unpivoted once; their bounds, one row per histogram,
    are broadcast to the binning, and counts are a partial aggregation by
    (histogram, bin) left-joined from the grid of bins. A histogram without
    values has no rows.
    """
    cells = []
    for name, (col, _, log10) in specs.items():
        v = F.col(f"`{col}`").cast("double")
        cells.append(F.struct(F.lit(name).alias("histogram"),
                              (F.when(v > 0, F.log10(v)) if log10 else v).alias("v")))
    values = df.select(F.inline(F.array(*cells))).filter(F.col("v").isNotNull())
    bins = F.create_map(*[x for name, (_, n, _) in specs.items() for x in (F.lit(name), F.lit(n))])
    lo0, hi0 = F.col("lo0"), F.col("hi0")
    bounds = values.groupBy("histogram").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        "histogram",
        F.when(lo0 == hi0, lo0 - F.lit(0.5)).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + F.lit(0.5)).otherwise(hi0).alias("hi"),
        bins[F.col("histogram")].alias("bins"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    # One row per histogram: a bound known before the job runs, so it is broadcast.
    b = F.broadcast(bounds)
    binned = values.join(b, "histogram").select(
        "histogram",
        F.least(F.greatest(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(1)),
                F.col("bins")).alias("bin"),
    )
    counts = binned.groupBy("histogram", "bin").agg(F.count("*").alias("count"))
    grid = bounds.select("histogram", "lo", "width", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return grid.join(counts, ["histogram", "bin"], "left").select(
        "histogram",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def histogram(df: DataFrame, col: str = "sum", bins: int = 50, log10: bool = False) -> DataFrame:
    """Equal-width histogram of one column over [min, max], last bin closed, empty bins kept (see `histograms`)."""
    return histograms(df, {col: (col, bins, log10)}).drop("histogram").orderBy("bin")


def yearly_counts(df: DataFrame, date_cols: list[str] | None = None) -> DataFrame:
    """Rows per calendar year of each date column; nulls dropped, gaps not filled."""
    date_cols = date_cols or ["issue_date", "start_date", "end_date"]
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.year(c).alias("year")) for c in date_cols])
    return (
        df.select(F.inline(cells))
        .filter(F.col("year").isNotNull())
        .groupBy("field", "year")
        .agg(F.count("*").alias("count"))
        .orderBy("field", "year")
    )


def empty_string_audit(df: DataFrame) -> DataFrame:
    """Cells exactly '' per string column."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    agg = df.agg(*[F.count_if(F.col(c) == F.lit("")).alias(c) for c in cols])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("count")) for c in cols]))
    )


def value_counts(df: DataFrame, col: str, keep_nulls: bool = False) -> DataFrame:
    """Frequencies of a column's values, count descending then value ascending."""
    rows = df if keep_nulls else df.filter(F.col(col).isNotNull())
    return (
        rows.groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count("*").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first("value"))
    )


def top_lists(values: DataFrame, specs: dict[str, tuple[int, bool]]) -> DataFrame:
    """Several top lists in one aggregation: (list_name, rank, label, count).

    `values` holds (list_name, label) rows; `specs` maps a list name to
    (n, with_other). Non-null labels are counted per (list_name, label) by a
    partial aggregation; each list keeps its n largest counts, ranked 1..n by
    count descending, then label ascending. The rank filter plans as a
    per-partition top-n before the shuffle, so no task holds more than n rows
    per list from each partition. With `with_other`, rank n + 1 is labelled
    'Other' and holds the count of the remaining labelled rows, when positive.
    """
    counts = values.filter(F.col("label").isNotNull()).groupBy("list_name", "label").agg(F.count("*").alias("count"))
    limit = F.create_map(*[x for name, (n, _) in specs.items() for x in (F.lit(name), F.lit(n))])
    w = Window.partitionBy("list_name").orderBy(F.desc("count"), F.asc("label"))
    top = (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= F.lit(max(n for n, _ in specs.values())))
        .filter(F.col("rank") <= limit[F.col("list_name")])
    )
    with_other = [name for name, (_, other) in specs.items() if other]
    out = top.select("list_name", F.col("rank").cast("int").alias("rank"), "label", "count")
    if with_other:
        totals = counts.filter(F.col("list_name").isin(with_other)).groupBy("list_name").agg(
            F.sum("count").alias("total"))
        shown = top.groupBy("list_name").agg(F.sum("count").alias("shown"), F.count("*").alias("k"))
        rest = totals.join(shown, "list_name").select(
            "list_name", (F.col("k") + 1).cast("int").alias("rank"), F.lit("Other").alias("label"),
            (F.col("total") - F.col("shown")).alias("count"),
        ).filter(F.col("count") > 0)
        out = out.unionByName(rest)
    return out.select("list_name", "rank", "label", F.col("count").cast("long").alias("count"))


def label_rows(df: DataFrame, specs: dict[str, Column]) -> DataFrame:
    """(list_name, label) rows of several label expressions of one table, unpivoted in one pass."""
    cells = F.array(*[F.struct(F.lit(name).alias("list_name"), expr.cast("string").alias("label"))
                      for name, expr in specs.items()])
    return df.select(F.inline(cells))


def top_n_with_other(df: DataFrame, col: str, n: int = 12, other: str = "Other") -> DataFrame:
    """The n most frequent non-null values, then one row labelled `other` with the remaining count, if positive."""
    return _top_with_other(label_rows(df, {col: F.col(col)}).select("label"), n, other)


def _top_with_other(values: DataFrame, n: int, other: str) -> DataFrame:
    tops = top_lists(values.select(F.lit("top").alias("list_name"), "label"), {"top": (n, True)})
    return tops.select("rank", F.when(F.col("rank") > n, F.lit(other)).otherwise(F.col("label")).alias("label"),
                       "count").orderBy("rank")


def top_banks_by_label(attributes: DataFrame, n: int = 9, label: str = config.LABEL_BANK_SHORT_NAME) -> DataFrame:
    """Most frequent bank short names over every attributes row with that exact label, plus 'Other'."""
    edge = r"^" + WHITESPACE_RUN + r"|" + WHITESPACE_RUN + r"$"
    names = attributes.filter(F.col("field_name") == label).select(
        F.regexp_replace("field_value", edge, "").alias("label")
    ).filter(F.col("label").isNotNull() & (F.col("label") != ""))
    return _top_with_other(names, n, "Other")


def top_k_extensions(df: DataFrame, k: int = 15, name_col: str = "stored_filename") -> DataFrame:
    """The k most common file extensions ('.' + lower-cased alphanumeric suffix), with no remainder row."""
    tops = top_lists(label_rows(df, {"extension": extension_label(name_col)}), {"extension": (k, False)})
    return tops.select("rank", F.col("label").alias("extension"), "count").orderBy("rank")


def extension_label(name_col: str = "stored_filename") -> Column:
    """'.' plus the lower-cased final ASCII alphanumeric suffix of a file name, or null."""
    return F.concat(F.lit("."), file_extension(name_col, "alnum"))


def sample_at_most(df: DataFrame, n: int, key: str = "id", seed: int = 42) -> DataFrame:
    """All rows when there are at most n, else exactly n, chosen by a seeded hash of the key.

    The order depends on the key alone, so the sample is the same whatever the
    partitioning; the top-n is a bounded per-partition heap merged once.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def log_log_pairs(df: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """log10 of amount and file size where both are positive, sampled to at most n rows."""
    rows = df.filter((F.col("sum") > 0) & (F.col("file_size_mb") > 0))
    return sample_at_most(rows, n, "id", seed).select(
        "id", F.log10("sum").alias("log_sum"), F.log10("file_size_mb").alias("log_size")
    )


def banks_without_extension(df: DataFrame) -> DataFrame:
    """Distinct (bank_inn, bank_name) of rows whose stored file name has no extension."""
    no_ext = ~F.coalesce(F.col("stored_filename"), F.lit("")).rlike(r"\.[^.]+$")
    return df.filter(no_ext).select("bank_inn", "bank_name").distinct()


def capped_counts(df: DataFrame, col: str = "page_count", cap: int = 10) -> DataFrame:
    """Rounded values in zero-filled buckets '1' ... str(cap) and f'{cap}+' (above cap).

    Nulls and values that round below 1 drop out. Counts are a partial
    aggregation by bucket, then left-joined from the fixed bucket list.
    """
    v = F.bround(F.col(col).cast("double"), 0).cast("long")
    bucket = F.when(v > cap, F.lit(f"{cap}+")).otherwise(v.cast("string"))
    counts = df.filter(F.col(col).isNotNull() & (v >= 1)).groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("count")
    )
    spark = df.sparkSession
    buckets = spark.createDataFrame(
        [(str(i), i) for i in range(1, cap + 1)] + [(f"{cap}+", cap + 1)], "bucket string, position int"
    )
    return buckets.join(counts, "bucket", "left").select(
        "position", "bucket", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    ).orderBy("position")
