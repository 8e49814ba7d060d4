"""Derived features, outlier filters and the labelled dataset built from the datamart."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bgmart import config, schemas
from bgmart.functions import values as V

MB = 1024.0 ** 2


def derive_features(wide: DataFrame, size_col: str = "_size_bytes") -> DataFrame:
    """Adds duration_days (end - start, may be negative), the three date years and file_size_mb."""
    return wide.withColumns(
        {
            "duration_days": F.datediff("end_date", "start_date"),
            "issue_year": F.year("issue_date"),
            "start_year": F.year("start_date"),
            "end_year": F.year("end_date"),
            "file_size_mb": F.col(size_col) / F.lit(MB),
        }
    )


def filter_range(df: DataFrame, col: str = "duration_days", lo: float = 0, hi: float = 10000):
    """Keeps rows whose value is null or within [lo, hi].

    Returns (kept rows, one-row report with the bounds and rows removed); the
    report is a lazy aggregate over the same input.
    """
    keep = F.col(col).isNull() | F.col(col).between(lo, hi)
    report = df.agg(
        F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"),
        F.count_if(~keep).cast("long").alias("removed"),
    )
    return df.filter(keep), report


def iqr_bounds(df: DataFrame, col: str = "duration_days", k: float = 1.5) -> DataFrame:
    """One row: exact linearly interpolated Q1, Q3 of the non-null values and the k-IQR bounds.

    `percentile` keeps one counter per distinct value; after the range filter
    a day count has at most ten thousand distinct values.
    """
    q = df.filter(F.col(col).isNotNull()).agg(
        F.percentile(F.col(col), F.lit(0.25)).alias("q1"), F.percentile(F.col(col), F.lit(0.75)).alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "q3", (F.col("q1") - k * iqr).alias("lower"), (F.col("q3") + k * iqr).alias("upper"))


def filter_iqr(df: DataFrame, col: str = "duration_days", k: float = 1.5):
    """Drops interquartile-range outliers, keeping nulls; an all-null column keeps every row.

    The bounds enter the filter as one scalar subquery, so the filter is a
    plain predicate with no join. Returns (kept rows, one-row report of bounds and
    rows removed).
    """
    bounds = iqr_bounds(df, col, k).select(F.struct("lower", "upper")).scalar()
    lower, upper = bounds["lower"], bounds["upper"]
    keep = F.col(col).isNull() | lower.isNull() | F.col(col).between(lower, upper)
    report = df.agg(
        lower.alias("lower"), upper.alias("upper"), F.count_if(~keep).cast("long").alias("removed")
    )
    return df.filter(keep), report


def approx_quartiles(df: DataFrame, col: str = "duration_days", k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and IQR bounds for datamarts too large for exact percentiles.

    `percentile_approx` with accuracy A keeps a sketch whose rank error is at
    most 1/A of the row count; the default gives 0.01 %.
    """
    q = df.filter(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col).cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    q1, q2, q3 = (F.col("q")[i] for i in range(3))
    return q.select(
        q1.alias("q1"), q2.alias("q2"), q3.alias("q3"),
        (q1 - k * (q3 - q1)).alias("lower"), (q3 + k * (q3 - q1)).alias("upper"),
    )


def outlier_filtered(wide_features: DataFrame, col: str = "duration_days"):
    """The range filter then the IQR filter, in that order; returns (rows, range report, IQR report)."""
    ranged, range_report = filter_range(wide_features, col)
    kept, iqr_report = filter_iqr(ranged, col)
    return kept, range_report, iqr_report


class CountedFilter(NamedTuple):
    """A filter on a column's inclusive bounds that counts what it removes while its rows are written."""

    name: str
    lower: float | None
    upper: float | None
    seen: Observation

    def keeps(self, col: str) -> Column:
        return F.col(col).isNull() | F.col(col).between(self.lower, self.upper) if self.lower is not None else F.lit(True)

    def apply(self, df: DataFrame, col: str) -> DataFrame:
        return df.observe(self.seen, F.count_if(~self.keeps(col)).alias("removed")).where(self.keeps(col))

    def report(self) -> tuple:
        """(name, lower, upper, removed), once the rows have been written."""
        return self.name, self.lower, self.upper, self.seen.get.get("removed", 0)


def counted_filters(df: DataFrame, col: str = "duration_days", iqr: bool = True, lo: float = 0, hi: float = 10000):
    """The range filter and, if asked for, the IQR filter, as one plan over `df`: (rows, filters).

    Both count in passing, so `df` is read once for the quartiles and once for the rows with their report.
    """
    filters = [CountedFilter("range", float(lo), float(hi), Observation())]
    if iqr:
        bounds = iqr_bounds(filter_range(df, col, lo, hi)[0], col).first()
        filters.append(CountedFilter("iqr", bounds["lower"], bounds["upper"], Observation()))
    for each in filters:
        df = each.apply(df, col)
    return df, filters


def build_dataset(wide_features: DataFrame, drop_outliers: bool = True) -> DataFrame:
    """Complete datamart rows of domestic legal entities, as the 13-column dataset."""
    rows = outlier_filtered(wide_features)[0] if drop_outliers else wide_features
    return dataset_columns(rows)


def explain_dataset(guarantees: DataFrame, wide_features: DataFrame, col: str = "duration_days") -> DataFrame:
    """For every record the first thing that keeps it out of the dataset: id, reason, missing_columns, in_full_dataset.

    Reasons in order: no_file, duration_range, duration_iqr, principal_type, missing_values; else kept. The full
    dataset is the one without outlier filters.
    """
    _, (in_range, in_iqr) = counted_filters(wide_features, col)
    rows = wide_features.withColumn("currency", V.currency_name("currency_from_value"))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.DATASET_COLUMNS]))
    domestic = F.coalesce(F.col("pcpl_type") == config.DOMESTIC_LEGAL_ENTITY, F.lit(False))
    rows = rows.select("id", missing.alias("missing_columns"), domestic.alias("domestic"), in_range.keeps(col).alias("in_range"),
                       in_iqr.keeps(col).alias("in_iqr"))
    reason = (F.when(F.col("domestic").isNull(), "no_file").when(~F.col("in_range"), "duration_range").when(~F.col("in_iqr"), "duration_iqr")
              .when(~F.col("domestic"), "principal_type").when(F.size("missing_columns") > 0, "missing_values").otherwise("kept"))
    full = F.coalesce(F.col("domestic") & (F.size("missing_columns") == 0), F.lit(False))
    return guarantees.select("id").distinct().join(rows, "id", "left").select(
        "id", reason.alias("reason"), "missing_columns", full.alias("in_full_dataset"))


def dataset_columns(rows: DataFrame) -> DataFrame:
    """Domestic legal entities' rows with the dataset's 13 columns, rows with any null dropped."""
    out = rows.filter(F.col("pcpl_type") == config.DOMESTIC_LEGAL_ENTITY).withColumn(
        "currency", V.currency_name("currency_from_value")
    )
    return out.select(*schemas.DATASET_COLUMNS).na.drop(how="any")
