"""Monitoring jobs over a data root: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart.operators import curation as CU
from bgmart.operators import monitoring as M
from bgmart.operators.datamart import pick_wide
from bgmart.plans.consolidate import DATAMART_SQL, datamart
from bgmart.session import scratch_dir
from bgmart.sources.store import store_index
from bgmart.sources.tables import read_table


def attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How completely each card field is filled in every run."""
    return M.attribute_coverage(read_table(spark, root, "attributes"))


def field_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed on each record's card from run to run."""
    return M.field_changes(read_table(spark, root, "attributes"))


def reconcile_store(spark: SparkSession, root: str) -> DataFrame:
    """Missing, damaged, unclaimed and sound files of the store against all manifests."""
    return M.reconcile_store(read_table(spark, root, "guarantee_files"), read_table(spark, root, "attachment_blobs"))


def bank_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each bank's outstanding guarantees at every month end, on rows with a plausible duration."""
    kept, _ = CU.filter_range(CU.derive_features(datamart(spark, root)))
    return M.bank_exposure(kept)


def validate_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts the problems of the collection history and parts its rows.

    Rows that conflict, are orphaned or have an unknown status go to `{out}/quarantine/{table}` with their problems, all
    others to `{out}/clean/{table}`, equal rows once. `out` is by default a fresh folder of the shared checkpoint root.
    """
    out = out or scratch_dir(spark, "validated")
    guarantees = read_table(spark, root, "guarantees")
    counts = []
    for name in M.ROW_KEYS:
        path = f"{out}/marked/{name}"
        M.mark_problems(name, read_table(spark, root, name), guarantees).write.parquet(path)
        marked = spark.read.parquet(path)
        marked.where(F.size("problems") > 0).drop("copies").write.parquet(f"{out}/quarantine/{name}")
        marked.where(F.size("problems") == 0).drop("copies", "problems").write.parquet(f"{out}/clean/{name}")
        counts.append(M.count_problems(name, marked))
    return reduce(DataFrame.unionByName, counts)


def party_register(spark: SparkSession, root: str) -> DataFrame:
    """All banks, principals and beneficiaries by tax number, with their roles, names and period of activity."""
    return M.party_register(datamart(spark, root))


def source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Guarantees whose card gives two numbers, amounts or end dates."""
    tables = [read_table(spark, root, name) for name in ("guarantees", "attributes", "guarantee_files")]
    return M.source_conflicts(pick_wide(*tables, store_index(read_table(spark, root, "attachment_blobs"))))


# Reference SQL (DuckDB) over the collection tables.
PARTY_REGISTER_SQL = f"""
WITH w AS ({DATAMART_SQL}),
p AS (
  SELECT 'bank' AS role, bank_inn AS inn, bank_name AS name, issue_date FROM w
  UNION ALL SELECT 'principal', pcpl_inn, pcpl_name, issue_date FROM w
  UNION ALL SELECT 'beneficiary', bene_inn, bene_name, issue_date FROM w),
c AS (SELECT regexp_replace(inn, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}\\x{{1C}}-\\x{{1F}}]+', '', 'g') AS inn, role, name, issue_date FROM p),
n AS (SELECT inn, name, row_number() OVER (PARTITION BY inn ORDER BY count(*) DESC, name) AS k FROM c WHERE name IS NOT NULL GROUP BY inn, name)
SELECT c.inn, any_value(n.name) AS name, count(DISTINCT c.name) AS names, count(*) FILTER (WHERE role = 'bank') AS as_bank,
  count(*) FILTER (WHERE role = 'principal') AS as_principal, count(*) FILTER (WHERE role = 'beneficiary') AS as_beneficiary,
  min(issue_date) AS first_issue, max(issue_date) AS last_issue
FROM c LEFT JOIN n ON n.inn = c.inn AND n.k = 1 WHERE c.inn <> '' GROUP BY c.inn
"""
