"""The kept fingerprints of the attachment store."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from bgmart import schemas
from bgmart.plans import analysis, consolidate
from bgmart.sources.store import hashes_of, refresh_fingerprints


def store(spark, files):
    return spark.createDataFrame(
        [(f"file:/x/attachments/{name}", dt.datetime(2024, 1, day), len(content), content) for name, (day, content) in files.items()],
        schemas.BLOBS)


def test_only_new_and_changed_files_are_read(spark, tmp_path):
    location = str(tmp_path / "prints")
    files = {"a": (1, b"one"), "b": (1, b"two"), "gone": (1, b"x"), "empty": (1, b"")}
    refresh_fingerprints(store(spark, files), location)
    # Other bytes under the same name, size and time, made up to show that the content is not read again.
    files = {"a": (1, b"ONE"), "b": (2, b"TWO"), "new.pdf": (2, b"/Type /Page %%EOF")}
    for _ in range(2):
        found = {r["rel_path"]: r for r in hashes_of(refresh_fingerprints(store(spark, files), location)).collect()}
        assert {k: r["content_sha256"] for k, r in found.items()} == {
            "a": hashlib.sha256(b"one").hexdigest(), "b": hashlib.sha256(b"TWO").hexdigest(),
            "new.pdf": hashlib.sha256(b"/Type /Page %%EOF").hexdigest()}
        assert found["new.pdf"]["pdf_pages"] == 1 and found["a"]["pdf_pages"] is None
    assert spark.read.parquet(location).count() == 5


def test_audits_with_kept_fingerprints_read_no_content(spark, data_dir, tmp_path):
    """A second run over an unchanged store gives the same results from the kept table."""
    root = os.path.join(data_dir, "sf0.001")
    for job in (consolidate.unique_content, analysis.capped_counts):
        location = str(tmp_path / job.__name__)
        plain, _, again = (sorted(map(tuple, found.collect())) for found in (job(spark, root), job(spark, root, location), job(spark, root, location)))
        assert plain == again
        plan = job(spark, root, location)._jdf.queryExecution().executedPlan().toString()
        assert "content:binary" not in plan
