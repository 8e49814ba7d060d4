"""Download outcome rules and the attachment-failure roll-up on hand-built rows."""

from __future__ import annotations

import hashlib

from bgmart.operators import downloads as DL
from bgmart.sources.store import store_index

RESP = "id long, file_index int, body string, delivered_name string, content binary, fetch_status string"
BLOB = "path string, length long, content binary"
FILES = "run_id long, id long, file_index int, stored_path string"


def test_first_matching_rule_wins(spark):
    responses = spark.createDataFrame([
        (1, 1, "", "a.pdf", b"x", "OK"),
        (1, 2, "File with uid 5 not found", None, None, "OK"),
        (1, 3, "Файл с uid 4 не найден", None, None, "OK"),
        (1, 4, '{"status":"ERROR","message":"internal"}', None, None, "OK"),
        (1, 5, "", None, None, "STALLED"),
        (1, 6, "", None, None, "TIMEOUT"),
        (1, 7, "", None, b"", "OK"),
        (1, 8, "", "b.pdf", b"%PDF", "OK"),
    ], RESP)
    blobs = spark.createDataFrame([("file:/s/attachments/1/1_1.pdf", 1, b"x")], BLOB)
    files = spark.createDataFrame([(1, 1, 1, "attachments/1/1_1.pdf")], FILES)
    out = {r["file_index"]: r["download_status"] for r in DL.classify_downloads(responses, files, store_index(blobs)).collect()}
    assert out == {1: "SKIPPED_EXISTS", 2: "FAILED_NOT_FOUND", 3: "FAILED_NOT_FOUND", 4: "FAILED_ERROR_PAGE",
                   5: "FAILED_STALLED", 6: "FAILED_TIMEOUT", 7: "FAILED_MISSING", 8: "DOWNLOADED"}
    forced = DL.classify_downloads(responses, files, store_index(blobs), force=True).filter("file_index = 1")
    assert forced.first()["download_status"] == "DOWNLOADED"


def test_finalized_rows_take_suffix_hash_and_pages(spark):
    pdf = b"%PDF-1.4\n1 0 obj << /Type /Page >> endobj 2 0 obj << /Type /Page >> endobj\n%%EOF"
    manifest = spark.createDataFrame(
        [(5, 9, 1, "9_1", "attachments/9/9_1", "orig", "u1", 1, "N", 0, "", "SKIPPED_OFFLINE", ""),
         (5, 9, 2, "9_2.pdf", "attachments/9/9_2.pdf", "o.pdf", "u2", 1, "N", 0, "application/pdf", "SKIPPED_OFFLINE", ""),
         (5, 9, 3, "9_3.pdf", "attachments/9/9_3.pdf", "o.pdf", "u3", 1, "N", 0, "application/pdf", "SKIPPED_OFFLINE", "")],
        "run_id long, id long, file_index int, stored_filename string, stored_path string, original_filename string, "
        "download_url string, document_index int, document_number string, page_count int, mime_type string, "
        "download_status string, sha256 string")
    responses = spark.createDataFrame([(9, 1, "", "scan.PDF", pdf, "OK"), (9, 3, "", None, None, "TIMEOUT")], RESP)
    blobs = spark.createDataFrame([("file:/s/attachments/9/9_2.pdf", len(pdf), pdf)], BLOB)
    rows = {r["file_index"]: r for r in DL.finalize_downloads(manifest, responses, blobs).collect()}
    assert rows[1]["download_status"] == "DOWNLOADED" and rows[1]["stored_filename"] == "9_1.PDF"
    assert rows[1]["sha256"] == hashlib.sha256(pdf).hexdigest() and rows[1]["page_count"] == 2
    assert rows[2]["download_status"] == "SKIPPED_EXISTS" and rows[2]["page_count"] == 2
    assert rows[3]["download_status"] == "FAILED_TIMEOUT" and rows[3]["stored_path"] == "" and rows[3]["mime_type"] == ""


def test_roll_up_failures(spark):
    g = spark.createDataFrame([(1, 1, "OK", None), (1, 2, "OK", ["w"]), (1, 3, "PARTIAL", None), (1, 4, "OK", None)],
                              "run_id long, id long, status string, warnings array<string>")
    f = spark.createDataFrame([(1, 1, 1, "FAILED_X"), (1, 1, 2, "FAILED_Y"), (1, 2, 1, "FAILED_X"),
                               (1, 2, 2, "DOWNLOADED"), (1, 3, 1, "DOWNLOADED")],
                              "run_id long, id long, file_index int, download_status string")
    out = {r["id"]: (r["status"], r["warnings"]) for r in DL.roll_up_failures(g, f).collect()}
    assert out[1] == ("ERROR", ["Attachment failures: 2/2"])
    assert out[2] == ("PARTIAL", ["w", "Attachment failures: 1/2"])
    assert out[3] == ("PARTIAL", None) and out[4] == ("OK", None)


def test_pdf_page_counting_rejects_object_streams(spark):
    from bgmart.sources.store import count_pdf_pages

    good = b"%PDF /Type /Pages /Type/Page /Type /Page\n%%EOF"
    objstm = b"%PDF /Type /ObjStm /Type /Page %%EOF"
    twice = b"%PDF /Type /Page %%EOF /Type /Page %%EOF"
    blobs = spark.createDataFrame([("a/x.PDF", 1, good), ("a/y.pdf", 1, objstm), ("a/z.pdf", 1, twice),
                                   ("a/w.txt", 1, good)], BLOB)
    out = {r["path"]: r["page_count"] for r in count_pdf_pages(blobs).collect()}
    assert out == {"a/x.PDF": 2, "a/y.pdf": None, "a/z.pdf": None, "a/w.txt": None}
