"""Each query with reference SQL agrees with it on the regular and the odd data roots."""

from __future__ import annotations

import os

import pytest

from bgmart.plans import analysis as AN
from bgmart.plans import collection as CL
from bgmart.plans import consolidate as CO
from bgmart.plans import monitoring as MO
from tests.compare import assert_same, duck

CASES = {
    "latest_per_id": (CO.latest_per_id, CO.LATEST_PER_ID_SQL),
    "align_to_latest": (CO.align_to_latest, CO.ALIGN_TO_LATEST_SQL),
    "attach_file_stats": (CO.attach_file_stats, CO.ATTACH_FILE_STATS_SQL),
    "missing_files": (CO.missing_files, CO.MISSING_FILES_SQL),
    "duplicate_files": (CO.duplicate_files, CO.DUPLICATE_FILES_SQL),
    "unique_content": (CO.unique_content, CO.UNIQUE_CONTENT_SQL),
    "storage_totals": (CO.storage_totals, CO.STORAGE_TOTALS_SQL),
    "attachment_audit": (CO.attachment_audit, CO.ATTACHMENT_AUDIT_SQL),
    "attachment_census": (CO.attachment_census, CO.ATTACHMENT_CENSUS_SQL),
    "scan_attachments": (CO.scan_attachments, CO.SCAN_ATTACHMENTS_SQL),
    "fingerprint_files": (CO.fingerprint_files, CO.FINGERPRINT_FILES_SQL),
    "pivot_document_meta": (CO.pivot_document_meta, CO.PIVOT_DOCUMENT_META_SQL),
    "current_documents": (CO.current_documents, CO.CURRENT_DOCUMENTS_SQL),
    "choose_file": (CO.choose_file, CO.CHOOSE_FILE_SQL),
    "restrict_to_selected": (CO.restrict_to_selected, CO.RESTRICT_TO_SELECTED_SQL),
    "pick_attributes": (CO.pick_attributes, CO.PICK_ATTRIBUTES_SQL),
    "pick_by_prefix": (CO.pick_by_prefix, CO.PICK_BY_PREFIX_SQL),
    "build_wide_table": (CO.build_wide_table, CO.BUILD_WIDE_TABLE_SQL),
    "read_run": (CL.read_run, CL.READ_RUN_SQL),
    "run_summary": (CL.run_summary, CL.RUN_SUMMARY_SQL),
    "retry_candidates": (CL.retry_candidates, CL.RETRY_CANDIDATES_SQL),
    "pending_ids": (CL.pending_ids, CL.PENDING_IDS_SQL),
    "build_worklist": (CL.build_worklist, CL.BUILD_WORKLIST_SQL),
    "recollect_worklist": (CL.recollect_worklist, CL.RECOLLECT_WORKLIST_SQL),
    "field_catalogue": (CL.field_catalogue, CL.FIELD_CATALOGUE_SQL),
    "lookup_records": (CL.lookup_records, CL.LOOKUP_RECORDS_SQL),
    "record_urls": (CL.record_urls, CL.RECORD_URLS_SQL),
    "normalize_text": (CL.normalize_text, CL.NORMALIZE_TEXT_SQL),
    "normalize_label": (CL.normalize_label, CL.NORMALIZE_LABEL_SQL),
    "strip_trailing_code": (CL.strip_trailing_code, CL.STRIP_TRAILING_CODE_SQL),
    "parse_amount": (CL.parse_amount, CL.PARSE_AMOUNT_SQL),
    "parse_date": (CL.parse_date, CL.PARSE_DATE_SQL),
    "file_extension": (CL.file_extension, CL.FILE_EXTENSION_SQL),
    "classify_downloads": (CL.classify_downloads, CL.CLASSIFY_DOWNLOADS_SQL),
    "value_counts": (AN.value_counts, AN.VALUE_COUNTS_SQL),
    "top_banks_by_label": (AN.top_banks_by_label, AN.TOP_BANKS_BY_LABEL_SQL),
    "derive_features": (AN.derive_features, AN.DERIVE_FEATURES_SQL),
    "filter_range": (AN.filter_range, AN.FILTER_RANGE_SQL),
    "filter_iqr": (AN.filter_iqr, AN.FILTER_IQR_SQL),
    "build_dataset": (AN.build_dataset, AN.BUILD_DATASET_SQL),
    "top_n_with_other": (AN.top_n_with_other, AN.TOP_N_WITH_OTHER_SQL),
    "top_k": (AN.top_k, AN.TOP_K_SQL),
    "yearly_counts": (AN.yearly_counts, AN.YEARLY_COUNTS_SQL),
    "distinct_values": (AN.distinct_values, AN.DISTINCT_VALUES_SQL),
    "empty_string_audit": (AN.empty_string_audit, AN.EMPTY_STRING_AUDIT_SQL),
    "column_profile": (AN.column_profile, AN.COLUMN_PROFILE_SQL),
    "histogram": (AN.histogram, AN.HISTOGRAM_SQL),
    "apply_fallbacks": (CO.apply_fallbacks, CO.APPLY_FALLBACKS_SQL),
    "extract_currency": (CO.extract_currency, CO.EXTRACT_CURRENCY_SQL),
    "roll_up_failures": (CL.roll_up_failures, CL.ROLL_UP_FAILURES_SQL),
    "mime_type": (CL.mime_type, CL.MIME_TYPE_SQL),
    "dataset_overview": (AN.dataset_overview, AN.DATASET_OVERVIEW_SQL),
    "read_all_runs": (CL.read_all_runs, CL.READ_ALL_RUNS_SQL),
    "warnings_json": (CL.warnings_json, CL.WARNINGS_JSON_SQL),
    "selected_document_meta": (CO.selected_document_meta, CO.SELECTED_DOCUMENT_META_SQL),
    "parse_local_timestamp": (CL.parse_local_timestamp, CL.PARSE_LOCAL_TIMESTAMP_SQL),
    "pack_store": (CO.pack_store, CO.PACK_STORE_SQL),
    "party_register": (MO.party_register, MO.PARTY_REGISTER_SQL),
    "source_conflicts": (MO.source_conflicts, CO.SOURCE_CONFLICTS_SQL),
    "explain_dataset": (AN.explain_dataset, AN.EXPLAIN_DATASET_SQL),
    "normalize_legal_form": (CL.normalize_legal_form, CL.NORMALIZE_LEGAL_FORM_SQL),
}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_dir, root_name, name):
    root = os.path.join(data_dir, root_name)
    query, sql = CASES[name]
    assert_same(query(spark, root), duck(root), sql)
