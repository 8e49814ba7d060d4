"""Registry vocabulary: section titles, field labels, phrases and URL templates.

These values are the words the procurement registry prints on its cards. The
datamart and the extraction jobs match them exactly, so they are kept here as
plain text in one place.
"""

from __future__ import annotations

# Section titles as printed on the card (the principal title holds U+2013).
SECTION_BANK = "Информация о банке-гаранте"
SECTION_PRINCIPAL = "Информация о поставщике (подрядчике, исполнителе) – принципале"
SECTION_BENEFICIARY = "Информация о заказчике-бенефициаре"
SECTION_INFO = "Информация о банковской гарантии"
SECTION_MAIN = "Сводная информация (верхний блок)"
SECTION_TERMS = "Сроки и сумма (нижний блок)"
SECTION_DOCS = "Документы: Информация о банковской гарантии"

# The four sections read from the general page, in the order their absence is reported.
TARGET_SECTIONS = [SECTION_BANK, SECTION_PRINCIPAL, SECTION_BENEFICIARY, SECTION_INFO]

# Soft-404 phrase of the registry ("the requested page does not exist").
MISSING_PAGE_PHRASE = "Запрашиваемая страница не существует"

# Label of the attachment list inside a document block ("attached files").
ATTACHMENTS_LABEL = "Прикрепленные файлы"

# Title of the document blocks on the documents page.
DOCUMENT_BLOCK_TITLE = "Информация о банковской гарантии"

# Fixed labels.
LABEL_STATUS = "Статус"
LABEL_NUMBER = "Номер банковской гарантии"
LABEL_PUBLISHED = "Размещено"
LABEL_REDACTION = "Редакция"
IN_FORCE_MARK = "Действующая"
AMOUNT_PREFIX = "Денежная сумма,"
LABEL_SUMMARY_AMOUNT = "Размер банковской гарантии"
LABEL_REGION = "Наименование субъекта РФ (код)"
LABEL_CITY = "Наименование населенного пункта местонахождения (код по ОКТМО)"
LABEL_LEGAL_FORM = "Организационно-правовая форма (код по ОКОПФ)"
LABEL_ISSUE = "Выдача банковской гарантии"
LABEL_START = "Дата вступления в силу"
LABEL_END = "Дата окончания срока действия"
LABEL_END_SUMMARY = "Окончание срока действия"
LABEL_BANK_SHORT_NAME = "Сокращенное наименование банка"
DOMESTIC_LEGAL_ENTITY = "Юридическое лицо РФ"
TABLE_ROW_SUFFIX = " (строка {n})"

# Card URL templates of the registry; {id} is the record id in decimal.
GENERAL_URL_TEMPLATE = "https://registry.example.org/bg/card/general?recordId={id}"
DOCUMENTS_URL_TEMPLATE = "https://registry.example.org/bg/card/documents?recordId={id}"

# Collection outcomes of a record, in report order.
STATUSES = ["OK", "PARTIAL", "ERROR", "TIMEOUT", "MISSING"]
FAILED_STATUSES = ["ERROR", "PARTIAL", "TIMEOUT"]

# Warning and error texts written by the extraction jobs.
WARN_NO_SUMMARY = "Top summary block not found"
WARN_NO_TABLE = "Guarantee dates table not found"
WARN_SECTION_EMPTY = "Section '{name}' found but no fields parsed"
WARN_SECTION_ABSENT = "Section '{name}' not found"
WARN_NO_ATTACHMENTS = "Attachments not found in document blocks"
WARN_NO_GENERAL = "Missing offline generalInformation HTML"
WARN_DOC_PAGE_MISSING = "Document page missing"
WARN_NO_DOC_PAGE = "Missing offline document-info HTML"
WARN_ATTACHMENT_FAILURES = "Attachment failures: {k}/{n}"

# Datamart field map: output column -> (section, labels in priority order).
FIELD_MAP = {
    "bank_inn": (SECTION_BANK, ["ИНН"]),
    "bank_name": (SECTION_BANK, [LABEL_BANK_SHORT_NAME]),
    "pcpl_inn": (SECTION_PRINCIPAL, ["ИНН"]),
    "pcpl_name": (
        SECTION_PRINCIPAL,
        [
            "Сокращенное наименование поставщика (подрядчика, исполнителя)",
            "Полное наименование поставщика (подрядчика, исполнителя)",
        ],
    ),
    "pcpl_region": (SECTION_PRINCIPAL, [LABEL_REGION]),
    "pcpl_city": (SECTION_PRINCIPAL, [LABEL_CITY]),
    "pcpl_type": (SECTION_PRINCIPAL, ["Вид"]),
    "bene_inn": (SECTION_BENEFICIARY, ["ИНН"]),
    "bene_name": (
        SECTION_BENEFICIARY,
        [
            "Сокращенное наименование заказчика",
            "Полное наименование заказчика",
            "Сокращенное наименование Заказчика",
            "Полное наименование Заказчика",
            "Сокращенное наименование заказчика-бенефициара",
            "Полное наименование заказчика-бенефициара",
        ],
    ),
    "bene_region": (SECTION_BENEFICIARY, [LABEL_REGION]),
    "bene_city": (SECTION_BENEFICIARY, [LABEL_CITY]),
    "bene_type": (SECTION_BENEFICIARY, [LABEL_LEGAL_FORM]),
    "issue_date": (SECTION_MAIN, [LABEL_ISSUE]),
    "start_date": (SECTION_TERMS, [LABEL_START]),
    "end_date": (SECTION_TERMS, [LABEL_END]),
    "end_date_fallback": (SECTION_MAIN, [LABEL_END_SUMMARY]),
    "sum_summary": (SECTION_MAIN, [LABEL_SUMMARY_AMOUNT]),
    "ikz": (
        SECTION_INFO,
        ["Идентификационный код закупки (ИКЗ)", "Идентификационный код закупки"],
    ),
    "coverage_type": (SECTION_INFO, ["Вид обеспечения"]),
    "guarantee_number": (SECTION_MAIN, [LABEL_NUMBER]),
}

# Registered MIME types by lower-case extension; anything else maps to ''.
MIME_TYPES = {
    ".pdf": "application/pdf",
    ".zip": "application/zip",
    ".jpg": "image/jpeg",
    ".jpeg": "image/jpeg",
    ".png": "image/png",
    ".gif": "image/gif",
    ".tif": "image/tiff",
    ".tiff": "image/tiff",
    ".txt": "text/plain",
    ".htm": "text/html",
    ".html": "text/html",
    ".xml": "application/xml",
    ".json": "application/json",
    ".csv": "text/csv",
    ".rtf": "application/rtf",
    ".doc": "application/msword",
    ".docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    ".xls": "application/vnd.ms-excel",
    ".xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    ".ppt": "application/vnd.ms-powerpoint",
    ".pptx": "application/vnd.openxmlformats-officedocument.presentationml.presentation",
    ".odt": "application/vnd.oasis.opendocument.text",
    ".ods": "application/vnd.oasis.opendocument.spreadsheet",
    ".7z": "application/x-7z-compressed",
    ".rar": "application/vnd.rar",
    ".gz": "application/gzip",
    ".tar": "application/x-tar",
}
