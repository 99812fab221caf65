"""Readers for the raw line tables the analyses start from.

Each raw input is a Parquet table of delivered lines tagged with their
file and line number. Schemas are fixed, never inferred, so a reader of a
folder with thousands of files plans without touching the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOK_LINES = "book_lines"
POST_LINES = "post_lines"
COMPANY_LINES = "company_lines"
QUOTE_LINES = "quote_lines"
PAGE_FETCHES = "page_fetches"

SCHEMAS = {
    BOOK_LINES: "line_id BIGINT, file_path STRING, line_no INT, line STRING",
    POST_LINES: "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    COMPANY_LINES: "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    QUOTE_LINES: "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    PAGE_FETCHES: ("fetch_id BIGINT, url STRING, status INT, fetched_at TIMESTAMP_NTZ, "
                   "body STRING"),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
