"""Shared fixtures: one local Spark session, the test data folders and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from quillstat.session import build_session

TABLES = ["book_lines", "post_lines", "company_lines", "quote_lines", "page_fetches"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quillstat-tests-")
    session = build_session(
        "quillstat-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="quillstat-out-")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
