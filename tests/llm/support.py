"""Test helpers for the corpus operators."""

import re

import duckdb
import pyarrow as pa

from tests.support import physical_plan, read_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def run_corpus_sql(folder, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels", "benchmark"):
            if re.search(rf"\b{table}\b", sql):
                connection.register(table, read_arrow_table(folder, table))
        return pa.table(connection.sql(sql)).to_pylist()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", physical_plan(df))


def assert_no_shuffle(df):
    assert not re.search(r"\bExchange", physical_plan(df))
