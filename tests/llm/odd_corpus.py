"""Small edge-case corpora and helpers for testing the corpus operators."""

import random
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from helpers import assert_same_rows

from tillhouse import sql

# Possible user column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "document row score size hash name spans start position fingerprint kept _place _route _slice".split()

# Null and empty texts, a duplicate row, an id with two different texts, and null ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "Twice the same row"),
    (9004, "Twice the same row"),
    (9005, "one id with this text"),
    (9005, "and with quite another one"),
    (None, "Ünïcödé 😀 without\u00a0any id"),
    (None, None),
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(1, 6))) for _ in range(n_words)
    )


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) rows, adding all `CONFLICTING_COLUMNS`."""
    fields = [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "source", *CONFLICTING_COLUMNS)),
    ]
    records = (
        dict(zip(("doc_id", "text", "source"), row))
        | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for row in rows
    )
    return pa.Table.from_pylist(list(records), pa.schema(fields))


def documents(spark, rows: Iterable[tuple]):
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def write_tables(output_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_sorted_tuples(df) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_job_matches_sql(spark, job, data_dir: str, table: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        assert_same_rows(
            job(spark, data_dir).toArrow(),
            pa.table(connection.sql(sql.build_query(job.__name__))),
        )
