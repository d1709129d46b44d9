"""Test the corpus pipeline stage by stage on edge cases, and end to end."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from helpers import get_data_dir
from odd_corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    sort_rows,
)
from pyspark.sql import functions as F

import corpus_pipeline
from tillhouse.llm.near_dedup import fingerprint
from tillhouse.llm.queries import exact_duplicates, secret_report, url_verdicts

LONG_TEXT = " ".join(f"word{n}" for n in range(3000))
ROWS = [
    *EDGE_CASE_ROWS,
    (1, LONG_TEXT),
    (2, LONG_TEXT.upper()),
    (3, LONG_TEXT + " more"),
]
DISTINCT_EDGE_CASE_ROWS = EDGE_CASE_ROWS[4:8]


def run_stage(stage, spark):
    docs = documents(spark, ROWS).withColumn(
        "tags.v1", F.create_map(F.lit("a"), F.lit(1))
    )
    result = stage(spark, docs, get_data_dir("sf0.01"))
    rows = result.collect()
    assert result.dtypes == docs.dtypes and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
    return sort_rows((row.doc_id, row.text) for row in rows)


def test_exact_dedup_keeps_one_row_per_text(spread_spark):
    expected = [*DISTINCT_EDGE_CASE_ROWS, (9002, ""), (9003, " \t\n"), *ROWS[-2:]]
    assert run_stage(corpus_pipeline.remove_copies, spread_spark) == sort_rows(expected)


def test_near_dedup_keeps_one_row_per_cluster(spread_spark):
    expected = [*DISTINCT_EDGE_CASE_ROWS, (9001, None), (1, LONG_TEXT)]
    assert run_stage(corpus_pipeline.remove_near_copies, spread_spark) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.mix]
)
def test_stage_returns_rows_unchanged_and_at_most_twice(spark, stage):
    row_counts = Counter(run_stage(stage, spark))
    assert row_counts and set(row_counts) <= set(ROWS) and max(row_counts.values()) <= 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, name, stage):
    assert stage(spark, documents(spark, []), get_data_dir("sf0.001")).collect() == []


def test_pipeline_encodes_filtered_deduplicated_documents_once_or_twice(spark):
    data_dir = get_data_dir("sf0.01")
    docs, labels = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    result = (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "round_trip").collect()
    )
    doc_counts = Counter(doc_id for doc_id, _ in result)
    assert all(round_trip for _, round_trip in result) and set(doc_counts.values()) == {
        1,
        2,
    }

    texts = [ascii_lower(row["text"]) for row in docs if row["doc_id"] in doc_counts]
    fingerprints = [fingerprint(text.encode()) % 2**64 for text in texts]
    assert len(set(texts)) == len(texts) > 0.7 * len(docs)
    assert (
        min(
            (left ^ right).bit_count()
            for n, left in enumerate(fingerprints)
            for right in fingerprints[:n]
        )
        > 4
    )
    assert (
        sum(row["quality"] == 0 and row["doc_id"] in doc_counts for row in labels) <= 3
    )


@pytest.mark.parametrize("job", [secret_report, url_verdicts, exact_duplicates])
def test_native_jobs_do_not_require_python_workers(spark, job, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert job(spark, get_data_dir("sf0.001")).collect()
