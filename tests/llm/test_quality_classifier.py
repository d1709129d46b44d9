"""Test the quality classifier on held-out labels and edge-case rows."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import get_data_dir
from odd_corpus import EDGE_CASE_ROWS, documents, generate_random_text, write_tables

from tillhouse.llm.quality import quality_score, train_quality_model
from tillhouse.llm.queries import quality_scores


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int").selectExpr(
        "*", "'mine' AS text", "'mine' AS good"
    )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    scored = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == is_held_out(n) and row.predicted == (row.score >= 0.5)
        for n, row in scored.items()
    )
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        ids = [
            row["doc_id"]
            for row in labels
            if is_held_out(row["doc_id"]) and row["quality"] == quality
        ]
        assert (
            np.mean([scored[doc_id].predicted == quality for doc_id in ids])
            >= min_recall
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    texts_only = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    flipped_dir = write_tables(
        tmp_path, labels=pa.Table.from_pylist(flipped_labels), documents=texts_only
    )
    assert {
        row.doc_id: row for row in quality_scores(spark, flipped_dir).collect()
    } == scored


def test_model_trained_on_capped_sample_with_dirty_labels_scores_full_text_of_every_row(
    spread_spark,
):
    rng = random.Random(13)
    # The uppercase texts are synthetic examples of low-quality documents.
    rows = [
        (
            n,
            (
                generate_random_text(rng, 40)
                if n % 2
                else generate_random_text(rng, 40).upper().replace(" ", "!! ")
            ),
        )
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(100)] * 2 + [
        (None, 1),
        (101, None),
        (102, 7),
        (103, 0),
        (103, 1),
        (777, 0),
    ]
    long_texts = [(300, "la " * 300_000), (301, "la " * 300_000 + rows[0][1])]
    docs_df = documents(spread_spark, rows + EDGE_CASE_ROWS + long_texts)
    model = train_quality_model(
        docs_df, make_labelled_df(spread_spark, labels), max_rows=60
    )
    scored = docs_df.select("doc_id", quality_score(model)).collect()
    scores = dict(scored)
    assert len(scored) == 202 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert all((scores[n] >= 0.5) == n % 2 for n in range(200))
    assert scores[9001] == scores[9002] and scores[301] < scores[300]


@pytest.mark.parametrize(
    "labels, side", [([], 0), ([(1, 1), (2, 1)], 1), ([(1, 0), (2, 0)], -1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, side):
    model = train_quality_model(
        documents(spark, [(1, "some text"), (2, None)]), make_labelled_df(spark, labels)
    )
    assert (
        np.sign(model.score(b"any text") - 0.5)
        == np.sign(model.score(b"") - 0.5)
        == side
    )
    assert documents(spark, []).select(quality_score(model)).collect() == []
