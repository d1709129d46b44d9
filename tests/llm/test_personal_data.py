"""Test PII detection against regexes, held-out sentences and brute force. All people and numbers are synthetic."""

import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import get_data_dir
from odd_corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_documents_table,
    sort_rows,
    collect_sorted_tuples,
    write_tables,
)

from tillhouse.llm.crf import LinearChainCRF, Lattice, fit_crf
from tillhouse.llm.personal_data import (
    SPANS_SCHEMA,
    find_personal_data,
    mask_personal_data,
    train_tagger,
)
from tillhouse.llm.queries import personal_data_report
from tillhouse.llm.tagger_examples import generate_training_examples


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(numbers):
    return (
        sum(numbers[::-2])
        + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][n] for n in numbers[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_training_examples(spark))


def test_base_spans_match_reference_regexes_and_are_all_reported(spark, tmp_path):
    rng = random.Random(14)
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.org",
        ".",
        " ",
        " ",
        "-",
        "+",
        "_",
        "1",
        "0255",
        "256",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0000", "😀", "é", "\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(600)
    ] + EDGE_CASE_ROWS
    rows += [(700, "word " * 60_000 + "last@example.com"), (701, "0" * 5000 + ".1.1.1")]

    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()

    report = personal_data_report(
        spark, write_tables(tmp_path, documents=make_documents_table(rows))
    ).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert all(sum(row[column] for row in report) > 3 for column in range(1, 5))
    assert all(
        set(reference_spans(dict(rows)[row.doc_id])) <= set(row.spans.split(","))
        for row in report
    )


def test_tagger_is_accurate_on_held_out_sentences(spark, tagger):
    examples = generate_training_examples(spark, 400, seed=1).collect()
    decoded = tagger.chain.decode([row.text.encode() for row in examples])
    is_correct = [
        list(tagger.tagged(row.text, labels)) == row.spans
        for row, labels in zip(examples, decoded)
    ]
    assert np.mean(is_correct) >= 0.95


def test_tagger_has_no_false_positives_on_clean_documents(tagger):
    texts = pq.read_table(f"{get_data_dir('sf0.1')}/documents.parquet")[
        "text"
    ].to_pylist()
    clean_texts = [
        text
        for text in texts
        if not re.search(r"[@+]|[0-9]\.[0-9]+\.[0-9]|\b4[0-9]{15}", text)
    ]
    results = zip(clean_texts, tagger.find([text.encode() for text in clean_texts]))
    assert len(clean_texts) > 0.9 * len(texts)
    assert [
        text[start:end]
        for text, spans in results
        for _, start, end, by_pattern in spans
        if not by_pattern
    ] == []


def test_masking_covers_context_dependent_pii(spark, tagger):
    text = "😀 please ask Dr. Ada Example, who lives at 12 Sample Street, or call (555) 010-0199 or a@example.com."
    masked_text = (
        "😀 please ask Dr. [NAME], who lives at [ADDRESS], or call [PHONE] or [EMAIL]."
    )
    clean_text = "The Example Project made version 2.0 on 2024-01-31 for 1,200 users."
    docs_df = documents(
        spark,
        [(1, text), (2, clean_text), (3, "1.2.3.4@example.com"), (4, None), (5, "")],
    )
    expected = [(1, masked_text), (2, clean_text), (3, "[EMAIL]"), (4, None), (5, "")]
    assert (
        collect_sorted_tuples(docs_df.select("doc_id", mask_personal_data(tagger)))
        == expected
    )


def test_patterns_run_in_linear_time_on_very_long_tokens(tagger):
    assert tagger.find([b"a" * 1_000_000 + b" @", b"1" * 1_000_000]) == [[], []]


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(15)
    texts = [b"Aa 11 b-b CC 1.1", b"", b"x", b"1 2 3 a B c", b"Zz zz"]
    untrained = fit_crf(
        texts,
        [np.zeros(len(text.split()), int) for text in texts],
        np.ones((3, 3), bool),
        {},
        steps=0,
    )
    weights = (
        rng.normal(size=arr.shape).astype(np.float32)
        for arr in (untrained.emissions, untrained.transitions)
    )
    model = LinearChainCRF({}, untrained.attributes, next(weights), 5 * next(weights))
    for text, labels in zip(texts, model.decode(texts)):
        scores = model.label_scores(Lattice([text], {}))
        path_scores = {
            path: sum(scores[label, position] for position, label in enumerate(path))
            + sum(model.transitions[pair] for pair in pairwise(path))
            for path in product(range(3), repeat=len(labels))
        }
        assert tuple(labels) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("one word", [None, ("name", None, 3)])]]
)
def test_tagger_falls_back_to_patterns_without_valid_training_examples(spark, examples):
    untrained_tagger = train_tagger(
        spark.createDataFrame(examples, f"text string, spans {SPANS_SCHEMA}")
    )
    assert untrained_tagger.find([b"Dr. Ada Example 1.2.3.4"]) == [
        [("ip", 16, 23, True)]
    ]
    assert find_personal_data(documents(spark, []), untrained_tagger).collect() == []
