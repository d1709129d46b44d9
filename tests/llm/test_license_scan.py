"""Test license scanning against word-by-word matching and a reference edit distance."""

import random
import re

import pytest
from odd_corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_documents_table,
    ascii_lower,
    sort_rows,
    collect_sorted_tuples,
    write_tables,
)

from tillhouse.llm.license_scan import Notice, NoticeFinder, scan_licenses
from tillhouse.llm.queries import license_report

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_report(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_base_notice_counts_match_reference(spark, tmp_path):
    rng = random.Random(3)
    parts = [
        "Under the MIT License",
        "under the",
        "mit license",
        "Apache License, Version 2.0",
        "CC BY-NC",
        "cc",
        "by",
    ]
    parts += [
        "nc",
        "é",
        "s",
        "\u00a0",
        " ",
        " ",
        " ",
        "_",
        "\n",
        "\x00",
        "apache license version 20",
        "thunder",
    ]
    rows = [(n, "".join(rng.choices(parts, k=30))) for n in range(500)] + EDGE_CASE_ROWS
    rows.append((600, "word " * 200_000 + "cc-by-nc " * 5000))
    report = license_report(
        spark, write_tables(tmp_path, documents=make_documents_table(rows))
    ).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        reference_license_report(*row) for row in rows
    )
    for row in report:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert row.score == 1 if row.n_base else 0 <= row.score < 1


def test_misspelt_notice_is_reported_with_edit_distance_and_span(spark):
    text = "😀 Released  UNDER the M1T Licence. GNU Lesser General Public License; under the MPL license"
    [(_, n_words, matches)] = collect_sorted_tuples(
        scan_licenses(documents(spark, [(1, text)]))
    )
    assert n_words == 15
    assert [
        (match.label, match.edits, match.word, text[match.start : match.end])
        for match in matches
    ] == [
        ("mit", 2, 2, "UNDER the M1T Licence"),
        ("lgpl", 0, 6, "GNU Lesser General Public License"),
        ("mpl", 0, 11, "under the MPL license"),
    ]


@pytest.mark.parametrize(
    "phrase, max_edits",
    [("under the mit license", 2), ("ab ab ab ba", 3), ("all rights", 1)],
)
def test_seed_search_finds_best_match_within_max_edits(phrase, max_edits):
    rng = random.Random(4)
    finder = NoticeFinder([Notice("any", phrase, max_edits)])
    for _ in range(300):
        chars = list(phrase)
        for _ in range(rng.randint(0, max_edits + 1)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choice(
                ["", " ", "a", "b", "e", "t"]
            )
        words = f"{rng.choice(['', 'a ', 'ab '])}{''.join(chars)}{rng.choice(['', ' b', ' e'])}".split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(ngram, phrase) for ngram in ngrams)
        _, matches = finder.find(" ".join(words).encode())
        assert min((match[2] for match in matches), default=None) == (
            min_distance if min_distance <= max_edits else None
        ), words


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
