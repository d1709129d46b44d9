"""Test secret scanning against a brute-force regex search. All credentials here are fake test values."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_documents_table,
    sort_rows,
    collect_sorted_tuples,
    write_tables,
)

from tillhouse.llm import documents as shared
from tillhouse.llm.queries import secret_report
from tillhouse.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretRule, scan_secrets
from tillhouse.llm.trigrams import (
    MATCH_ALL,
    search_index,
    build_trigram_index,
    build_trigram_query,
)

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "secret",
    "to\u212aen",
    "=",
    " = ",
    ":",
    '"',
    "'",
]
FRAGMENTS += [
    " ",
    "\n",
    "😀é",
    "AKIA",
    "akia",
    "MADEUP00",
    "0123456789ab",
    "abc",
    "x/y",
]


def reference_secret_report(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def test_report_matches_brute_force_search(spread_spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(400)
    ] + EDGE_CASE_ROWS
    rows += [(None, "token=token: abcdefgh"), (None, "token=abcdef")]
    rows += [(500, "😀" * 200_000 + " secret: 'abcdef' " * 20_000)]
    rows += [
        (501, "AKIA" + "A" * 15),
        (502, "AKIA" + "A" * 16),
        (503, "f" * 23),
        (504, "f" * 24),
        (504, "f" * 24),
    ]
    expected = sort_rows(reference_secret_report(*row) for row in rows)
    assert all(sum(row[column] > 0 for row in expected) > 2 for column in (1, 2, 3))
    assert (
        collect_sorted_tuples(
            secret_report(
                spread_spark,
                write_tables(tmp_path, documents=make_documents_table(rows)),
            )
        )
        == expected
    )


def test_detects_known_formats_using_stored_index_without_broadcast(
    spread_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shared, "BROADCAST_ROWS", 0)
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-made-up-token",
        "stripe": "sk_live_" + "x" * 16,
        "jwt": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "url_login": "://nobody:nothing@",
    }
    docs_df = documents(
        spread_spark, [(n, f"é {text} .") for n, text in enumerate(samples.values())]
    )
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    secrets_df = scan_secrets(
        docs_df, index=spread_spark.read.parquet(str(tmp_path / "index"))
    )
    expected = sort_rows(
        (kind, 2, 2 + len(text), text) for kind, text in samples.items()
    )
    assert (
        collect_sorted_tuples(secrets_df.select("kind", "start", "end", "secret"))
        == expected
    )


def test_only_documents_with_all_trigrams_of_a_term_are_candidates(spark):
    docs_df = documents(
        spark,
        [(1, "a TOKEN"), (2, "tok oke"), (3, "ken oke tok"), (4, "secret"), (5, "to")],
    )
    candidates_df = search_index(
        build_trigram_index(docs_df),
        {"rule": build_trigram_query("(token|secret)[0-9]*")},
    )
    assert collect_sorted_tuples(candidates_df) == [
        (1, ["rule"]),
        (3, ["rule"]),
        (4, ["rule"]),
    ]


def test_empty_table_has_no_secrets(spark):
    assert scan_secrets(documents(spark, [])).count() == 0


def test_duplicate_rule_kinds_are_rejected(spark):
    with pytest.raises(ValueError, match="kind"):
        scan_secrets(documents(spark, []), [SecretRule("a", "x"), SecretRule("a", "y")])


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab", "abc|d", "(abc)?x", r"\p{L}abc", "[a[bc]]de", "[^a]bc"],
)
def test_patterns_without_required_trigram_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in BASE_RULES[1:] + FORMAT_RULES]
    + [
        REFERENCE_RULES[0][1],
        "ab(cd|e+f)gh",
        "(?:abc){2,}d?ef",
        "a[bc]{2}d.efg",
        "x(?:é😀y|zz?z)w",
        "(abc|de*f)+ghi",
    ],
)
@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True)).encode().lower()
    assert any(
        all(trigram in text for trigram in term)
        for term in build_trigram_query(pattern)
    )
