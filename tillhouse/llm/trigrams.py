"""Build an inverted index of byte trigrams, and translate regular expressions into Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries both
lowercase A-Z, so one index serves case-sensitive and case-insensitive patterns.
"""

import re
import warnings
import zlib
from collections.abc import Iterable, Mapping
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import ascii_lower, text_or_empty
from tillhouse.operators.frames import create_literal_df

# An OR of terms, each an AND of trigrams.
Query = frozenset[frozenset[bytes]]
MATCH_ALL: Query = frozenset({frozenset()})

# A subpattern that expands to more literals or terms than this is omitted from the query, which can only add candidates.
_MAX_ALTERNATIVES = 32
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return the postings (trigram, doc_id) of all documents.

    A trigram is stored as its CRC-32, which is collision-free for three bytes. To reuse the index
    across searches, write it sorted by trigram. If it is not materialised, the scan emits only
    the postings that a search needs.
    """
    indexable_docs = docs.filter(F.octet_length(text_or_empty()) >= 3)
    lowercased = indexable_docs.select(
        "doc_id", ascii_lower(text_or_empty()).cast("binary").alias("bytes")
    )
    positions = lowercased.select(
        "*", F.explode(F.sequence(F.lit(1), F.length("bytes") - 2)).alias("place")
    )
    return positions.select(
        F.crc32(F.substring("bytes", F.col("place"), 3)).alias("trigram"), "doc_id"
    ).distinct()


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the documents that match any of the named `queries`, as doc_id and an array of matching query `names`."""
    terms = [(name, term) for name, query in queries.items() for term in query]
    query_rows = [
        {
            "trigram": zlib.crc32(trigram),
            "name": name,
            "term": term_id,
            "needed": len(term),
        }
        for term_id, (name, term) in enumerate(terms)
        for trigram in term
    ]
    query_trigrams = create_literal_df(
        index.sparkSession,
        "trigram bigint, name string, term int, needed int",
        query_rows,
    )
    postings = index.filter(
        F.col("trigram").isin(sorted({row["trigram"] for row in query_rows}))
    )
    # Intersect posting lists by counting: a document matches a term if it contains all of the term's trigrams.
    hit_counts = (
        postings.join(F.broadcast(query_trigrams), "trigram")
        .groupBy("doc_id", "name", "term", "needed")
        .count()
    )
    return (
        hit_counts.filter("count = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("name").alias("names"))
    )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches `pattern`, or `MATCH_ALL` if no trigram is required.

    Java-only regex syntax, such as `\\p{L}` or nested character classes, also returns `MATCH_ALL`.
    """
    if re.search(r"\\v|\[[^\]]*\[", pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _extract_required_trigrams(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _or_query(terms: Iterable[frozenset[bytes]]) -> Query:
    distinct_terms = set(terms)
    return frozenset(
        term
        for term in distinct_terms
        if not any(other < term for other in distinct_terms)
    )


def _and_query(left: Query, right: Query) -> Query:
    conjunction = _or_query(
        left_term | right_term for left_term in left for right_term in right
    )
    return (
        conjunction
        if len(conjunction) <= max(_MAX_ALTERNATIVES, len(left), len(right))
        else left
    )


def _query_from_literals(literals: set[bytes]) -> Query:
    return _or_query(
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )


def _concat_literals(
    prefixes: set[bytes] | None, suffixes: set[bytes] | None
) -> set[bytes] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_ALTERNATIVES
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_literals(nodes: Iterable[tuple]) -> set[bytes] | None:
    """Return all strings that a sequence of regex nodes can match, or None if there are too many or a node is unsupported."""
    literals = {b""}
    for opcode, value in nodes:
        if opcode is syntax.LITERAL:
            alternatives = [
                None if 0xD800 <= value <= 0xDFFF else {chr(value).encode().lower()}
            ]
        elif opcode is syntax.RANGE and value[1] - value[0] < 10:
            alternatives = [
                _expand_literals([(syntax.LITERAL, code_point)])
                for code_point in range(value[0], value[1] + 1)
            ]
        elif opcode is syntax.IN:
            alternatives = [_expand_literals([member]) for member in value]
        elif opcode is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in value[1]]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(value[-1])]
        elif opcode in _REPEAT_OPCODES and value[1] <= 8:
            alternatives = [
                _expand_literals(list(value[2]) * repeats)
                for repeats in range(value[0], value[1] + 1)
            ]
        else:
            return None
        literals = (
            None
            if None in alternatives
            else _concat_literals(literals, set().union(*alternatives))
        )
    return literals


def _extract_required_trigrams(nodes: Iterable[tuple]) -> Query:
    """Expand each run of simple nodes into literals and require their trigrams, recursing into the nodes between runs."""
    query, run_literals = MATCH_ALL, {b""}
    for opcode, value in nodes:
        node_literals = _expand_literals([(opcode, value)])
        if extended_literals := _concat_literals(run_literals, node_literals):
            run_literals = extended_literals
            continue
        query = _and_query(query, _query_from_literals(run_literals))
        run_literals = node_literals or {b""}
        if opcode is syntax.BRANCH:
            query = _and_query(
                query,
                _or_query(
                    term
                    for branch in value[1]
                    for term in _extract_required_trigrams(branch)
                ),
            )
        elif opcode is syntax.SUBPATTERN or (
            opcode in _REPEAT_OPCODES and value[0] > 0
        ):
            query = _and_query(query, _extract_required_trigrams(value[-1]))
    return _and_query(query, _query_from_literals(run_literals))
