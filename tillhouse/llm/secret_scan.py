"""Secret scanning: a trigram index selects candidate documents, and each rule's regex verifies them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import broadcast_if_small, document_key, text_or_empty
from tillhouse.llm.trigrams import (
    MATCH_ALL,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from tillhouse.operators.frames import stack


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. A match is reported if capture group `group` has at least `min_length` characters.

    `pattern` is a Java regular expression that must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by a documented prefix or delimiter.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return one row per secret in `docs` (doc_id, text): doc_id, document, kind, start, end and `secret`.

    Each rule finds leftmost non-overlapping matches; those that are too short are then dropped.
    Spans cover the full match, and offsets are zero-based code points, end-exclusive. A rule runs only on
    documents that satisfy its trigram query, or on all documents if it has no required trigram.
    `index` may be a precomputed `build_trigram_index` result for the same documents. No Python runs on the executors.

    Null texts, empty texts and empty tables produce no rows. Duplicate rows count as one document, null ids
    are treated like any other id, texts are never truncated, and other columns are ignored.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    match_dfs = []
    if unindexed_rules := [rule for rule in rules if rule.kind not in queries]:
        match_dfs.append(
            _find_rule_matches(
                texts,
                {rule: F.col("text").rlike(rule.pattern) for rule in unindexed_rules},
            )
        )
    if queries:
        index_hits = search_index(
            build_trigram_index(texts) if index is None else index, queries
        )
        index_hits = broadcast_if_small(
            index_hits.withColumnRenamed("doc_id", "candidate")
        )
        candidates = texts.join(
            index_hits, F.col("doc_id").eqNullSafe(F.col("candidate"))
        )
        predicates = {
            rule: F.array_contains("names", rule.kind)
            for rule in rules
            if rule.kind in queries
        }
        match_dfs.append(_find_rule_matches(candidates, predicates))

    cumulative_window = Window.partitionBy("document", "kind").orderBy("number")
    matches = stack(*match_dfs).distinct().repartition("document")
    matches = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    start = (F.col("end") - F.col("length")).alias("start")
    return matches.filter("counts").select(
        "document.doc_id", "document", "kind", start, "end", "secret"
    )


def _find_rule_matches(
    texts: DataFrame, predicates: dict[SecretRule, Column]
) -> DataFrame:
    """Return each rule's matches in texts satisfying its predicate, with the lengths of the match and preceding gap."""

    def extract_matches(rule: SecretRule) -> Column:
        parts = F.arrays_zip(
            F.split("text", rule.pattern).alias("gap"),
            F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole"),
            F.regexp_extract_all("text", F.lit(rule.pattern), rule.group).alias(
                "secret"
            ),
        )
        rule_columns = F.lit(rule.kind).alias("kind"), F.lit(rule.min_length).alias(
            "min_length"
        )
        return F.struct(*rule_columns, F.when(predicates[rule], parts).alias("parts"))

    by_rule = texts.select(document_key(), "*").select(
        "document", F.inline(F.array(*map(extract_matches, predicates)))
    )
    parts = by_rule.select(
        "document", "kind", "min_length", F.posexplode("parts").alias("number", "part")
    )
    return parts.filter("part.whole IS NOT NULL").select(
        "document",
        "kind",
        "number",
        F.length("part.gap").alias("gap"),
        F.length("part.whole").alias("length"),
        "part.secret",
        (F.length("part.secret") >= F.col("min_length")).alias("counts"),
    )
