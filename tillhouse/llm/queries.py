"""Corpus jobs. Each runs one operator with production settings on a full table in a data directory."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import ascii_lower, document_key, text_or_empty
from tillhouse.llm.exact_dedup import find_duplicate_groups
from tillhouse.llm.license_scan import BASE_NOTICES, scan_licenses
from tillhouse.llm.mixing import Schedule, Source, plan_mix
from tillhouse.llm.near_dedup import find_near_duplicate_groups
from tillhouse.llm.neighbours import build_index, tune_probe_count, search
from tillhouse.llm.personal_data import PII_RULES, find_personal_data, train_tagger
from tillhouse.llm.pieces import encode_documents, load_piece_model
from tillhouse.llm.quality import QualityModel, quality_score, train_quality_model
from tillhouse.llm.secret_scan import BASE_RULES, FORMAT_RULES, scan_secrets
from tillhouse.llm.tagger_examples import generate_training_examples
from tillhouse.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, filter_urls
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.raw import read_raw_with_file_schema

URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)


def drifting_curriculum(sources: Sequence[Source]) -> dict[Source, Schedule]:
    """Assign schedules that start from a uniform mix and shift so that source weights average 3, 1, 2, repeating."""
    return dict(
        zip(sources, cycle([Schedule((2, 4)), Schedule((2, 0)), Schedule((2, 2))]))
    )


def _is_held_out() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the classifier on the documents and labels in `data_dir`, holding out a third of the ids for testing."""
    labels = read_raw_with_file_schema(spark, data_dir, "labels").filter(
        ~_is_held_out()
    )
    return train_quality_model(
        read_raw_with_file_schema(spark, data_dir, "documents"), labels
    )


def _span_report_columns(
    spans: Column, base_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Build columns for per-kind counts of `base_spans`, their SHA-256 digest, and all `spans` as kind:start:end."""

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts of secret assignments, access keys and long hex strings, and all secret spans."""
    docs = read_raw_with_file_schema(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in BASE_RULES]
    rule_order = F.array_position(
        F.lit([rule.kind for rule in BASE_RULES + FORMAT_RULES]), F.col("kind")
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", rule_order.alias("order"), "kind", "end"))
    )
    spans_by_doc = (
        scan_secrets(docs).groupBy("document").agg(sorted_spans.alias("found"))
    )
    spans = F.coalesce("found", F.array())
    base_spans = F.filter(spans, lambda span: span["kind"].isin(base_kinds))
    docs_with_spans = lookup_join(
        docs.select(document_key()), spans_by_doc, "document", "left"
    )
    return docs_with_spans.select(
        "document.doc_id", *_span_report_columns(spans, base_spans, base_kinds)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule in `URL_RULES` that matches its URL. Unmatched pages are allowed."""
    return filter_urls(
        read_raw_with_file_schema(spark, data_dir, "pages"),
        create_literal_df(spark, RULE_SCHEMA, URL_RULES),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the positions of exact base notice matches, all licenses found, and the best match score."""
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda match: match["phrase"].isin(phrases) & (match["edits"] == 0)
    )
    similarities = F.transform(
        "notices", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    scanned = scan_licenses(
        read_raw_with_file_schema(spark, data_dir, "documents")
    ).withColumn("base", base_matches)
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.array_sort(F.array_distinct("notices.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_raw_with_file_schema(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return encode_documents(
        read_raw_with_file_schema(spark, data_dir, "documents"),
        load_piece_model(spark, model_path),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector, with the recall measured during probe tuning."""
    vectors = read_raw_with_file_schema(spark, data_dir, "embeddings")
    index = build_index(vectors)
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    probes, recall = tune_probe_count(index, queries, k=5)
    return search(index, queries, k=5, probes=probes).withColumn(
        "trial_recall", F.lit(recall)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id retained from each document's duplicate group and a digest of its text, ignoring ASCII case."""
    docs = read_raw_with_file_schema(spark, data_dir, "documents")
    digests = docs.select(
        document_key(), F.sha2(ascii_lower(text_or_empty()), 256).alias("text_sha256")
    )
    groups = find_duplicate_groups(docs).join(
        digests.dropDuplicates(["document"]), "document"
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class, and whether its label was held out from training."""
    score = quality_score(corpus_quality_model(spark, data_dir)).alias("score")
    scored = read_raw_with_file_schema(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `drifting_curriculum` samples from each document, ordered by first position in the mix."""
    plan = plan_mix(
        read_raw_with_file_schema(spark, data_dir, "documents"), drifting_curriculum
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    position_bounds = F.array_min("positions").alias("first_position"), F.array_max(
        "positions"
    ).alias("last_position")
    report = plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, *position_bounds
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts of regex-matched emails, IPs, cards and phone numbers, and all PII spans."""
    detections = find_personal_data(
        read_raw_with_file_schema(spark, data_dir, "documents"),
        train_tagger(generate_training_examples(spark)),
    )
    base_spans = F.filter("spans", lambda span: span["by_pattern"])
    return detections.select(
        "doc_id",
        *_span_report_columns(
            F.col("spans"), base_spans, [rule.kind for rule in PII_RULES]
        ),
    )
