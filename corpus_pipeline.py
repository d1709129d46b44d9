"""Turn raw documents into training tokens: quality filtering, exact and near deduplication, mixing and tokenisation.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables.
Every stage except the last returns rows of `docs` unmodified, preserving all input columns regardless of
name. All stages treat null text as empty, never truncate text, and return empty output for empty input.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_duplicates
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.pieces import encode_documents, load_piece_model
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import corpus_quality_model, drifting_curriculum
from tillhouse.session import get_shared_dir
from tillhouse.sources.raw import read_raw_with_file_schema


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_low_quality(docs, corpus_quality_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id (nulls last)."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of similar SimHash fingerprints."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, at most twice each, and return them in training order."""
    return mix_sources(docs, drifting_curriculum)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and check that the encoding round-trips."""
    return encode_documents(docs, load_piece_model(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in the shared directory."""
    run_dir = f"{get_shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_raw_with_file_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
