"""SentencePiece encoding and decoding of DataFrame columns using the model's transducer."""

import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.transducer import PieceModel, Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"
# Token ids use more memory than the source text, so emit them in small batches.
_OUTPUT_BATCH_ROWS = 256


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a `.model` file from any Spark-readable path. Defaults to `DEFAULT_MODEL` under $TOKENIZER_DIR."""
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    return PieceModel.parse(
        bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    )


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize `docs` (doc_id, text), returning doc_id, `token_ids`, `n_tokens` and `round_trip` in input order.

    `round_trip` is true if decoding the ids reproduces the text. With byte fallback enabled and whitespace
    preserved, it is false only if the text contains the whitespace marker U+2581 or is not valid UTF-8.

    Null and empty texts have no tokens. Each row is encoded independently and in full, including duplicates
    and rows with a null id. Other columns are ignored, and no shuffle is needed.
    """

    @F.arrow_udf("struct<token_ids array<int>, round_trip boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(model)
        for texts in batches:
            rows = zip(
                transducer.encode(
                    text.as_py().decode(errors="replace") for text in texts
                ),
                texts,
            )
            for output_batch in batched(rows, _OUTPUT_BATCH_ROWS):
                token_ids = pa.array(
                    [ids for ids, _ in output_batch], pa.list_(pa.int32())
                )
                round_trip = pa.array(
                    transducer.decode(ids).encode() == text.as_py()
                    for ids, text in output_batch
                )
                yield pa.StructArray.from_arrays(
                    [token_ids, round_trip], ["token_ids", "round_trip"]
                )

    encoded = docs.select(
        "doc_id", encode(text_or_empty().cast("binary")).alias("encoded")
    )
    n_tokens = F.size("encoded.token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "encoded.token_ids", n_tokens, "encoded.round_trip")


def decode_token_ids(token_ids: Column, model: PieceModel) -> Column:
    """Decode token id arrays to text. Null arrays stay null; null or out-of-range ids map to the unknown token."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = Transducer(model)

        def decode_row(row: pa.ListScalar) -> str:
            ids = row.values.fill_null(-1).to_numpy()
            in_vocab = (ids >= 0) & (ids < len(model.pieces))
            return transducer.decode(np.where(in_vocab, ids, transducer.unknown_id))

        for batch in batches:
            yield pa.array(
                [decode_row(row) if row.is_valid else None for row in batch],
                pa.string(),
            )

    return decode(token_ids)
