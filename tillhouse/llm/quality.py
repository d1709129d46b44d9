"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Features are scaled by their
log-count ratio between high- and low-quality texts, and a linear model with hinge loss is fitted to
these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

import math
from dataclasses import dataclass
from itertools import takewhile
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import map_text_batches
from tillhouse.llm.shapes import short_shapes
from tillhouse.operators.picks import first_per_key
from tillhouse.session import cached

MAX_TRAINING_ROWS = 10_000
_FEATURE_BITS = 20
_LONGEST_RUN = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps a margin of 1, where the hinge loss reaches zero, to a score of 0.95.
_LOGIT_SCALE = math.log(19)


@dataclass(frozen=True)
class QualityModel:
    """NBSVM parameters: a log-count ratio and a weight per hashed n-gram, plus a bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Return a score in [0, 1], where 0.5 or more classifies the text as high quality."""
        features = ngram_features(text)
        margin = (
            float(_scale_features(features, self.ratios) @ self.weights[features])
            + self.bias
        )
        return (1 + math.tanh(_LOGIT_SCALE * margin / 2)) / 2


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    cost: float = 4.0,
    min_doc_freq: int = 3,
) -> QualityModel:
    """Train a binary classifier on `docs` (doc_id, text) and `labels` (doc_id, quality), where 1 is high quality.

    At most `max_rows` labelled documents are sampled by id hash, which bounds both the label broadcast
    and the solver's memory use. N-grams found in fewer than `min_doc_freq` sampled documents are
    dropped. `cost` is the SVM's C parameter, which trades off hinge loss against regularisation.

    Labels that are null, not 0 or 1, conflicting or without a matching document are ignored, and ids are
    deduplicated. With no valid labels every text scores 0.5; with one class, every text gets that class.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("good"))
        .filter("good IN (0, 1)")
    )
    sampled_labels = F.broadcast(
        consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = first_per_key(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        ["doc_id"],
        ["text"],
    )
    features = map_text_batches(
        lambda batch: map(ngram_features, batch), "array<int>"
    ).alias("features")

    with cached(
        texts.select("doc_id", F.col("good").cast("boolean"), features)
    ) as examples:
        occurrences = examples.select(
            "good", F.explode("features").alias("feature")
        ).groupBy("feature")
        counts = occurrences.agg(
            F.count_if("good").alias("in_good"),
            F.count_if(~F.col("good")).alias("in_bad"),
        )
        counts = counts.filter(
            F.col("in_good") + F.col("in_bad") >= min_doc_freq
        ).toArrow()
        table = examples.toArrow()

    id_order = np.argsort(table["doc_id"].to_numpy())
    feature_rows = [table["features"][i].values.to_numpy() for i in id_order]
    targets = np.where(table["good"].to_numpy()[id_order], 1.0, -1.0)

    def compute_log_freq(count_col: str, target: int) -> np.ndarray:
        # Smooth both classes' relative frequencies equally so rare n-grams are not biased toward the minority class.
        return np.log(
            counts[count_col].to_numpy() / max(np.sum(targets == target), 1)
            + 2 / max(len(targets), 1)
        )

    ratios = np.zeros(2**_FEATURE_BITS, np.float32)
    ratios[counts["feature"].to_numpy()] = compute_log_freq(
        "in_good", 1
    ) - compute_log_freq("in_bad", -1)
    return QualityModel(
        ratios, *_dual_coordinate_descent(feature_rows, targets, ratios, cost)
    )


def quality_score(model: QualityModel, column: str = "text") -> Column:
    """Score each text in `column` in full. Null and empty texts have no n-grams and are scored by the bias alone."""
    return map_text_batches(lambda texts: map(model.score, texts), "double", column)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows of `docs` scoring at least `threshold`, with all their columns. Scores depend only on the text."""
    return docs.filter(quality_score(model) >= threshold)


def ngram_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed word 1- and 2-grams and word-shape 1- to 3-grams of a UTF-8 text.

    Each shape also encodes whether its word repeats the previous one, and a run of n identical words
    is a separate feature regardless of the word. Vocabulary features alone cannot capture this.
    """
    words = np.fromiter(map(crc32, text.lower().split()), np.uint32)
    shapes = ~np.fromiter(map(crc32, short_shapes(text).split()), np.uint32)
    is_repeat = words[1:] == words[:-1]
    shapes[1:] += is_repeat
    flags = is_repeat.tobytes()
    ngrams = [
        np.fromiter(
            takewhile(lambda n: b"\1" * n in flags, range(1, _LONGEST_RUN)), np.uint32
        )
        * _HASH_MULTIPLIER
    ]
    for tokens, max_n in ((words, 2), (shapes, 3)):
        ngrams.append(tokens * _HASH_MULTIPLIER)
        for offset in range(1, max_n):
            ngrams.append((ngrams[-1][:-1] + tokens[offset:]) * _HASH_MULTIPLIER)
    buckets = np.sort(np.concatenate(ngrams) >> (32 - _FEATURE_BITS)).view(np.int32)
    return np.concatenate([buckets[:1], buckets[1:][buckets[1:] != buckets[:-1]]])


def _scale_features(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale binary features by their log-count ratios and L2-normalise to remove the effect of text length."""
    values = ratios[features].astype(np.float64)
    return values / (math.sqrt(values @ values) or 1.0)


def _dual_coordinate_descent(
    feature_rows: list[np.ndarray],
    targets: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    max_epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Fit the SVM one dual variable at a time, clipped to [0, `cost`]. The bias acts as a constant feature of 1."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(feature_rows))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        largest_step = 0.0
        for i in rng.permutation(len(feature_rows)):
            features = feature_rows[i]
            values = _scale_features(feature_rows[i], ratios)
            gradient = targets[i] * (weights[features] @ values + bias) - 1
            if (
                step := min(max(duals[i] - gradient / (values @ values + 1), 0), cost)
                - duals[i]
            ):
                duals[i] += step
                weights[features] += step * targets[i] * values
                bias += step * targets[i]
                largest_step = max(largest_step, abs(step))
        if largest_step < 0.02:
            break
    return weights.astype(np.float32), float(bias)
