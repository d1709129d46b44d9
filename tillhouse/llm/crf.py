"""A linear-chain conditional random field over word shapes (Lafferty, McCallum and Pereira, 2001).

A word's label is scored from the shapes and cue words in its context window, and from the previous label.
Texts are processed in batches: time step t of each recursion is vectorised over word t of every text.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, count, pairwise, product, repeat

import numpy as np

from tillhouse.llm.optimise import adam
from tillhouse.llm.shapes import long_shapes

_FORBIDDEN_SCORE = -1e4
_WINDOW_RADIUS = 2
_WINDOW = range(-_WINDOW_RADIUS, _WINDOW_RADIUS + 1)
_REPEATED_BYTE_PATTERN = re.compile(rb"(.)\1+")


def _extract_attributes(shape: bytes, cue: str) -> list[str]:
    """Return a word's attributes: shape features from fine to coarse, and its cue class."""
    stripped = shape.strip(b"\"'<>[].,;:!?")
    features = {
        "shape": stripped[:24],
        "runs": _REPEATED_BYTE_PATTERN.sub(rb"\1", stripped)[:12],
        "marks": bytes(sorted(set(stripped))),
        "digits": min(stripped.count(b"0"), 20),
        "edges": shape[:1] + shape[-1:],
        "cue": cue,
    }
    return [f"{name}={value}" for name, value in features.items()]


class Lattice:
    """A batch of texts packed in time-major order, so the words at each time step occupy contiguous columns."""

    def __init__(self, texts: Sequence[bytes], cues: Mapping[bytes, str]):
        shape_ids = defaultdict(count(1).__next__, {b"": 0})
        cue_names = ["", *sorted(set(cues.values()))]
        cue_ids = {word: cue_names.index(name) for word, name in cues.items()}
        segments = [padding := np.zeros(_WINDOW_RADIUS, np.int64)]
        for text in texts:
            word_shapes = np.fromiter(
                map(shape_ids.__getitem__, long_shapes(text).split()), np.int64
            )
            word_cues = np.fromiter(
                map(cue_ids.get, text.lower().split(), repeat(0)), np.int64
            )
            segments += [word_shapes * len(cue_names) + word_cues, padding]
        # Words with the same shape and cue share a type. `stream` holds each word's type, with padding between texts.
        codes = np.concatenate(segments)
        in_use = np.bincount(codes) > 0
        self.types = [
            _extract_attributes(*word_type)
            for word_type in compress(product(shape_ids, cue_names), in_use)
        ]
        self.stream = (np.cumsum(in_use) - 1)[codes]
        self.lengths = np.array([len(segment) for segment in segments[1::2]], np.int64)
        self.starts = np.cumsum(self.lengths + _WINDOW_RADIUS) - self.lengths

        starts_by_length = self.starts[np.argsort(-self.lengths, kind="stable")]
        batch_sizes = len(texts) - np.cumsum(np.bincount(self.lengths))[:-1]
        bounds = np.concatenate([[0], np.cumsum(batch_sizes)])
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        # Column c is the word at `stream[places[c]]`. Each link pairs the column slices of consecutive time steps.
        self.places = (
            starts_by_length[np.arange(len(time_steps)) - bounds[time_steps]]
            + time_steps
        )
        spans = list(pairwise(bounds.tolist()))
        self.links = [
            (slice(prev, prev + end - start), slice(start, end))
            for (prev, _), (start, end) in pairwise(spans)
        ]

    def types_at(self, offset: int) -> np.ndarray:
        """Return the type of the word at relative position `offset` for each column."""
        return self.stream[self.places + offset]

    def by_column(self, per_text: Sequence[np.ndarray]) -> np.ndarray:
        """Pack per-text arrays of word values into column order."""
        padding = np.zeros(_WINDOW_RADIUS, np.int64)
        return np.concatenate(
            [padding, *(part for values in per_text for part in (values, padding))]
        )[self.places]

    def by_text(self, per_column: np.ndarray) -> list[np.ndarray]:
        """Unpack column values into one array per text; the inverse of `by_column`."""
        stream = np.zeros(len(self.stream), per_column.dtype)
        stream[self.places] = per_column
        return [
            stream[start : start + length]
            for start, length in zip(self.starts, self.lengths)
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with `emissions` indexed by (window offset, attribute, label) and `transitions` by (from, to) label.

    Attribute 0 represents attributes unseen in training and has zero weight. A text can start
    only with a label that is allowed to follow label 0.
    """

    cues: Mapping[bytes, str]
    attributes: Mapping[str, int]
    emissions: np.ndarray
    transitions: np.ndarray

    def attribute_ids(self, lattice: Lattice) -> np.ndarray:
        """Return the attribute IDs for each word type."""
        return np.array(
            [
                [self.attributes.get(name, 0) for name in names]
                for names in lattice.types
            ]
        )

    def label_scores(self, lattice: Lattice) -> np.ndarray:
        """Return the emission score of each label (row) for each word (column), ignoring neighbouring labels."""
        type_scores = self.emissions[:, self.attribute_ids(lattice)].sum(axis=2)
        scores = np.zeros((len(lattice.places), len(self.transitions)), np.float32)
        for offset_scores, offset in zip(type_scores, _WINDOW):
            scores += offset_scores.take(lattice.types_at(offset), axis=0)
        scores[
            : np.count_nonzero(lattice.lengths), self.transitions[0] == _FORBIDDEN_SCORE
        ] = _FORBIDDEN_SCORE
        return np.ascontiguousarray(scores.T)

    def decode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the most likely label sequence for each complete UTF-8 text using Viterbi decoding."""
        lattice = Lattice(texts, self.cues)
        path_scores = self.label_scores(lattice)
        for prev, curr in lattice.links:
            best_incoming = (
                path_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
            # Only differences between labels matter, so normalise the scores to preserve precision in long texts.
            path_scores[:, curr] += best_incoming - best_incoming[0]
        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(lattice.links):
            labels[prev] = (
                path_scores[:, prev] + self.transitions[:, labels[curr]]
            ).argmax(axis=0)
        return lattice.by_text(labels)


def fit_crf(
    texts: Sequence[bytes],
    labels: Sequence[np.ndarray],
    transition_mask: np.ndarray,
    cues: Mapping[bytes, str],
    l2_penalty: float = 0.1,
    steps: int = 60,
) -> LinearChainCRF:
    """Fit a CRF by maximising the log-likelihood of `labels` minus `l2_penalty` times half the squared weights.

    `transition_mask` marks the allowed transitions, indexed by (from, to) label.
    """
    lattice = Lattice(texts, cues)
    attributes = dict(
        zip(sorted({name for names in lattice.types for name in names}), count(1))
    )
    emissions = np.zeros(
        (len(_WINDOW), len(attributes) + 1, len(transition_mask)), np.float32
    )
    model = LinearChainCRF(
        cues,
        attributes,
        emissions,
        np.where(transition_mask, 0, _FORBIDDEN_SCORE).astype(np.float32),
    )

    targets = np.eye(len(transition_mask))[:, lattice.by_column(labels)]
    observed_pairs = sum(
        targets[:, prev] @ targets[:, curr].T for prev, curr in lattice.links
    )
    has_attribute = np.zeros((len(attributes) + 1, len(lattice.types)))
    has_attribute[model.attribute_ids(lattice).T, np.arange(len(lattice.types))] = 1
    windows = [lattice.types_at(offset) for offset in _WINDOW]
    # Use only coarse attributes for neighbouring words; fine-grained ones would overfit a small training set.
    is_coarse = np.array(
        [False, *(name.startswith(("runs=", "cue=")) for name in attributes)]
    )
    emission_mask = np.array([is_coarse | (offset == 0) for offset in _WINDOW])[
        :, :, None
    ]

    def compute_gradients() -> list[np.ndarray]:
        marginals, expected_pairs = _compute_marginals(
            lattice, model.label_scores(lattice), model.transitions
        )
        errors = marginals - targets
        type_grads = np.array(
            [
                [np.bincount(types, row, len(lattice.types)) for row in errors]
                for types in windows
            ]
        )
        return [
            emission_mask
            * (
                has_attribute @ type_grads.transpose(0, 2, 1)
                + l2_penalty * model.emissions
            ),
            transition_mask
            * (expected_pairs - observed_pairs + l2_penalty * model.transitions),
        ]

    adam([model.emissions, model.transitions], compute_gradients, steps, rate=0.5)
    return model


def _compute_marginals(
    lattice: Lattice, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts with the forward-backward algorithm."""
    potentials = np.exp(scores - scores.max(axis=0), dtype=np.float64)
    edge_potentials = np.exp(transitions, dtype=np.float64)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    pairs = np.zeros_like(edge_potentials)
    for prev, curr in lattice.links:
        forward[:, curr] *= edge_potentials.T @ (
            forward[:, prev] / forward[:, prev].sum(axis=0)
        )
    for prev, curr in reversed(lattice.links):
        message = potentials[:, curr] * backward[:, curr]
        message /= message.sum(axis=0)
        backward[:, prev] = edge_potentials @ message
        pairs += (
            forward[:, prev] / (forward[:, prev] * backward[:, prev]).sum(axis=0)
        ) @ message.T
    joint = forward * backward
    return joint / joint.sum(axis=0), pairs * edge_potentials
