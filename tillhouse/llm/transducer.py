"""A SentencePiece model compiled into a weighted finite-state transducer from text to piece ids.

The transducer is a cascade of four stages, composed with each input:

- the normaliser applies the model's character rules, if any, replaces spaces with the whitespace
  marker and prepends a marker to the text;
- the lexicon is a trie with a state per piece prefix, and emits a piece at the cost of its negated score;
- the fallback maps an out-of-vocabulary character to its UTF-8 bytes, or to the unknown id;
- the junction stage assigns a cost to each junction, meaning a pair of adjacent pieces.

The encoding is the shortest path in the tropical semiring: costs add along a path and the cheapest
path is selected. In a unigram model, junctions have zero cost. BPE scores are merge ranks, and minimising
their sum does not reproduce the merges. However, a sequence of pieces is the BPE encoding if and only if
each adjacent pair is the BPE encoding of its own characters. All other junctions therefore have infinite
cost, which makes the ids match SentencePiece's.

User-defined pieces, such as markup tags, bypass normalisation. In a BPE model each is the only arc
over its span; a unigram model gives them a score bonus instead.
"""

import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import count, pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACE_MARK = "▁"
# Piece types and model types, as numbered in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Extra cost of an unknown character over the rarest piece, and the decoded text of the unknown id.
_UNKNOWN_PENALTY, _UNKNOWN_SURFACE = 10.0, " ⁇ "
# Score bonus of a user-defined piece for each byte after its first.
_USER_PIECE_BONUS = 0.1

# A (state, character) or (label, label) pair is packed into the high and low 32 bits of one integer.
_HALF = 32
_NO_LABEL = -1
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"
# Per-task memory limits: bytes of text per batch, words per lattice search, and junction cache slots.
_GATHERED_BYTES, _SOLVED_WORDS, _JUNCTIONS = 12_000_000, 4096, 2_000_003


@dataclass(frozen=True)
class PieceModel:
    """The parts of a `.model` file needed for encoding. A piece's id is its index in `pieces` (text, score, type)."""

    pieces: Sequence[tuple[str, float, int]]
    by_merges: bool
    add_prefix: bool
    squeeze_spaces: bool
    rewrites: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ValueError if it has unused pieces or uses end-of-word markers."""
        pieces, trainer_spec, normaliser_spec = [], {}, {}
        for field_number, value in _fields(content):
            if field_number == 1:
                piece = dict(_fields(value))
                pieces.append(
                    (
                        piece[1].decode(),
                        *struct.unpack("<f", piece.get(2, bytes(4))),
                        piece.get(3, NORMAL),
                    )
                )
            elif field_number in (2, 3):
                (trainer_spec if field_number == 2 else normaliser_spec).update(
                    _fields(value)
                )
        model_type = trainer_spec.get(3, UNIGRAM)
        marks_word_starts = normaliser_spec.get(5, True) and not trainer_spec.get(24)
        pieces_supported = {kind for _, _, kind in pieces} <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            USER_DEFINED,
            BYTE,
        }
        if model_type > BPE or not marks_word_starts or not pieces_supported:
            raise ValueError(
                "only unigram and BPE models whose plain pieces mark the starts of words are supported"
            )
        add_prefix, squeeze_spaces = (
            bool(normaliser_spec.get(field_number, True)) for field_number in (3, 4)
        )
        return cls(
            pieces,
            model_type == BPE,
            add_prefix,
            squeeze_spaces,
            normaliser_spec.get(2, b""),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        byte, offset = message[offset], offset + 1
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : (offset := offset + length)]


class _CharMapNormaliser:
    """Applies a model's normalisation rules, such as NFKC, which are stored as a byte-level double-array trie."""

    def __init__(self, table: bytes, exempt: re.Pattern[str] | None):
        self.exempt = exempt and re.compile(exempt.pattern.encode())
        trie_end = 4 + int.from_bytes(table[:4], "little")
        self.units = memoryview(table[4:trie_end]).cast("I")
        self.outputs = table[trie_end:]

    def rewrite(self, word: str) -> str:
        """Apply the longest matching rule from left to right. Matches of `exempt` are copied unchanged."""
        source = word.encode()
        target = bytearray()
        start = 0
        while start < len(source):
            end = start + 1
            output = source[start : start + 1]
            state = self._base(0)
            for pos in range(start, len(source)):
                arc = state ^ source[pos]
                if self.units[arc] & 0x800000FF != source[pos]:
                    break
                state = self._base(arc)
                if self.units[arc] & 0x100:
                    output_start = self.units[state] & 0x7FFFFFFF
                    end = pos + 1
                    output = self.outputs[
                        output_start : self.outputs.index(0, output_start)
                    ]
            if self.exempt and (exempt_match := self.exempt.match(source, start)):
                end, output = exempt_match.end(), exempt_match[0]
            target += output
            start = end
        return target.decode()

    def _base(self, arc: int) -> int:
        unit = self.units[arc]
        return arc ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class Transducer:
    """The compiled cascade. An arc's label is a piece id or, for fallback arcs, the vocabulary size plus a code point."""

    def __init__(self, model: PieceModel):
        self.model = model
        vocab = [(piece_id, *piece) for piece_id, piece in enumerate(model.pieces)]
        ids = {
            text: piece_id
            for piece_id, text, _, kind in vocab
            if kind in (NORMAL, USER_DEFINED)
        }
        self.costs = {text: -score for _, text, score, kind in vocab if kind == NORMAL}
        fallback_cost = max(self.costs.values()) + _UNKNOWN_PENALTY
        self.label_costs = np.array(
            [*(-score for _, score, _ in model.pieces), fallback_cost]
        )
        symbols = sorted(
            (text for text, _, kind in model.pieces if kind == USER_DEFINED),
            key=len,
            reverse=True,
        )
        self.label_costs[[ids[text] for text in symbols]] = [
            _USER_PIECE_BONUS * (1 - len(text.encode())) for text in symbols
        ]
        self.user_pieces = (
            re.compile("|".join(map(re.escape, symbols))) if symbols else None
        )
        byte_pieces = sorted(
            (text, piece_id) for piece_id, text, _, kind in vocab if kind == BYTE
        )
        self.byte_ids = np.array([piece_id for _, piece_id in byte_pieces])
        self.unknown_id = next(
            piece_id for piece_id, _, _, kind in vocab if kind == UNKNOWN
        )
        self.surfaces = pa.array(
            _surface_form(text, kind) for text, _, kind in model.pieces
        )

        # Trie state n is reached by transition `moves[n]` and emits `outputs[n]`. The root is the last state.
        prefixes = dict.fromkeys(
            text[:end] for text in ids for end in range(1, len(text) + 1)
        )
        states = dict(zip([*prefixes, ""], count()))
        self.moves = pd.Index(
            [states[prefix[:-1]] << _HALF | ord(prefix[-1]) for prefix in prefixes]
        )
        self.outputs = np.array(
            [ids.get(prefix, _NO_LABEL) for prefix in states], np.int32
        )
        self.rewrite = model.rewrites and lru_cache(_SOLVED_WORDS)(
            _CharMapNormaliser(model.rewrites, self.user_pieces).rewrite
        )
        self.known_junctions = np.full(_JUNCTIONS, -1)
        self.verdicts = np.zeros(_JUNCTIONS, bool)
        self.merges = lru_cache(len(model.pieces))(self._merges)

        # If no piece crosses a word boundary, words are independent and each distinct word is encoded only once.
        self.by_word = SPACE_MARK in ids and not any(
            SPACE_MARK in text.lstrip(SPACE_MARK) for text in ids
        )

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the piece ids of each text. Texts are batched, and words are deduplicated within each batch."""
        marker = SPACE_MARK.encode()
        batch = []
        batch_bytes = 0
        for text in texts:
            data = self._normalised(text).encode()
            batch.append(
                data.replace(marker, _SEPARATOR + marker).replace(
                    marker + _SEPARATOR, marker
                )
                if self.by_word
                else data
            )
            if (batch_bytes := batch_bytes + len(data)) > _GATHERED_BYTES:
                yield from self._encode_words(batch)
                batch, batch_bytes = [], 0
        if batch:
            yield from self._encode_words(batch)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode piece ids to text. Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        surfaces = self.surfaces.take(np.asarray(ids, np.int32))
        raw = pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], surfaces), b"")[
            0
        ].as_py()
        for piece_id in ids:
            text, _, kind = self.model.pieces[piece_id]
            if kind == CONTROL:
                continue
            if text.startswith(SPACE_MARK) and (
                self.model.add_prefix or self.model.squeeze_spaces
            ):
                raw = raw[1:]
            if text != SPACE_MARK or not self.model.squeeze_spaces:
                break
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return re.sub(r"[\udc80-\udcff]", "�", raw.decode(errors="surrogateescape"))

    def _normalised(self, text: str) -> str:
        if self.rewrite:
            # Splitting on spaces is safe because none of the standard rules matches across one.
            text = " ".join(map(self.rewrite, text.split(" ")))
        if self.model.squeeze_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        escaped = (" " + text if text and self.model.add_prefix else text).replace(
            " ", SPACE_MARK
        )
        return escaped.rstrip(SPACE_MARK) if self.model.squeeze_spaces else escaped

    def _encode_words(self, delimited_texts: list[bytes]) -> Iterator[np.ndarray]:
        words = pc.split_pattern(pa.array(delimited_texts, pa.binary()), _SEPARATOR)
        bounds = words.offsets.to_pylist()
        words = words.values.dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        batches = (
            distinct_words.slice(start, _SOLVED_WORDS)
            for start in range(0, len(distinct_words), _SOLVED_WORDS)
        )
        paths = pa.concat_arrays([self._solve(batch.to_pylist()) for batch in batches])
        for start, end in pairwise(bounds):
            yield paths.take(words.indices[start:end]).values.to_numpy()

    def _solve(self, words: Sequence[str]) -> pa.ListArray:
        """Return the piece ids on each word's shortest path. Positions are offsets into the concatenated words."""
        bounds = np.cumsum([0, *map(len, words)])
        vocab_size = len(self.model.pieces)
        is_word_start = np.zeros(bounds[-1] + 1, bool)
        is_word_start[bounds] = True
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
        arcs = self._compose(code_points, is_word_start)
        if self.model.by_merges and self.user_pieces:
            arcs = self._around_user_pieces(*arcs, words, bounds)
        starts, labels = self._shortest_path(*arcs, len(code_points))

        is_unknown = labels >= vocab_size
        id_counts = np.ones(len(labels), np.int64)
        if len(self.byte_ids):
            id_counts[is_unknown] += np.searchsorted(
                [0x7F, 0x7FF, 0xFFFF], labels[is_unknown] - vocab_size
            )
            unknown_bytes = (
                (labels[is_unknown] - vocab_size)
                .astype("<i4")
                .tobytes()
                .decode("utf-32-le")
                .encode()
            )
            fallback_ids = self.byte_ids[np.frombuffer(unknown_bytes, np.uint8)]
        else:
            (
                id_counts[is_unknown & np.roll(is_unknown, 1) & ~is_word_start[starts]],
                fallback_ids,
            ) = (0, self.unknown_id)
        ids = np.repeat(labels, id_counts).astype(np.int32)
        ids[ids >= vocab_size] = fallback_ids
        return pa.ListArray.from_arrays(
            np.searchsorted(np.repeat(starts, id_counts), bounds).astype(np.int32), ids
        )

    def _compose(
        self, code_points: np.ndarray, is_word_start: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Build the lattice arcs as (starts, ends, labels) by traversing the trie from all positions at once."""
        starts = np.arange(len(code_points), dtype=np.int32)
        states = np.full(len(code_points), len(self.moves))
        arcs = []
        for length in count(1):
            states = self.moves.get_indexer(
                states << _HALF | code_points[starts + length - 1]
            )
            labels = self.outputs[states]
            if length == 1:
                labels = np.where(
                    labels == _NO_LABEL, len(self.model.pieces) + code_points, labels
                )
            has_label = labels != _NO_LABEL
            can_extend = (states >= 0) & ~is_word_start[starts + length]
            arcs.append(
                (starts[has_label], starts[has_label] + length, labels[has_label])
            )
            if not can_extend.any():
                return map(np.concatenate, zip(*arcs))
            starts = starts[can_extend]
            states = states[can_extend]

    def _around_user_pieces(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        labels: np.ndarray,
        words: Sequence[str],
        bounds: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Match user-defined pieces leftmost-longest, and drop all other arcs that overlap a match."""
        covered = np.zeros(bounds[-1] + 1, bool)
        piece_ends = np.zeros(bounds[-1], np.int32)
        for word, offset in zip(words, bounds.tolist()):
            for match in self.user_pieces.finditer(word):
                start = offset + match.start()
                end = offset + match.end()
                covered[start + 1 : end + 1], piece_ends[start] = True, end
        covered_before = np.cumsum(covered)
        keep_mask = (covered_before[starts] == covered_before[ends]) | (
            piece_ends[starts] == ends
        )
        return (column[keep_mask] for column in (starts, ends, labels))

    def _shortest_path(
        self, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and labels of the arcs on the lowest-cost path from position 0 to `size`.

        Every path passes through the cut points (positions that no arc spans), so the segments between
        them are relaxed in parallel. One state per position is enough: unigram costs do not depend on
        the previous piece, and in a BPE model only one path to a position has a finite cost.
        """
        positions = np.arange(size + 1)
        max_ends = np.zeros(size + 1, np.int32)
        np.maximum.at(max_ends, starts + 1, ends)
        is_cut_point = np.maximum.accumulate(max_ends) <= positions
        steps = (positions - np.maximum.accumulate(positions * is_cut_point))[starts]
        arcs_by_step = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )

        distance = np.full(size + 1, inf)
        last_labels = np.full(size + 1, _NO_LABEL)
        backpointers = np.zeros(size + 1, np.int32)
        for step, (start, end) in enumerate(
            pairwise([0, *np.cumsum(np.bincount(steps)).tolist()])
        ):
            arcs = arcs_by_step[start:end]
            path_costs = self.label_costs.take(labels[arcs], mode="clip") + (
                distance[starts[arcs]] if step else 0
            )
            if self.model.by_merges:
                junctions = (
                    last_labels[starts[arcs]] if step else np.int64(_NO_LABEL)
                ) << _HALF | labels[arcs]
                path_costs[self._are_barred(junctions)] = inf
            is_shorter = path_costs < distance[ends[arcs]]
            targets = ends[arcs[is_shorter]]
            arcs = arcs[is_shorter]
            distance[targets], last_labels[targets], backpointers[targets] = (
                path_costs[is_shorter],
                labels[arcs],
                starts[arcs],
            )

        on_path = np.zeros(size + 1, bool)
        frontier = positions[is_cut_point][1:]
        while len(frontier):
            on_path[frontier], frontier = True, backpointers[frontier]
            frontier = frontier[~is_cut_point[frontier]]
        return backpointers[on_path], last_labels[on_path]

    def _are_barred(self, junctions: np.ndarray) -> np.ndarray:
        """Return a mask of the junctions that BPE cannot produce, storing results in a direct-mapped cache."""
        slots = junctions % _JUNCTIONS
        is_invalid = self.verdicts[slots]
        is_cache_miss = self.known_junctions[slots] != junctions
        if is_cache_miss.any():
            codes, uniques = pd.factorize(junctions[is_cache_miss])
            results = np.fromiter(map(self._barred, uniques.tolist()), bool)
            slots = uniques % _JUNCTIONS
            (
                is_invalid[is_cache_miss],
                self.known_junctions[slots],
                self.verdicts[slots],
            ) = (results[codes], uniques, results)
        return is_invalid

    def _merges(self, label: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, cost) before each merge that builds a piece, or [] if BPE cannot build it."""
        pieces = self.model.pieces
        piece = pieces[label][0] if label < len(pieces) else chr(label - len(pieces))
        is_user_defined = label < len(pieces) and pieces[label][2] == USER_DEFINED
        parts = [piece] if is_user_defined else list(piece)
        steps = []
        while len(parts) > 1:
            cost, pos = min(
                (self.costs.get(parts[pos] + parts[pos + 1], inf), pos)
                for pos in range(len(parts) - 1)
            )
            if cost == inf:
                return []
            steps.append((parts[0], parts[-1], cost))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*steps, (piece, piece, inf)]

    def _barred(self, junction: int) -> bool:
        """Return True if BPE can never produce the two pieces next to each other.

        This happens when either piece cannot be built, or a merge across their boundary takes priority.
        Ties go to the leftmost merge. The first piece of a segment is preceded by `_NO_LABEL`.
        """
        prev_label, label = divmod(junction, 2**_HALF)
        if prev_label == _NO_LABEL:
            return not self.merges(label)
        left = iter(self.merges(prev_label))
        right = iter(self.merges(label))
        left_step = next(left, None)
        right_step = next(right, None)
        while left_step and right_step:
            (_, tail, left_cost), (head, _, right_cost) = left_step, right_step
            if left_cost > self.costs.get(tail + head, inf) <= right_cost:
                break
            if left_cost == right_cost == inf:
                return False
            left_step, right_step = (
                (next(left), right_step)
                if left_cost <= right_cost
                else (left_step, next(right))
            )
        return True


def _surface_form(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return (
        {UNKNOWN: _UNKNOWN_SURFACE, CONTROL: ""}
        .get(kind, text.replace(SPACE_MARK, " "))
        .encode()
    )
