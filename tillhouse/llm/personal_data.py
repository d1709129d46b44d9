"""PII detection and masking: validated regexes for structured formats, and a CRF tagger for context-dependent PII."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crf import LinearChainCRF, fit_crf
from tillhouse.llm.documents import map_text_batches, text_or_empty

MAX_TRAINING_ROWS = 20_000
SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint>>"

_DETECTED_SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
)
_BATCH_BYTES = 2**20
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SURROUNDING_PUNCTUATION = "\"'<>[].,;:!?"

# Context words that suggest adjacent PII, grouped by category.
CUE_WORDS = {
    "title": "mr mrs ms mx dr prof herr frau madame monsieur señor señora",
    "naming": "name named dear sincerely regards signed contact",
    "calling": "phone tel telephone call mobile fax",
    "street": "street st road rd avenue ave lane drive boulevard way",
    "birth": "born birth birthday dob",
    "identity": "ssn security",
}
_CUES = {
    (word + suffix).encode(): cue
    for cue, words in CUE_WORDS.items()
    for word in words.split()
    for suffix in ("", *".,:")
}

Span = tuple[str, int, int]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", text)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


@dataclass(frozen=True)
class PiiRule:
    """A regex rule for one structured PII format.

    `pattern` runs only on texts containing a character from `needs`, and `check` validates each match.
    After a failed match, `skip` consumes input where the pattern would fail again, keeping the scan linear.
    """

    kind: str
    needs: str
    pattern: str
    check: Callable[[str], bool]
    skip: str = "(?!)"

    def spans(self, text: str) -> Iterator[Span]:
        """Find the leftmost non-overlapping matches and yield those that pass validation."""
        if any(character in text for character in self.needs):
            for match in re.finditer(f"({self.pattern})|{self.skip}", text):
                if match[1] and self.check(match[1]):
                    yield self.kind, *match.span()


PII_RULES = (
    PiiRule(
        "email",
        "@",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        lambda text: "." in text.partition("@")[2],
        skip="[A-Za-z0-9._%+-]+",
    ),
    PiiRule("ip", "0123456789", r"[0-9]+(?:\.[0-9]+){3}", _is_ip, skip="[0-9]+"),
    PiiRule("card", "0123456789", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PiiRule(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
)
# Validators for spans predicted by the tagger. Addresses need a house number, and names cannot contain digits.
_VALIDATORS = {rule.kind: rule.check for rule in PII_RULES} | {
    "address": re.compile(r"(?<![0-9])[0-9]{1,6}(?![0-9])").search,
    "name": re.compile("[^0-9]+").fullmatch,
}


@dataclass(frozen=True)
class Tagger:
    """A linear-chain CRF tagger with BIO labels: 0 is non-PII, 2k + 1 begins a `kinds[k]` span, 2k + 2 continues it."""

    kinds: Sequence[str]
    chain: LinearChainCRF

    def find(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return the PII spans of each UTF-8 text. Texts are batched by length to reduce decoding steps."""
        spans_by_text = [[]] * len(texts)
        length_order = np.argsort([len(text) for text in texts], kind="stable")
        batch_ids = np.cumsum([len(texts[i]) for i in length_order]) // _BATCH_BYTES
        for batch_indices in np.split(
            length_order, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            for i, labels in zip(
                batch_indices, self.chain.decode([texts[i] for i in batch_indices])
            ):
                spans_by_text[i] = self._spans(
                    texts[i].decode(errors="replace"), labels
                )
        return spans_by_text

    def tagged(self, text: str, labels: np.ndarray) -> Iterator[Span]:
        """Convert word-level `labels` to character spans, stripping surrounding punctuation."""
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
        entities = []
        for word_idx in np.flatnonzero(labels).tolist():
            kind_idx, is_continuation = divmod(labels[word_idx] - 1, 2)
            if (
                is_continuation
                and entities
                and (entities[-1][0], entities[-1][2]) == (kind_idx, word_idx - 1)
            ):
                entities[-1][2] = word_idx
            else:
                entities.append([kind_idx, word_idx, word_idx])
        for kind_idx, first, last in entities:
            left_stripped = text[word_offsets[first][0] : word_offsets[last][1]].lstrip(
                _SURROUNDING_PUNCTUATION
            )
            if stripped := left_stripped.rstrip(_SURROUNDING_PUNCTUATION):
                start = word_offsets[last][1] - len(left_stripped)
                yield self.kinds[kind_idx], start, start + len(stripped)

    def _spans(self, text: str, labels: np.ndarray) -> list[tuple]:
        spans = [(*span, True) for rule in PII_RULES for span in rule.spans(text)]
        if labels.any():
            covered = np.zeros(len(text), bool)
            for _, start, end, _ in spans:
                covered[start:end] = True
            for kind, start, end in self.tagged(text, labels):
                if not covered[start:end].any() and _VALIDATORS.get(kind, bool)(
                    text[start:end]
                ):
                    spans.append((kind, start, end, False))
        return sorted(spans, key=lambda span: (self.kinds.index(span[0]), span[1]))


def train_tagger(examples: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Tagger:
    """Train a tagger on a small table of sentences (text, spans), with all PII annotated as `SPANS_SCHEMA`.

    At most `max_rows` distinct rows are sampled by text hash. Null texts and span arrays are treated as
    empty, and spans with a null field are ignored. With no examples, the model learns to tag nothing.
    """
    distinct_examples = examples.select(
        text_or_empty().alias("text"), "spans"
    ).distinct()
    rows = (
        distinct_examples.orderBy(F.xxhash64("text"), "text", "spans")
        .limit(max_rows)
        .collect()
    )
    annotated = [
        (text, [span for span in spans or [] if span and None not in tuple(span)])
        for text, spans in rows
    ]
    annotated_kinds = sorted({span.kind for _, spans in annotated for span in spans})
    kinds = list(dict.fromkeys([*(rule.kind for rule in PII_RULES), *annotated_kinds]))

    def encode_bio_labels(text: str, spans: Iterable[Span]) -> np.ndarray:
        word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
        labels = np.zeros(len(word_offsets), np.int64)
        for kind, start, end in spans:
            indices = [
                i
                for i, (word_start, word_end) in enumerate(word_offsets)
                if word_start < end and word_end > start
            ]
            labels[indices] = 2 * kinds.index(kind) + 2
            labels[indices[:1]] -= 1
        return labels

    texts = [text.encode() for text, _ in annotated]
    labels = [encode_bio_labels(*row) for row in annotated]
    prev, curr = np.indices([2 * len(kinds) + 1] * 2)
    allowed_transitions = (
        (curr == 0) | (curr % 2 == 1) | (curr == prev) | (curr == prev + 1)
    )
    return Tagger(kinds, fit_crf(texts, labels, allowed_transitions, _CUES))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return doc_id and PII `spans` (kind, start, end, by_pattern) for each row of `docs` (doc_id, text).

    Every `PII_RULES` match is a span. The tagger adds spans that overlap no rule match and pass their kind's
    validator, if any. Spans are ordered by kind and start. Offsets are zero-based code points, end-exclusive.

    Null and empty texts have no spans. Each row is decoded independently and in full, including duplicates
    and rows with a null id. Other columns are ignored, and no shuffle is needed.
    """
    return docs.select(
        "doc_id",
        map_text_batches(
            lambda texts: tagger.find(list(texts)), _DETECTED_SPANS_SCHEMA
        ).alias("spans"),
    )


def mask_personal_data(tagger: Tagger, column: str = "text") -> Column:
    """Replace each PII span with its kind, e.g. `[EMAIL]`. Overlapping spans share one mask; nulls are preserved."""

    def mask_batch(batch: Iterator[bytes]) -> Iterator[str]:
        texts = list(batch)
        for raw, spans in zip(texts, tagger.find(texts)):
            text = raw.decode(errors="replace")
            parts = []
            cursor = 0
            for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
                if start >= cursor:
                    parts += [text[cursor:start], f"[{kind.upper()}]"]
                cursor = max(cursor, end)
            yield "".join([*parts, text[cursor:]])

    return F.when(
        F.col(column).isNotNull(), map_text_batches(mask_batch, "string", column)
    )
