"""Detect short license notices, using fuzzy matching to tolerate misspellings.

If a phrase is split into k + 1 seeds, at least one remains intact after k edits. An exact search for
the seeds therefore finds every candidate range, and fuzzy matching only needs to run on those ranges.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame

from tillhouse.llm.documents import map_text_batches


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies the license `label`, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


BASE_NOTICES = (
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc", 0),
)
ADDITIONAL_NOTICES = (
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
    Notice("bsd", "under the bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("gpl", "gnu general public license", 2),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("mpl", "under the mpl license", 0),
)

_FINDINGS_SCHEMA = (
    "struct<n_words bigint,"
    " notices array<struct<label string, phrase string, edits int, word bigint, start bigint, end bigint>>>"
)
_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

TextRange = tuple[int, int]


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = BASE_NOTICES + ADDITIONAL_NOTICES
) -> DataFrame:
    """Return doc_id, `n_words` and the matched `notices`, in text order, for each row of `docs` (doc_id, text).

    Words are runs of digits, letters and non-ASCII characters; ASCII case and differences in
    separators are ignored. Matches are aligned to word boundaries. Each has a label, a phrase, the
    edit distance (`edits`), the zero-based index of its first `word`, and `start` and `end` offsets in
    code points. All exact matches are reported; a fuzzy match is dropped if a closer match overlaps it.

    Null and empty texts have no words and no notices. Each row is scanned in full and independently,
    regardless of its id, and other columns are ignored.
    """
    finder = NoticeFinder(notices)
    findings = map_text_batches(lambda texts: map(finder.find, texts), _FINDINGS_SCHEMA)
    return docs.select("doc_id", findings.alias("found")).select("doc_id", "found.*")


def _normalise_words(text: bytes) -> str:
    """Return the lowercased words joined by single spaces, with a leading and a trailing space."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


class NoticeFinder:
    """Match notices using one Aho-Corasick automaton for all seeds and one regex per notice and edit distance."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = list(notices)
        self.patterns = []
        self.seeds = ahocorasick.Automaton()
        if not self.notices:
            raise ValueError("give at least one notice")
        windows_by_seed = defaultdict(list)
        for notice_idx, notice in enumerate(self.notices):
            phrase, max_edits = (
                _normalise_words(notice.phrase.encode()).strip(" "),
                notice.max_edits,
            )
            if not 0 <= max_edits < len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} must be longer than its {max_edits} edits"
                )
            fuzzy_patterns = (
                f"(?:{regex.escape(phrase)}){{e<={edits}}}"
                for edits in range(max_edits + 1)
            )
            self.patterns.append(
                [
                    regex.compile(f"(?<= )(?! ){body}(?<! )(?= )")
                    for body in fuzzy_patterns
                ]
            )
            for start, end in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                windows_by_seed[phrase[start:end]].append(
                    (notice_idx, end + max_edits, len(phrase) - end + max_edits)
                )
        for seed, windows in windows_by_seed.items():
            self.seeds.add_word(seed, windows)
        self.seeds.make_automaton()

    def find(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and the matched notices for a UTF-8 text."""
        normalised = _normalise_words(text)
        hits = [
            (edits, start, end, notice_idx)
            for notice_idx, ranges in self._candidates(normalised).items()
            for edits, start, end in self._verified(
                normalised, ranges, self.patterns[notice_idx]
            )
        ]
        return normalised.count(" ") - 1, (
            list(self._located(text, normalised, _resolve_overlapping_hits(hits)))
            if hits
            else []
        )

    def _candidates(self, normalised: str) -> dict[int, list[TextRange]]:
        """Return the candidate ranges around each notice's seed matches, merging overlapping ranges."""
        ranges_by_notice = defaultdict(list)
        for seed_end, windows in self.seeds.iter(normalised):
            for notice_idx, lookbehind, lookahead in windows:
                start = max(seed_end - lookbehind, 0)
                end = seed_end + lookahead + 2
                ranges = ranges_by_notice[notice_idx]
                while ranges and ranges[-1][1] > start:
                    prev_start, prev_end = ranges.pop()
                    start = min(start, prev_start)
                    end = max(end, prev_end)
                ranges.append((start, end))
        return ranges_by_notice

    @staticmethod
    def _verified(
        normalised: str, ranges: list[TextRange], patterns: list
    ) -> Iterator[tuple[int, int, int]]:
        """Yield matches by increasing edit distance, searching only the ranges left unmatched by earlier passes."""
        for edits, pattern in enumerate(patterns):
            unmatched_ranges = []
            for start, end in ranges:
                unmatched_start = start
                for match in pattern.finditer(
                    normalised[start:end], overlapped=edits == 0
                ):
                    yield edits, start + match.start(), start + match.end()
                    unmatched_ranges.append((unmatched_start, start + match.start()))
                    unmatched_start = start + match.end()
                unmatched_ranges.append((unmatched_start, end))
            ranges = unmatched_ranges

    def _located(
        self, text: bytes, normalised: str, hits: list[tuple]
    ) -> Iterator[tuple]:
        """Map offsets in the normalised text to word indices and offsets in the original text."""
        spans = [
            word.span()
            for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
        ]
        first_word, prev_start = -1, 0
        for edits, start, end, notice_idx in sorted(hits, key=lambda hit: hit[1:]):
            first_word = first_word + normalised.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalised.count(" ", start, end)
            notice = self.notices[notice_idx]
            yield notice.label, notice.phrase, edits, first_word, spans[first_word][
                0
            ], spans[last_word][1]


def _resolve_overlapping_hits(hits: list[tuple]) -> list[tuple]:
    """Drop hits (edits, start, end, ...) that overlap an accepted hit with fewer edits."""
    accepted_hits, min_edits_by_offset = [], {}
    for hit in sorted(hits):
        edits, offsets = hit[0], range(hit[1], hit[2])
        if all(min_edits_by_offset.get(offset, edits) == edits for offset in offsets):
            accepted_hits.append(hit)
            min_edits_by_offset.update(dict.fromkeys(offsets, edits))
    return accepted_hits
