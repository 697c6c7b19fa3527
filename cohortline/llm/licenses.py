"""Fuzzy license notice detection that tolerates typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so at least one seed must match
exactly. A single Aho-Corasick pass finds all seeds, and only the few words around each hit are
verified with the ``regex`` library's fuzzy matcher. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cohortline.llm.batches import as_bytes, sliced_udf
from cohortline.llm.frames import fields
from cohortline.llm.words import CASE_FOLD_TABLE, WORD_PATTERN


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int


# Phrases that identify a license. Short phrases allow few edits so that they do not match each other.
NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc", "creative commons", 2),
    Notice("cc", "licensed under cc by", 2),
    Notice("cc-nc", "cc by nc", 0),
    Notice("cc-nc", "attribution noncommercial", 2),
    Notice("public-domain", "into the public domain", 2),
    Notice("proprietary", "all rights reserved", 2),
)

_MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def _normalize_text(text: bytes) -> str:
    """Return the lowercased words of a text, separated by single spaces."""
    return b" ".join(text.translate(CASE_FOLD_TABLE).split()).decode()


class _Matcher:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = [
            notice._replace(phrase=_normalize_text(notice.phrase.encode()))
            for notice in notices
        ]
        if not notices or any(
            not 0 <= notice.max_edits < len(notice.phrase) for notice in self.notices
        ):
            raise ValueError(
                "give at least one notice, each with fewer edits than characters"
            )
        self.verifiers = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self.notices
        ]
        seed_index = defaultdict(list)
        for notice_idx, (_, phrase, max_edits) in enumerate(self.notices):
            boundaries = (
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            )
            for start, end in pairwise(boundaries):
                seed_index[phrase[start:end]].append((notice_idx, end))
        self.seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self.seeds.add_word(seed, postings)
        self.seeds.make_automaton()

    def _verified(
        self, text: str, notice_idx: int, offset: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) for each whole-word span that matches a notice expected at ``offset``."""
        _, phrase, max_edits = self.notices[notice_idx]
        shifts = range(-max_edits, max_edits + 1)
        starts = [
            pos
            for shift in shifts
            if (pos := offset + shift) == 0 or pos > 0 and text[pos - 1 : pos] == " "
        ]
        ends = [
            pos
            for shift in shifts
            if 0 < (pos := offset + len(phrase) + shift) <= len(text)
        ]
        for span in (
            (start, end)
            for start in starts
            for end in ends
            if text[end : end + 1] in ("", " ")
        ):
            for edits, verifier in enumerate(self.verifiers[notice_idx]):
                if verifier.fullmatch(text[slice(*span)]):
                    yield edits, *span
                    break

    def _matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, notice index, edits) for exact matches and fuzzy matches that overlap no better match."""
        candidate_offsets = defaultdict(set)
        for last_pos, postings in self.seeds.iter(text):
            for notice_idx, seed_end in postings:
                candidate_offsets[notice_idx].add(last_pos + 1 - seed_end)
        for notice_idx, offsets in candidate_offsets.items():
            covered = set()
            for edits, start, end in sorted(
                {
                    hit
                    for pos in offsets
                    for hit in self._verified(text, notice_idx, pos)
                }
            ):
                if edits == 0 or covered.isdisjoint(range(start, end)):
                    covered.update(range(start, end))
                    yield start, end, notice_idx, edits

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalized = _normalize_text(text)
        matches = sorted(self._matches(normalized))
        word_spans = (
            [word.span() for word in re.finditer(WORD_PATTERN, text.decode())]
            if matches
            else []
        )
        results, first_word, prev_start = [], 0, 0
        for start, end, notice_idx, edits in matches:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end)
            label, phrase, _ = self.notices[notice_idx]
            results.append(
                (
                    first_word,
                    word_spans[first_word][0],
                    word_spans[last_word][1],
                    label,
                    phrase,
                    edits,
                )
            )
        return normalized.count(" ") + bool(normalized), results


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``notices`` for every row of ``docs`` (``doc_id``, ``text``).

    A notice matches a sequence of whole words, ignoring case and the punctuation between them.
    Each match has the zero-based index of its first ``word``, its ``start`` and ``end`` offsets in
    code points, the ``label`` and ``phrase``, and the number of character ``edits``. Overlapping fuzzy
    matches of the same notice are resolved by fewest edits, then leftmost, then shortest.

    Texts are never truncated. A null or empty text has no words and no notices. Duplicate rows and
    null ids are scanned like any other row, extra columns are ignored, and empty input returns an
    empty result.
    """
    matcher = _Matcher(notices)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.scan(text) for text in as_bytes(texts).to_pylist()],
            _SCAN_RESULT_TYPE,
        )

    return docs.select(
        "doc_id", fields(sliced_udf(scan_batch, _SCAN_RESULT_TYPE)("text"))
    )
