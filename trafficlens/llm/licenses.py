"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to the
IDs of known licence sentences. Ordered rules then match sequences of IDs, so the same clause can
belong to different licences depending on its context. No shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, get, lit, transform

from trafficlens.llm.batches import sanitize_utf8, with_computed_columns
from trafficlens.llm.license_rules import (
    NEGATION_PATTERN,
    FAMILIES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN_SENTENCE = "Unknown"
NEGATION_WINDOW_CHARS = 24
_SENTENCE_END = regex.compile(
    r"[.!?](?<!\b(?i:v|ver|inc|ltd|no)\.)[\"')]*+(?=\s)|\n[^\w\n]*+\n|\Z"
)
_LEGAL = regex.compile(LEGAL_WORDS)
_TERM = regex.compile(r"[^\W_]++(?:(?<=[0-9])\.[0-9]++)*+")


class Sentence(NamedTuple):
    """A matched sentence's ID, span and captured values, such as a version."""

    identifier: str
    start: int
    end: int
    values: dict[str, str]


class LicenseMatch(NamedTuple):
    """A detected licence, named by its SPDX identifier if it has one, and its span in code points."""

    name: str
    family: str
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Add ``licenses``, an array of :class:`LicenseMatch`, and the underlying ``sentence_ids``.

    The full text is scanned. Both arrays are in text order, and are empty for a null or empty text.
    A sentence with a legal keyword but no matching pattern is labelled ``Unknown``. If two rules match
    the same sentences, the earlier rule takes precedence. Duplicate rows are scanned independently,
    and existing columns with the output names are replaced.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        keyword_mask = pc.match_substring_regex(
            texts, LEGAL_WORDS, ignore_case=True
        ).to_pylist()
        parsed_docs = [
            list(find_known_sentences(doc.as_py())) if hit else []
            for doc, hit in zip(texts, keyword_mask)
        ]
        sentence_ids = [
            [sentence.identifier for sentence in sentences] for sentences in parsed_docs
        ]
        return [
            [
                match_rules(sentences, rules) if sentences else []
                for sentences in parsed_docs
            ],
            sentence_ids,
        ]

    dtype = "array<struct<name: string, family: string, start: bigint, end: bigint>>"
    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        scan_batch,
        f"licenses {dtype}, sentence_ids array<string>",
    )


def strictest_family(licenses: Column) -> Column:
    """Return the most restrictive licence family among the matches, or null if there are none."""
    families = lit(list(FAMILIES))
    ranks = transform(licenses, lambda match: array_position(families, match["family"]))
    return get(families, array_max(ranks).cast("int") - 1)


def normalise(sentence: str) -> str:
    """Lowercase a sentence, standardise spellings and strip punctuation, comment markers and line breaks."""
    standardised = (
        sentence.lower().replace("licence", "license").replace("©", " copyright ")
    )
    return " ".join(
        _TERM.findall(regex.sub(r"(?<=[0-9])\+", " or later", standardised))
    )


def find_known_sentences(text: str) -> Iterator[Sentence]:
    """Yield the legal sentences in a text. A sentence matching several patterns is yielded for each."""
    start = 0
    for boundary in _SENTENCE_END.finditer(text):
        sentence = text[start : boundary.end()]
        end = boundary.end()
        if _LEGAL.search(sentence.lower()):
            span = (end - len(sentence.lstrip()), start + len(sentence.rstrip()))
            for identifier, captures in _identify_sentences(normalise(sentence)) or [
                (UNKNOWN_SENTENCE, {})
            ]:
                yield Sentence(identifier, *span, captures)
        start = end


def match_rules(
    sentences: Sequence[Sentence], rules: Sequence[LicenseRule]
) -> list[LicenseMatch]:
    """Apply the rules in order, each consuming matching runs of sentences not claimed by earlier rules."""
    unmatched: list[Sentence | None] = list(sentences)
    matches = []
    for rule in rules:
        expected_ids = rule.sentences.split()
        for start in range(len(unmatched)):
            run = _match_sequence(unmatched, start, expected_ids)
            captures = {
                name: value
                for sentence in run
                for name, value in sentence.values.items()
            }
            if run and (rule.needs is None or rule.needs in captures):
                matches.append(
                    (
                        start,
                        LicenseMatch(
                            _name(rule, captures),
                            rule.family,
                            run[0].start,
                            run[-1].end,
                        ),
                    )
                )
                unmatched[start : start + len(run)] = [None] * len(run)
    return [match for _, match in sorted(matches)]


@cache
def _compile_sentence_regex() -> regex.Pattern:
    return regex.compile(
        "|".join(
            rf"\b(?P<{name}>{pattern})\b" for name, pattern in SENTENCE_PATTERNS.items()
        )
    )


def _identify_sentences(normalised: str) -> list[tuple[str, dict[str, str]]]:
    matches = []
    for match in _compile_sentence_regex().finditer(normalised):
        captures = {name: value for name, value in match.groupdict().items() if value}
        (identifier,) = captures.keys() & SENTENCE_PATTERNS.keys()
        preceding_text = normalised[
            max(match.start() - NEGATION_WINDOW_CHARS, 0) : match.start()
        ]
        if identifier.startswith(("Under", "Public")) and regex.search(
            NEGATION_PATTERN, preceding_text
        ):
            break
        matches.append(
            (
                identifier,
                {name: captures[name] for name in captures.keys() - {identifier}},
            )
        )
    return matches


def _match_sequence(
    unmatched: Sequence[Sentence | None], start: int, expected_ids: Sequence[str]
) -> list[Sentence]:
    """Return the sentences matching ``expected_ids`` from ``start``; empty if a required one is missing."""
    run = []
    for expected_id in expected_ids:
        index = start + len(run)
        if (
            index < len(unmatched)
            and unmatched[index]
            and unmatched[index].identifier == expected_id.rstrip("?")
        ):
            run.append(unmatched[index])
        elif not expected_id.endswith("?"):
            return []
    return run


def _name(rule: LicenseRule, captures: dict[str, str]) -> str:
    suffixes = defaultdict(
        str,
        {term: f"-{term.upper()}" for term in ("nc", "sa", "nd") if term in captures},
    )
    if "version" in captures:
        suffixes["version"] = f"-{float(captures['version'])}"
        suffixes["later"] = "-or-later" * ("later" in captures)
    if "clauses" in captures:
        suffixes["clauses"] = f"-{captures['clauses']}-Clause"
    return rule.name.format_map(suffixes)
