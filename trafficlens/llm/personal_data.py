"""Detect and redact personally identifiable information (PII).

Candidate spans are matched by regex, validated with checks such as Luhn and mod-97, and scored using
the surrounding words. Documents are processed within their partition, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from trafficlens.execution import unique_column_name
from trafficlens.functions.text import column_named
from trafficlens.llm.batches import sanitize_utf8, with_computed_columns
from trafficlens.llm.recognizers import NON_PII_CONTEXT_WORDS, RECOGNIZERS, Recognizer

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, base: boolean>>"
_WORDS = regex.compile(r"\w+")


class Span(NamedTuple):
    """A PII match with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    base: bool


@dataclass(frozen=True)
class Detector:
    """Detect PII spans, scoring each using ``context_chars`` characters on either side.

    A recognizer's context word raises the score by ``context_weight``; otherwise, a non-PII context
    word lowers it by the same amount. Base spans are always reported. Other spans must reach
    ``min_score`` and must not be fully covered by spans from earlier recognizers.
    """

    recognizers: Sequence[Recognizer] = RECOGNIZERS
    min_score: float = 0.5
    context_chars: int = 40
    context_weight: float = 0.35

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, sorted by start offset and then by recognizer order."""
        prefilter_pattern = "|".join(
            f"(?:{recognizer.clue})" for recognizer in self.recognizers
        )
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter_pattern))
        candidates = texts.take(indices)
        masks = [
            pc.match_substring_regex(candidates, rec.clue).to_pylist()
            for rec in self.recognizers
        ]
        spans_by_text = [[] for _ in range(len(texts))]
        for index, text, *prefilter_hits in zip(
            indices.to_pylist(), candidates.to_pylist(), *masks
        ):
            recognizers = [
                rec for rec, hit in zip(self.recognizers, prefilter_hits) if hit
            ]
            spans_by_text[index] = sorted(
                self._search(text, recognizers), key=lambda span: span.start
            )
        return spans_by_text

    def _search(self, text: str, recognizers: Sequence[Recognizer]) -> Iterator[Span]:
        covered = bytearray(len(text))
        for recognizer in recognizers:
            for match in regex.finditer(recognizer.pattern, text):
                if not recognizer.confirm(match[0]):
                    continue
                start, end = match.span()
                score = self._score(recognizer, text, start, end)
                if recognizer.base or (
                    score >= self.min_score and 0 in covered[start:end]
                ):
                    covered[start:end] = b"\1" * (end - start)
                    yield Span(recognizer.kind, start, end, score, recognizer.base)

    def _score(self, recognizer: Recognizer, text: str, start: int, end: int) -> float:
        left_context = text[max(start - self.context_chars, 0) : start]
        context_words = set(
            _WORDS.findall(
                f"{left_context} {text[end : end + self.context_chars]}".lower()
            )
        )
        score = recognizer.score
        if context_words.intersection(recognizer.context.split()):
            score += self.context_weight
        elif context_words & NON_PII_CONTEXT_WORDS:
            score -= self.context_weight
        return round(min(max(score, 0.0), 1.0), 6)


def find_personal_data(
    docs: DataFrame, detector: Detector = Detector(), *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``spans`` column with an array of detected :class:`Span` structs.

    Each text is scanned in full. Null or empty texts have no spans, and duplicate rows are
    processed independently.
    """
    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        lambda texts: [detector.spans(texts)],
        f"spans {SPANS_TYPE}",
    )


def redact_personal_data(
    docs: DataFrame, detector: Detector = Detector(), *, text: str = "text"
) -> DataFrame:
    """Replace each PII span in the ``text`` column with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder using the first span's kind. All other
    content, including nulls, is preserved.
    """

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        texts_with_spans = zip(texts, detector.spans(texts))
        return [
            [
                _redact_spans(value.as_py(), spans) if spans else None
                for value, spans in texts_with_spans
            ]
        ]

    redacted_col = unique_column_name(docs, "changed")
    docs = with_computed_columns(
        docs, sanitize_utf8(text), redact_batch, f"{redacted_col} string"
    )
    return docs.withColumn(text, coalesce(redacted_col, column_named(text))).drop(
        redacted_col
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, pos = [], 0
    for span in spans:
        if span.start >= pos:
            parts += [text[pos : span.start], f"[{span.kind.upper()}]"]
        pos = max(pos, span.end)
    return "".join(parts) + text[pos:]
