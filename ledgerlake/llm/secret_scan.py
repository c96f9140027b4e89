"""Detect and redact credentials in text.

Matches of three fixed patterns are always reported. Other values in a credential context are reported only
if they are hard to guess, which separates real passwords from prose and placeholders like ``changeme``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ledgerlake.llm.batches import map_texts
from ledgerlake.llm.bpe import read_vocabulary
from ledgerlake.llm.guess_cost import GuessModel

# Fixed patterns by kind. The full match is the finding, and group 1 captures the secret value.
_FIXED_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
FIXED_KINDS = tuple(_FIXED_PATTERNS)
KINDS = (*FIXED_KINDS, "password")
_MIN_SECRET_LENGTH = 6

_CREDENTIAL_NAME_PATTERN = r"(?i:pass(?:word|wort|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private)[-_]?key)"
_VALUE_PATTERN = r"""([^\s"'`<>()\[\]{},;]+)"""
# Credential contexts: key-value assignments, sentences, command-line options, HTTP headers and URLs.
_CONTEXT_PATTERNS = (
    rf"""{_CREDENTIAL_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|["'`]?{_VALUE_PATTERN})""",
    rf"""\b(?i:pass(?:word|phrase|code) (?:is|was)):? +["'`]?{_VALUE_PATTERN}""",
    rf"""--{_CREDENTIAL_NAME_PATTERN} +["']?{_VALUE_PATTERN}""",
    rf"(?i:authorization: *(?:bearer|basic)) +{_VALUE_PATTERN}",
    r"://[^\s/:@]+:([^\s/@]+)@",
)
# Placeholders that only reference a secret, such as ``$DB_PASSWORD``, ``{{ token }}`` or ``<your key>``.
_PLACEHOLDER_PATTERN = re.compile(r"\$[A-Z_]+|\$?\{.*\}|<.*>|\[.*\]|%\w+%")
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, guess_bits: double, value_start: bigint>>"


class Span(NamedTuple):
    """A finding's code point offsets (end exclusive), plus the guess cost for values in a credential context.

    An assignment span starts at the key, and its secret at ``value_start``. For other kinds the whole span is secret.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None
    value_start: int


def read_vocabulary_words(path: str) -> list[str]:
    """Return the whole words in a byte-level BPE vocabulary, ordered by token id, which reflects training frequency."""
    ids, _, _ = read_vocabulary(path)
    return [
        token[1:].decode()
        for token in sorted(ids, key=ids.get)
        if re.fullmatch(rb" [A-Za-z]{3,}", token)
    ]


class SecretScanner:
    """Scans full texts for secrets. ``ranked_words`` is the attacker's wordlist and ``min_bits`` the guess cost threshold.

    ``find`` and ``redact`` return column expressions, so they preserve all rows, including duplicates,
    and need no shuffle. Both treat null as an empty string.
    """

    def __init__(self, ranked_words: Iterable[str] = (), min_bits: float = 20.0):
        self._guesses = GuessModel(ranked_words)
        self._min_bits = min_bits
        self._fixed = {
            kind: re.compile(pattern, re.ASCII)
            for kind, pattern in _FIXED_PATTERNS.items()
        }
        self._contexts = re.compile("|".join(_CONTEXT_PATTERNS), re.ASCII)

    def spans(self, text: str) -> list[Span]:
        """Return the secret spans in a text, sorted by start offset and kind. Spans of different kinds may overlap."""
        spans = [
            Span(
                kind,
                *match.span(),
                self._guesses.bits(match[1]) if kind == "assign" else None,
                match.start(1),
            )
            for kind, pattern in self._fixed.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= _MIN_SECRET_LENGTH
        ]
        covered_ranges = {
            span.value_start: span.end
            for span in sorted(spans, key=lambda span: span.end)
        }
        for match in self._contexts.finditer(text):
            value = match[match.lastindex].rstrip(".")
            start = match.start(match.lastindex)
            is_code = text.startswith(
                ("(", "["), match.end(match.lastindex)
            ) or _PLACEHOLDER_PATTERN.fullmatch(value)
            if (
                len(value) >= _MIN_SECRET_LENGTH
                and not is_code
                and covered_ranges.get(start, 0) < start + len(value)
            ):
                if (bits := self._guesses.bits(value)) >= self._min_bits:
                    spans.append(
                        Span("password", start, start + len(value), bits, start)
                    )
        return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _spans_of_each(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans for each text. A vectorised regex prefilter lets most texts skip the slower patterns."""
        may_match = pc.match_substring_regex(
            texts, "|".join([*_FIXED_PATTERNS.values(), *_CONTEXT_PATTERNS])
        ).to_pylist()
        return [
            self.spans(texts[row].as_py()) if is_candidate else []
            for row, is_candidate in enumerate(may_match)
        ]

    def find(self, text: Column | str) -> Column:
        """Return the findings as an array of structs: ``kind``, ``start``, ``end``, ``guess_bits`` and ``value_start``."""
        span_type = pa.struct(
            zip(
                Span._fields,
                (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64()),
            )
        )
        return map_texts(
            text,
            lambda texts: pa.array(self._spans_of_each(texts), pa.list_(span_type)),
            _SPANS_SCHEMA,
        )

    def redact(self, text: Column | str, mask: str = "[REDACTED]") -> Column:
        """Replace each secret value with ``mask``. Overlapping values are replaced by a single mask."""

        def redact_text(content: str, spans: list[Span]) -> str:
            segments, position = [], 0
            for span in sorted(spans, key=lambda span: span.value_start):
                if span.value_start >= position:
                    segments.append(content[position : span.value_start])
                position = max(position, span.end)
            return mask.join([*segments, content[position:]])

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(redact_text, texts.to_pylist(), self._spans_of_each(texts)),
                pa.string(),
            )

        return map_texts(text, redact_batch, "string")
