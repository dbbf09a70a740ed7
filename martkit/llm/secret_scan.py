"""Detect and redact credentials in text using fixed patterns and data-flow analysis of literal assignments."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from martkit.llm import corpus
from martkit.llm.assignments import Term, lex_assignments, normalize_variable_name

PATTERN_KINDS = ("assign", "access", "hex")
LITERAL_KIND = "literal"
MIN_SCORE = 0.5
MASK = "[REDACTED]"

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, name: string, score: double, lead: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
            "lead": pa.int64(),
        }
    )
)

# Fixed patterns: a value assigned to a credential keyword, an AWS access key id, and a long hex string.
_SECRET_ASSIGNMENT_RE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_AWS_ACCESS_KEY_RE = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_SECRET_RE = re.compile(r"[0-9a-f]{24,}")
_MIN_ASSIGNED_LENGTH = 6

# Confidence that a name containing these keywords holds a secret. The first matching pattern is used.
_SENSITIVE_NAME_SCORES = (
    (re.compile(r"password|passwd|passphrase|\bpwd\b|\bpass\b|secret|credential"), 1.0),
    (
        re.compile(
            r"token\b|\b(access|account|api|auth|encryption|license|master|private|signing) ?key\b"
        ),
        0.9,
    ),
    (re.compile(r"\b(auth|authorization|bearer|cookie|salt)\b"), 0.7),
    (re.compile(r"\bkey\b"), 0.5),
)
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_DESCRIPTIVE_NAME_RE = re.compile(
    r"\b(count|dir|enabled|env|error|field|file|header|hint|label|length|message|method|name|path|policy|prompt"
    r"|provider|size|timeout|ttl|type|uri|url)$"
)
_NAME_WORDS_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_RE = re.compile(
    r"(.)\1*|true|false|null|none|undefined|change_?me|todo|example|password|\[redacted\]|your[\w -]*|<.*>"
    r"|%[sdr]|%\(\w+\)s|%\w+%|%\{.*\}",
    re.IGNORECASE,
)
_CHARACTER_CLASSES = {
    "lower": re.compile(r"[a-z]"),
    "upper": re.compile(r"(?<=.)[A-Z]"),
    "digit": re.compile(r"[0-9]"),
    "symbol": re.compile(r"[!#$%&*+/=@^~](?=.)"),
    "space": re.compile(r"\s"),
}


class Span(NamedTuple):
    """A secret at code point offsets `start:end`. `name` is the assignment target, if known.

    The full pattern match starts `lead` code points earlier, at the credential keyword, which is not itself secret.
    """

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float = 1.0
    lead: int = 0


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return `doc_id` and the `spans` detected by `find_secrets` for each input row, without a shuffle.

    Null and empty texts have no spans, and texts are never truncated. Duplicate rows and null ids are
    preserved, extra columns are ignored, and empty input returns an empty result.
    """

    @arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text.as_py(), min_score) for text in texts], _SPANS_ARROW_TYPE
        )

    return docs.select(corpus.doc_id(), find_spans(corpus.text()).alias("spans"))


def redact_secrets(
    docs: DataFrame, mask: str = MASK, min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each run of overlapping secrets in `text` with `mask`, preserving all rows and columns.

    Texts without secrets, including nulls, are unchanged. If an `n_chars` column exists, it is recomputed for
    redacted texts. Rows are processed independently and texts are never truncated. Duplicate rows, null ids and
    extra columns pass through, and empty input returns an empty result.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py(), mask, min_score) for text in texts], pa.string()
        )

    redacted_df = docs.select(
        corpus.row_as_struct(docs).alias("row"),
        redact_or_null(corpus.text()).alias("redacted"),
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", coalesce(F.length("redacted").cast("bigint"), "row.n_chars")
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return fixed-pattern matches and literals that flow into a sensitive name, sorted by start and then kind.

    Each pattern yields leftmost, non-overlapping matches; an `assign` span covers only the value.
    A literal with exactly the same span as a pattern match is deduplicated. A quoted literal that partially matches a
    pattern is reported in full, regardless of its score.
    """
    assignments = (
        match
        for match in _SECRET_ASSIGNMENT_RE.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    spans = [
        Span("assign", *match.span(2), match[1], lead=match.start(2) - match.start())
        for match in assignments
    ]
    spans += [
        Span("access", *match.span()) for match in _AWS_ACCESS_KEY_RE.finditer(text)
    ]
    spans += [Span("hex", *match.span()) for match in _HEX_SECRET_RE.finditer(text)]
    seen_ranges = {(span.start, span.end) for span in spans}
    match_starts = sorted(span.start for span in spans)
    for span in score_literals(text):
        is_quoted = text[span.start - 1] in "\"'`"
        is_confirmed = is_quoted and bisect_left(
            match_starts, span.start
        ) < bisect_left(match_starts, span.end)
        if (span.score >= min_score or is_confirmed) and (
            span.start,
            span.end,
        ) not in seen_ranges:
            seen_ranges.add((span.start, span.end))
            spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def score_literals(text: str) -> Iterator[Span]:
    """Yield each literal that flows into a sensitive name, scored by name sensitivity and value plausibility.

    A forward pass propagates constants through variables and concatenations to summarize each name's value.
    A backward pass then propagates the scores along the same dependencies to the source literals.
    """
    constants: list[_ConstantSummary] = []
    latest_by_name: dict[str, _ConstantSummary] = {}
    for name, terms in lex_assignments(text):
        constant = _ConstantSummary(name)
        for term in terms:
            if term.variable is None:
                constant.add_literal(term, text[term.start : term.end])
            elif term.variable in latest_by_name:
                constant.add_constant(latest_by_name[term.variable])
        constant.score = score_name_sensitivity(name) * constant.plausibility()
        constants.append(constant)
        latest_by_name[normalize_variable_name(name)] = constant
    for constant in reversed(constants):
        for part in constant.parts:
            if constant.score > part.score:
                part.score, part.target = constant.score, constant.target
        if constant.score:
            for term in constant.literals:
                yield Span(
                    LITERAL_KIND,
                    term.start,
                    term.end,
                    constant.target,
                    round(constant.score, 3),
                )


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or config key with this name holds a secret."""
    words = " ".join(_NAME_WORDS_RE.findall(name)).lower()
    if _DESCRIPTIVE_NAME_RE.search(words):
        return 0.0
    return next(
        (weight for pattern, weight in _SENSITIVE_NAME_SCORES if pattern.search(words)),
        0.0,
    )


@dataclass
class _ConstantSummary:
    """Summary of an assigned value. The value is never built, as repeated concatenation could grow it exponentially."""

    target: str
    literals: list[Term] = field(default_factory=list)
    parts: list = field(default_factory=list)
    length: int = 0
    traits: set[str] = field(default_factory=set)
    score: float = 0.0

    def add_literal(self, term: Term, value: str) -> None:
        if not _PLACEHOLDER_RE.fullmatch(value):
            self.literals.append(term)
            self.length += len(value)
            self.traits.update(
                name
                for name, pattern in _CHARACTER_CLASSES.items()
                if pattern.search(value)
            )
            self.traits.update(["quoted"] if term.quoted else [])

    def add_constant(self, other: _ConstantSummary) -> None:
        self.parts.append(other)
        self.length = min(self.length + other.length, 1 << 30)
        self.traits |= other.traits

    def plausibility(self) -> float:
        """Score how much the value resembles a secret, from 0 to 1.

        Mixed character classes and quotes raise the score; a plain word after a colon is more likely prose.
        """
        if self.length < 4:
            return 0.0
        n_char_classes = len(self.traits & {"lower", "upper", "digit", "symbol"})
        raw_score = (
            0.3 * n_char_classes
            + 0.4 * ("quoted" in self.traits)
            + 0.1 * (self.length >= 16)
        )
        return min(1.0, raw_score) * (0.6 if "space" in self.traits else 1.0)


def _redact_text(text: str, mask: str, min_score: float) -> str | None:
    parts, cursor = [], 0
    for span in find_secrets(text, min_score):
        if span.start > cursor or not parts:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if parts else None
