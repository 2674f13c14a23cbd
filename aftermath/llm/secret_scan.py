"""Secret scanning with fixed regex rules and formats learned from labelled credentials.

The rules match credentials with an explicit marker or pattern. The learned formats detect the same
kinds of token without one: each candidate is scored by the log-likelihood ratio between a format's
automaton and a background model of the corpus's long tokens.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.automata import Automaton, infer_automaton
from aftermath.llm.batches import map_column
from aftermath.llm.frames import balanced_sample, checkpoint_and_cleanup, text_or_empty

# Each rule is (kind, pattern, minimum length). The length applies to group 1, the credential.
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
LEARNED = "learned"

# A candidate is 12+ credential characters with no leading or trailing dot, plus optional padding.
_CANDIDATE = re.compile(r"(?<![\w+/-])[\w+/-][\w+/.-]{10,}[\w+/-]=*", re.ASCII)
_ASCII_CODES = 128


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    format: str | None = None
    score: float | None = None


_SPAN_TYPES = (
    pa.string(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.string(),
    pa.float64(),
)
_SPAN_SCHEMA = "struct<kind:string, start:long, end:long, value_start:long, format:string, score:double>"


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, and the background model's bigram costs in bits."""

    automata: dict[str, Automaton]
    ordinary_bits: np.ndarray

    def best(self, token: str) -> tuple[str | None, float]:
        """Return the most likely format and its log-likelihood ratio to the background, in bits."""
        best_kind, min_bits = None, np.inf
        for kind, automaton in self.automata.items():
            if (bits := automaton.bits(token)) < min_bits:
                best_kind, min_bits = kind, bits
        if best_kind is None:
            return None, -np.inf
        return (
            best_kind,
            float(self.ordinary_bits[_encode_bigrams([token])].sum()) - min_bits,
        )


def scan_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    min_score: float = 20.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and the `secrets` found in its `text`.

    Each secret has a `kind` and code point offsets `start` and `end` (exclusive). The credential
    itself begins at `value_start`. Each rule reports its leftmost non-overlapping matches. A
    candidate not contained in a rule match is reported as "learned" if it scores at least
    `min_score` bits. Every secret includes its most likely `format` and its `score`, both null if
    no format accepts it. Secrets are sorted by start, then by rule order, with learned ones last.

    Null or empty text has no secrets, and long texts are not truncated. Rows are not deduplicated,
    `keep` columns may be null, `secrets` replaces a `keep` column of the same name, and empty input
    returns an empty result.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        spans_by_row = _find_rule_spans(texts)
        for spans, text in zip(spans_by_row, texts.to_pylist()):
            spans[:] = [_score_span(span, text, formats) for span in spans]
            spans += _drop_contained_spans(
                spans, list(_find_learned_spans(text, formats, min_score))
            )
            spans.sort(key=lambda span: span.start)
        return [
            pa.array(spans_by_row, pa.list_(pa.struct(zip(_Span._fields, _SPAN_TYPES))))
        ]

    schema = f"secrets array<{_SPAN_SCHEMA}>"
    return map_column(
        docs, F.make_valid_utf8(text_or_empty()), scan_batch, schema, keep
    )


def extract_credentials_by_rule(docs: DataFrame) -> DataFrame:
    """Return the `kind` and `value` of every rule match, for use as labelled training data."""

    def extract_batch(texts: pa.Array) -> list[pa.Array]:
        credentials = []
        for row, spans in enumerate(_find_rule_spans(texts)):
            text = texts[row].as_py() if spans else ""
            credentials.append(
                [(span.kind, text[span.value_start : span.end]) for span in spans]
            )
        return [
            pa.array(
                credentials,
                pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()})),
            )
        ]

    schema = "found array<struct<kind:string, value:string>>"
    extracted = map_column(
        docs, F.make_valid_utf8(text_or_empty()), extract_batch, schema, keep=()
    )
    return extracted.select(F.inline("found"))


def learn_formats(
    credentials: DataFrame,
    docs: DataFrame,
    max_examples: int = 3000,
    max_length: int = 256,
) -> SecretFormats:
    """Infer a format for each `kind` in `credentials`, and fit a background model on `docs`.

    The automata are fitted on at most `max_examples` distinct values, balanced across kinds. Rows
    are skipped if they have no kind or their `value` is null, empty or longer than `max_length`.
    With no examples, no formats are learned. Bigrams are counted over long tokens in all `docs`.
    """
    valid = credentials.select("kind", "value").filter(
        F.length("value").between(1, max_length)
    )
    sample = balanced_sample(
        checkpoint_and_cleanup(valid.distinct()), "kind", "value", max_examples
    )
    examples = defaultdict(list)
    for kind, value in sorted(sample.collect()):
        examples[kind].append(value)
    automata = {kind: infer_automaton(values) for kind, values in examples.items()}
    return SecretFormats(automata, _fit_background_model(docs))


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    """Fit a character bigram model on all candidate tokens and return transition costs in bits."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ASCII_CODES**2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if tokens := _CANDIDATE.findall(text.as_py()):
                    np.add.at(counts, _encode_bigrams(tokens), 1)
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    texts = docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
    totals = (
        texts.mapInArrow(count_bigrams, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    counts = np.full((_ASCII_CODES, _ASCII_CODES), 0.5)
    for bigram, count in totals.collect():
        counts.flat[bigram] += count
    return np.log2(counts.sum(axis=1, keepdims=True) / counts).ravel()


def _encode_bigrams(tokens: list[str]) -> np.ndarray:
    """Encode each character bigram as an integer, using a space to mark token boundaries."""
    codes = np.frombuffer(f" {' '.join(tokens)} ".encode(), np.uint8).astype(np.int32)
    return codes[:-1] * _ASCII_CODES + codes[1:]


def _find_rule_spans(texts: pa.Array) -> list[list[_Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, pattern, min_length in RULES:
        # Prefilter with Arrow, which rules out non-matching texts much faster than Python.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= min_length:
                    spans_by_row[row].append(_Span(kind, *match.span(), match.start(1)))
    return spans_by_row


def _score_span(span: _Span, text: str, formats: SecretFormats) -> _Span:
    kind, score = formats.best(text[span.value_start : span.end])
    return span._replace(format=kind, score=score) if kind else span


def _find_learned_spans(
    text: str, formats: SecretFormats, min_score: float
) -> Iterator[_Span]:
    for candidate in _CANDIDATE.finditer(text):
        kind, score = formats.best(candidate[0])
        if score >= min_score:
            yield _Span(LEARNED, *candidate.span(), candidate.start(), kind, score)


def _drop_contained_spans(
    known_spans: list[_Span], candidates: list[_Span]
) -> list[_Span]:
    """Return the candidates not contained in any known span. They must be sorted by start."""
    pending = sorted(known_spans, key=lambda span: -span.start)
    uncontained, max_end = [], 0
    for span in candidates:
        while pending and pending[-1].start <= span.start:
            max_end = max(max_end, pending.pop().end)
        if span.end > max_end:
            uncontained.append(span)
    return uncontained
