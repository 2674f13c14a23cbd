"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusions). Statistics are frozen
after training, so texts are scored independently. The language with the shortest code is predicted.

A window is a byte n-gram: one byte and its preceding context. It is packed into a single integer as
a leading 1 bit followed by the bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.batches import flatten_bytes, map_column, lengths_to_offsets
from aftermath.llm.frames import balanced_sample, text_or_empty

UNDETERMINED = "und"

_LETTER = r"\pL"
_PREDICTION = "lang_pred string, score double, bits_per_byte double"
_PIECE_BYTES = 1 << 20
# Fixed-point scale: code lengths are summed as integers so results do not depend on batching.
_BIT = 1 << 24


class ContextTree:
    """PPM statistics for one language, built from its distinct windows and their counts.

    Each depth stores the code length of every observed window and the escape cost of every observed
    context. Escape costs are discounted for excluding the context's bytes from the next lower order.
    """

    def __init__(self, windows: np.ndarray, counts: np.ndarray, order: int):
        self._levels = []
        lower_order_probs = pd.Series([1 / 256], [1])
        for depth in range(order + 1):
            has_depth = _has_context_depth(windows, depth)
            window_counts = (
                pd.Series(counts[has_depth])
                .groupby(_truncate_context(windows[has_depth], depth))
                .sum()
            )
            keys = window_counts.index.to_numpy()
            by_context = window_counts.groupby(keys >> 8)
            symbol_probs = window_counts / (
                by_context.transform("sum") + by_context.transform("size")
            )
            escape_probs = by_context.size() / (by_context.sum() + by_context.size())
            remaining_mass = (
                1
                - lower_order_probs.loc[_truncate_context(keys, depth - 1)]
                .groupby(keys >> 8)
                .sum()
            )
            backoff_weights = escape_probs / remaining_mass.where(
                remaining_mass > 0, 1.0
            )
            self._levels.append((-np.log2(symbol_probs), -np.log2(backoff_weights)))
            lower_order_probs = symbol_probs

    def bits(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each window's last byte."""
        bits = np.zeros(len(windows))
        is_encoded = np.zeros(len(windows), bool)
        for depth, (symbol_bits, escape_bits) in reversed(
            list(enumerate(self._levels))
        ):
            pending = np.flatnonzero(~is_encoded & _has_context_depth(windows, depth))
            keys = _truncate_context(windows[pending], depth)
            symbol_idx = symbol_bits.index.get_indexer(keys)
            is_encoded[pending] = is_seen = symbol_idx >= 0
            bits[pending[is_seen]] += symbol_bits.to_numpy()[symbol_idx[is_seen]]
            context_idx = escape_bits.index.get_indexer(keys[~is_seen] >> 8)
            bits[pending[~is_seen][context_idx >= 0]] += escape_bits.to_numpy()[
                context_idx[context_idx >= 0]
            ]
        return bits + 8 * ~is_encoded


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        totals = np.zeros((len(texts), len(self.trees)), np.int64)
        for windows, offsets in _iter_windows(texts, self.order):
            window_idx, unique_windows = pd.factorize(windows, size_hint=1 << 16)
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.bits(unique_windows) * _BIT).astype(np.int64)
                totals[:, lang_idx] += np.diff(
                    lengths_to_offsets(costs[window_idx])[offsets]
                )
        return totals / _BIT

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's predicted language, posterior probability and bits per byte."""
        lang_idx = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.trees:
            rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, _LETTER)
            ).to_numpy()
            bits = self.code_lengths(texts)[rows]
            min_bits = bits.min(axis=1)
            lang_idx[rows] = bits.argmin(axis=1)
            score[rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[rows] = min_bits / pc.binary_length(texts).to_numpy()[rows]
        labels = pa.array([*self.trees, UNDETERMINED])
        return [
            labels.take(lang_idx),
            pa.array(score),
            pa.array(bits_per_byte, from_pandas=True),
        ]


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    max_documents: int = 8000,
    max_windows: int = 2_000_000,
) -> LanguageModel:
    """Train a context tree for each non-null `lang` on the full `text` of its documents.

    Contexts are up to `order` bytes long. Training uses `max_documents` documents, sampled by a
    hash of `doc_id` and balanced across languages; rows with equal or null ids are sampled together.
    The model retains at most the `max_windows` most frequent windows. Null and empty texts add no
    counts, other columns are ignored, and empty input produces a model with no languages.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must be from 0 to 6.")

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for windows, _ in _iter_windows(texts, order):
                    unique_windows, counts = np.unique(windows, return_counts=True)
                    langs = pa.repeat(lang, len(counts))
                    yield pa.record_batch(
                        {"lang": langs, "window": unique_windows, "count": counts}
                    )

    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    window_counts = (
        balanced_sample(labelled, "lang", "doc_id", max_documents)
        .mapInArrow(count_windows, "lang string, window long, count long")
        .groupBy("lang", "window")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "lang", "window")
        .limit(max_windows)
    )
    trees = {
        lang: ContextTree(
            lang_counts["window"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
        for lang, lang_counts in window_counts.toArrow().to_pandas().groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus `lang_pred`, `score` and `bits_per_byte` for each `text`.

    `score` is the posterior probability over the model's languages. Ties are broken by language
    name in code point order. Texts that are null or contain no letters get "und", a score of 0 and
    null `bits_per_byte`, as do all texts if the model has no languages. Texts are not truncated.

    Duplicate rows are preserved, `keep` columns may be null, output columns overwrite `keep`
    columns of the same name, and empty input produces an empty result.
    """
    text = F.make_valid_utf8(text_or_empty())
    return map_column(docs, text, model.predict, _PREDICTION, keep)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return confidently classified rows with all their columns and the prediction as `lang`.

    A row is dropped if its language is undetermined, its score is too low, or even the best language
    cannot compress its text, which indicates a language unknown to the model. A model with no
    languages cannot score texts, so every text containing a letter is kept as "und". Other edge
    cases are handled as in `identify_languages`.
    """
    if not model.trees:
        return docs.where(text_or_empty().rlike(_LETTER)).withColumn(
            "lang", F.lit(UNDETERMINED)
        )
    # Blank the text in the row struct so it is sent to Python only once, then restore it.
    without_text = F.struct("*").withField("text", F.lit(""))
    predictions = map_column(
        docs.select(without_text.alias("row"), "text"),
        F.make_valid_utf8(text_or_empty()),
        lambda texts: [texts, *model.predict(texts)],
        f"text string, {_PREDICTION}",
        keep=["row"],
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("bits_per_byte") <= max_bits_per_byte
    )
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("lang", F.col("lang_pred"))
    )
    return predictions.where(is_confident).select(row.alias("row")).select("row.*")


def _iter_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every byte's window in bounded-size chunks, with chunk-relative text offsets."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    chunk_size = len(data) // max(1, len(data) // _PIECE_BYTES) + 1
    for start in range(0, len(data), chunk_size):
        end = min(start + chunk_size, len(data))
        windows = np.ones(end - start, np.int64)
        for shift in range(order + 1):
            windows <<= 8
            windows |= padded[start + shift : end + shift]
        # Truncate the context at each text's start. If very short texts overlap, keep the shortest.
        for depth in reversed(range(order)):
            positions = offsets + depth - start
            positions = positions[(positions >= 0) & (positions < len(windows))]
            windows[positions] = _truncate_context(windows[positions], depth)
        yield windows, offsets.clip(start, end) - start


def _has_context_depth(windows: np.ndarray, depth: int) -> np.ndarray:
    return windows >> 8 * (depth + 1) > 0


def _truncate_context(windows: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each window to `depth` bytes of context."""
    marker = 1 << 8 * (depth + 1)
    return windows & (marker - 1) | marker
