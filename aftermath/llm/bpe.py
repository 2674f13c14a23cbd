"""Byte-pair encoding and decoding with a pretrained vocabulary.

The vocabulary is a byte-level BPE file from the `tokenizers` library, and the output matches that
library's. Its normaliser and pre-tokenizer produce the words, and `merge_tree` applies the merges.
No shuffle is needed. Each task splits text at word boundaries and encodes each distinct chunk once.

All three operators return one row per input row, including duplicates, and no rows for empty input.
Only the `keep` columns are passed through, with nulls preserved, and an output column replaces a
`keep` column of the same name. Texts and words are never truncated.
"""

import json
import re
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aftermath.errors import InputError
from aftermath.llm.batches import (
    flatten_bytes,
    to_list_array,
    map_column,
    lengths_to_offsets,
)
from aftermath.llm.frames import text_or_empty
from aftermath.llm.merge_tree import Merges

_SLICE_BYTES = 2 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# Latin-1 letters never combine with each other, so each can be normalised independently.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))

# Bit flags for each adjacent byte pair, marking a word boundary before or between the two bytes.
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_NON_SPACE_LEAD_BYTES = sorted(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
_SPLIT_TABLE = np.zeros((0x100, 0x100), np.uint8)
_SPLIT_TABLE[ord(" "), _NON_SPACE_LEAD_BYTES] = _CUT_BEFORE
_SPLIT_TABLE[ord("\n"), _NON_SPACE_LEAD_BYTES] = _CUT_BEFORE | _CUT_BETWEEN
_SPLIT_TABLE[np.ix_([*ascii_letters.encode()], [*punctuation.encode()])] = _CUT_BETWEEN

_PROBE_TEXT = "It's 12 345,  (camelCase)\n\nÉtÉ ... we'LL so\t.\nx-y \n z"


def encode(
    docs: DataFrame, vocab_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode `text` into `token_ids` using the vocabulary file at `vocab_path`.

    Special tokens in the text are recognised, but none are added. Null or empty text yields no
    tokens. When two pairs have the same rank, the leftmost is merged first.
    """
    codec = load_codec(vocab_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [codec.encode(texts)]

    text = F.make_valid_utf8(text_or_empty())
    return map_column(
        docs, text, encode_batch, "token_ids array<int>", keep, _SLICE_BYTES
    )


def decode(
    df: DataFrame, vocab_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode `token_ids` into the text column `decoded`, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. If the vocabulary
    has no decoder, the raw token strings are joined with spaces.
    """
    codec = load_codec(vocab_path)

    def decode_batch(token_ids: pa.Array) -> list[pa.Array]:
        return [codec.decode(token_ids)]

    token_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    return map_column(df, token_ids, decode_batch, "decoded string", keep)


def round_trip(
    docs: DataFrame, vocab_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute both `token_ids` and `decoded` in a single pass through Python."""
    codec = load_codec(vocab_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        token_ids = codec.encode(texts)
        return [token_ids, codec.decode(token_ids)]

    text = F.make_valid_utf8(text_or_empty())
    schema = "token_ids array<int>, decoded string"
    return map_column(docs, text, round_trip_batch, schema, keep, _SLICE_BYTES)


class Codec:
    """BPE encoder and decoder for one vocabulary, operating on Arrow arrays."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)).encode()
        )

        overrides = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._plain = {
            ord(letter): "".join(self._words(letter)) for letter in _LATIN1_LETTERS
        }
        self._plain |= {ord(" "): "".join(self._words(" a"))[:-1], ord("\n"): "\n"}

        self._symbol_ids = np.zeros((2, ord(max(_CHAR_TO_BYTE)) + 1), np.int32)
        for char in _CHAR_TO_BYTE:
            self._symbol_ids[:, ord(char)] = vocab[char], vocab[char + suffix]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = Merges(
            np.array(
                [(vocab[left], vocab[right]) for left, right in pairs], np.int64
            ).reshape(-1, 2),
            np.array([vocab[left + right] for left, right in pairs], np.int64),
        )

        token_to_bytes, self._separator = (
            (_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in (vocab | self._special).items()
        }
        self._spelling = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, first_chunk_indices = self._cut(texts)
        dict_array = chunks.dictionary_encode()
        tokens = self._encode_chunks(dict_array.dictionary).take(dict_array.indices)
        return to_list_array(
            tokens.offsets.to_numpy()[first_chunk_indices], tokens.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spelling.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spelling)))
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def splits_alike(self, text: str) -> bool:
        """Check that chunked and whole-text pre-tokenization produce the same words."""
        chunks, _ = self._cut(pa.array([text]))
        return " ".join(self._spell(chunks)).split() == self._words(text)

    def _words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text into words for merging, with one character per byte."""
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at unambiguous word boundaries and around special tokens.

        Returns the chunks and the index of each text's first chunk.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        split_flags = _SPLIT_TABLE.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        for start, end in pairwise(offsets) if self._special else ():
            for match in self._special_pattern.finditer(data.data, start, end):
                split_flags[match.start() : match.end()] = 0
                is_boundary[list(match.span())] = True
        # Ignore byte pairs that span a text or special-token boundary; their flags do not apply.
        split_flags[is_boundary[1:-1]] = 0
        is_boundary[:-2] |= split_flags & _CUT_BEFORE > 0
        is_boundary[1:-1] |= split_flags & _CUT_BETWEEN > 0
        bounds = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(bounds), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *buffers
        ), bounds.searchsorted(offsets)

    def _spell(self, chunks: pa.Array) -> list[str]:
        """Pre-tokenize chunks into space-separated words. Latin-1 words use a per-letter lookup."""
        is_latin1_word = pc.match_substring_regex(chunks, f"^ ?[{_LATIN1_LETTERS}]+$")
        latin1_words = to_list_array(
            [0, len(chunks)], pc.if_else(is_latin1_word, chunks, "").cast(pa.string())
        )
        pretokenized = (
            pc.binary_join(latin1_words, "\n")[0]
            .as_py()
            .translate(self._plain)
            .split("\n")
        )
        fallback_indices = pc.indices_nonzero(pc.invert(is_latin1_word))
        for index, chunk in zip(
            fallback_indices.to_pylist(), chunks.take(fallback_indices).to_pylist()
        ):
            pretokenized[index] = " ".join(self._words(chunk))
        return pretokenized

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        pretokenized = self._spell(chunks)
        words = pc.split_pattern(pa.array(pretokenized), " ")
        code_points = np.frombuffer(
            "".join(pretokenized).replace(" ", "").encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(words.values).to_numpy())
        symbols = self._symbol_ids[0, code_points]
        word_ends = offsets[offsets > 0] - 1
        symbols[word_ends] = self._symbol_ids[1, code_points[word_ends]]
        merged, offsets = self._merges.apply(symbols, offsets)

        special_ids = to_list_array(
            np.arange(len(self._special) + 1), np.int32([*self._special.values()])
        )
        encodings = pa.concat_arrays(
            [special_ids, to_list_array(offsets[words.offsets.to_numpy()], merged)]
        )
        special_indices = pc.index_in(
            chunks, pa.array(list(self._special), chunks.type)
        )
        return encodings.take(
            pc.coalesce(special_indices, len(special_ids) + np.arange(len(chunks)))
        )


def load_codec(vocab_path: str) -> Codec:
    """Load a vocabulary file, raising `InputError` if the output would differ from `tokenizers`."""
    try:
        config = json.loads(Path(vocab_path).read_text(encoding="utf-8"))
        unsupported = _unsupported_settings(config)
        if unsupported:
            raise InputError(
                f"{vocab_path} has unsupported settings: {', '.join(unsupported)}."
            )
        codec = Codec(config)
    except (OSError, ValueError, KeyError) as error:
        raise InputError(
            f"{vocab_path} is not a readable byte-level BPE file: {error}"
        ) from error
    if not codec.splits_alike(_PROBE_TEXT):
        raise InputError(
            f"{vocab_path} does not split words at spaces and punctuation alone."
        )
    return codec


def _unsupported_settings(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    is_unsupported = {
        "model": model["type"] != "BPE",
        "pre_tokenizer": last_step.get("type") != "ByteLevel",
        "decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
    }
    for name in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        is_unsupported[name] = model.get(name)
    for name in ("single_word", "lstrip", "rstrip", "normalized"):
        is_unsupported[name] = any(token[name] for token in config["added_tokens"])
    return [name for name, unsupported in is_unsupported.items() if unsupported]


def _to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
