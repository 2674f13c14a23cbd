import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aftermath.errors import InputError
from aftermath.llm import bpe
from aftermath.llm.batches import lengths_to_offsets
from aftermath.llm.merge_tree import Merges
from aftermath.llm.queries import bpe_round_trip, default_vocabulary
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import (
    make_dataframe,
    index_by_key,
    get_physical_plan,
    records,
    table_rows,
)

TEXT_FRAGMENTS = [
    *"aAsStz09'.,-<|> \n\t\r\0\x1c\x85\xa0 　​éÉßªµ×İΣ̸́각日😀",
    *(
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "  ",
        "\n\n",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request) -> tuple[bpe.Codec, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return bpe.load_codec(path), Tokenizer.from_file(path)


def assert_matches_library(
    codecs: tuple[bpe.Codec, Tokenizer], texts: list[str]
) -> None:
    codec, tokenizer = codecs
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == expected
    decoded = [tokenizer.decode(ids, skip_special_tokens=False) for ids in expected]
    assert codec.decode(token_ids).to_pylist() == decoded


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encode_and_decode_match_reference_tokenizer(codecs, texts):
    assert_matches_library(codecs, texts)


def test_handles_long_texts_and_long_words(codecs):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=300)) for _ in range(200)]
    long_words = ["a" * 20_001, generate_text(1, 5000).replace(" ", ""), "!" * 3000]
    assert_matches_library(codecs, [*random_texts, generate_text(2, 3000), *long_words])


@pytest.mark.parametrize("copies", [1, 20])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    merges = Merges(np.array([[1, 2], [0, 0], [4, 0]]), np.array([3, 4, 5]))
    symbols = np.array([0, 0, 0, 1, 2] * copies)
    tokens, offsets = merges.apply(symbols, lengths_to_offsets(np.full(copies, 5)))
    assert tokens.tolist() == [5, 3] * copies
    assert offsets.tolist() == list(range(0, 2 * copies + 1, 2))


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    duplicate = {"doc_id": None, "text": "Hello"}
    docs = with_conflicting_columns(
        documents(spark, [None, "", duplicate, duplicate]), "token_ids"
    )
    rows = records(bpe.encode(docs, default_vocabulary(), keep=docs.columns))
    assert sorted(row["token_ids"] for row in rows) == [[], [], [3306], [3306]]
    assert {(row["value"], row["a.b"]) for row in rows} == {("own", "own")}
    assert not records(bpe.round_trip(documents(spark, []), default_vocabulary()))


def test_decoding_skips_null_and_unknown_ids(spark):
    token_id_lists = [[3306, None, -1, 10**6, 49407], None, []]
    rows = [
        {"doc_id": doc_id, "token_ids": ids}
        for doc_id, ids in enumerate(token_id_lists)
    ]
    tokens_df = make_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    decoded = index_by_key(bpe.decode(tokens_df, default_vocabulary()), "doc_id")
    assert [decoded[n]["decoded"] for n in range(3)] == [
        "hello</w> <|endoftext|>",
        "",
        "",
    ]


def test_rejects_unsupported_or_missing_vocabulary(tmp_path):
    with open(default_vocabulary(), encoding="utf-8") as file:
        vocabulary = json.load(file)
    vocabulary["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(vocabulary))
    with pytest.raises(InputError, match="unsupported settings: dropout"):
        bpe.load_codec(str(tmp_path / "dropout.json"))
    with pytest.raises(InputError, match="not a readable"):
        bpe.load_codec(str(tmp_path / "absent.json"))


def test_query_hashes_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    result_df = bpe_round_trip(spark, small_dir)
    assert get_physical_plan(result_df).count("MapInArrow") == 1
    expected = {}
    for doc in table_rows(small_dir, "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc["doc_id"]] = {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }
    assert index_by_key(result_df, "doc_id") == expected
