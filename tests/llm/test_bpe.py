"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from burbuja.llm.bpe import decode, encode, unpack_token_ids
from burbuja.llm.documents import create_local_dataframe
from burbuja.llm.merges import MergeTable
from tests.comparing import assert_same_rows
from tests.llm.samples import documents, make_text

EDGE_CASE_STRINGS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u180e\u200b\x00",
    "ΟΔΟΣ",
    "İ",
    "e\u0301",
    "\u0301",
    "à",
    "'S",
    "'ll",
    "12",
    "½",
    "aaaaa",
    "!!!!!",
    "the",
    "\U0001f964",
    "漢字",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "</w>",
]


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids, offsets = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.decode(ids, offsets).to_pylist() == decoded


@settings(max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert_matches_reference_tokenizer(tokenizer, library, texts)


def test_matches_reference_on_very_long_words(tokenizer, library):
    rng = random.Random(4)
    letter_runs = "".join(rng.choice("aoh") * rng.randrange(1, 200) for _ in range(500))
    punctuation_runs = "".join(
        rng.choice("-=.!") * rng.randrange(1, 300) for _ in range(200)
    )
    words = [
        "a" * 100_001,
        letter_runs,
        punctuation_runs,
        make_text(0, 50_000).replace(" ", ""),
        "ha" * 5000,
    ]
    assert_matches_reference_tokenizer(tokenizer, library, words)


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before any that uses it"):
        MergeTable([(2, 0, 3), (0, 1, 2)])


def test_document_round_trip_matches_reference(spark, tokenizer, library):
    texts = [
        None,
        "",
        "It's  a\ntest",
        "It's  a\ntest",
        "".join(EDGE_CASE_STRINGS),
        make_text(1, 450_000),
        "end",
    ]
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = encode(
        documents(spark, [(None, text) for text in texts]), tokenizer, round_trip=True
    )
    round_trip_df = decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), tokenizer
    )
    decoded = library.decode_batch(expected, skip_special_tokens=False)
    assert_same_rows(
        round_trip_df.select(unpack_token_ids(), "n_tokens", "decoded", "at_once"),
        [(ids, len(ids), text, text) for ids, text in zip(expected, decoded)],
    )


def test_handles_empty_input_and_invalid_token_ids(spark, tokenizer):
    assert encode(documents(spark, []), tokenizer).collect() == []
    # Synthetic input: token ID 0, an out-of-vocabulary ID and a truncated ID.
    malformed_df = create_local_dataframe(
        spark, [(None,), (bytes(4) + b"\xff" * 6,)], "token_ids binary"
    )
    assert_same_rows(decode(malformed_df, tokenizer).select("decoded"), [("",), ("!",)])
