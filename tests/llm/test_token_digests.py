"""Tests that the encoding job matches the tokenizers package on the sample documents."""

import os
import struct
from hashlib import sha256

import tokenizers

from burbuja.llm.queries import token_digests
from tests.comparing import assert_same_rows


def test_token_id_and_decoded_text_digests_match_reference_tokenizer(spark, tiny):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in spark.read.parquet(f"{tiny}/documents.parquet")[
        "doc_id", "text"
    ].collect():
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest())
        )
    assert_same_rows(token_digests(spark, tiny), expected)
