"""Encode documents to token ids and decode them back, without a shuffle.

Ids are stored in the format that training data loaders read: one binary value per document, packed
as little-endian unsigned 32-bit integers. Use `unpack_token_ids` to convert it to an array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.llm.batches import lengths_to_offsets, make_batched_udf, to_struct_array
from burbuja.llm.documents import text_or_empty, expand_struct
from burbuja.llm.expressions import indices, let
from burbuja.llm.tokenizer import Tokenizer

_ID = np.dtype("<u4")


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens``.

    Null or empty text produces no ids. Special token strings are encoded as those tokens.
    ``doc_id`` is not read. Time and memory are roughly linear in text length, even if the text is
    a single word.

    With ``round_trip``, the same pass also adds ``decoded`` as `decode` would.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        byte_offsets = (offsets * _ID.itemsize).astype(np.int32)
        packed_ids = ids.astype(_ID)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(packed_ids)]
        return to_struct_array(
            token_ids=pa.Array.from_buffers(pa.binary(), len(texts), buffers),
            n_tokens=np.diff(offsets),
            **({"decoded": tokenizer.decode(ids, offsets)} if round_trip else {}),
        )

    fields = "token_ids: binary, n_tokens: bigint" + (
        ", decoded: string" if round_trip else ""
    )
    return expand_struct(
        docs, make_batched_udf(encode_batch, f"struct<{fields}>")(text_or_empty())
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    Null is treated as no ids. Out-of-vocabulary ids and an incomplete trailing id are skipped.
    """

    def decode_batch(packed: pa.Array) -> pa.Array:
        values = packed.fill_null(b"").to_pylist()
        id_arrays = [
            np.frombuffer(value, _ID, len(value) // _ID.itemsize) for value in values
        ]
        offsets = lengths_to_offsets(np.array([len(ids) for ids in id_arrays]))
        return to_struct_array(
            decoded=tokenizer.decode(np.concatenate(id_arrays), offsets)
        )

    return expand_struct(
        df,
        make_batched_udf(decode_batch, "struct<decoded: string>")(F.col("token_ids")),
    )


def unpack_token_ids(column: str = "token_ids") -> Column:
    """Unpack a binary column of token ids into an integer array."""

    def read_id(packed: Column, i: Column) -> Column:
        byte_positions = (
            i * _ID.itemsize + byte for byte in range(_ID.itemsize, 0, -1)
        )
        big_endian = F.concat(
            *(F.substring(packed, position, 1) for position in byte_positions)
        )
        return F.conv(F.hex(big_endian), 16, 10).cast("int")

    id_indices = indices((F.length(column) / _ID.itemsize).cast("int"))
    return let(
        F.col(column),
        lambda packed: F.transform(id_indices, lambda i: read_id(packed, i)),
    )
