"""A byte-level BPE vocabulary, applied to a batch of texts inside a task."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from burbuja.llm.batches import EncodedWords, to_list_array, lengths_to_offsets, ranges
from burbuja.llm.merges import MergeTable

_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_LENGTH = 32
# Options of the file format that would change the ids and that are not implemented.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# Words write bytes as characters below this one, and added tokens as characters from it on.
_FIRST_PLACEHOLDER = 0x200

_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_WHITESPACE_FINAL_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


class Tokenizer:
    """The tokenizer in a ``tokenizer.json`` file, without truncation, padding or framing tokens.

    Texts are cut into chunks by `split_chunks`, and each distinct chunk is encoded once. Splitting
    a chunk into words is left to the file's own normalizer and pre-tokenizer, because the edition
    of Unicode built into them decides the result. All merging is done by `MergeTable`.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_supported(spec)
        model = spec["model"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = model["vocab"] | added
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        by_id = {number: token for token, number in ids.items()}
        self._tokens = pa.array(
            [by_id.get(number, "") for number in range(max(by_id) + 1)]
        )

        alphabet = [chr(c) for c in range(_FIRST_PLACEHOLDER)]
        suffix = model["end_of_word_suffix"]
        self._inner, self._final = (
            np.array(
                [*(ids.get(c + end, -1) for c in alphabet), *added.values()], np.int32
            )
            for end in ("", suffix or "")
        )
        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + i) for i, token in enumerate(added)
        }
        longest_first = "|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        self._added = re.compile(f"({longest_first or '(?!)'})")

        without_model = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        steps = tokenizers.Tokenizer.from_str(json.dumps(without_model))
        self._normalizer = steps.normalizer
        self._splitter = steps.pre_tokenizer
        self._decoder = steps.decoder
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts, none of them null, with the offset of each text among them."""
        chunks = split_chunks(texts)
        ids, offsets = self.encode_chunks(chunks.distinct)
        lengths = np.diff(offsets)[chunks.places]
        return (
            ids[ranges(offsets[chunks.places], lengths)],
            lengths_to_offsets(lengths)[chunks.offsets],
        )

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids and offsets of chunks. The first short ones met are remembered for next time."""
        strings = chunks.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._remembered.get, strings))
        unknown = [i for i, ids in enumerate(encoded) if ids is None]
        has_room = len(self._remembered) < _MAX_CACHE_ENTRIES
        for i, ids in zip(unknown, self._merged([strings[i] for i in unknown])):
            encoded[i] = ids
            if has_room and len(strings[i]) <= _MAX_CACHED_LENGTH:
                self._remembered[strings[i]] = ids
        n_ids = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        return np.frombuffer(b"".join(encoded), np.int32), lengths_to_offsets(n_ids)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of lists of ids, special tokens included and unknown ids left out.

        If the file names no decoder, a text is its tokens with spaces between them.
        """
        known = (ids >= 0) & (ids < len(self._tokens))
        tokens = to_list_array(
            self._tokens.take(ids[known]), lengths_to_offsets(known)[offsets]
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        written = pc.binary_join(tokens, "").to_pylist()
        return pa.array([self._decoder.decode([text]) for text in written], pa.string())

    def _words(self, chunk: str) -> list[str]:
        words = []
        for part in self._added.split(chunk):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            else:
                plain = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [word for word, _ in self._splitter.pre_tokenize_str(plain)]
        return words

    def _merged(self, chunks: list[str]) -> list[bytes]:
        words, ends = [], [0]
        for chunk in chunks:
            words += self._words(chunk)
            ends.append(len(words))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[characters]
        symbols[offsets[1:] - 1] = self._final[characters[offsets[1:] - 1]]
        ids, offsets = self._merges.merge(symbols, offsets)
        packed = ids.tobytes()
        cuts = (4 * offsets[ends]).tolist()
        return [packed[start:end] for start, end in zip(cuts, cuts[1:])]


def split_chunks(texts: pa.Array) -> EncodedWords:
    """Cut texts where ASCII white space follows something else, losing no character.

    No token reaches across such a place, and nothing on one side changes the tokens on the other.
    """
    flat = pa.concat_arrays([texts]).cast(pa.large_string())
    bounds = np.frombuffer(flat.buffers()[1], np.int64, len(flat) + 1)
    content = flat.buffers()[2]
    data = np.frombuffer(content, np.uint8, bounds[-1])
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = _ASCII_SPACE[data[1:]] & ~_WHITESPACE_FINAL_BYTE[data[:-1]]
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    chunks = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), content
    )
    encoded = chunks.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(cuts, bounds)
    )


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    last_step = splitter.get("pretokenizers", [splitter])[-1]
    supported = (
        model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        # Chunks are independent under the standard split, and where words carry no white space.
        and (
            last_step is splitter
            and last_step["use_regex"]
            or model["end_of_word_suffix"]
        )
        and (spec["decoder"] or last_step)["type"] == "ByteLevel"
        and not any(
            any(map(token.get, _ADDED_TOKEN_OPTIONS))
            or (token["normalized"] and spec["normalizer"])
            or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        )
    )
    if not supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
