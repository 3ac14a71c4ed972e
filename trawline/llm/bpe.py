"""Byte-pair encoding and decoding, with token ids that match the `tokenizers` library.

Both are row-wise transformations with no shuffle. Within a batch, each distinct space-delimited
segment is pre-tokenized once, and merges are applied once per distinct word.

Edge cases: null text is treated as empty and produces no ids. Null lists decode to an empty string,
and null or unknown ids are skipped. Rows are never merged or dropped, and text is never truncated.
An existing column with the output name is replaced; all others pass through. Empty input produces
no rows.
"""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trawline.llm.batches import (
    gather_sequences,
    filter_offsets,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    apply_arrow_udf,
    from_utf8_buffers,
    to_utf8_buffers,
    whole_text,
)
from trawline.llm.merges import MergeRules
from trawline.llm.word_rules import BYTE_ALPHABET, ByteLevelPreTokenizer, bytes_of

_ROUND_TRIP_TYPE = pa.struct(
    {"token_ids": pa.list_(pa.int32()), "decoded": pa.string()}
)
_SPACE = ord(" ")
_MAX_WHITE_SPACE_CODE_POINT = 0x3000
_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256),
    [
        chr(code).encode()[-1]
        for code in range(_MAX_WHITE_SPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ],
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_UNSUPPORTED_TOKEN_OPTIONS = "single_word lstrip rstrip normalized".split()


def encode(
    df: DataFrame, codec: "Codec", text_column: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column with the token ids of each text, without adding special tokens."""
    ids = apply_arrow_udf(
        df.sparkSession, codec.encode, pa.list_(pa.int32()), whole_text(text_column)
    )
    return df.withColumn(output, ids)


def decode(
    df: DataFrame,
    codec: "Codec",
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the text decoded from the token ids, including special tokens.

    A tokenizer with a byte-level decoder returns the normalized text. One without a decoder returns
    the tokens joined by spaces.
    """
    text = apply_arrow_udf(df.sparkSession, codec.decode, pa.string(), col(ids_column))
    return df.withColumn(output, text)


def encode_and_decode(
    df: DataFrame, codec: "Codec", text_column: str = "text", output: str = "coded"
) -> DataFrame:
    """Add a struct column with the `token_ids` and the text `decoded` from them.

    This uses one Python worker per task, whereas `encode` followed by `decode` uses two.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode(ids)], _ROUND_TRIP_TYPE.names
        )

    result = apply_arrow_udf(
        df.sparkSession, round_trip, _ROUND_TRIP_TYPE, whole_text(text_column)
    )
    return df.withColumn(output, result)


class Codec:
    """An array-backed byte-level BPE tokenizer.

    It is serialized with each task and is about the size of its tokenizer file.
    """

    def __init__(self, spec: dict) -> None:
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        )
        self._merges = MergeRules(rules.reshape(-1, 3), reach=max(map(len, vocab)))
        self._rules = ByteLevelPreTokenizer(spec)
        self._inner = np.array(
            [vocab.get(char, -1) for char in BYTE_ALPHABET], np.int32
        )
        self._last = np.array(
            [vocab.get(char + word_suffix, -1) for char in BYTE_ALPHABET], np.int32
        )

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = f"({'|'.join(map(re.escape, longest_first))})"
        self._joins_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        to_bytes = bytes_of if self._joins_bytes else str.encode
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 1)
            ],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, name: str, directory: str | None = None) -> "Codec":
        """Load a tokenizer from JSON, resolving relative names in `directory` or $TOKENIZER_DIR."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ".")) / name
        return cls(json.loads(path.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        segments, text_offsets = _split_at_word_boundaries(texts)
        segments = segments.dictionary_encode()
        ids, offsets = self._encode_pieces(segments.dictionary)
        return to_list_array(
            *gather_sequences(ids, offsets, segments.indices.to_numpy(), text_offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._spellings))
        is_known[is_known] = self._spellings.is_valid().to_numpy(False)[ids[is_known]]
        offsets = filter_offsets(lengths_to_offsets(list_lengths(id_lists)), is_known)
        separator = pa.scalar(b"" if self._joins_bytes else b" ", pa.large_binary())
        texts = pc.binary_join(
            to_list_array(self._spellings.take(ids[is_known]), offsets), separator
        )
        if self._joins_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
        return texts.cast(pa.large_string())

    def _encode_pieces(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments as flat ids and offsets, mapping special token strings to their ids."""
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        if not self._special or not re.search(self._special_pattern, " ".join(texts)):
            return self._encode_ordinary(texts)
        parts_by_text = list(map(re.compile(self._special_pattern).split, texts))
        parts = list(chain.from_iterable(parts_by_text))
        ids, offsets = self._encode_ordinary(
            ["" if p in self._special else p for p in parts]
        )
        special_ids = np.array(
            [self._special.get(part, -1) for part in parts], np.int32
        )
        is_special = special_ids >= 0
        ids = np.insert(ids, offsets[:-1][is_special], special_ids[is_special])
        return (
            ids,
            (offsets + lengths_to_offsets(is_special))[_list_offsets(parts_by_text)],
        )

    def _encode_ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words_by_text = self._rules.words(texts)
        words = pa.array(
            list(chain.from_iterable(words_by_text)), pa.large_string()
        ).dictionary_encode()
        data, offsets = to_utf8_buffers(words.dictionary)
        symbols = self._inner[data]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._last[data[word_ends]]
        is_known = symbols >= 0
        ids, offsets = self._merges.apply(
            symbols[is_known], filter_offsets(offsets, is_known)
        )
        return gather_sequences(
            ids, offsets, words.indices.to_numpy(), _list_offsets(words_by_text)
        )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces that follow non-whitespace, since no word spans that boundary."""
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == _SPACE)
    is_boundary[spaces[~_MAY_END_WHITE_SPACE[data[spaces - 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


def _list_offsets(lists: list[list]) -> np.ndarray:
    return lengths_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))


def _validate_tokenizer_spec(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
        raise ValueError(
            f"the model must be BPE without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)}"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    for token in spec["added_tokens"]:
        if " " in token["content"] or any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)):
            raise ValueError(f"unsupported added token: {token}")
