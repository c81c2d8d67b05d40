"""Byte-level BPE encoding and decoding as column expressions.

Each text's token ids are stored as one binary value of little-endian unsigned 32-bit integers. Training jobs can
memory-map this layout directly, and Spark can copy, slice and hash it without processing individual ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from pixledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    from_binary_array,
    text_slices,
)
from pixledger.llm.merges import MergeTables
from pixledger.llm.word_splitting import split_words

ID = np.dtype("<u4")

# Each worker caches the first words it sees and reuses them across tasks. These include nearly all frequent words.
_REMEMBERED_BYTES = 2**21
# Cached words are rehashed with every slice, so a slice must be larger than the cache.
_SLICE_BYTES, _NEW_WORD_BYTES = 2**22, 2**16


def _unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary file characters to bytes. Unprintable bytes are represented by code points from U+0100 up."""
    printable = [value for value in range(0x21, 0x100) if chr(value).isprintable()]
    unprintable = sorted(set(range(0x100)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(unprintable, 0x100))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("expected a plain byte-level BPE tokenizer")


class Vocabulary:
    """A parsed tokenizer file with the worker-side encoding and decoding logic."""

    def __init__(self, config: dict) -> None:
        _check_supported(config)
        byte_decoder = _unicode_to_byte_map()
        model = config["model"]
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        token_to_id = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = MergeTables(
            token_to_id,
            [(token_bytes[left], token_bytes[right]) for left, right in merge_pairs],
        )
        self.specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in (*token_to_id.items(), *self.specials.items())
        }
        self.tokens = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.binary(),
        )
        special_ids = to_binary_array(
            np.fromiter(self.specials.values(), ID), np.arange(len(self.specials) + 1)
        )
        self._remembered = pa.array(list(self.specials), pa.binary()), special_ids

    def encode(self, slices: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the token ids for each slice of texts. Each distinct word in a slice is encoded at most once."""
        for texts in slices:
            cached_words, cached_ids = self._remembered
            data, offsets = flatten_bytes(texts)
            word_offsets = split_words(data, offsets, self.specials)
            words = pa.concat_arrays(
                [cached_words, to_binary_array(data, word_offsets)]
            ).dictionary_encode()
            uncached_words = text_slices(
                words.dictionary[len(cached_words) :], _NEW_WORD_BYTES
            )
            word_ids = pa.concat_arrays(
                [cached_ids, *map(self._encode_words, uncached_words)]
            )
            ids, id_offsets = flatten_bytes(
                word_ids.take(words.indices[len(cached_words) :])
            )
            words_to_cache = next(
                text_slices(words.dictionary, _REMEMBERED_BYTES), cached_words
            )
            self._remembered = words_to_cache, word_ids[: len(words_to_cache)]
            yield to_binary_array(
                ids, id_offsets[np.searchsorted(word_offsets, offsets)]
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokens, offsets = self.merges.encode(*flatten_bytes(words))
        return to_binary_array(tokens.astype(ID), offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token ids to text."""
        ids, offsets = from_binary_array(encoded, ID)
        data, token_offsets = flatten_bytes(
            self.tokens.take(np.minimum(ids, len(self.tokens) - 1))
        )
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class Tokenizer:
    """A byte-level BPE tokenizer that loads the `tokenizers` library's JSON format and reproduces its output.

    Only the driver reads the file. The lookup tables are broadcast to executors, and their size depends only on
    the file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        vocabulary = Vocabulary(json.loads(Path(path).read_bytes()))
        # The token table ends with an empty sentinel that all unknown ids map to.
        self.greatest_id = len(vocabulary.tokens) - 2
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an Arrow array of valid UTF-8 texts like `encode`, for tasks that process the token ids directly."""
        return pa.concat_arrays(
            list(self._vocabulary.value.encode(text_slices(texts, _SLICE_BYTES)))
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text to token ids. Null or empty text yields no ids.

        No special tokens are added, but any that appear literally in the text are mapped to their ids. Invalid UTF-8
        is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return vocabulary.value.encode(
                texts for batch in batches for texts in text_slices(batch, _SLICE_BYTES)
            )

        return encode_texts(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including special tokens.

        Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                vocabulary.value.decode(rows)
                for batch in batches
                for rows in text_slices(batch, _SLICE_BYTES)
            )

        return decode_ids(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text into a struct of `ids` and `decoded`, using one Python worker instead of two."""
        vocabulary = self._vocabulary

        @arrow_udf("ids binary, decoded string")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slices = (
                texts for batch in batches for texts in text_slices(batch, _SLICE_BYTES)
            )
            for ids in vocabulary.value.encode(slices):
                yield pa.StructArray.from_arrays(
                    [ids, vocabulary.value.decode(ids)], ["ids", "decoded"]
                )

        return encode_and_decode(make_valid_utf8(text))


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids packed in a binary column."""
    return (octet_length(ids) / ID.itemsize).cast("long")
