"""Batch encoding of text to token ids using a ``tokenizers`` file."""

import json
import pickle
import struct
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from churnloom.llm.texts import Texts, sizes_to_offsets

ID_BYTES = 4
MAX_CACHED_WORDS = 600_000

_MAX_CACHED_WORD_LENGTH = 64


def serialize_token_ids(*ids: int) -> bytes:
    """Serialize token ids to their storage format: little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes text to the same ids as the underlying tokenizer, without adding special tokens.

    A plain byte-level tokenizer never merges across the start of a word's leading whitespace, so each distinct word
    is encoded once and cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, max_words: int = MAX_CACHED_WORDS):
        self._definition = tokenizer_json
        self._max_words = max_words
        self._by_words = _splits_on_word_boundaries(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> "TextEncoder":
        return cls(Path(path).read_text("utf-8"))

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder. Workers reuse broadcast values across tasks, which preserves the word cache."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, column: pa.Array) -> Texts:
        """Encode each text in a binary column to token ids in ``serialize_token_ids`` format."""
        if not self._by_words:
            return Texts.of(
                pa.array(
                    [self._encode(text.as_py()) for text in column], pa.large_binary()
                )
            )
        blocks = [np.empty(0, np.uint8)]
        sizes = np.zeros(len(column), np.int64)
        for words in Texts.of(column).words():
            self._make_room()
            get_cached = self._known.get
            encodings = pa.array(
                [get_cached(word) or self._learn(word) for word in words.distinct],
                pa.large_binary(),
            )
            encoded = Texts.of(encodings.take(words.indices))
            blocks.append(encoded.data)
            sizes += np.diff(encoded.bounds[words.bounds])
        return Texts(np.concatenate(blocks), sizes_to_offsets(sizes))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, text: bytes) -> bytes:
        return serialize_token_ids(
            *self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _learn(self, word: bytes) -> bytes:
        encoded = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._known[word] = encoded
        return encoded

    def _make_room(self) -> None:
        """If the cache is over capacity, evict the most recently added words, which tend to be the rarest."""
        if len(self._known) > self._max_words:
            self._known = dict(islice(self._known.items(), self._max_words * 3 // 4))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where that object's class can't be imported."""

    def __init__(self, wrapped: object):
        self._wrapped = wrapped

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._wrapped),)


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in added_tokens
        )
    )
