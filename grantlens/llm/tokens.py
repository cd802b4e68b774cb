"""Encode texts as token ids using a pretrained tokenizer file."""

from __future__ import annotations

import json
import os
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from grantlens.errors import InputError
from grantlens.llm.arrays import byte_view

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_LENGTH = 64

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_MARKS = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Libraries disagree on which four-byte characters are letters, because Unicode keeps adding new ones.
_FOUR_BYTE_START = 0xF0

# Byte-level vocabularies map printable, non-space bytes to themselves and the rest to code points from 256 up.
_spare_symbols = map(chr, count(256))
_BYTE_SYMBOLS = "".join(
    symbol if symbol.isprintable() and symbol != " " else next(_spare_symbols)
    for symbol in map(chr, range(256))
)


def load_encoder(path: str | None = None) -> Encoder:
    """Load a tokenizer file, by default from `$TOKENIZER_DIR`.

    Its contents are serialized with the encoder, so executors do not need a copy of the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to a folder with {DEFAULT_TOKENIZER}"
        )
    return Encoder(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
            "utf-8"
        )
    )


class Encoder:
    """Encoder with a per-word cache that returns the same ids as `tokenizers`, without adding special tokens.

    Only byte-level tokenizers are known not to merge across word boundaries, so all others encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._splits_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and not any(token.strip().isalpha() for token in self._added_tokens)
        )
        self._tokenizer: Tokenizer | None = None
        self._cache: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets into them. Null texts yield no tokens."""
        data, offsets = byte_view(texts)
        split_points = self._cuts(texts, data, offsets)
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()
        encoded = pa.array(
            self._encode(chunks.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        id_bytes, chunk_offsets = byte_view(encoded.take(chunks.indices))
        return (
            id_bytes.view(np.uint32),
            chunk_offsets[np.searchsorted(split_points, offsets)] // ID_BYTES,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return byte offsets at token boundaries where splitting does not change the tokens on either side."""
        is_split = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            lowercased = data | 0x20
            is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
            is_split[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            spaces = (
                np.flatnonzero(
                    ((data[2:] == 0x20) | (data[2:] == 0x0A)) & ~is_letter[1:-1]
                )
                + 2
            )
            is_split[spaces] = (data[spaces - 1] > 0x20) & ~np.isin(
                data[spaces - 2], _WIDE_SPACE_MARKS
            )
            is_split[1:-1] |= is_split[:-2] & (data[:-1] == 0x0A) & is_letter[1:]
            for token in self._added_tokens:
                for text_index in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_split[offsets[text_index] : offsets[text_index + 1]] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _encode(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._cache) > MAX_CACHED_CHUNKS:
            self._cache.clear()
        cached = list(map(self._cache.get, chunks))
        return [
            self._encode_unseen(chunk) if ids is None else ids
            for chunk, ids in zip(chunks, cached, strict=True)
        ]

    def _encode_unseen(self, chunk: bytes) -> bytes:
        """Encode an uncached chunk. Plain words skip pre-tokenization, which is slower than applying the merges."""
        text = chunk.decode(errors="replace")
        tokenizer = self._tokenizer or self._load()
        if (
            self._splits_words
            and text.removeprefix(" ").isalpha()
            and max(chunk) < _FOUR_BYTE_START
        ):
            ids = [
                token.id
                for token in tokenizer.model.tokenize(
                    charmap_decode(chunk, None, _BYTE_SYMBOLS)[0]
                )
            ]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        encoded = array("I", ids).tobytes()
        if len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
            self._cache[chunk] = encoded
        return encoded

    def _load(self) -> Tokenizer:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        return self._tokenizer


def token_count(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Count a text's training tokens, including the end-of-text token. Null is treated as an empty string."""
    encoder = load_encoder(tokenizer_path)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.diff(encoder(texts)[1]) + 1)

    return count_tokens(text)
