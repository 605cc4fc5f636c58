"""Encode text with a ``tokenizers`` file, caching token ids per word to avoid repeated tokenisation."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from waybill.llm.batches import unflatten_bytes, flatten_bytes, counts_to_offsets

MAX_CACHED_WORDS = 1 << 20
WORDS_PER_CALL = 256


def _build_token_boundary_mask(config: dict) -> np.ndarray | None:
    """Return a mask of the byte values for which a preceding space always starts a new token.

    The byte-level regex splits before any space that is followed by a non-whitespace character. Returns None if
    the tokenizer config does not guarantee these boundaries.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_affixes = any(
        map(config["model"].get, ("end_of_word_suffix", "continuing_subword_prefix"))
    )
    has_space_tokens = any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or has_affixes
        or has_space_tokens
        or config["normalizer"]
    ):
        return None
    mask = np.arange(256) > ord(" ")
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    mask[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    mask[[token["content"].encode()[0] for token in added_tokens]] = False
    return mask


class TextEncoder:
    """Batch encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read at construction, so it only needs to exist where the encoder is created.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._openers = _build_token_boundary_mask(json.loads(self._definition))
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length by token id. Byte-level tokens use one character per byte; added tokens are literal text."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _encode_each(self, texts: pa.Array) -> pa.LargeListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(list(map(len, ids))), np.fromiter(chain(*ids), np.uint32)
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that start a word within the same text, with an extra entry for the end offset."""
        starts = np.zeros(len(data) + 1, bool)
        starts[: len(data[1:])] = (data[:-1] == ord(" ")) & self._openers[data[1:]]
        starts[offsets - 1] = False
        return starts

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in concatenated batches, then split the token ids per word by byte length."""
        data, offsets = flatten_bytes(words)
        is_batch_start = ~self._word_starts(data, offsets)[offsets] | (
            np.arange(len(offsets)) % WORDS_PER_CALL == 0
        )
        ids = self._encode_each(
            unflatten_bytes(data, offsets[is_batch_start]).cast(pa.large_string())
        ).values
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        if self._openers is None:
            return self._encode_each(texts)
        if len(self._words) > MAX_CACHED_WORDS:
            self._forget()
        data, offsets = flatten_bytes(texts)
        is_boundary = self._word_starts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, unflatten_bytes(data, boundaries)]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[n_cached:])]
        )
        ids_by_word = self._word_ids.take(encoded.indices[n_cached:])
        return pa.LargeListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(boundaries, offsets)),
            ids_by_word.values,
        )
