"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerspark.llm.arrays import RaggedArray, lengths_to_offsets

# Maximum bytes of text to encode at once (half a Spark batch). A single document may exceed it.
BATCH_BYTES = 4_400_000

# UTF-8 lead bytes of Unicode whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_CALL = 128
_REMEMBERED_BYTES = 2**22


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class CachedWordEncoder:
    """Encodes texts word by word, passing each distinct word to ``encode`` once, as bytes.

    Caches the first few hundred thousand distinct words, which covers the frequent ones.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        texts: RaggedArray,
        split_mask: np.ndarray,
        encode: Callable[[pa.Array], RaggedArray],
    ) -> RaggedArray:
        """Return each text's token ids. ``split_mask`` flags bytes that always start a token."""
        split_mask = np.append(split_mask, True)
        split_mask[texts.offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        num_cached = len(self._words)
        words = RaggedArray(texts.values, word_offsets).to_binaries()
        # Dictionary encoding preserves first-seen order, so cached words keep their indices.
        words = pa.concat_arrays([self._words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._ids, encode(words.dictionary[num_cached:]).to_lists()]
        )
        cache_size = np.searchsorted(
            RaggedArray.of_bytes(words.dictionary).offsets[1:], _REMEMBERED_BYTES
        )
        self._words, self._ids = words.dictionary[:cache_size], word_ids[:cache_size]

        ids = word_ids.take(words.indices[num_cached:])
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, texts.offsets)]
        # Arrow would otherwise retain the dictionary's large hash table for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return RaggedArray(ids.values.to_numpy(), offsets.astype(np.int64))


class TextEncoder:
    """Encodes texts with a ``tokenizers`` definition, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        # A plain byte-level model starts a new token at every space that precedes a word.
        self._cuts_at_spaces = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )
        self._opens_word = np.ones(256, bool)
        self._opens_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(t.content.encode()[0] for t in added_tokens.values()),
            ]
        ] = False
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int32
        )
        self._memo = CachedWordEncoder()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids. A null text produces an empty sequence."""
        if not self._cuts_at_spaces:
            return self._encode_whole(texts.fill_null(""))
        data = RaggedArray.of_bytes(texts)
        return self._memo.encode(data, self._cuts(data), self._encode_words)

    def _cuts(self, texts: RaggedArray) -> np.ndarray:
        split_mask = texts.values == ord(" ")
        split_mask[:-1] &= self._opens_word[texts.values[1:]]
        split_mask[texts.offsets[1:][texts.lengths > 0] - 1] = False
        return split_mask

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, np.int32) for text in texts.to_pylist()]
        return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in batches. Words that start at a split point are safe to concatenate."""
        data = RaggedArray.of_bytes(words)
        is_batch_start = np.append(~self._cuts(data)[data.offsets[:-1]], True)
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = (
            RaggedArray(data.values, data.offsets[is_batch_start])
            .to_binaries()
            .cast(pa.string())
        )
        ids = self._encode_whole(batches).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), data.offsets),
        )
