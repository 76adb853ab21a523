"""Encode the same texts with two tokenizers, and map each one's tokens to bytes.

Both encode the text with a leading space. No token can span a word and the space after it, so texts
are split at those boundaries, and each worker encodes a word only once and caches the result.
"""

import itertools
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from settlecast.errors import InvalidSettingError
from settlecast.llm.tasks import sizes_to_offsets

ID_BITS = 20

# A worker clears its cache once the cached words and their token ids exceed this size.
CACHE_BYTES = 64 * 2**20

ENCODE_BATCH_SIZE = 1024

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)


class Tokenizer(ABC):
    """A tokenizer that is pickled as its raw file contents and loaded lazily on each worker."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __reduce__(self) -> tuple:
        return type(self), (self.content,)

    @staticmethod
    def load(path: str) -> "Tokenizer":
        """Load a byte-level tokenizer (``.json``) or a SentencePiece model that prepends a space."""
        tokenizer_cls = (
            ByteLevelTokenizer
            if str(path).endswith(".json")
            else SentencePieceTokenizer
        )
        tokenizer = tokenizer_cls(Path(path).read_bytes())
        vocab = tokenizer.spellings.to_pylist()
        if len(vocab) > 2 ** ID_BITS or any(
            re.search(rb"[!-~] ", token) for token in vocab
        ):
            raise InvalidSettingError(
                f"{path} has too many tokens, or tokens of several words"
            )
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""
        return pa.array(self._spell_all(), pa.large_binary())

    @cached_property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy()

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words that are safe to concatenate. Words that fail to round-trip get no ids."""
        data, offsets = _get_bytes_and_offsets(words)
        ids = np.array(self._encode(data.tobytes().decode()), np.int32)
        if np.array_equal(_get_bytes_and_offsets(self.spellings.take(ids))[0], data):
            return pa.ListArray.from_arrays(
                sizes_to_offsets(self.sizes[ids]).searchsorted(offsets), ids
            )
        if len(words) == 1:
            return pa.ListArray.from_arrays([0, 0], ids)
        halves = words[: len(words) // 2], words[len(words) // 2 :]
        return pa.concat_arrays(map(self.encode_words, halves))

    @abstractmethod
    def _spell_all(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode(self, prefixed_text: str) -> list[int]:
        """Encode a text that starts with a space, treating special tokens as ordinary text."""


class ByteLevelTokenizer(Tokenizer):
    """A byte-level BPE tokenizer backed by the ``tokenizers`` library."""

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        backend = tokenizers.Tokenizer.from_buffer(self.content)
        backend.encode_special_tokens = True
        backend.no_truncation()
        backend.no_padding()
        return backend

    def _spell_all(self) -> list[bytes]:
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return [
            token.translate(_UNICODE_TO_BYTE).encode("latin-1", "replace")
            for token in tokens
        ]

    def _encode(self, prefixed_text: str) -> list[int]:
        return self._library.encode_batch_fast(
            [prefixed_text], add_special_tokens=False
        )[0].ids


class SentencePieceTokenizer(Tokenizer):
    """A ``sentencepiece`` model, which encodes spaces as U+2581 and adds its own leading space."""

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def _spell_all(self) -> list[bytes]:
        pieces = enumerate(self._library.id_to_piece(list(range(len(self._library)))))
        is_byte = self._library.is_byte
        return [
            (
                bytes.fromhex(piece[3:5])
                if is_byte(id_)
                else piece.replace("▁", " ").encode()
            )
            for id_, piece in pieces
        ]

    def _encode(self, prefixed_text: str) -> list[int]:
        return self._library.encode(prefixed_text[1:])


class Encoded(NamedTuple):
    """Token ids from both tokenizers, with one list per word or text."""

    a: pa.ListArray
    b: pa.ListArray


class TokenizerPair:
    """Tokenizers ``a`` and ``b``, with a cache of previously encoded words."""

    def __init__(self, a: Tokenizer, b: Tokenizer) -> None:
        self.a, self.b = a, b
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode texts with both tokenizers.

        A text that is empty or fails to round-trip through either one gets no ids on either side.
        """
        words, text_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_idx = self._learn(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        token_counts = [
            cached.value_lengths().to_numpy()[cache_idx] for cached in self._known
        ]
        is_valid_text = (
            np.diff(sizes_to_offsets(np.minimum(*token_counts) == 0)[text_offsets]) == 0
        )
        word_mask = is_valid_text.repeat(np.diff(text_offsets))
        ids = (cached.take(cache_idx[word_mask]).flatten() for cached in self._known)
        offsets = (
            sizes_to_offsets(counts * word_mask)[text_offsets]
            for counts in token_counts
        )
        return Encoded(*map(pa.ListArray.from_arrays, offsets, ids))

    def _forget(self) -> None:
        empty_ids = pa.array([], pa.list_(pa.int32()))
        self._words, self._known = pa.array([], pa.large_binary()), Encoded(
            empty_ids, empty_ids
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Cache any new words and return each word's cache index. ``words`` must be distinct."""
        if (
            self._words.nbytes + sum(cached.nbytes for cached in self._known)
            > CACHE_BYTES
        ):
            self._forget()
        # Look up cached words in the input so the hash table is built on the smaller side.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))

        data, offsets = _get_bytes_and_offsets(new_words)
        forced_splits = np.flatnonzero(~_is_word_end(data, offsets[1:])) + 1
        bounds = np.unique(
            np.r_[forced_splits, 0 : len(new_words) : ENCODE_BATCH_SIZE, len(new_words)]
        )
        batches = [new_words[start:end] for start, end in itertools.pairwise(bounds)]
        updates = zip(
            self._known, (map(side.encode_words, batches) for side in (self.a, self.b))
        )
        self._known = Encoded(
            *(pa.concat_arrays([cached, *added]) for cached, added in updates)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_idx


def _get_bytes_and_offsets(
    strings: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, including the final end offset."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _is_word_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the character before each offset in ``ends`` is definitely not whitespace.

    Non-ASCII whitespace and U+2581 all start with one of the bytes C2, E1, E2 or E3.
    """
    prev1, prev2, prev3 = (data.take(ends - lag, mode="clip") for lag in (1, 2, 3))
    return (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix non-empty texts with a space and split before each space that follows a word.

    Returns the words and each text's offset into them. A text's last byte is never split off,
    because the tokenizers cannot be called on a lone space.
    """
    texts = texts.cast(pa.large_binary())
    space, empty = (pa.scalar(value, texts.type) for value in (b" ", b""))
    prefixes = pc.if_else(pc.equal(texts, empty), empty, space)
    data, offsets = _get_bytes_and_offsets(
        pc.binary_join_element_wise(prefixes, texts, empty)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces] = _is_word_end(data, spaces)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        texts.type, len(bounds) - 1, buffers
    ), bounds.searchsorted(offsets)
