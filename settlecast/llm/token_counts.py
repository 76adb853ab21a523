"""Token counting for a word-level BPE tokenizer, without materializing the tokens.

The tokenizer is compiled into one deterministic transducer over the bytes of the normalized text.
A state holds the pre-tokenizer's current mode and the pending bytes of the word, whose tokens could
still change. Each transition is annotated with the number of tokens it finalizes.

Few bytes are ever pending, because of a property of BPE: splitting at a token boundary leaves the
tokenization of both sides unchanged. However a word continues, the token covering the last byte
read must start at a position where the remaining bytes are a prefix of a vocabulary token. If the
tokenizations up to all such positions share the same first token, that token is final.

Transitions are compiled lazily, so varied text is slow until a worker has warmed up. Case mapping,
normalization and letter classes follow the Unicode tables of Python and the ``regex`` package,
which differ from those of the tokenizers library on some recently added characters.
"""

import bisect
import json
import math
import unicodedata
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from settlecast.errors import InvalidSettingError
from settlecast.llm.tasks import sanitize_text, with_computed_columns
from settlecast.llm.transducers import CHUNK_BYTES, CountingTransducer
from settlecast.models.tasks import broadcast_per_worker

# The tokenizer.json pipeline steps that the transducer implements.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
CONTRACTIONS = frozenset([b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"])
CONTRACTION_PREFIXES = frozenset(word[:2] for word in CONTRACTIONS) - CONTRACTIONS

# Sentinels for the end of a word and for a special token. Neither byte occurs in valid UTF-8.
WORD_END = b"\xfe"
SPECIAL = b"\xff"

# The lowest UTF-8 lead bytes of two-, three- and four-byte characters.
LEAD_BYTES = (0xC0, 0xE0, 0xF0)

_CHARACTER_CLASS_PATTERN = regex.compile(
    r"(?P<space>\s)|(?P<letters>\p{L})|(?P<digit>\p{N})|(?P<symbols>.)"
)

# The mode (type of word being read), its pending bytes, and the bytes of an incomplete character.
State = tuple[str, bytes, bytes]


class WordTokenizer:
    """A tokenizer's pre-tokenization and merge rules, expressed as transducer transitions."""

    start: State = ("space", b"", b"")

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str]
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._token_starts = {
            token[:size] for token in tokens for size in range(2, len(token) + 1)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._sizes: dict[bytes, bytes] = {}

    def normalize(self, text: str) -> bytes:
        """Normalize text for the transducer. Lowercasing is per character (no final-sigma rule)."""
        return SPECIAL.join(
            unicodedata.normalize("NFC", part).replace("Σ", "σ").lower().encode()
            for part in self._specials.split(text)
        )

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Consume one byte and return the next state and the number of tokens finalized."""
        mode, pending, char_bytes = state
        char_bytes += bytes([byte])
        if char_bytes == SPECIAL:
            return self.start, self._finish(mode, pending) + 1
        if len(char_bytes) <= bisect.bisect(LEAD_BYTES, char_bytes[0]):
            return (mode, pending, char_bytes), 0

        # A chunk run from a speculative state may begin in the middle of a character.
        n_tokens = 0
        char_class = _CHARACTER_CLASS_PATTERN.match(
            char_bytes.decode(errors="replace")
        ).lastgroup
        if mode == "contraction":
            if pending + char_bytes in CONTRACTIONS:
                return self.start, self._finish("letters", pending + char_bytes)
            if pending + char_bytes in CONTRACTION_PREFIXES:
                return (mode, pending + char_bytes, b""), 0
            if pending == b"'":
                mode = "symbols"
            else:
                mode = "letters"
                pending = pending[1:]
                n_tokens = 1
        if char_class != mode or char_class == "digit":
            n_tokens = n_tokens + self._finish(mode, pending)
            pending = b""
            if char_bytes == b"'":
                return ("contraction", char_bytes, b""), n_tokens
        if char_class == "space":
            return self.start, n_tokens
        pending += char_bytes
        while size := self._settled_token(pending):
            n_tokens, pending = n_tokens + 1, pending[size:]
        return (char_class, pending, b""), n_tokens

    def forget(self) -> None:
        """Clear the tokenization cache."""
        self._sizes.clear()

    def _finish(self, mode: str, pending: bytes) -> int:
        """Count the pending tokens at a word's end. A partial contraction has one per byte."""
        if mode == "contraction" or not pending:
            return len(pending)
        return len(self._token_sizes(pending + WORD_END))

    def _settled_token(self, pending: bytes) -> int:
        """Return the size of the first token, or 0 if further input could still change it."""
        if len(pending) == 1 or pending in self._token_starts:
            return 0
        size = self._token_sizes(pending[:-1])[0]
        for pos in range(1, len(pending) - 1):
            if (
                pending[pos:] in self._token_starts
                and self._token_sizes(pending[:pos])[0] != size
            ):
                return 0
        return size

    def _token_sizes(self, word: bytes) -> bytes:
        if word not in self._sizes:
            parts = [word[i : i + 1] for i in range(len(word))]
            if parts[-1] == WORD_END:
                parts[-2:] = [word[-2:]]
            while ranks := [
                self._ranks.get(pair, math.inf) for pair in zip(parts, parts[1:])
            ]:
                if (min_rank := min(ranks)) == math.inf:
                    break
                i = ranks.index(min_rank)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._sizes[word] = bytes(map(len, parts))
        return self._sizes[word]


def load_tokenizer(path: str) -> WordTokenizer:
    """Load a ``tokenizer.json``. Only lowercasing BPE with an end-of-word suffix is accepted."""
    config = json.loads(Path(path).read_text("utf-8"))
    if not _is_supported(config):
        raise InvalidSettingError(
            f"{path} is not a lower-casing BPE tokenizer with word ends"
        )
    model = config["model"]
    byte_map = _unicode_to_byte_map()

    def to_bytes(token: str, may_end_word: bool) -> bytes:
        stem = (
            token.removesuffix(model["end_of_word_suffix"]) if may_end_word else token
        )
        return stem.translate(byte_map).encode("latin-1") + WORD_END * (stem != token)

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(to_bytes(left, False), to_bytes(right, True)) for left, right in pairs]
    return WordTokenizer(merges, [token["content"] for token in config["added_tokens"]])


def count_tokens_batch(
    transducer: CountingTransducer, texts: Sequence[str]
) -> np.ndarray:
    """Count the tokens in each text. Trailing spaces terminate a text and pad its last chunk."""
    inputs = [transducer.rules.normalize(text) for text in texts]
    n_chunks = [len(data) // CHUNK_BYTES + 1 for data in inputs]
    padded = b"".join(data.ljust(n * CHUNK_BYTES) for data, n in zip(inputs, n_chunks))
    cum_counts = transducer.running_counts(
        np.frombuffer(padded, np.uint8).reshape(-1, CHUNK_BYTES)
    )
    return np.diff(cum_counts[np.cumsum(n_chunks) - 1], prepend=0)


def count_tokens(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add an ``n_tokens`` column, excluding BOS and EOS tokens. Requires no shuffle.

    A special token's string inside a text counts as one token. Null, empty and blank texts have 0.
    """
    get_transducer = broadcast_per_worker(
        docs.sparkSession, CountingTransducer(tokenizer)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [count_tokens_batch(get_transducer(), texts.to_pylist())]

    return with_computed_columns(docs, sanitize_text(), "n_tokens long", count_batch)


def _is_supported(config: Mapping[str, Any]) -> bool:
    model = config["model"]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and model["type"] == "BPE"
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            token[key] for token in config["added_tokens"] for key in matching_options
        )
    )


def _unicode_to_byte_map() -> dict[int, int]:
    """Map byte-level vocabulary characters (U+0100 and up) to the unprintable bytes they encode."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))
