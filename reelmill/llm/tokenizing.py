"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmill.llm.arrays import to_arrow_lists, from_arrow_lists
from reelmill.llm.words import Words, text_batch_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Split pattern used by word-level BPE tokenizers. Its matches never contain or depend on whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_REMEMBERED_WORDS = 1_000_000
_BYTES_PER_CALL = 256 * 1024


def read_tokenizer(file: str) -> str:
    """Return the contents of a tokenizer file. Relative paths are resolved against TOKENIZER_DIR."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file).read_text("utf-8")


def supports_per_word_encoding(definition: str) -> bool:
    """Return whether encoding each word separately is known to produce the same ids as encoding the full text."""
    config = json.loads(definition)

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config.get(component)
            else []
        )

    return (
        all(
            step in _WORD_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and any(
            step in _WORD_PRE_TOKENIZERS
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and all(
            step["type"] == "ByteLevel"
            for step in get_steps("pre_tokenizer", "pretokenizers")[1:]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class TextEncoder:
    """Encodes full texts without special tokens, padding or truncation.

    If the tokenizer supports per-word encoding, the ids of up to a million words are cached to avoid
    re-encoding them. Otherwise, texts are passed to the tokenizer unchanged.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = supports_per_word_encoding(definition)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            return from_arrow_lists(self._encode_each(texts))
        words = Words.of(texts)
        return words.replaced(self._ids_of(words.vocabulary.cast(pa.string())))

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_idx = pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        new_words = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_each(new_words)])
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :_REMEMBERED_WORDS
        ]
        self._known_ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_idx)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self._known_ids[:0]]
        for rows in text_batch_slices(texts, _BYTES_PER_CALL):
            inputs = texts[rows].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    inputs, add_special_tokens=False
                )
            ]
            encoded.append(
                to_arrow_lists(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    list(map(len, ids)),
                )
            )
        return pa.concat_arrays(encoded)
