"""Tokenization with a ``tokenizers`` vocabulary file, using a per-worker cache to avoid re-tokenizing words."""

import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripstrata.errors import MissingInput
from tripstrata.llm.arrays import to_binary_array, sizes_to_offsets

ID_BYTES = 4
MAX_CACHE_ENTRIES = 1_000_000
MAX_CACHED_WORD_BYTES = 48
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Tokenizer steps that never depend on context across the boundaries found by ``_find_word_boundaries``.
WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
BYTE_LEVEL_PRE_TOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
WORD_LOCAL_PRE_TOKENIZERS = (
    BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise MissingInput(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _build_ascii_mask(predicate: Callable[[str], bool]) -> bytes:
    return bytes(byte < 128 and predicate(chr(byte)) for byte in range(256))


ALPHANUMERIC = _build_ascii_mask(str.isalnum)
VISIBLE = _build_ascii_mask(lambda char: "!" <= char <= "~")
WHITESPACE = _build_ascii_mask(lambda char: char in " \n")
# Punctuation, excluding characters commonly used in special tokens.
TRAILING_PUNCTUATION = _build_ascii_mask(lambda char: char in '!"#$%&()*+,-./:;=?@')


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the bytes guaranteed to start a word, regardless of surrounding non-ASCII characters."""
    is_alnum, is_visible, is_whitespace, is_punctuation = (
        np.frombuffer(data.translate(table), bool)
        for table in (ALPHANUMERIC, VISIBLE, WHITESPACE, TRAILING_PUNCTUATION)
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (is_visible[:-1] & is_whitespace[1:]) | (
        is_alnum[:-1] & is_punctuation[1:]
    )
    is_boundary[:-1] |= (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & is_alnum[1:]
    return is_boundary


def _supports_per_word_encoding(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in WORD_LOCAL_NORMALIZERS for step in normalizers)
        and any(
            first_step | supported == first_step
            for supported in WORD_LOCAL_PRE_TOKENIZERS
        )
        and all(step | BYTE_LEVEL_PRE_TOKENIZER == step for step in remaining_steps)
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_word_boundaries(token["content"].encode()).any()
            or token["content"][0].isalnum()
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes each text as the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Falls back to slower whole-text encoding unless the tokenizer is known to treat words independently. The vocabulary
    file is read at construction time. Broadcast the encoder so each worker reuses its word cache across tasks.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._word_by_word = _supports_per_word_encoding(json.loads(self._definition))
        self._remembered: dict[bytes, bytes] = {}

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = b"\0".join([*texts, b""])
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        is_boundary = (
            _find_word_boundaries(data)
            if self._word_by_word
            else np.zeros(len(data), bool)
        )
        is_boundary[text_offsets[:-1]] = is_boundary[text_offsets[1:] - 1] = True
        word_offsets = np.append(np.flatnonzero(is_boundary), len(data))
        words = to_binary_array(data, word_offsets).dictionary_encode()

        encoded_words = self._ids_of(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        dict_indices = words.indices.to_numpy().copy()
        dict_indices[first_word_indices[1:] - 1] = len(encoded_words)
        ids = pa.array(
            [*encoded_words, array("I", [self.end_id]).tobytes()], pa.large_binary()
        ).take(dict_indices)
        token_offsets = (
            sizes_to_offsets(pc.binary_length(ids).to_numpy())[first_word_indices]
            // ID_BYTES
        )
        return (
            np.frombuffer(ids.buffers()[2], np.uint32, token_offsets[-1]),
            token_offsets,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table mapping spaces and Latin-1 letters to their normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess_char(char: str) -> str:
            normalized = normalizer.normalize_str(char) if normalizer else char
            return "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        return {
            code_point: preprocess_char(chr(code_point)) for code_point in range(256)
        }

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded_words = list(map(self._remembered.get, words))
        cache_misses = [idx for idx, ids in enumerate(encoded_words) if ids is None]
        if len(self._remembered) + len(cache_misses) > MAX_CACHE_ENTRIES:
            self._remembered.clear()
        for idx in cache_misses:
            encoded_words[idx] = array(
                "I", self._tokenize(words[idx].decode(errors="replace"))
            ).tobytes()
            if len(words[idx]) <= MAX_CACHED_WORD_BYTES:
                self._remembered[words[idx]] = encoded_words[idx]
        return encoded_words

    def _tokenize(self, word: str) -> list[int]:
        """Tokenize a word. Plain words need no further splitting and go directly to the model, which is much faster."""
        if self._word_by_word and PLAIN_WORD.fullmatch(word):
            return [
                token.id
                for token in self._tokenizer.model.tokenize(
                    word.translate(self._spelling)
                )
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids
