"""Byte-level BPE in two stages: split text into pre-tokens, then count their subword tokens."""

import json
import re
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Two published split patterns are supported: one drops whitespace, and the other attaches a leading
# space to the next word. Neither matches across a boundary from a visible character to a space, or
# from a letter to a non-letter.
WORDS_ONLY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LEADING_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WORDS_ONLY_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Matches anything except the Latin letters and punctuation that are stable across Unicode versions.
_UNCOMMON_CHAR = re.compile(r"[^\t\n\r -~\xa1-\u017f\u2010-\u2027]")
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"


class PreTokenizer:
    """Reproduces the `tokenizers` library's pre-tokenization from a tokenizer's JSON definition.

    Each special token is a single pre-token that encodes to one token, matching the library default.
    """

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        config = json.loads(definition)
        self._split = regex.compile(_get_split_pattern(config)).findall
        self._lowers = config["normalizer"] is not None
        self._specials = {token["content"] for token in config["added_tokens"]}
        sorted_specials = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted_specials)) or '(?!)'})"
        )
        word_chars = ascii_letters + "".join(self._specials)
        self._ends_word = np.array(
            [b < 128 and chr(b) not in word_chars for b in range(256)]
        )

    def occurrences(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, plus the text index and pre-token index per occurrence.

        Texts are first split into chunks at guaranteed pre-token boundaries. Most chunks are plain
        words, which are already single pre-tokens. The rest are deduplicated and split once each.
        """
        chunks, text_indices = _split_at_safe_boundaries(texts, self._ends_word)
        encoded = chunks.dictionary_encode()
        is_word = pc.match_substring_regex(encoded.dictionary, _PLAIN_WORD)
        words, non_words = (
            encoded.dictionary.filter(mask) for mask in (is_word, pc.invert(is_word))
        )
        words = pc.utf8_lower(pc.ascii_ltrim(words, " ")) if self._lowers else words
        singletons = pa.LargeListArray.from_arrays(np.arange(len(words) + 1), words)
        splits = pa.concat_arrays(
            [
                pa.array(map(self.split, non_words.to_pylist()), singletons.type),
                singletons,
            ]
        )
        split_indices = pc.rank(is_word, tiebreaker="first").to_numpy() - 1

        pre_tokens = splits.flatten().dictionary_encode()
        ids_per_split = pa.LargeListArray.from_arrays(
            splits.offsets, pre_tokens.indices
        )
        ids_per_chunk = ids_per_split.take(split_indices).take(encoded.indices)
        text_indices = np.repeat(text_indices, ids_per_chunk.value_lengths().to_numpy())
        return pre_tokens.dictionary, text_indices, ids_per_chunk.flatten().to_numpy()

    def split(self, text: str) -> list[str]:
        """Split text into normalised pre-tokens, preserving order."""
        if text in self._specials:
            return [text]
        if self._special.search(text):
            return [
                token
                for part in self._special.split(text)
                for token in self.split(part)
            ]
        if not _UNCOMMON_CHAR.search(text):
            return self._split(text.lower() if self._lowers else text)
        if self._library.normalizer:
            text = self._library.normalizer.normalize_str(text)
        spans = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]

    def pieces(self, pre_token: str) -> int:
        """Return the number of BPE tokens in a pre-token."""
        if pre_token in self._specials:
            return 1
        ((byte_encoded, _),) = self._to_bytes.pre_tokenize_str(pre_token)
        return len(self._library.model.tokenize(byte_encoded))


@lru_cache(maxsize=1)
def pre_tokenizer(definition: str) -> PreTokenizer:
    """Return the `PreTokenizer` for a definition, cached per process."""
    return PreTokenizer(definition)


def _get_split_pattern(config: dict) -> str:
    stage = config["pre_tokenizer"] or {}
    *splits, last_stage = stage.get("pretokenizers", [stage])
    specials_supported = not any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    if (
        specials_supported
        and last_stage.get("type") == "ByteLevel"
        and not last_stage["add_prefix_space"]
    ):
        normalizer = config["normalizer"]
        uses_regex = last_stage.get("use_regex", True)
        if not splits and uses_regex and normalizer is None:
            return LEADING_SPACE_PATTERN
        is_words_only = [split.get("pattern") for split in splits] == [
            {"Regex": WORDS_ONLY_PATTERN}
        ]
        if (
            is_words_only
            and (normalizer or {}).get("normalizers") == _WORDS_ONLY_NORMALIZERS
        ):
            return WORDS_ONLY_PATTERN
    raise ValueError(
        "not a byte-level tokenizer with one of the two supported split patterns"
    )


def _split_at_safe_boundaries(
    texts: list[str], is_delimiter: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries and return the chunks and their text indices.

    A boundary occurs before a space that follows visible ASCII or a two-byte character at or above
    U+00C0, and between an ASCII letter and any byte flagged in `is_delimiter`.
    """
    _, offsets_buffer, data_buffer = pa.array(texts, pa.large_string()).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space, lowered = data == ord(" "), data | 0x20
    is_boundary[2:-1] = is_space[2:] & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary[1:-1] |= is_space[1:] & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    is_boundary[1:-1] |= (
        is_delimiter[data[1:]] & ((lowered >= ord("a")) & (lowered <= ord("z")))[:-1]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return chunks, np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, text_offsets))
    )
