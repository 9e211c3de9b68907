"""Pre-tokenization: split text into words as specified by a vocabulary file.

The tokenizers library tracks character offsets through every step, which costs more than the BPE
merges themselves. Passages in common alphabets therefore take a fast path that applies the file's
regex directly. All others fall back to the library, whose Unicode tables determine the result.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# Unicode whitespace. Pre-tokenizers never join a word to the whitespace that follows it.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PASSAGE_PATTERN = re.compile(
    f"(?s)[{_WHITESPACE_CHARS}]*+.{{0,250}}[^{_WHITESPACE_CHARS}]++|[{_WHITESPACE_CHARS}]++"
)

# Latin, Cyrillic and common punctuation. These are already in NFC, and their character classes and
# case mappings are the same in all current versions of Unicode.
COMMON_CHARS = r"\t\n\r -~\xa1-\u024f\u0400-\u045f\u2010-\u2027\u20ac"
_MATCH_COMMON_CHARS = re.compile(f"[{COMMON_CHARS}]*+").fullmatch

# The pattern that a byte-level pre-tokenizer applies unless the file disables it.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class WordSplitter:
    """Normalize and pre-tokenize text, given a parsed vocabulary file and its loaded tokenizer."""

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._steps = [
            *map(
                _get_fast_normalizer,
                _list_components(spec["normalizer"], "normalizers"),
            )
        ]
        self._word = _word_pattern(spec["pre_tokenizer"]) if all(self._steps) else None

    def split(self, text: str) -> list[str]:
        """Return the normalized words of ``text``, in order."""
        words = []
        for passage in _PASSAGE_PATTERN.findall(text):
            use_fast_path = self._word and _MATCH_COMMON_CHARS(passage)
            words += (
                self._directly(passage) if use_fast_path else self._by_library(passage)
            )
        return words

    def _directly(self, passage: str) -> list[str]:
        for step in self._steps:
            passage = step(passage)
        return self._word.findall(passage)

    def _by_library(self, passage: str) -> list[str]:
        if self._normalizer:
            passage = self._normalizer.normalize_str(passage)
        spans = self._pre_tokenizer.pre_tokenize_str(passage)
        return [passage[start:end] for _, (start, end) in spans]


def _list_components(component: dict | None, children_key: str) -> list[dict]:
    return component.get(children_key, [component]) if component else []


def _get_fast_normalizer(normalizer: dict) -> Callable[[str], str] | None:
    """Return a Python equivalent of the normalizer for ``COMMON_CHARS``, or None if unsupported."""
    match normalizer:
        case {"type": "NFC"}:
            return str
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return _collapse_whitespace
    return None


def _collapse_whitespace(text: str) -> str:
    # The sentinel dots stop split() from stripping leading and trailing whitespace.
    return " ".join(f".{text}.".split())[1:-1]


def _word_pattern(pre_tokenizer: dict) -> regex.Pattern | None:
    """Return a single regex that matches the pre-tokenizer's words, or None if there is none."""
    match _list_components(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel"} as byte_level] if byte_level.get("use_regex", True):
            return regex.compile(_BYTE_LEVEL_WORD_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": source},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            pattern = regex.compile(source)
            return None if pattern.groups else pattern
    return None
