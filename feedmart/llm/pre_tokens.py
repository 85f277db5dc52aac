"""Split texts into pre-tokens by a regex pattern, using Unicode 16.0 letter and digit classes.

Unicode 16.0 is the version tiktoken uses. The ``regex`` module supports later versions, so it would
split text containing newer letters at different boundaries and produce different tokens.

The default pattern splits only on the classes of adjacent characters, so it is vectorized over a
whole batch. Any other pattern is matched one text at a time.
"""

from __future__ import annotations

import sys
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from feedmart.llm.arrays import (
    as_bytes,
    binary_array,
    counts_to_offsets,
    run_start_mask,
)

# The GPT-2 split pattern: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _DIGIT, _BLANK = range(4)

# The code points of the letters and digits that were added to Unicode after version 16.0.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_UNICODE_RANGES}]"
)
# A Unicode noncharacter, which no version will ever assign.
_UNASSIGNED = "\ufdd0"


def split_texts(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of ``pattern`` in ``texts`` as UTF-8, and each text's offset into them."""
    encoded_texts = as_bytes(texts)
    return (
        _split_by_char_class(encoded_texts)
        if pattern == SPLIT_PATTERN
        else _split_by_regex(encoded_texts, pattern)
    )


def _split_by_regex(
    encoded_texts: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray]:
    compiled = regex.compile(pattern)

    def split_text(encoded: bytes, has_newer_chars: bool) -> list[str]:
        text = encoded.decode(errors="replace")
        if not has_newer_chars:
            return compiled.findall(text, concurrent=False)
        matches = compiled.finditer(
            regex.sub(_NEWER_UNICODE_PATTERN, _UNASSIGNED, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    newer_char_flags = pc.match_substring_regex(
        encoded_texts.view(pa.large_string()), _NEWER_UNICODE_PATTERN
    ).to_pylist()
    tokens_per_text = list(
        map(split_text, encoded_texts.to_numpy(zero_copy_only=False), newer_char_flags)
    )
    pre_tokens = pa.array(list(chain.from_iterable(tokens_per_text)), pa.large_binary())
    return pre_tokens, counts_to_offsets([len(tokens) for tokens in tokens_per_text])


def _split_by_char_class(encoded_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    texts = [
        encoded.decode(errors="replace")
        for encoded in encoded_texts.to_numpy(zero_copy_only=False)
    ]
    joined = "".join(texts)
    text_starts = counts_to_offsets([len(text) for text in texts])
    boundaries = _find_token_boundaries(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_starts
    )
    utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
    char_starts = np.flatnonzero(np.append(utf8_bytes & 0xC0 != 0x80, True))
    return binary_array(utf8_bytes, char_starts[boundaries]), np.searchsorted(
        boundaries, text_starts
    )


def _find_token_boundaries(
    code_points: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the start index of each ``SPLIT_PATTERN`` match in ``code_points``, plus the end offset."""
    char_classes = _char_class_table()[code_points]
    is_whitespace = char_classes == _BLANK
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_starts] = True
    is_token_boundary = np.append(run_start_mask(char_classes), True) | is_text_boundary

    # Split off the last whitespace character before non-whitespace; a space joins the next token.
    is_last_whitespace = (
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_token_boundary[:-2] |= is_last_whitespace
    is_token_boundary[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_token_boundary[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes + 1
        for letter in suffix:
            positions = positions[~is_text_boundary[positions]]
            positions = positions[code_points[positions] == ord(letter)] + 1
        is_token_boundary[positions - len(suffix)], is_token_boundary[positions] = (
            False,
            True,
        )
    return np.flatnonzero(is_token_boundary)


@cache
def _char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), _SIGN, np.uint8)
    for pattern, char_class in (
        (r"\p{L}", _LETTER),
        (r"\p{N}", _DIGIT),
        (r"\s", _BLANK),
        (_NEWER_UNICODE_PATTERN, _SIGN),
    ):
        for match in regex.finditer(f"{pattern}+", characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes
