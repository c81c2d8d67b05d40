"""Vectorized pre-tokenization for byte-level BPE.

Equivalent to the standard regex, where a word is an English contraction; a run of letters, digits or other symbols
with an optional leading space; or a run of whitespace, whose last character is left for the next word.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from pixledger.llm.arrays import sliding_uint64, concat_ranges

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_LETTER, _NUMBER, _SIGN, _WHITE_SPACE = range(4)


@cache
def _classify_char(character: str) -> int:
    """Classify a character using the reference pre-tokenizer, since Unicode versions disagree on new characters."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE_SPACE


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of valid UTF-8 input."""
    ascii_classes = bytes(_classify_char(chr(code)) for code in range(128)).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    encoded = sliding_uint64(data)[lead_offsets] & ((1 << 8 * widths) - 1).astype(
        np.uint64
    )
    unique_codes, inverse = np.unique(encoded, return_inverse=True)
    code_classes = [
        _classify_char(code.to_bytes(4, "little").rstrip(b"\0").decode())
        for code in unique_codes.tolist()
    ]
    classes[concat_ranges(lead_offsets, widths)] = np.repeat(
        np.array(code_classes, np.uint8)[inverse], widths
    )
    return classes


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or b"(?!)"
    )
    text_ranges = pairwise(offsets.tolist()) if pattern.search(data.data) else ()
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(data.data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def split_words(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    """Return the word offsets for the texts delimited by `offsets`. Each special token is a separate word."""
    size, classes = len(data), _classify_bytes(data)
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(size + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True

    is_word_start = is_hard_boundary.copy()
    is_word_start[1:size] |= classes[1:] != classes[:-1]
    after_space = 1 + np.flatnonzero(
        (classes[:-1] == _WHITE_SPACE)
        & is_word_start[1:size]
        & ~is_hard_boundary[1:size]
    )
    last_space = after_space - 1
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_word_start[last_space] = True
    is_word_start[after_space] = data[last_space] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:size])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for i in range(1, len(contraction)):
            matches = matches[~is_hard_boundary[matches + i]]
            matches = matches[data[matches + i] == contraction[i]]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )

    is_word_start[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_word_start)
