r"""Vectorized word boundary detection for a byte-level tokenizer, processing megabytes of text at a time.

The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Whether a match
starts at a character depends only on a few neighbours, so array operations can replace the regular expression.
"""

from dataclasses import dataclass
from functools import cache
from itertools import batched, chain

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One example of each character class: letter, number, whitespace and other.
_CLASS_EXAMPLES = "a1\n!"
_WHITESPACE_CLASS = _CLASS_EXAMPLES.index("\n")
_CODE_POINTS = 0x110000
# Only the first four Unicode planes contain letters, numbers or whitespace. Surrogates are not characters.
_CLASSIFIED_RANGES = (range(0xD800), range(0xE000, 0x40000))


@dataclass(frozen=True)
class WordPattern:
    """The character class of every code point, run-length encoded as ``classes`` and ``lengths``."""

    classes: np.ndarray
    lengths: np.ndarray

    def word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, with one entry per byte of valid UTF-8 ``data`` and one past the end.

        ``text_offsets`` holds the byte offsets of the text boundaries, including 0 and ``len(data)``.
        """
        is_lead_byte = np.append(data & 0xC0 != 0x80, True)
        code_points = np.frombuffer(
            f"{data.tobytes().decode()}\n".encode("utf-32-le"), np.uint32
        )
        classes = np.repeat(self.classes, self.lengths).take(code_points)
        boundaries = np.zeros(len(is_lead_byte), bool)
        boundaries[text_offsets] = True
        is_text_start = boundaries[is_lead_byte]

        is_word_start = is_text_start.copy()
        is_word_start[1:] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word, and attach it to that word if it is a space.
        is_last_space = (
            (classes[:-1] == _WHITESPACE_CLASS)
            & (classes[1:] != _WHITESPACE_CLASS)
            & ~is_text_start[1:]
        )
        is_word_start[:-1] |= is_last_space
        is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        boundaries[is_lead_byte] = is_word_start
        return boundaries


@cache
def library_pattern() -> WordPattern:
    """Build the pattern from the tokenizers library's classes, as its Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes, run_starts = [], []
    for code_points in batched(chain(*_CLASSIFIED_RANGES), 1 << 14):
        text = "".join(map(chr, code_points)).replace(" ", "\n")
        for _, (start, _) in pre_tokenize(text):
            classes.append(
                [
                    len(pre_tokenize(example + text[start]))
                    for example in _CLASS_EXAMPLES
                ].index(1)
            )
            run_starts.append(code_points[start])
    return WordPattern(
        np.array(classes, np.uint8), np.diff(run_starts, append=_CODE_POINTS)
    )
