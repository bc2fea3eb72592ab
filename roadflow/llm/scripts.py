"""Tokenize texts into single-script words and hash their character n-grams."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

# Unicode blocks of the major writing systems. Letters outside these ranges are assigned to ``OTHER_SCRIPT``.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1D00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1 in the order above, and 0 means a non-letter. Combining marks inherit the base letter's script.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1
_COMBINING_MARK = N_SCRIPTS

MAX_GRAM, GRAM_BITS = 4, 17
# An odd 32-bit multiplier with well-mixed bits: 2 ** 32 divided by the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LAST_CASED_BLOCK_END = 0x2000


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. A word is a run of letters in the same script, including combining marks."""

    # Per word: the index of its text, its start and end offsets in that text (in code points), and its script id.
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    # Lowercased code points of all words, with a zero for each run of separators, and each word's offset in that array.
    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Words":
        """Tokenize the texts into words, preserving order."""
        script_table, lowercase_table = _build_character_tables()
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        scripts = script_table.take(code_points)
        if (is_mark := scripts == _COMBINING_MARK).any():
            scripts = scripts[
                np.maximum.accumulate(np.arange(len(code_points)) * ~is_mark)
            ]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts = boundaries[scripts[boundaries] > 0]
        ends = boundaries[scripts[boundaries - 1] > 0]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        keep_mask = scripts > 0
        letters = lowercase_table.take(code_points) * keep_mask
        keep_mask[ends] = True
        offsets = np.append(0, np.cumsum(ends - starts + (scripts[ends] == 0)))
        text_offsets = text_starts[text_idx]
        return cls(
            text_idx,
            starts - text_offsets,
            ends - text_offsets,
            scripts[starts],
            letters[keep_mask],
            offsets,
        )

    def grams(self, start: int, end: int) -> np.ndarray:
        """Hash the n-grams of length 1 to ``MAX_GRAM`` that end at each character of the words in ``[start, end)``.

        The separators before and after a word count as characters, and no n-gram crosses a separator.
        """
        letters = self.letters[self.offsets[start] : self.offsets[end]]
        follows_letter = letters[:-1] > 0
        hashes = np.zeros((MAX_GRAM, len(letters)), np.uint32)
        for prefix_length, row in enumerate(hashes):
            if prefix_length:
                np.multiply(hashes[prefix_length - 1, :-1], follows_letter, out=row[1:])
            row += letters + np.uint32((prefix_length + 1) << 21)
            row *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - GRAM_BITS)


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables that map each code point to its script id and its lowercase form."""
    lowercase = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = lowercase.tobytes().decode("utf-32-le", "surrogatepass")
    lowercase[:_LAST_CASED_BLOCK_END] = [
        ord(char.lower()[0]) for char in characters[:_LAST_CASED_BLOCK_END]
    ]
    block_scripts = np.full(len(characters), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            block_scripts[first : last + 1] = script_id
    scripts = np.zeros_like(block_scripts)
    for match in regex.finditer(r"(\p{L}+)|\p{M}+", characters):
        scripts[slice(*match.span())] = (
            block_scripts[slice(*match.span())] if match[1] else _COMBINING_MARK
        )
    return scripts, lowercase
