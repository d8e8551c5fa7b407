"""Unicode script detection and tokenization of text into single-script words."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np

# Unicode blocks of the major scripts. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1

MAX_ORDER = 4
_BUCKET_BITS = 17
N_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_LETTER_CODE_POINT = 0x323AF


class TokenizedText(NamedTuple):
    """A text's word spans, with the hashed character n-grams ending at each letter and word end."""

    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    first_grams: np.ndarray
    grams: list[np.ndarray]


class Alphabet:
    """Lookup tables mapping each code point to its script and lowercase form."""

    def __init__(self):
        self._scripts = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in ranges:
                self._scripts[first : last + 1] = script_id
        characters = map(chr, range(_MAX_LETTER_CODE_POINT + 2))
        lower = [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ]
        self._lower = np.array(lower, np.uint32)
        self._scripts = np.where(
            self._lower > 0, self._scripts[: len(lower)], NO_LETTER
        )

    def read(self, text: str) -> TokenizedText:
        """Tokenize a text at script boundaries. N-grams never cross a word separator."""
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.int32)
        scripts = self._scripts.take(code_points, mode="clip")
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1])
        starts = boundaries[scripts[boundaries + 1] != NO_LETTER]
        ends = boundaries[scripts[boundaries] != NO_LETTER]

        letters = self._lower.take(code_points, mode="clip")
        in_word = letters != 0
        ngram_ends = np.flatnonzero(in_word[1:] | in_word[:-1]) + 1
        ngrams, hashes = [], letters * _HASH_MULTIPLIER
        for _ in range(MAX_ORDER):
            ngrams.append(hashes[ngram_ends] >> (32 - _BUCKET_BITS))
            hashes[1:] = (
                hashes[:-1] * in_word[:-1] + _HASH_MULTIPLIER + letters[1:]
            ) * _HASH_MULTIPLIER
        counts = ends - starts + ~in_word[ends + 1]
        return TokenizedText(
            starts, ends, scripts[starts + 1], np.cumsum(counts) - counts, ngrams
        )
