"""Normalization of obfuscated spellings (homoglyphs, leetspeak) used to evade word filters."""

import re
import unicodedata
from typing import NamedTuple

import numpy as np

# Cyrillic, Greek and phonetic homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "КκΚ",
    "l": "ӏ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТτΤ",
    "u": "υ",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SIGNS = {"@": "a", "$": "s", "!": "i"}
# Punctuation that ends a clause.
PUNCTUATION_MARKS = ".,;:?…—。、"

_BREAK, _STOP, _LETTER, _DIGIT, _ONE, _SIGN, _INVISIBLE = range(7)
# The apostrophe in "n't" is removed so that "can't" stays one word and does not match "can".
_NEGATION = re.compile(r"['’](?<=[nN]['’])(?=[tT]\b)")
# The first two Unicode planes contain all case, width and font variants.
_TABLE_SIZE = 0x20000
_SPACE = ord(" ")


class NormalizedText(NamedTuple):
    """Normalized ``text``, where ``origins`` maps each character to its index in ``kinds``."""

    text: str
    kinds: np.ndarray
    origins: np.ndarray

    def parts_words(self, index: int) -> bool:
        """Return whether a character can be a word boundary: a space or a leetspeak symbol."""
        return self.text[index] == " " or self.kinds[self.origins[index]] == _SIGN

    def spells(self, start: int, pattern: str) -> bool:
        """Return whether a match found by equating i and l is valid and lies within one clause.

        The digit 1 normalizes to i but may also represent l.
        """
        candidate = self.text[start : start + len(pattern)]
        origins = self.origins[start : start + len(pattern)]
        if " " in pattern and _STOP in self.kinds[origins[0] : origins[-1]]:
            return False
        aligned = zip(candidate, pattern, origins, strict=True)
        return candidate == pattern or all(
            a == b or self.kinds[i] == _ONE for a, b, i in aligned
        )


class TextNormalizer:
    """Normalizes text to lowercase, single-spaced words, replacing homoglyphs and leetspeak.

    Digits map to letters only in words that contain a letter, and symbols only before a letter or
    digit, so ``455`` and ``stop!`` are not treated as leetspeak. Invisible characters are removed.
    Accents are preserved because they distinguish words.
    """

    def __init__(self):
        # Map both cases of a homoglyph to the same letter so normalization is case-insensitive.
        homoglyph_map = {
            glyph.lower(): letter
            for letter, glyphs in HOMOGLYPHS.items()
            for glyph in glyphs
        }
        entries = [
            _normalize_character(chr(cp), homoglyph_map) for cp in range(_TABLE_SIZE)
        ]
        shifts = [ord(normalized) - cp for cp, (_, normalized) in enumerate(entries)]
        # Higher planes contain ideographs, which clip to the last entry and are left unchanged.
        self._kinds = np.array([*(kind for kind, _ in entries), _LETTER], np.uint8)
        self._shifts = np.array([*shifts, 0], np.int32)

    def fold(self, text: str) -> str:
        """Return the normalized text, with a space before and after each word."""
        return self.read(text).text

    def read(self, text: str) -> NormalizedText:
        """Normalize text, keeping metadata to detect clause boundaries and ambiguous characters."""
        padded = unicodedata.normalize("NFC", f" {_NEGATION.sub('', text)} ")
        codepoints = np.frombuffer(padded.encode("utf-32-le"), np.int32)
        kinds = self._kinds.take(codepoints, mode="clip")
        normalized = codepoints + self._shifts.take(codepoints, mode="clip")
        if kinds.max() > _LETTER:
            visible = kinds != _INVISIBLE
            codepoints = codepoints[visible]
            kinds = kinds[visible]
            normalized = normalized[visible]
            is_digit = (kinds == _DIGIT) | (kinds == _ONE)
            is_trailing_symbol = (kinds == _SIGN) & ~np.roll(
                (kinds == _LETTER) | is_digit, -1
            )
            normalized[is_trailing_symbol], kinds[is_trailing_symbol] = _SPACE, _STOP
            word_ids = np.cumsum(normalized == _SPACE)
            in_number = is_digit & (
                np.bincount(word_ids, kinds == _LETTER)[word_ids] == 0
            )
            normalized[in_number] = codepoints[in_number]
        in_word = normalized != _SPACE
        origins = np.flatnonzero(np.concatenate(([True], in_word[1:] | in_word[:-1])))
        return NormalizedText(
            normalized[origins].tobytes().decode("utf-32-le"), kinds, origins
        )


def _normalize_character(char: str, homoglyph_map: dict[str, str]) -> tuple[int, str]:
    category = unicodedata.category(char)
    if category == "Cf" or "\u0300" <= char <= "\u036f":
        return _INVISIBLE, " "
    nfkc_form = unicodedata.normalize("NFKC", char)
    lowered = (nfkc_form if len(nfkc_form) == 1 else char).lower()
    if lowered in SIGNS:
        return _SIGN, SIGNS[lowered]
    if lowered in PUNCTUATION_MARKS:
        return _STOP, " "
    if lowered.isdigit():
        return _ONE if lowered == "1" else _DIGIT, DIGITS.get(lowered, lowered)
    if lowered[0].isalpha() or category.startswith("M"):
        return _LETTER, homoglyph_map.get(char.lower()) or homoglyph_map.get(
            lowered, lowered[0]
        )
    return _BREAK, " "
