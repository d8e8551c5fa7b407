"""Language-agnostic, document-level features for text quality scoring."""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&@^~=+",
    b"|<>[]{}\\/_",
    bytes(range(0x80, 0x100)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES], float
)
_SHORT_WORD_BYTES = 3


class Features(NamedTuple):
    """Text quality features. Ratios are in [0, 1]; the last seven are fractions of total bytes."""

    log_words: float
    brevity: float
    log_word_length: float
    short_words: float
    distinct_words: float
    stutters: float
    repeated_trigrams: float
    repeated_lines: float
    finished_lines: float
    capitals: float
    digits: float
    punctuation: float
    exclamations: float
    symbols: float
    markup: float
    beyond_ascii: float


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build a matrix with one row of :class:`Features` per text."""
    return np.array(
        [text_features(text.as_py()) for text in texts.cast(pa.large_binary())]
    )


def text_features(text: bytes) -> Features:
    """Extract features from a UTF-8 text. All values are finite, even for empty input."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_to_id = dict(zip(words, range(len(words)), strict=True))
    word_ids = np.fromiter(map(word_to_id.__getitem__, words), np.int64, len(words))
    trigrams = np.sort(
        (word_ids[:-2] * n_words + word_ids[1:-1]) * n_words + word_ids[2:]
    )
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return Features(
        math.log1p(len(words)),
        1 / math.sqrt(1 + len(words)),
        math.log1p(lengths.sum() / n_words),
        np.count_nonzero(lengths <= _SHORT_WORD_BYTES) / n_words,
        len(word_to_id) / n_words,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / n_words,
        np.count_nonzero(trigrams[1:] == trigrams[:-1]) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / n_lines,
        *(_BYTE_CLASS_MATRIX @ byte_counts / max(len(text), 1)),
    )
