"""Vectorised hashing of the words and word shingles of a text."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def byte_classes(separators: bytes) -> np.ndarray:
    """Per byte: 0 for a separator, else the byte with A-Z lower-cased."""
    table = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
    table[np.frombuffer(separators, np.uint8)] = 0
    table[0] = 0 if 0 in separators else 255
    return table


# Words are runs of anything but ASCII blanks.
BLANK_SEPARATED = byte_classes(b" \t\n\v\f\r")
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTERS_AND_DIGITS = byte_classes(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(text: bytes, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the folded bytes of the whole text."""
    folded = classes[np.frombuffer(text, np.uint8)]
    edge = np.diff((folded != 0).astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), folded


def word_hashes(text: bytes, classes: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word: a polynomial over its bytes, scrambled."""
    starts, ends, folded = word_spans(text, classes)
    if not len(starts):
        return np.empty(0, np.uint64)
    length = ends - starts
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    power = np.full(int(length.max()), BASE, np.uint64).cumprod(dtype=np.uint64)
    return mix(np.add.reduceat(folded[folded != 0] * power[place], first))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; a shorter text is one run of all its words."""
    n = len(words)
    if not n:
        return words
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(BASE) + words[k : n - size + 1 + k])
    return out
