"""Surface statistics of texts: characters by kind, words, repeated lines and passages."""

from __future__ import annotations

import numpy as np

#: Kinds of bytes. Continuation bytes of a UTF-8 character count nowhere.
CONTINUATION, SEPARATOR, SYMBOL, UPPER, LOWER, DIGIT, MARK, BEYOND_ASCII = range(8)

#: Characters that mark up or decorate text rather than being part of it.
SYMBOLS = b"#*$%&|<>"

#: Words in a row that count as a passage when they occur again.
PASSAGE_WORDS = 8

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _kinds() -> np.ndarray:
    kind = np.full(256, MARK, dtype=np.uint8)
    kind[0x80:0xC0] = CONTINUATION
    kind[0xC0:] = BEYOND_ASCII
    kind[list(b" \t\n\v\f\r")] = SEPARATOR
    kind[list(SYMBOLS)] = SYMBOL
    kind[ord("A") : ord("Z") + 1] = UPPER
    kind[ord("a") : ord("z") + 1] = LOWER
    kind[ord("0") : ord("9") + 1] = DIGIT
    return kind


KIND_OF_BYTE = _kinds()


def kinds_of(text: bytes) -> np.ndarray:
    """The kind of every byte."""
    return KIND_OF_BYTE[np.frombuffer(text, dtype=np.uint8)]


def count_kinds(text: bytes) -> np.ndarray:
    """Characters of each kind; index ``CONTINUATION`` holds no characters."""
    return np.bincount(kinds_of(text), minlength=8)


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and those of them equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def repeated_words(words: list[bytes], window: int = PASSAGE_WORDS) -> int:
    """Words covered by runs of ``window`` words that occur twice or more in the text.

    Every occurrence counts, the first included. Runs are compared by a
    64-bit hash.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        runs = runs * _WORD_MULTIPLIER + ids[k : k + n]
    order = np.argsort(runs)
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return int((np.cumsum(steps[:-1]) > 0).sum())
