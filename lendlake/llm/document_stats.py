"""Counts that describe a document's form: words, symbols, repeated lines and phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendlake.llm.text_arrays import SPACED_WORDS, mix, span_hashes, text_slices, window_hashes, word_bounds
from lendlake.llm.text_columns import add_text_columns

SYMBOLS = b"#*$%&|<>"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks", "n_letters", "n_short_words", "n_ends",
]


def _bytes(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_CLASSES = {
    "n_symbols": _bytes(SYMBOLS),
    "n_upper": _bytes(bytes(range(65, 91))),
    "n_digits": _bytes(b"0123456789"),
    "n_marks": _bytes(b"!?=_~@/\\{}[]"),
    "n_letters": _bytes(bytes([*range(65, 91), *range(97, 123), *range(192, 256)])),
}


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash: whether its text has it more than once, and whether this one is not the first."""
    if not len(hashes):
        return np.zeros(0, bool), np.zeros(0, bool)
    key = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, many = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """One array for each of ``COUNTS``; zeros for NULL and empty texts.

    Words are runs without white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside
    three-word windows that the text has at least twice.
    """
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in COUNTS]
    for lo, hi, data, offsets in text_slices(texts):
        n = hi - lo
        starts, ends, owner = word_bounds(data, offsets, SPACED_WORDS)
        hashes = span_hashes(data, starts, ends)
        counts = {"n_words": np.bincount(owner, minlength=n)}

        def total(marks: np.ndarray) -> np.ndarray:
            sums = np.zeros(len(marks) + 1, np.int64)
            np.cumsum(marks, out=sums[1:])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        counts["word_chars"] = total(SPACED_WORDS[data] & ((data & 0xC0) != 0x80))
        for name, chars in _CLASSES.items():
            counts[name] = total(chars[data])
        lines, line_ends, line_owner = word_bounds(data, offsets, np.arange(256) != 10)
        if len(starts):
            at = np.searchsorted(starts, lines)
            worded = (at < len(starts)) & (starts[np.minimum(at, len(starts) - 1)] < line_ends)
        else:
            worded = np.zeros(len(lines), bool)
        lines, line_ends, line_owner = lines[worded], line_ends[worded], line_owner[worded]
        counts["n_lines"] = np.bincount(line_owner, minlength=n)
        _, later = _seen_before(line_owner, span_hashes(data, lines, line_ends))
        counts["n_dup_lines"] = np.bincount(line_owner[later], minlength=n)
        windows = window_hashes(hashes, 3)
        inside = np.flatnonzero(owner[: len(windows)] == owner[2:]) if len(windows) else np.zeros(0, np.int64)
        many, _ = _seen_before(owner[inside], windows[inside])
        repeated = np.zeros(len(starts), bool)
        for k in range(3):
            repeated[inside[many] + k] = True
        counts["n_repeat_words"] = np.bincount(owner[repeated], minlength=n)
        counts["n_short_words"] = np.bincount(owner[ends - starts <= 2], minlength=n)
        counts["n_ends"] = np.bincount(owner[np.isin(data[ends - 1], list(b".,;:"))] if len(ends) else owner, minlength=n)
        for name, parts in zip(COUNTS, out):
            parts.append(counts[name].astype(np.int64))
    return [np.concatenate(parts) for parts in out]


def with_counts(df: DataFrame, column: str = "text") -> DataFrame:
    """``df`` without ``column`` and with one long column for each of ``COUNTS``."""
    return add_text_columns(df, column, ", ".join(f"{c} bigint" for c in COUNTS), text_counts, keep=False)


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Describe each document by shares and logarithms that do not depend much on its length."""
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            np.log1p(counts["word_chars"] / words),
            counts["n_symbols"] / words,
            counts["n_dup_lines"] / np.maximum(counts["n_lines"], 1),
            counts["n_repeat_words"] / words,
            np.log1p(words / np.maximum(counts["n_lines"], 1)),
            counts["n_upper"] / chars,
            counts["n_digits"] / chars,
            counts["n_marks"] / words,
            counts["n_letters"] / chars,
            counts["n_short_words"] / words,
            counts["n_ends"] / words,
        ],
        axis=1,
    )
