"""Content-chosen anchors: a sparse set of places that every repeated byte window agrees on."""

from __future__ import annotations

import numpy as np

from lendlake.llm.text_arrays import _BASE, _BASE_INVERSE, mix, powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; ``range_hashes`` turns two of them into the hash of a byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def window_anchors(data: np.ndarray, offsets: np.ndarray, width: int, gram: int, sums: np.ndarray):
    """Anchors of all ``width``-byte windows that lie inside one text.

    The anchor of a window is where its ``gram``-byte string of smallest hash
    starts (the leftmost one on a tie), so equal windows have their anchors at
    the same place within them. Returns, for each run of neighbouring windows
    with a common anchor: anchor position, first window start, number of windows.
    """
    n = len(data) - gram + 1
    empty = np.zeros(0, np.int64)
    if len(data) < width:
        return empty, empty, empty
    # 40 bits of hash above 24 bits of position: the minimum is the leftmost smallest
    key = mix((sums[gram:] - sums[:-gram]) * powers(_BASE_INVERSE, n))
    key = (key & np.uint64(0xFFFFFFFFFF000000)) | np.arange(n, dtype=np.uint64)
    span, reach = width - gram + 1, 1
    while 2 * reach <= span:
        key = np.minimum(key[:-reach], key[reach:])
        reach *= 2
    if reach < span:
        key = np.minimum(key[: len(key) - (span - reach)], key[span - reach :])
    anchor = (key & np.uint64(0xFFFFFF)).astype(np.int64)
    fits = np.ones(len(anchor), bool)
    for end in offsets[1:-1]:  # windows that would run into the next text
        fits[max(0, end - width + 1) : end] = False
    begins = fits.copy()
    begins[1:] &= ~fits[:-1] | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(begins)
    stops = np.flatnonzero(np.append(fits[:-1] & (~fits[1:] | (anchor[1:] != anchor[:-1])), fits[-1])) if len(fits) else empty
    return anchor[first], first, stops - first + 1
