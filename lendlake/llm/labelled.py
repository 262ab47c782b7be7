"""Which labelled rows a model learns from, and a calibration of its scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A repeatable fold number from the text form of a key; NULL keys go to fold -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(-1))


def isotonic(values: np.ndarray, ones: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The rising step function closest to the shares ones/totals, in order of ``values``.

    Neighbouring groups that fall are pooled until none does; one result per value.
    """
    order = np.argsort(values, kind="stable")
    blocks: list[list[float]] = []
    for one, total in zip(ones[order].tolist(), totals[order].tolist()):
        blocks.append([one, total, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    out = np.empty(len(values))
    out[order] = np.repeat([one / total for one, total, _ in blocks], [int(n) for *_, n in blocks]) if blocks else []
    return out
