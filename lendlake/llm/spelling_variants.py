"""Groups words that differ by one letter, to find misspellings of more frequent words.

Two words one edit apart agree on two of three parts, so words are compared only
with those that share such a pair of parts. They meet in tiles. For each position
and letter a bitset tells which words of the tile have it there. A word runs
through these bitsets position by position: one set holds the words that agree so
far, others those with one replaced letter and, one position back, those that
lack a letter. All words of the tile are followed at once, 64 in a machine word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.storage import stored
from lendlake.llm.text_columns import lean

#: Letters of words: the Latin alphabet and its extension up to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: How many times as frequent a word's form is, at least.
FORM_RATIO = 2
#: Words of a tile; those that share their parts with more words are dealt out in blocks.
TILE_WORDS = 1024
_TILE_LETTERS = 1 << 22


def text_words(docs: DataFrame, column: str = "text") -> DataFrame:
    """The other columns of ``docs`` and ``word``: one row per run of letters, with A-Z in lower case; NULL has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(F.col(f"`{column}`"), upper, upper.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (column, "word")], F.explode(words).alias("word"))


def _near(letters: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, the first of them with ``size`` letters, the other with as many or one less.

    letters: code points of each row, 0 where it has ended.
    """
    rows = np.flatnonzero(lengths == size)
    width = -(-len(letters) // 64)

    def packed(member: np.ndarray) -> np.ndarray:
        return np.packbits(np.pad(member, ((0, 0), (0, width * 64 - len(letters)))), axis=1, bitorder="little").view(np.uint64)

    same = np.full((len(rows), width), ~np.uint64(0))  # agree so far
    replaced, lacking = np.zeros_like(same), np.zeros_like(same)
    before, before_sets = np.zeros(0, letters.dtype), np.zeros((1, width), np.uint64)
    for i in range(size):
        found, at = np.unique(letters[:, i], return_inverse=True)
        sets = packed(np.vstack([np.arange(len(found))[:, None] == at, np.zeros((1, len(letters)), bool)]))
        here = sets[at[rows]]
        # the same letter one position earlier; the last set is empty, for letters that no word has there
        spot = np.minimum(np.searchsorted(before, found), max(len(before) - 1, 0))
        back = np.where(before[spot] == found, spot, len(before)) if len(before) else np.zeros(len(found), np.int64)
        lacking = lacking & before_sets[back[at[rows]]] | same
        replaced = replaced & here | same
        same = same & here
        before, before_sets = found, sets
    equal_length = packed((lengths == size)[None, :])
    near = (replaced & equal_length | lacking & packed((lengths == size - 1)[None, :])) & ~(same & equal_length)
    one, other = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=len(letters), bitorder="little"))
    return rows[one], other


def _tile_links(rows: pa.Table) -> pa.RecordBatch:
    """Of one tile: each word that is near others, how many they are, and the most frequent of them."""
    column = lambda name: rows.column(name).to_numpy()
    size, side, words = rows.column("size")[0].as_py(), rows.column("side")[0].as_py(), rows.column("word").to_pylist()
    lengths, n, block = np.array([len(w) for w in words]), column("n"), column("block")
    letters = np.zeros((len(words), size), np.uint32)
    letters[np.arange(size) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    a, b = _near(letters, lengths, size)
    keys = [column(f"key{k}") for k in range(side + 1)]
    # a pair that shares more than two parts counts where it first meets
    meet = (keys[side][a] == keys[side][b]) & ((block[a] != block[b]) | (column("low") == column("high"))[a])
    for key in keys[:side]:
        meet &= key[a] != key[b]
    a, b = a[meet], b[meet]
    shorter = lengths[b] < size  # pairs of equal length come in both orders
    a, b = np.append(a, b[shorter]), np.append(b, a[shorter])
    order = sorted(range(len(words)), key=lambda k: (-n[k], words[k]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best, near = np.full(len(words), len(words)), np.bincount(a, minlength=len(words))
    np.minimum.at(best, a, rank[b])
    linked = np.flatnonzero(near)
    forms = [order[k] for k in best[linked]]
    return pa.RecordBatch.from_arrays(
        [pa.array([words[k] for k in linked], pa.string()), pa.array(near[linked]), pa.array([words[k] for k in forms], pa.string()), pa.array(n[forms])], names=["word", "near", "form", "form_n"]
    )


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by size, side, low, high and the shared parts; a tile takes whole groups that agree on the first four."""

    def cut(rows: pa.Table, last: bool) -> Iterator[tuple[int, int]]:
        """Bounds of tiles; the last group is left out unless all rows are there."""
        kind = np.stack([rows.column(k).to_numpy() for k in ("size", "side", "low", "high")])
        turns = (kind[:, 1:] != kind[:, :-1]).any(0)
        shared = rows.column("shared").to_numpy()
        ends = np.flatnonzero(turns | (shared[1:] != shared[:-1])) + 1
        ends = [*ends.tolist(), rows.num_rows] if last else ends.tolist()
        start = end = 0
        for stop in ends:
            most = max(1, min(TILE_WORDS, _TILE_LETTERS // int(kind[0, start])))
            if end > start and (stop - start > most or turns[end - 1]):
                yield start, end
                start = end
            end = stop
        if end > start:
            yield start, end

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        if held.num_rows >= 8 * TILE_WORDS:
            end = 0
            for start, end in cut(held, False):
                yield _tile_links(held.slice(start, end - start))
            held = held.slice(end)
    if held is not None and held.num_rows:
        for start, end in cut(held, True):
            yield _tile_links(held.slice(start, end - start))


def _parts(word: Column, size: Column) -> list[Column]:
    """Hashes of the first and second, first and third, second and third part of a word, cut for words of ``size`` letters."""
    first, third = F.floor(size / 3).cast("int"), F.ceil(size / 3).cast("int")
    second = size - first - third
    return [F.xxhash64(F.left(word, first + second)), F.xxhash64(F.left(word, first), F.right(word, third)), F.xxhash64(F.right(word, second + third))]


def near_words(counts: DataFrame) -> DataFrame:
    """word, n_near, form and form_n for each word in ``counts`` (word, n; each word once) that is one edit from others.

    ``form`` is the most frequent of these, the first in code-point order on a tie.
    """
    sized = counts.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")).where("size > 2")
    keyed = sized.select("word", "n", "size", *[k.alias(f"key{i}") for i, k in enumerate(_parts(F.col("word"), F.col("size")))])
    sides = keyed.select("*", F.posexplode(F.array("key0", "key1", "key2")).alias("side", "shared"))
    group = ["size", "side", "shared"]
    wide = stored(sides.groupBy(*group).count().where(F.col("count") > TILE_WORDS).select(*group, F.ceil(F.col("count") * 2 / TILE_WORDS).cast("int").alias("blocks")), "wide-groups")
    dealt = (
        sides.join(wide, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    order = ["size", "side", "low", "high", "shared"]
    links = dealt.select(*order, "block", "word", "n", "key0", "key1", "key2").repartition(*order).sortWithinPartitions(*order).mapInArrow(lean(_tiles), "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return links.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word, form, root, n, n_near and form_n for each frequent word in ``words`` (one row per occurrence).

    n counts its occurrences and n_near the words that are one inserted, deleted
    or replaced letter away. ``form`` is the most frequent of these if it is at
    least twice as frequent, else NULL; ``root`` is where the forms of forms end,
    the word itself if it has none. Short, rare and NULL words are left out.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = stored(counted, "word-counts")
    frequent = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = counts.join(near_words(counts), "word", "left").withColumns({"form_n": F.when(frequent, F.col("form_n")), "form": F.when(frequent, F.col("form"))})
    found = stored(found, "word-forms")
    # each turn doubles the steps that a root lies ahead; counts double at every step, so chains are short
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "word-roots")
        roots = step.select("word", "root")
        if not step.where("moved").take(1):
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
