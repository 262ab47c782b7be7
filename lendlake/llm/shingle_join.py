"""Similarity join of documents on five-word shingles, and the groups that its links form.

Documents that agree on the smallest hashes of their shingles meet in a tile
of like set sizes. There, bitmap signatures bound the overlap of two sets from
above; only pairs that may still reach the threshold are compared exactly, on
sorted arrays. Equal sets are one node from the start. Each node is first compared
with one other of its tile, then in a few tiles with its closest partners among
those it is not connected with yet, and in the last round in every tile with all
of these, so a group of n copies costs some multiple of n comparisons, not n * n.

Two sets at the threshold miss each other in all of the ``KEYS`` hash keys
with a probability of about 4e-12; for closer sets it is smaller still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.links import components
from lendlake.llm.storage import stored
from lendlake.llm.text_arrays import SPACED_WORDS, lower_ascii, mix, span_hashes, text_slices, window_hashes, word_bounds
from lendlake.llm.text_columns import add_text_columns, lean

WORDS = 5
#: Least similarity of linked documents, in percent: 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Hash keys of each set, and the smallest hashes that make up one key.
KEYS, HASHES = 48, 3
#: Least and greatest width of a signature. Between them it has at least two bits for each shingle; a fuller one only excludes fewer pairs.
BITMAP_BITS, MOST_BITS = 1024, 1 << 16
#: Nodes of a tile that one task compares at a time; larger tiles are dealt out in blocks.
BLOCK_NODES = 2048
#: Rounds of comparisons: keys of each set whose tiles take part, and partners of each node in a tile, closest first (None: all).
ROUNDS = ((4, 1), (4, 32), (KEYS, None))
#: Keys that tell whether two nodes have met in the tile of an earlier one.
LEADING = 8

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, KEYS * HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles.

    Words are runs without white space, A-Z in lower case. A text of fewer
    words is one shingle; NULL and wordless texts have none.
    """
    for lo, hi, data, offsets in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, owner = word_bounds(data, offsets, SPACED_WORDS)
        hashes = span_hashes(data, starts, ends)
        first = np.searchsorted(owner, np.arange(hi - lo + 1)).tolist()
        windows = window_hashes(hashes, WORDS)
        for a, b in zip(first, first[1:]):
            if b - a >= WORDS:
                found = np.sort(windows[a : b - WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            else:
                yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _signatures(texts: pa.Array) -> list:
    """node, n_shingles and keys of each text; equal sets have equal nodes."""
    nodes, sizes, keys = [], [], []
    held: list[np.ndarray] = []

    def flush() -> None:
        if held:
            flat, at = np.concatenate(held), np.cumsum([0, *map(len, held[:-1])])
            least = np.stack([np.minimum.reduceat(flat * a, at) for a in _FACTORS], axis=1).reshape(len(held), KEYS, HASHES)
            key = np.zeros((len(held), KEYS), np.uint64) + np.arange(KEYS, dtype=np.uint64)
            for k in range(HASHES):
                key = mix(key + least[:, :, k])
            keys.append(key.ravel())
            held.clear()

    for found in shingle_sets(texts):
        nodes.append(xxhash.xxh3_64_intdigest(found.tobytes()))
        sizes.append(len(found))
        if len(found):
            held.append(found)
        if len(held) >= 64:
            flush()
    flush()
    sizes = np.array(sizes, np.int64)
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum((sizes > 0) * KEYS, out=offsets[1:])
    flat = np.concatenate([np.zeros(0, np.uint64), *keys])
    return [pa.array(_signed(np.array(nodes, np.uint64))), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(flat)))]


def bitmap(found: np.ndarray) -> bytes:
    bits = np.zeros(min(max(BITMAP_BITS, 1 << (2 * len(found)).bit_length()), MOST_BITS), bool)
    bits[found % np.uint64(len(bits))] = True
    return np.packbits(bits).tobytes()


def _even_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """Signatures as rows of one width: the wider ones are folded to the narrowest, which still bounds their overlap."""
    width = min(map(len, bitmaps))
    if any(len(b) > width for b in bitmaps):
        bitmaps = [np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8)).tobytes() for b in bitmaps]
    return np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(bitmaps), -1)


def _sets(texts: pa.Array) -> list:
    found = list(shingle_sets(texts))
    return [pa.array([f.tobytes() for f in found], pa.binary()), pa.array([bitmap(f) for f in found], pa.binary())]


def reaches(overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b with this overlap are similar enough."""
    return 100 * overlap >= PERCENT * (a + b - overlap)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs (a, b, set_a, set_b), those whose sets are similar enough."""
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            keep.append(bool(reaches(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b))))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return stored(pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b").mapInArrow(lean(_linked), "a long, b long"), "shingle-links")


def _tile_pairs(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    """Pairs of unconnected nodes that the bound lets through, tile by tile, all or the ``most`` closest for each node.

    Rows come sorted by tile (key, band, low, high) and block: tile, slot, below,
    node, root, n, block, bitmap, leading. A tile of two different blocks pairs
    the nodes of the lower one with those of the other. Two nodes that share
    several tiles are paired in one of them: that of the larger one's own band
    and of their first common key, as far as the leading keys show it.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        node, root, n, block = (rows.column(k).to_numpy() for k in ("node", "root", "n", "block"))
        bits = _even_bitmaps(rows.column("bitmap").to_pylist())
        own = ~rows.column("below").to_numpy()
        leading = rows.column("leading").combine_chunks().flatten().to_numpy().reshape(len(node), -1)[:, : rows.column("slot")[0].as_py()]
        low, high = (rows.column(k)[0].as_py() for k in ("low", "high"))
        edge = int(np.searchsorted(block, low, "right"))
        left, right = [], []
        for i in range(edge if low != high else len(node) - 1):
            after = edge if low != high else i + 1
            rest = after + np.flatnonzero((root[after:] != root[i]) & (own[after:] | own[i]))
            rest = rest[~(leading[rest] == leading[i]).any(1)]
            differing = np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64)
            may = reaches(np.minimum((n[rest] + n[i] - differing) // 2, np.minimum(n[rest], n[i])), n[rest], n[i])
            rest, differing = rest[may], differing[may]
            if most is not None and len(rest) > most:
                rest = rest[np.argsort(differing, kind="stable")[:most]]
            left.append(np.minimum(node[rest], node[i]))
            right.append(np.maximum(node[rest], node[i]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], names=["a", "b"]) if left else None

    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        tile = np.stack([held.column(k).to_numpy() for k in ("key", "band", "low", "high")])
        edges = np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(0)) + 1
        for a, b in zip([0, *edges[:-1]], edges):
            if (found := compare(held.slice(a, b - a))) is not None:
                yield found
        held = held.slice(edges[-1]) if len(edges) else held
    if held is not None and held.num_rows and (found := compare(held.combine_chunks())) is not None:
        yield found


def dealt_tiles(tiles: DataFrame, roots: DataFrame) -> DataFrame:
    """The nodes of tiles that are not all connected yet, dealt out in pairs of blocks of bounded size.

    In a tile of more than one block, the nodes of the largest connected group
    need no comparison with each other. They get blocks of their own, which only
    meet those of the other nodes, so a few strays don't multiply a large group.
    """
    rooted = tiles.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    unjoined = rooted.groupBy("key", "band").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.bool_and("below").alias("all_below"), F.count("*").alias("size")).where("x <> y and not all_below")
    unmet = stored(rooted.join(unjoined.select("key", "band", "size"), ["key", "band"]), "open-tiles")
    groups = unmet.where(F.col("size") > BLOCK_NODES).groupBy("key", "band", "root").agg(F.count("*").alias("members"))
    largest = stored(groups.groupBy("key", "band").agg(F.max(F.struct("members", "root")).alias("group")), "largest-groups")

    members = F.coalesce("group.members", F.lit(0))
    blocks = lambda nodes: F.ceil(nodes / BLOCK_NODES).cast("int")
    inside = F.coalesce(F.col("root") == F.col("group.root"), F.lit(False))
    return (
        unmet.join(largest, ["key", "band"], "left")
        .withColumns({"inside": inside, "inner": blocks(members), "outer": blocks(F.col("size") - members)})
        .withColumn("block", F.when(F.col("inside"), F.col("outer") + F.pmod(F.hash("node"), F.greatest("inner", F.lit(1)))).otherwise(F.pmod(F.hash("node"), F.col("outer"))))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(F.col("inside"), 0).otherwise(F.col("inner")))))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .select("key", "band", "low", "high", "slot", "below", "node", "root", "n", "block")
    )


def _open_pairs(tiles: DataFrame, roots: DataFrame, sets: DataFrame, most: int | None) -> DataFrame:
    """Pairs to compare in tiles whose nodes are not all connected yet."""
    dealt = dealt_tiles(tiles, roots).join(sets.select("node", "bitmap", "leading"), "node")
    dealt = dealt.select("key", "band", "low", "high", "slot", "below", "node", "root", "n", "block", "bitmap", "leading")
    tile = ["key", "band", "low", "high"]
    return dealt.repartition(*tile).sortWithinPartitions(*tile, "block").mapInArrow(lean(lambda batches: _tile_pairs(batches, most)), "a long, b long").distinct()


def shingle_groups(docs: DataFrame, key: str = "doc_id", column: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that links reach, the row's own
    included. Rows with equal texts are linked; NULL and wordless texts are
    linked with nothing. A row with a NULL key is linked like any other but is
    never the smallest unless there is no other key.
    """
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{column}`").alias("text")).withColumn("text_key", F.xxhash64("text"))
    signed = stored(add_text_columns(rows, "text", "node bigint, n bigint, keys array<bigint>", _signatures, keep=False), "signatures")

    # keys that at least two different sets have, and the tiles that these sets meet in
    keyed = signed.select(F.posexplode("keys").alias("slot", "key"), "node", "n")
    shared = keyed.groupBy("key").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x <> y").select("key")
    band = F.floor(F.log(F.col("n")) / np.log(100 / PERCENT)).cast("int")
    own_and_next = F.posexplode(F.array(band, band + 1)).alias("step", "band")
    tiles = stored(keyed.join(shared, "key").distinct().select("key", "slot", "node", "n", own_and_next).withColumn("below", F.col("step") > 0).drop("step"), "tiles")

    # the sets of these nodes, each from one of its texts
    wanted = signed.join(tiles.select("node").distinct(), "node").groupBy("node").agg(F.min(F.struct("text_key", "id", F.slice("keys", 1, LEADING).alias("leading"))).alias("s")).select("node", "s.*")
    texts = rows.join(wanted.withColumnRenamed("id", "_id"), "text_key").where("id <=> _id").select("node", "leading", "text")
    sets = stored(add_text_columns(texts, "text", "shingles binary, bitmap binary", _sets, keep=False).dropDuplicates(["node"]), "shingle-sets")

    centre = tiles.groupBy("key", "band").agg(F.min("node").alias("b"))
    first = tiles.join(centre, ["key", "band"]).where("node <> b").groupBy(F.col("node").alias("a")).agg(F.min("b").alias("b"))
    stars = components(_verified(first, sets))

    roots = stars
    for keys, most in ROUNDS:
        pairs = stored(_open_pairs(tiles.where(F.col("slot") < keys), roots, sets, most), "tile-pairs")
        if pairs.take(1) and (links := _verified(pairs, sets)).take(1):
            roots = components(links.union(roots.select("node", "root")))

    grouped = signed.select("id", "node", "n").join(roots, "node", "left").withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "node")))
    # stored, so that the join can split up a very large group
    least = stored(grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("least")), "least-keys")
    return grouped.join(least, "root", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id")
    )


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_groups(spark.read.parquet(f"{folder}/documents.parquet"))
