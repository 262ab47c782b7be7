"""The trie of shared conversation beginnings, from sorted conversations.

Each turn becomes a digest and each conversation a key, the digests in a row, so
that sorting the keys brings common beginnings together. Tasks look at slices of
the sorted keys. Within a slice, a sparse table answers for any two places how
many turns all conversations between them share. For each beginning, two binary
searches in it find how far its members reach to the left and to the right, each
on its own. A beginning that goes on in other slices has a part in each; all
figures are sums or minima, so the parts just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.storage import stored
from lendlake.llm.text_arrays import mix, powers
from lendlake.llm.text_columns import lean

#: Bytes of a turn's digest in a key.
DIGEST = 16
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def conversation_keys(turns: DataFrame) -> DataFrame:
    """conv_id, ``digests`` (hex) and ``chars`` of its turns in order of turn, NULL first, then by digest.

    NULL roles and texts count as empty. Rows without a conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("t"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select("conv_id", F.col("t.digest").alias("digests"), F.col("t.chars").alias("chars"))


class SparseTable:
    """Range minima of an array, from the minima of all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            last, reach = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-reach], last[reach:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        return out

    def reach(self, start: np.ndarray, bound: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row, from ``start`` on towards ``step`` (1 or -1), are at least ``bound``."""
        far = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            values, run = self.levels[k], 1 << k
            first = start + far if step > 0 else start - far - run + 1
            inside = (first >= 0) & (first < len(values))
            far += run * (inside & (values[np.where(inside, first, 0)] >= bound))
        return far


def _digits(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all keys, one row each, and where each key's begin."""
    data = b"".join([k.as_py() or b"" for k in keys])
    sizes = [len(k.as_buffer()) // DIGEST if k.is_valid else 0 for k in keys]
    return np.frombuffer(data, np.uint64).reshape(-1, 2), np.cumsum([0, *sizes])


def _shared(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray) -> np.ndarray:
    """How many turns each key in ``a`` has in common with its partner in ``b`` before they part."""
    both = np.minimum(np.diff(a_at), np.diff(b_at))
    ends = np.cumsum(both)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - both, both)
    differ = np.flatnonzero((a[np.repeat(a_at[:-1], both) + place] != b[np.repeat(b_at[:-1], both) + place]).any(1))
    first = np.searchsorted(differ, ends - both)
    found = np.append(differ, np.iinfo(np.int64).max)[first]
    return np.where(found < ends, found - (ends - both), both)


_NODES = "node binary, parent binary, depth long, whole binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of distinct keys in order (key, before, after, chars, conv_id, copies): the part of each beginning that the slice holds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch.num_rows
        (digits, at), (before, before_at), (after, after_at) = (_digits(batch.column(k)) for k in ("key", "before", "after"))
        ids, copies = batch.column("conv_id").to_numpy(), batch.column("copies").to_numpy()
        turns = np.diff(at)
        # turns shared with the keys next to this one in the whole table; -1: there is none
        known = np.where(batch.column("before").is_valid().to_numpy(False), _shared(digits, at, before, before_at), -1)
        leaf = ~batch.column("after").is_valid().to_numpy(False) | (_shared(digits, at, after, after_at) < turns)

        # one candidate per key and depth from 0
        row = np.repeat(np.arange(rows), turns + 1)
        slot = at[:-1] + np.arange(rows)
        depth = np.arange(len(row)) - slot[row]
        total = np.cumsum(np.append(0, batch.column("chars").flatten().to_numpy()))
        chars = total[at[row] + depth] - total[at[row]]  # code points of the first ``depth`` turns
        neighbours = SparseTable(np.append(_shared(digits[: at[-2]], at[:-1], digits[at[1] :], at[1:] - at[1]), -1))
        left, right = row - neighbours.reach(row - 1, depth, -1), row + neighbours.reach(row, depth, 1)

        own = np.flatnonzero(left == row)  # each beginning once, by its first member
        r, d, last = row[own], depth[own], right[own] + 1
        up = slot[left[own - (d > 0)]] + d - 1  # candidate of the beginning that is a turn shorter
        begins = known[r] < d
        children = np.bincount(up[begins & (d > 0)], minlength=len(row))
        # all members read their turns again, but each distinct turn below has to be read once
        whole = chars[slot + turns]
        fresh = whole - chars[slot + np.maximum(known, 0)]
        added = lambda values: np.pad(np.cumsum(values), (1, 0))
        read, new, n, leaves = added(copies * whole), added(fresh), added(copies), added(leaf)
        members = n[last] - n[r]
        shorter = chars[np.maximum(own - 1, 0)] * (d > 0)
        once = new[last] - new[r + 1] + whole[r] - chars[slot[r] + np.maximum(np.maximum(known[r], d - 1), 0)]
        saved = read[last] - read[r] - members * shorter - once

        # a beginning is known by two sums over its digests
        place = np.arange(len(digits)) - np.repeat(at[:-1], turns)
        names = []
        for k, base in enumerate(_BASES):
            sums = added(digits[:, k] * powers(base, int(turns.max(initial=0)) + 1)[place])
            names.append(mix(sums[at[row] + depth] - sums[at[row]] + depth.astype(np.uint64)))
        name = np.stack(names, axis=1)
        binary = lambda values, there: pa.array([v.tobytes() if x else None for v, x in zip(values, there)], pa.binary())
        full = [k if x else None for k, x in zip(batch.column("whole").take(pa.array(r)).to_pylist(), (d == turns[r]).tolist())]
        columns = [binary(name[own], d >= 0), binary(name[np.maximum(own - 1, 0)], d > 0), d, pa.array(full, pa.binary()), SparseTable(ids).least(r, last - 1), members, children[own], leaves[last] - leaves[r], saved]
        yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x.astype(np.int64)) for x in columns], names=[f.split(" ")[0] for f in _NODES.split(", ")])


def _id_lists(ends: DataFrame) -> DataFrame:
    """whole, and the SHA-256 hex digest of its conv_ids in rising order, comma-joined.

    Ranges of rows become pieces of text first, in any number of tasks; a digest
    then reads only the pieces, one after the other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wholes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            edges = [0, *[k for k in range(1, len(ids)) if wholes[k] != wholes[k - 1]], len(ids)]
            cuts = [(a, b) for a, b in zip(edges, edges[1:]) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([wholes[a] for a, _ in cuts], pa.binary()), pa.array([ids[a] for a, _ in cuts], pa.int64()), pa.array([",".join(map(str, ids[a:b])) for a, b in cuts], pa.string())], names=["whole", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, sha = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(2)):
                if sha is not None and key == whole:
                    sha.update(b",")
                else:
                    if sha is not None:
                        done.append((whole, sha.hexdigest()))
                    whole, sha = key, hashlib.sha256()
                sha.update(ids.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], names=["whole", "ends_sha256"])
        if sha is not None:
            yield pa.RecordBatch.from_arrays([pa.array([whole], pa.binary()), pa.array([sha.hexdigest()])], names=["whole", "ends_sha256"])

    pieces = ends.repartitionByRange("whole", "conv_id").sortWithinPartitions("whole", "conv_id").mapInArrow(lean(write), "whole binary, first long, ids string")
    return pieces.repartition("whole").sortWithinPartitions("whole", "first").mapInArrow(lean(digest), "whole binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (conv_id, digests, chars), the empty one included.

    depth: its turns; n_convs: conversations that begin with it, and conv_id the
    smallest of them; parent_conv_id: the same of the beginning one turn shorter
    (root: NULL); n_children: beginnings one turn longer; n_leaves: beginnings
    below or at it that none goes on from; saved_tokens: code points of turns that
    needn't be read again if each beginning below or at it is read once;
    ends_sha256: digest of the conv_ids that end with it, in rising order.

    Each conv_id stands in one row. Equal conversations are one key with a count.
    Without conversations there are no rows.
    """
    whole = F.array_join("digests", "")
    keyed = stored(conversations.select("conv_id", F.unhex(whole).alias("key"), F.unhex(F.md5(whole)).alias("whole"), "chars"), "conversation-keys")
    distinct = keyed.groupBy("key", "whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.any_value("chars").alias("chars"))
    ranges = stored(distinct.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "key-ranges")
    # the keys next to each range: one row per range
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    by_range, by_key = Window.orderBy("range"), Window.partitionBy("range").orderBy("key")
    edges = edges.select("range", F.lag("last").over(by_range).alias("ahead"), F.lead("first").over(by_range).alias("behind"))
    beside = ranges.join(edges, "range").withColumns({"before": F.coalesce(F.lag("key").over(by_key), "ahead"), "after": F.coalesce(F.lead("key").over(by_key), "behind")})
    parts = beside.select("key", "before", "after", "whole", "chars", "conv_id", "copies").mapInArrow(lean(_nodes), _NODES)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(parts.groupBy("node", "parent", "depth").agg(F.max("whole").alias("whole"), F.min("conv_id").alias("conv_id"), *sums), "trie-nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(_id_lists(keyed.select("whole", "conv_id")), "whole", "left").join(parents, ["parent", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
