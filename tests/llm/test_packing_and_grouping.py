"""Packing, spelling variants and the prefix trie against brute force; all inputs are made up."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendlake.llm import packing, prefix_trie, spelling_variants
from lendlake.llm.byte_bpe import read_ranks


def test_pieces_are_those_of_the_public_library(spark, docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = Counter()
    for key, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        edges = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)] if len(ids) > 64 else [0, len(ids)]
        expected.update((key, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), tuple(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:])))
    got = packing.token_pieces(docs, read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), size=64).collect()
    assert Counter((*r[:5], tuple(r.ids)) for r in got) == expected


@pytest.mark.parametrize("branch_pieces", [10_000, 40])
def test_sequences_are_full_and_without_gaps(spark, branch_pieces):
    draw = random.Random(2)
    lengths = [100] * 50 + [1] * 60 + [draw.randrange(1, 101) for _ in range(3000)]
    pieces = spark.createDataFrame([(k, n, "x") for k, n in enumerate(lengths)], "k long, length long, row string").repartition(4)
    packed = packing.pack_pieces(pieces, size=100, branch_pieces=branch_pieces).collect()
    assert sorted((r.k, r.length) for r in packed) == list(enumerate(lengths)) and {r.row for r in packed} == {"x"}
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [at for at, _ in held] == np.cumsum([0, *[n for _, n in held[:-1]]]).tolist() and sum(held[-1]) <= 100
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        room = min([r for r in rooms if r >= n], default=100)
        rooms = [*rooms, 100] if room == 100 else rooms
        rooms[rooms.index(room)] -= n
    assert len(sequences) == len(rooms) if branch_pieces > len(lengths) else len(sequences) <= 1.1 * len(rooms)
    assert packing.pack_pieces(pieces.limit(0), size=100).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("tile", [1024, 6])
def test_spelling_variants(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile)
    draw = random.Random(3)
    counts = Counter({"".join(draw.choice("abé") for _ in range(draw.randrange(4, 9))): draw.randrange(1, 60) for _ in range(700)})
    counts.update({"z" * 3000: 9, "z" * 3001: 4, "z" * 3002: 2, "aaaaa": 70})
    rows = [(k, w.upper().replace("É", "é")) for k, w in enumerate(counts.elements())]
    docs = spark.createDataFrame([*rows, (None, None), (1, "1 2-3"), (2, "")], "doc_id long, text string")
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = spelling_variants.spelling_variants(spelling_variants.text_words(docs)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in sorted(words)]
    assert spelling_variants.spelling_variants(spelling_variants.text_words(docs.limit(0))).count() == 0


@pytest.mark.parametrize("slice_rows", [10_000, 3])
def test_prefix_trie(spark, slice_rows):
    draw = random.Random(5)
    talks = {k: [(draw.choice(["user", None]), draw.choice(["a", "bb", "", None, "cé"])) for _ in range(draw.randrange(1, 6))] for k in range(90)}
    talks |= {200 + k: talks[3] for k in range(30)} | {300: [("user", "x" * k) for k in range(400)]}
    rows = [(c, t if t else None, role, text) for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], "conv_id long, turn int, role string, text string").repartition(5)
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turn in talks.items():
        turn = tuple((role or "", text or "") for role, text in turn)
        for d in range(len(turn) + 1):
            members[turn[:d]].append(c)
            below[turn[:d]] |= {turn[:k] for k in range(d, len(turn) + 1)}
        ends[turn].append(c)
    children = Counter(node[:-1] for node in members if node)
    expected = sorted(
        (
            min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], sum(not children[x] for x in below[node]),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        )
        for node, m in members.items()
    )
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, slice_rows)
    try:
        got = prefix_trie.prefix_trie(prefix_trie.conversation_keys(turns)).collect()
    finally:
        spark.conf.unset(size)
    assert sorted(map(tuple, got)) == expected
    assert prefix_trie.prefix_trie(prefix_trie.conversation_keys(turns.limit(0))).count() == 0
