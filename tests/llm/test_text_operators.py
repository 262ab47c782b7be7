"""Text operators against brute-force versions and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from lendlake.llm import byte_bpe, decontaminate, document_stats, repeated_passages, shingle_join, warc
from lendlake.llm.links import components

LOWER = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_tokens_equal_those_of_the_public_library(spark, docs, texts, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_column(byte_bpe.encode_column(docs, "text", ranks), "ids", ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in coded) == Counter((i, tuple(library.encode_ordinary(t or "")), t or "") for i, t in texts)
    digests = byte_bpe.token_digests(docs, ranks).collect()
    expected = [(i, library.encode_ordinary(t or ""), t or "") for i, t in texts]
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert Counter(map(tuple, digests)) == Counter((i, len(x), sha(" ".join(map(str, x))), sha(t)) for i, x, t in expected)


def test_transducer_states_start_afresh(monkeypatch, texts, ranks):
    monkeypatch.setattr(byte_bpe, "STATE_LIMIT", 50)
    monkeypatch.setattr(byte_bpe, "PIECE_LIMIT", 20)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(ranks)
    assert all(encoder.encode(t or "").tolist() == library.encode_ordinary(t or "") for _, t in texts)


def test_new_words_take_little_work(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    # words made up for this test, so that none is known from before
    text = " ".join("".join(draw.choice("aeinorst") for _ in range(10)) for _ in range(5000))
    encoder, calls = byte_bpe.TextEncoder(ranks), Counter()
    sys.setprofile(lambda frame, event, arg: calls.update([event]))
    try:
        ids = encoder.encode(text)
    finally:
        sys.setprofile(None)
    assert ids.tolist() == library.encode_ordinary(text)
    assert calls["call"] + calls["c_call"] < 5 * len(text)


@pytest.mark.parametrize("group_runs", [4096, 2])
def test_repeated_strings_go(monkeypatch, docs, texts, group_runs):
    monkeypatch.setattr(repeated_passages, "GROUP_RUNS", group_runs)
    raw = [(i, (t or "").encode()) for i, t in texts]
    width = repeated_passages.WIDTH
    seen = Counter(t[k : k + width] for _, t in raw for k in range(len(t) - width + 1))
    expected = Counter()
    for i, t in raw:
        gone = [False] * len(t)
        for k in range(len(t) - width + 1):
            if seen[t[k : k + width]] > 1:
                gone[k : k + width] = [True] * width
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        expected[i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)] += 1
    got = repeated_passages.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*r[:4], bytes(r.kept)) for r in got) == expected


def test_passages_shorter_than_a_string_stay(spark):
    draw = random.Random(8)
    some = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    short = some(60)
    docs = spark.createDataFrame([(k, some(220) + short + some(220)) for k in range(60)], "doc_id long, text string")
    got = repeated_passages.without_repeats(docs).select("n_bytes", "n_removed", "n_spans").distinct().collect()
    assert [tuple(r) for r in got] == [(500, 0, 0)]


def brute_groups(texts):
    sets = []
    for _, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", LOWER(t))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (i, _) in zip(group, texts):
        least[g] += [i] if i is not None else []
    return Counter((i, len(s), min(least[g], default=None)) for (i, _), s, g in zip(texts, sets, group))


@pytest.mark.parametrize("block", [2048, 2])
def test_similar_documents_are_grouped(monkeypatch, docs, texts, block):
    monkeypatch.setattr(shingle_join, "BLOCK_NODES", block)
    assert Counter(map(tuple, shingle_join.shingle_groups(docs).collect())) == brute_groups(texts)


def test_the_last_comparisons_leave_no_partner_out():
    n = shingle_join.BLOCK_NODES + 60
    same = lambda value, kind: pa.array([value] * n, kind)
    node, zero = pa.array(np.arange(n)), same(0, pa.int64())
    full = same(b"\xff" * (shingle_join.BITMAP_BITS // 8), pa.binary())
    leading = pa.array(np.arange(n * shingle_join.LEADING).reshape(n, -1).tolist(), pa.list_(pa.int64()))
    tile = {"key": zero, "band": zero, "low": zero, "high": zero, "slot": zero, "below": same(False, pa.bool_()), "node": node, "root": node}
    tile |= {"n": same(9000, pa.int64()), "block": zero, "bitmap": full, "leading": leading}
    _, most = shingle_join.ROUNDS[-1]
    assert sum(b.num_rows for b in shingle_join._tile_pairs(iter([pa.RecordBatch.from_pydict(tile)]), most)) == n * (n - 1) // 2


def test_strays_do_not_multiply_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_NODES", 16)

    def dealt(n: int) -> list:
        tiles = spark.range(n + 3).selectExpr("7L as key", "0 as slot", "id as node", "100L as n", "3 as band", "false as below")
        roots = spark.range(n).selectExpr("id as node", "0L as root")  # the last three are connected with nothing
        return shingle_join.dealt_tiles(tiles, roots).collect()

    once, twice = dealt(400), dealt(800)
    assert len(twice) < 2.1 * len(once) < 2.1 * 600
    met = defaultdict(set)
    for r in once:
        met[r.low, r.high].add((r.block, r.node))
    pairs = {frozenset((a, b)) for (low, high), rows in met.items() for k, a in rows for j, b in rows if a != b and (low == high or k != j)}
    assert pairs >= {frozenset((a, b)) for a in (400, 401, 402) for b in range(403) if a != b}


def test_signatures_of_any_width_bound_the_difference():
    draw = np.random.default_rng(3)
    for a, b in ((300, 400), (500, 800), (3000, 4200), (50_000, 60_000)):
        one = draw.integers(0, 1 << 63, a, np.uint64)
        other = np.concatenate([one[: a // 2], draw.integers(0, 1 << 63, b - a // 2, np.uint64)])
        bits = shingle_join._even_bitmaps([shingle_join.bitmap(one), shingle_join.bitmap(other)])
        differing = int(np.bitwise_count(bits[0] ^ bits[1]).sum())
        assert 0 < differing <= len(np.setxor1d(one, other))
        assert (shingle_join._even_bitmaps([shingle_join.bitmap(one)] * 2)[0] == shingle_join._even_bitmaps([shingle_join.bitmap(one)])[0]).all()


def test_a_text_of_one_letter_takes_few_rows(spark):
    docs = spark.createDataFrame([(1, "a" * 50_000), (2, "xyz" * 9_000), (3, "b" * 199)], "doc_id long, text string")
    assert repeated_passages.repeated_strings(docs).count() < 20
    got = repeated_passages.without_repeats(docs).select("doc_id", "n_removed", "n_spans").collect()
    assert sorted(map(tuple, got)) == [(1, 50_000, 1), (2, 27_000, 1), (3, 0, 0)]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 130)}}


def test_benchmark_passages_are_found_and_cut(spark, texts):
    passage = "".join(f"wörd{k}, " for k in range(14))
    rows = [*texts, (700, f"Before. {passage.upper().replace('Ö', 'ö')} After!"), (701, "tiny item")]
    items = spark.createDataFrame([(1, passage), (10, passage + "and more"), (2, "Tiny item"), (3, None), (None, "x"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_bytes in (1 << 20, 1):
        marked = decontaminate.mark_contamination(docs, items, block_bytes=block_bytes).collect()
        assert len(marked) == len(rows)
        hit = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in marked if r.n_hit}
        assert hit == {700: (16, 14, ["1", "10"]), 701: (2, 2, ["2"])}
        cut = decontaminate.remove_contamination(docs, items, block_bytes=block_bytes)
        assert {r.doc_id: r.text for r in cut.where("doc_id >= 700 and doc_id < 900").collect()} == {700: "Before. ,  After!", 701: ""}
        assert Counter(map(tuple, cut.where("doc_id < 700 or doc_id = 900 or doc_id is null").collect())) == Counter(texts)
    assert decontaminate.mark_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_passages_of_all_benchmark_blocks_are_cut_from_the_original_text(spark):
    some = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    # made-up items: two overlap in the first text; the third stands in the second text only once the first item is cut out
    items = spark.createDataFrame([(1, some(0, 15)), (2, some(8, 21)), (3, some(50, 60))], "item_id long, text string").coalesce(1)
    docs = spark.createDataFrame([(1, f"a {some(0, 30)}"), (2, f"{some(50, 55)} {some(0, 15)} {some(55, 60)}")], "doc_id long, text string")
    for block_bytes in (1 << 20, 1):
        cut = decontaminate.remove_contamination(docs, items, block_bytes=block_bytes)
        assert dict(map(tuple, cut.collect())) == {1: f"a  {some(21, 30)}", 2: f"{some(50, 55)}  {some(55, 60)}"}


def test_document_counts(docs, texts):
    def counts(t):
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated)

    got = document_stats.with_counts(docs).select("doc_id", *document_stats.COUNTS[:5]).collect()
    assert Counter(map(tuple, got)) == Counter((i, *counts(t)) for i, t in texts)


def test_archives_give_payloads_back(spark, tmp_path):
    big = os.urandom(3 * warc.CHUNK_BYTES + 5)
    rows = [(1, "http://a.test/", big), (2, None, b""), (3, "u", None), (4, "u", b"\r\n\r\nWARC/1.1\r\n"), (0, "u", big), (None, "u", b"z")]
    records = warc.mark_revisits(spark.createDataFrame(rows, "record_id long, uri string, payload binary"))
    chunks = warc.read_chunks(warc.write_archives(records, f"file://{tmp_path}/w"), f"file://{tmp_path}/w").collect()
    whole = defaultdict(bytes)
    for c in sorted(chunks, key=lambda c: c.chunk):
        whole[c.record_id] += c.data
    assert whole == {"0": big, "1": b"", "2": b"", "3": b"", "4": rows[3][2], "null": b"z"}
    last = {c.record_id: c for c in chunks if c.is_last}
    assert {k: c.refers_to for k, c in last.items() if c.warc_type == "revisit"} == {"1": "0", "3": "2"}
    for key, payload in (("0", big), ("1", big), ("4", rows[3][2])):
        assert last[key].stated_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode() and last[key].stated_bytes == len(payload)
    assert all(len(c.data) <= warc.CHUNK_BYTES for c in chunks)


def test_revisits_point_to_the_smallest_equal_payload(spark):
    """Repeated, NULL and clashing ids, against a comparison of the payloads themselves."""
    rows = [(3, b"x"), (1, b"x"), (1, b"x"), (1, b"y"), (2, b"y"), (None, b"x"), (None, b"z"), (5, None), (4, b""), (6, b"only")]
    marked = warc.mark_revisits(spark.createDataFrame(rows, "record_id long, payload binary"))
    assert marked.columns == ["record_id", "payload", "refers_to"]
    expected = []
    for i, payload in rows:
        first = min((k for k, p in rows if (p or b"") == (payload or b"") and k is not None), default=None)
        expected.append((i, payload or b"", first if first != i else None))
    assert sorted(((r.record_id, bytes(r.payload), r.refers_to) for r in marked.collect()), key=repr) == sorted(expected, key=repr)
    long_only = warc.mark_revisits(spark.createDataFrame(rows, "record_id long, payload binary"), least_bytes=2)
    assert long_only.where("refers_to is not null").count() == 0
