"""Byte-level BPE: distinct words are merged together, decoding is streamed.

The pieces of many texts are gathered, and each distinct one is encoded once.
Short ones are encoded many at a time: those of one length form the rows of an
array, and each pass merges one pair in every row.

A long piece is encoded on its own, in time that grows with its length. A row of
tokens is the encoding of its bytes exactly if no two neighbours would have
merged differently side by side. So the piece is cut into the longest tokens
that fit; where a token can't stand next to the one before it, shorter ones are
tried, and if none is left, the token before it gives way. A place that proved
to be no border is not tried again.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from lendlake.llm.text_columns import add_text_columns

#: How texts are cut before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Verdicts on neighbouring tokens that a worker keeps before it starts afresh.
STATE_LIMIT = 60_000
#: Pieces of text that a worker gathers before it encodes them.
PIECE_LIMIT = 1_500_000
#: Bytes of the longest pieces that are merged together.
SHORT_PIECE = 32
DECODE_CHUNK = 1 << 16
#: A rank above all others: no such merge.
NEVER = (1 << 31) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeEncoder:
    """Encodes pieces of text, given as bytes, by the ranks of a byte-level vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = token_table(ranks)
        #: the rank of each token, and -1 for other bytes that tokens start with
        self.starts = dict.fromkeys((t[:k] for t in ranks for k in range(1, len(t))), -1) | ranks
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.apart: dict[int, bool] = {}
        splits = ((t[:k], t[k:], rank) for t, rank in ranks.items() for k in range(1, len(t)))
        pairs = np.array([(ranks[a] << 32 | ranks[b], rank) for a, b, rank in splits if a in ranks and b in ranks] + [(NEVER << 32, NEVER)], np.int64)
        pairs = pairs[pairs[:, 0].argsort()]
        self.pairs, self.pair_ranks = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self.byte_ids = np.array([ranks[bytes((i,))] for i in range(256)], np.int32)

    def merged(self, text: bytes, below: int = NEVER) -> list[bytes]:
        """The encoding by definition: merge the neighbours of lowest rank, while that is under ``below``."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            k = min(range(len(ranked)), key=ranked.__getitem__)
            if ranked[k] >= below:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The first and last part of a token just before its own merge."""
        found = self.halves.get(token)
        if found is None:
            parts = self.merged(token, self.ranks[token])
            found = self.halves[token] = parts[0], parts[-1]
        return found

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay as they are side by side.

        Takes back their merges, the latest first. At each step, the two parts
        at the border must not merge before the merge just taken back (at equal
        rank, the merge further left comes first).
        """
        ranks, before = self.ranks, NEVER
        while ranks.get(left + right, NEVER) >= before:
            left_made = ranks[left] if len(left) > 1 else -1
            right_made = ranks[right] if len(right) > 1 else -1
            if left_made > right_made:
                before, left = left_made, self._halves(left)[1]
            elif right_made >= 0:
                before, right = right_made + 1, self._halves(right)[0]
            else:
                return True
        return False

    def _fits(self, left: int, right: int) -> bool:
        if len(self.apart) >= STATE_LIMIT:
            self.apart.clear()
        fits = self.apart[left << 32 | right] = self._stay_apart(self.tokens[left], self.tokens[right])
        return fits

    def _shorter(self, token: int) -> int:
        """The next shorter token that a token starts with; -1 if there is none."""
        part = self.tokens[token][:-1]
        while part and part not in self.ranks:
            part = part[:-1]
        return self.ranks[part] if part else -1

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the merges of tokens with their neighbours."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def _encode_alike(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of ``ids``, one piece each, given as the tokens of its bytes; yield row numbers and their final ids."""
        # the rank of each token's merge with the next one; the last has none
        ranks = np.full(ids.shape, NEVER, np.int32)
        ranks[:, :-1] = self._merge_ranks(ids[:, :-1], ids[:, 1:])
        places = np.arange(len(ids))
        while len(ids):
            first = ranks.argmin(1)
            rank = ranks[np.arange(len(ids)), first]
            done = rank == NEVER
            yield places[done], ids[done]
            ids, ranks, places, first, rank = [x[~done] for x in (ids, ranks, places, first, rank)]
            rows = np.arange(len(ids))
            ids[rows, first] = rank
            stays = np.ones(ids.shape, bool)
            stays[rows, first + 1] = False
            ids, ranks = [x[stays].reshape(len(rows), stays.shape[1] - 1) for x in (ids, ranks)]
            for at in (first - 1, first):
                inside = (at >= 0) & (at < ids.shape[1] - 1)
                row, at = rows[inside], at[inside]
                ranks[row, at] = self._merge_ranks(ids[row, at], ids[row, at + 1])
            ranks[:, -1:] = NEVER

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """The ids of each piece."""
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int32)[pieces.offset :][: len(pieces) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        sizes, found = np.diff(offsets), []
        for size in np.unique(sizes[sizes <= SHORT_PIECE]).tolist():
            alike = np.flatnonzero(sizes == size)
            raw = data[offsets[alike][:, None] + np.arange(size)]
            found += [(alike[rows], ids) for rows, ids in self._encode_alike(self.byte_ids[raw])]
        for row in np.flatnonzero(sizes > SHORT_PIECE):
            found.append((np.array([row]), np.array([self.encode(data[offsets[row] : offsets[row + 1]].tobytes())], np.int32)))
        starts = np.zeros(len(pieces) + 1, np.int32)
        for rows, ids in found:
            starts[rows + 1] = ids.shape[1]
        starts = np.cumsum(starts, dtype=np.int32)
        flat = np.empty(starts[-1], np.int32)
        for rows, ids in found:
            flat[starts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return pa.ListArray.from_arrays(pa.array(starts), pa.array(flat))

    def encode(self, piece: bytes) -> list[int]:
        starts, tokens, apart = self.starts, self.tokens, self.apart
        out, at, size, no_border = [], 0, len(piece), set()
        while at < size:
            token = -1
            for end in range(at + 1, size + 1):
                found = starts.get(piece[at:end])
                if found is None:
                    break
                if found >= 0:
                    token = found
            while True:
                if token < 0:  # nothing fits here: the token before gives way
                    no_border.add(at)
                    at -= len(tokens[out[-1]])
                    token = self._shorter(out.pop())
                    continue
                end = at + len(tokens[token])
                if end not in no_border:
                    fits = apart.get(out[-1] << 32 | token) if out else True
                    if fits or fits is None and self._fits(out[-1], token):
                        break
                token = self._shorter(token)
            out.append(token)
            at = end
        return out


class TextEncoder:
    """Splits texts and encodes the pieces, equal ones once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merges = MergeEncoder(ranks)
        self.pieces = regex.compile(pattern).findall

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the ids of each text."""
        block, size = [], 0
        for text in texts:
            block.append(pa.array(self.pieces(text.encode("utf-8", "replace").decode()), pa.string()))
            size += len(block[-1])
            if size >= PIECE_LIMIT:
                yield from self._encode_block(block)
                block, size = [], 0
        if block:
            yield from self._encode_block(block)

    def _encode_block(self, block: list[pa.StringArray]) -> Iterator[np.ndarray]:
        distinct = pa.concat_arrays(block).dictionary_encode()
        ids = self.merges.encode_pieces(distinct.dictionary).take(distinct.indices)
        ends = ids.offsets.to_numpy()[np.cumsum([0, *map(len, block)])]
        flat = ids.values.to_numpy()
        for start, end in zip(ends, ends[1:]):
            yield flat[start:end]


def token_table(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token id; empty for ids that no token has."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode_stream(ids: np.ndarray, tokens: list[bytes], chunk: int = DECODE_CHUNK):
    """Yield the text of token ids piece by piece.

    A token may end inside a character; the UTF-8 state is carried to the next
    piece. Bytes that are no UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), chunk):
        yield machine.decode(b"".join([tokens[i] for i in ids[at : at + chunk].tolist()]))
    yield machine.decode(b"", True)


_encoders: dict[tuple[int, int, str], TextEncoder] = {}


def _encoder(ranks: dict[bytes, int], pattern: str) -> TextEncoder:
    """One encoder per vocabulary and worker process, shared by its tasks."""
    key = (len(ranks), hash(frozenset(ranks.items())), pattern)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(ranks, pattern)
    return _encoders[key]


def encode_column(df: DataFrame, column: str, ranks: dict[bytes, int], into: str = "ids", pattern: str = SPLIT_PATTERN, keep: bool = True) -> DataFrame:
    """``df`` with the token ids of each whole text; no ids for NULL and empty texts.

    Every row is encoded on its own, so repeated rows get equal ids. A column
    named ``into`` is replaced; ``column`` is left out unless ``keep``.
    """

    def compute(texts: pa.Array) -> list:
        rows = list(_encoder(ranks, pattern).encode_all(t.as_py() or "" for t in texts))
        offsets = np.zeros(len(rows) + 1, np.int32)
        np.cumsum([len(r) for r in rows], out=offsets[1:])
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))]

    return add_text_columns(df, column, f"`{into}` array<int>", compute, keep)


def decode_column(df: DataFrame, column: str, ranks: dict[bytes, int], into: str = "decoded") -> DataFrame:
    """``df`` with the text of each list of token ids; empty for NULL and empty lists."""

    def compute(lists: pa.Array) -> list:
        tokens = token_table(ranks)
        return [pa.array(["".join(decode_stream(np.asarray(x.values) if x.is_valid else np.zeros(0, np.int32), tokens)) for x in lists], pa.string())]

    return add_text_columns(df, column, f"`{into}` string", compute)


def token_columns(df: DataFrame, ranks: dict[bytes, int], column: str = "text") -> DataFrame:
    """``df`` with the token ``ids`` of each whole text, ``n_tokens``, and whether the ids give the text back (``round_trip``).

    NULL texts have no tokens. Columns of ``df`` that have the name of a new one
    are replaced. Each text is encoded and decoded in one go, by one worker.
    """

    def compute(texts: pa.Array) -> list:
        encoder, tokens = _encoder(ranks, SPLIT_PATTERN), token_table(ranks)
        offsets, rows, same = [0], [np.zeros(0, np.int32)], []
        for text, ids in zip(texts, encoder.encode_all(t.as_py() or "" for t in texts)):
            rows.append(ids)
            offsets.append(offsets[-1] + len(ids))
            same.append("".join(decode_stream(ids, tokens)) == (text.as_py() or ""))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows))), pa.array(np.diff(offsets).astype(np.int32)), pa.array(same, pa.bool_())]

    return add_text_columns(df, column, "ids array<int>, n_tokens int, round_trip boolean", compute)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the text decoded from them.

    Encodes and decodes each text in one go, so that the ids need not leave the task.
    """

    def compute(texts: pa.Array) -> list:
        encoder, tokens = _encoder(ranks, SPLIT_PATTERN), token_table(ranks)
        decimals = [str(i).encode() for i in range(len(tokens))]
        counts, ids_digests, text_digests = [], [], []
        for ids in encoder.encode_all(t.as_py() or "" for t in texts):
            decoded = hashlib.sha256()
            for part in decode_stream(ids, tokens):
                decoded.update(part.encode("utf-8"))
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(b" ".join([decimals[i] for i in ids.tolist()])).hexdigest())
            text_digests.append(decoded.hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]

    return add_text_columns(docs.select("doc_id", "text"), "text", "n_tokens bigint, ids_sha256 string, decoded_sha256 string", compute, keep=False)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``; ranks come from the folder in TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
