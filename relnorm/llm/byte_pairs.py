"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. The first tier resolves a pre-token that is itself in the
vocabulary through a minimal perfect hash: one slot per vocabulary entry, no collisions and no
probing. The second tier merges the bytes of every other pre-token with a heap over linked
parts, lowest rank first and leftmost first among equals.

A worker splits, hashes and looks up a chunk of texts at once, and remembers the ids of the
pre-tokens it has met, so a pre-token is merged about once per worker.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from relnorm.llm.remembered import RememberedIds
from relnorm.llm.spans import gathered, mixed, span_hashes, text_chunks

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    characters = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = kind
    return classes


class PreTokenizer:
    """Splits texts as this pattern does, with array operations over a whole chunk:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
    """

    def __init__(self):
        self.classes = _character_classes()

    def starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Byte positions where pre-tokens start; texts lie between `bounds`."""
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        at = np.flatnonzero((data & 0xC0) != 0x80)
        kind = self.classes[points]
        opens = np.zeros(len(points) + 3, bool)  # a text starts here; beyond the end too
        opens[np.searchsorted(at, bounds)] = True
        opens[len(points) :] = True
        start = opens[: len(points)].copy()
        start[1:] |= kind[1:] != kind[:-1]
        # The last white space before a word stands alone, or joins the word if it is a space.
        words = np.flatnonzero((kind[1:] != _SPACE) & (kind[:-1] == _SPACE) & ~opens[1 : len(points)]) + 1
        start[words - 1] = True
        start[words[points[words - 1] == 0x20]] = False
        # Contractions: an apostrophe that starts a pre-token takes one or two letters.
        quotes = np.flatnonzero(start & (points == 0x27))
        padded = np.concatenate([points, np.zeros(2, points.dtype)])
        one = np.where(opens[quotes + 1], 0, padded[quotes + 1])
        two = np.where(opens[quotes + 1] | opens[quotes + 2], 0, padded[quotes + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[quotes[short | long] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        after = after[after < len(points)]
        start[after[kind[after] == _LETTER]] = True
        return at[start]


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit codes: `slots` is one-to-one onto 0..n-1.

    Codes are dealt into small buckets; each bucket, largest first, gets the first seed that
    sends all its codes to free slots.
    """

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.seeds = np.zeros(self.size // 3 + 1, np.uint64)
        bucket = (codes % np.uint64(len(self.seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        stops = np.cumsum(np.bincount(bucket, minlength=len(self.seeds)))
        free = np.ones(self.size, bool)
        sizes = np.diff(stops, prepend=0)
        for b in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]:
            own, seed, tries = codes[order[stops[b] - sizes[b] : stops[b]]], 0, 16
            while True:
                seeds = np.arange(seed, seed + tries, dtype=np.uint64)[:, None]
                slots = np.sort(self._place(own[None, :], seeds), axis=1)
                good = free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if good.any():
                    first = int(np.argmax(good))
                    free[slots[first]] = False
                    self.seeds[b] = seed + first
                    break
                seed, tries = seed + tries, min(tries * 4, 1 << 14)

    def _place(self, codes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mixed(codes + seeds * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def slots(self, codes: np.ndarray) -> np.ndarray:
        return self._place(codes, self.seeds[(codes % np.uint64(len(self.seeds))).astype(np.int64)])


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: joins the adjacent pair of lowest rank until no pair is known."""
    n, known = len(piece), ranks.get
    end = list(range(1, n + 1))  # of the part that starts here; 0: joined to the part on its left
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := known(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = end[left]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of its two parts has changed since
        end[left], end[middle] = stop, 0
        if stop < n:
            before[stop] = left
            if (rank := known(piece[left : end[stop]])) is not None:
                heapq.heappush(heap, (rank, left, end[stop]))
        if (start := before[left]) >= 0 and (rank := known(piece[start:stop])) is not None:
            heapq.heappush(heap, (rank, start, stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


def _joined(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pieces as one byte array, and the bounds between them."""
    bounds = np.cumsum([0, *map(len, pieces)])
    return np.frombuffer(b"".join(pieces), np.uint8), bounds


class BytePairCoder:
    """Encodes texts to ids, and ids back to bytes, by the ranks of a `.tiktoken` file."""

    def __init__(self, lines: Iterable[bytes]):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        by_rank = sorted(self.ranks, key=self.ranks.__getitem__)
        self.rank_row = np.full(max(self.ranks.values()) + 1, -1)
        self.rank_row[[self.ranks[token] for token in by_rank]] = np.arange(len(by_rank))
        self.token_bytes, self.token_bounds = _joined(by_rank)
        codes = span_hashes(self.token_bytes, self.token_bounds[:-1], self.token_bounds[1:])
        self.whole = PerfectHash(codes)
        slots = self.whole.slots(codes)
        self.slot_code, self.slot_rank = np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.uint32)
        self.slot_code[slots], self.slot_rank[slots] = codes, [self.ranks[token] for token in by_rank]
        self.split = PreTokenizer()
        self.ids_of = RememberedIds(self._new_ids)

    def _new_ids(self, codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-tokens: by the perfect hash if they are whole entries, by merging if not."""
        slots = self.whole.slots(codes)
        whole = self.slot_code[slots] == codes
        merged = [merge_bytes(data[s:e].tobytes(), self.ranks) for s, e in zip(starts[~whole].tolist(), ends[~whole].tolist())]
        count = np.ones(len(codes), np.int64)
        count[~whole] = [len(ids) for ids in merged]
        is_whole = np.repeat(whole, count)
        ids = np.zeros(len(is_whole), np.uint32)
        ids[is_whole] = self.slot_rank[slots[whole]]
        ids[~is_whole] = [i for piece in merged for i in piece]
        return count, ids

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk, one after the other, and the bounds between the texts' ids."""
        starts = self.split.starts(data, bounds) if len(data) else np.zeros(0, np.int64)
        ids, between = self.ids_of(data, starts, np.append(starts[1:], len(data))[: len(starts)])
        return ids, between[np.searchsorted(starts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids, and the bounds between the texts whose ids lie between `bounds`."""
        rows = self.rank_row[ids]
        first = self.token_bounds[rows]
        count = self.token_bounds[rows + 1] - first
        return gathered(self.token_bytes, first, count), np.concatenate([[0], np.cumsum(count)])[bounds]


_coders: dict[str, BytePairCoder] = {}


def _coder(name: str) -> BytePairCoder:
    """The coder of a rank file sent to the executors, built once in each worker."""
    if name not in _coders:
        with open(SparkFiles.get(name), "rb") as lines:
            _coders[name] = BytePairCoder(lines)
    return _coders[name]


def _digests(data: np.ndarray, bounds: np.ndarray) -> list[str]:
    return [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def encode_texts(texts: DataFrame, rank_file: str, *, with_ids: bool = True) -> DataFrame:
    """Encode each (doc_id, text) and decode the ids again.

    Returns doc_id, n_tokens, ids (array<int>, left out unless `with_ids`), ids_sha256 over the
    ids as little-endian unsigned 32-bit integers, and decoded_sha256 over the decoded bytes.
    A NULL text counts as empty: no ids, and digests of nothing. Rows are taken as they come:
    repeated rows and NULL ids stay, other columns are ignored, and an empty table gives no rows.
    Memory holds one chunk of texts, or one text if that is longer.
    """
    texts.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name)
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                ids, between = coder.encode(data, bounds)
                columns = {
                    "doc_id": batch.column("doc_id").slice(row, len(bounds) - 1),
                    "n_tokens": pa.array(np.diff(between), pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(between.astype("i4"), ids.astype("i4"))
                columns["ids_sha256"] = pa.array(_digests(ids.astype("<u4"), between), pa.string())
                columns["decoded_sha256"] = pa.array(_digests(*coder.decode(ids, between)), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    ids = "ids array<int>, " if with_ids else ""
    return texts.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, n_tokens long, {ids}ids_sha256 string, decoded_sha256 string"
    )


def encode_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary.

    `tokenizer_dir` holds the rank file and defaults to the environment's TOKENIZER_DIR.
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file, with_ids=False)
