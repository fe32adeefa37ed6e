"""Packing of tokenized texts into sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of texts) and tokens that bear
loss. A task keeps a pool of pieces and fills one sequence at a time: among the pieces that fit,
the one with the largest dot product between its demands and the room left goes in. When none
fits, a longer piece is cut to fill the rest. A sequence that can't be filled is cut to a power
of two in length, so it needs no padding. Tasks pack on their own: no rows move between them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.remembered import RememberedIds
from relnorm.llm.spans import text_chunks, word_spans

TOKENIZER_FILE = "word_bpe_49k.json"
#: The id that ends each text.
END_ID = 2
#: Pieces that a task chooses from at a time.
POOL = 2048


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class Packer:
    """Places texts, given as lengths, into sequences; yields (text, start, length, sequence, offset)."""

    def __init__(self, limits: Limits = Limits()):
        self.limits = limits
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.text = np.zeros(0, np.int64)
        self.start, self.length = self.text.copy(), self.text.copy()
        self.trained = np.zeros(0, bool)
        self.sequences = 0

    def add(self, texts: np.ndarray, lengths: np.ndarray, trained: np.ndarray) -> None:
        """Put texts into the pool; `trained` says whose tokens bear loss."""
        self.text = np.concatenate([self.text, texts])
        self.start = np.concatenate([self.start, np.zeros(len(texts), np.int64)])
        self.length = np.concatenate([self.length, lengths])
        self.trained = np.concatenate([self.trained, trained])

    def _fill(self) -> list[tuple[int, int]]:
        """Pool rows and lengths that make up the next sequence."""
        left, chosen = self.room.copy(), []
        free = self.length > 0
        whole = np.where(self.trained, min(self.limits.tokens, self.limits.loss_tokens), self.limits.tokens)
        piece = np.minimum(self.length, whole)  # a longer text fills a sequence at a time
        while left[0] >= 1 and left[1] >= 1 and free.any():
            fits = free & (piece <= left[0]) & (~self.trained | (piece <= left[2]))
            if fits.any():
                demand = piece * (left[0] / self.room[0] ** 2 + self.trained * left[2] / self.room[2] ** 2)
                row = int(np.argmax(np.where(fits, demand + left[1] / self.room[1] ** 2, -1)))
                take = int(piece[row])
            else:  # cut the longest piece to fill the rest
                most = np.where(self.trained, min(left[0], left[2]), left[0])
                row = int(np.argmax(np.where(free, np.minimum(most, piece), -1)))
                take = int(min(most[row], piece[row]))
                if take < 1:
                    break
            free[row] = False
            left -= (take, 1, take * self.trained[row])
            chosen.append((row, take))
        used = sum(take for _, take in chosen)
        if used < self.limits.tokens:  # shorten to a power of two; the rest stays in the pool
            target = 1 << (used.bit_length() - 1)
            while used > target:
                row, take = chosen.pop()
                used -= take
                if used < target:
                    chosen.append((row, target - used))
                    used = target
        return chosen

    def pack(self, keep: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        """Fill sequences until at most `keep` pieces are left in the pool."""
        while len(self.length) > keep:
            offset = 0
            for row, take in self._fill():
                yield int(self.text[row]), int(self.start[row]), take, self.sequences, offset
                offset += take
                self.start[row] += take
                self.length[row] -= take
            self.sequences += 1
            rest = self.length > 0
            self.text, self.start, self.length, self.trained = (x[rest] for x in (self.text, self.start, self.length, self.trained))


def _word_encoder(path: str) -> RememberedIds:
    """Ids of words by a tokenizer that never joins text across white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def encode(codes, data, starts, ends):
        words = [data[s:e].tobytes().decode() for s, e in zip(starts.tolist(), ends.tolist())]
        ids = [found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([len(x) for x in ids], np.int64), np.array([i for x in ids for i in x], np.uint32)

    return RememberedIds(encode)


_encoders: dict[str, RememberedIds] = {}


def _encoder(name: str) -> RememberedIds:
    if name not in _encoders:
        _encoders[name] = _word_encoder(SparkFiles.get(name))
    return _encoders[name]


def pack_texts(
    texts: DataFrame, tokenizer_file: str, *, limits: Limits = Limits(), trained: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Tokenize each (doc_id, text), end it with `END_ID`, and pack all ids into sequences.

    `trained` names a boolean column that says whose tokens bear loss (NULL: not); without it
    all do. Returns one row per piece: doc_id, start (ids of its text before it), length, ids
    (array<int>, left out unless `with_ids`), ids_crc32 over the ids as little-endian unsigned
    32-bit integers, doc_tokens, sequence_id, and offset in the sequence. Each id lies in exactly
    one piece. A sequence's length is the token limit or a power of two. A NULL text is empty
    and still gets its end id; repeated rows and NULL ids are packed like others; an empty table
    gives no rows. Memory holds the ids of `POOL` texts and one chunk.
    """
    texts.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    ids_column = "ids array<int>, " if with_ids else ""
    loss = F.coalesce(F.col(trained), F.lit(False)) if trained else F.lit(True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(name), Packer(limits)
        first_sequence = TaskContext.get().partitionId() << 32
        held: dict[int, list] = {}  # by text number: doc_id, ids, ids not yet placed
        number, doc_type = 0, None

        def rows(keep: int) -> Iterator[pa.RecordBatch]:
            pieces = []
            for text, start, length, sequence, offset in packer.pack(keep):
                own = held[text]
                ids = own[1][start : start + length]
                pieces.append((own[0], start, length, ids, zlib.crc32(ids.tobytes()), len(own[1]), first_sequence + sequence, offset))
                own[2] -= length
                if not own[2]:
                    del held[text]
            if pieces:
                docs, starts, lengths, ids, sums, totals, sequences, offsets = zip(*pieces)
                columns = {"doc_id": pa.array(docs, doc_type), "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([x.astype("i4") for x in ids], pa.list_(pa.int32()))
                numbers = {"ids_crc32": sums, "doc_tokens": totals, "sequence_id": sequences, "offset": offsets}
                yield pa.RecordBatch.from_pydict(columns | {k: pa.array(v, pa.int64()) for k, v in numbers.items()})

        for batch in batches:
            doc_type = batch.column("doc_id").type
            for row, data, bounds in text_chunks(batch.column("text")):
                starts, ends, text_of = word_spans(data, bounds)
                ids, between = encoder(data, starts, ends)
                edges = between[np.searchsorted(text_of, np.arange(len(bounds)))]
                count = len(bounds) - 1
                docs = batch.column("doc_id").slice(row, count).to_pylist()
                for i in range(count):
                    own = np.append(ids[edges[i] : edges[i + 1]], END_ID).astype("<u4")
                    held[number + i] = [docs[i], own, len(own)]
                bears = batch.column("loss").slice(row, count).to_numpy(zero_copy_only=False).astype(bool)
                packer.add(np.arange(number, number + count), np.diff(edges) + 1, bears)
                number += count
                yield from rows(POOL)
        yield from rows(0)

    return texts.select("doc_id", "text", loss.alias("loss")).mapInArrow(
        run,
        f"doc_id {doc_id}, start long, length long, {ids_column}ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of 4096 tokens.

    `tokenizer_dir` holds the tokenizer's file and defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, with_ids=False)
