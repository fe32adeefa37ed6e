"""Document fingerprints: SimHash, with a search for all fingerprints within a Hamming radius.

The terms of a text are its words and pairs of words. Each term's hash votes on every bit of the
fingerprint with the term's weight; the sign of the sum decides. Texts that share most of their
weight differ in few bits. To find close fingerprints, each is cut into blocks. Two that differ in
few bits differ in very few of some block, so a table for every block, keyed by the block's bits,
is looked up under all values close to the block's own; that holds all pairs worth comparing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.spans import lower_ascii, mixed, span_hashes, text_chunks, word_spans
from relnorm.session import materialize

BITS = 128
#: Bits in which fingerprints of near copies may differ. Texts that share three quarters of their
#: five-word shingles differ in 11 at the median and in 17 at the 95th percentile, others in 45 or more.
RADIUS = 17
#: Work for comparing two fingerprints, against moving one to its table.
PAIR_COST = 0.2
#: Long words are rarer than short ones, so a word weighs this power of its bytes.
LENGTH_POWER = 0.5
PAIR_WEIGHT = 1.0
QUERY_STEP = 50


def _weighted_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, code and weight of each distinct term, ordered by the first two."""
    data = lower_ascii(data)
    starts, ends, text = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    weight = np.minimum(ends - starts, 16).astype(np.float32) ** LENGTH_POWER
    joint = np.flatnonzero(text[1:] == text[:-1])
    codes = np.concatenate([words, mixed(words[joint] * np.uint64(3) + words[joint + 1])])
    owner = np.concatenate([text, text[joint]])
    weight = np.concatenate([weight, PAIR_WEIGHT * np.sqrt(weight[joint] * weight[joint + 1])])
    order = np.lexsort((codes, owner))
    codes, owner, weight = codes[order], owner[order], weight[order]
    if not len(codes):
        return owner, codes, weight
    new = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])]))
    times = np.diff(np.append(new, len(codes)))
    return owner[new], codes[new], weight[new] * (1 + np.log(times)).astype(np.float32)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text as a row of two 64-bit integers; zeros without words."""
    prints = np.zeros((len(texts), BITS // 8), np.uint8)
    for row, data, bounds in text_chunks(texts):
        owner, codes, weight = _weighted_terms(data, bounds)
        bits = np.stack([codes, mixed(codes + np.uint64(7))], axis=1).view(np.uint8)
        edges = np.searchsorted(owner, np.arange(len(bounds)))
        for i in np.flatnonzero(np.diff(edges)).tolist():
            own = slice(edges[i], edges[i + 1])
            votes = weight[own] @ np.unpackbits(bits[own], axis=1).astype(np.float32)
            prints[row + i] = np.packbits(votes > weight[own].sum() / 2)
    return prints.view(np.int64)


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated cosine of the texts' weighted terms, from 0 to 1, by the share of differing bits."""
    apart = np.bitwise_count((one ^ other).view(np.uint64)).sum(axis=1)
    return np.maximum(np.cos(np.pi * apart / BITS), 0)


def _with_next(documents: DataFrame) -> DataFrame:
    """Deal texts out by ranges of doc_id, each range also getting the document after its last.

    Adds `part`, the range, and `after`, which marks that extra document.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    ends = documents.agg(
        F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares).alias("cuts"), F.count_if(F.col("doc_id").isNull()).alias("nulls")
    ).first()
    cuts = np.unique(np.array([x for x in [ends.least, *(ends.cuts or [])] if x is not None], np.int64))
    if ends.nulls:  # documents without an id come first
        cuts = np.concatenate([[np.iinfo(np.int64).min], cuts[1:] if len(cuts) > 1 else cuts[:0]])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            part = np.searchsorted(cuts, ids, "right") - 1
            first = np.flatnonzero(cuts[part] == ids)
            rows = np.concatenate([np.arange(len(ids)), first])
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_pydict({
                "doc_id": taken.column("doc_id"), "text": taken.column("text"),
                "part": pa.array(np.concatenate([part, (part[first] - 1) % len(cuts)]), pa.int32()),
                "after": pa.array(np.arange(len(rows)) >= len(ids)),
            })

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    dealt = documents.select("doc_id", "text").mapInArrow(deal, f"doc_id {doc_id}, text string, part int, after boolean")
    return dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "after", "doc_id", "text")


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """Fingerprints of each (doc_id, text), of an edited text, and how alike they are.

    The edited text has its last quarter of code points replaced by as many from the start of
    the next text in ascending doc_id (after the last: the first). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited and near_next:
    likeness to the edited text's and to the next text's fingerprint. A NULL text counts as
    empty. Rows with equal ids are ordered by text, and rows without an id come first. An empty
    table gives no rows; a single text is its own next one. doc_id is an integer.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def compare(docs: list, texts: list[str], id_type: pa.DataType) -> pa.RecordBatch:
        """Rows for all texts but the last, which is only the next one of its neighbour."""
        cuts = [len(text) // 4 for text in texts]
        edited = [text[: len(text) - k] + after[:k] for text, after, k in zip(texts, texts[1:], cuts)]
        own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array(docs[:-1], id_type),
            "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
            "fingerprint": pa.array([row.tobytes().hex() for row in own[:-1]]),
            "edited_fingerprint": pa.array([row.tobytes().hex() for row in changed]),
            "near_edited": pa.array(likeness(own[:-1], changed)),
            "near_next": pa.array(likeness(own[:-1], own[1:])),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, texts, part, closed = [], [], None, False
        for batch in batches:
            id_type = batch.column("doc_id").type
            for row, _, bounds in text_chunks(batch.column("text")):
                for item in batch.slice(row, len(bounds) - 1).to_pylist():
                    if item["part"] != part:
                        docs, texts, part, closed = [], [], item["part"], False
                    if closed:  # further copies of the document after the range
                        continue
                    docs.append(item["doc_id"])
                    texts.append(item["text"] or "")
                    closed = item["after"]
                    if closed and len(texts) > 1:
                        yield compare(docs, texts, id_type)
                        docs, texts = [], []
                if len(texts) > 1:
                    yield compare(docs, texts, id_type)
                    docs, texts = docs[-1:], texts[-1:]

    schema = (
        f"doc_id {doc_id}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return _with_next(documents).mapInArrow(run, schema)


def _blocks(texts: int, queries: int, radius: int) -> int:
    """How many blocks make the search cheapest; the result is the same with any number."""

    def cost(blocks: int) -> float:
        width = BITS // blocks
        probes = queries * blocks * sum(comb(width, flips) for flips in range(radius // blocks + 1))
        return texts * blocks + probes + PAIR_COST * texts * probes / 2**width

    return min(range(3, 17), key=cost)


def _in_tables(prints: DataFrame, blocks: int, flips: int) -> DataFrame:
    """Each row once for every block and every value within `flips` bits of the block's.

    `prints` has `head` and `tail`, the halves of a fingerprint; `block` and `bits` are added.
    """
    edges = [i * BITS // blocks for i in range(blocks + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.stack([batch.column(half).to_numpy() for half in ("head", "tail")], axis=1).astype(">i8")
            digits = np.unpackbits(halves.view(np.uint8).reshape(len(batch), -1), axis=1)
            for block, (start, stop) in enumerate(zip(edges, edges[1:])):
                powers = 1 << np.arange(stop - start, dtype=np.int64)
                bits = digits[:, start:stop] @ powers
                for count in range(flips + 1):
                    for chosen in combinations(powers.tolist(), count):
                        columns = [*batch.columns, pa.array(np.full(len(batch), block, np.int32)), pa.array(bits ^ sum(chosen))]
                        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "block", "bits"])

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in prints.schema)
    return prints.mapInArrow(run, f"{kept}, block int, bits long")


def _apart(mask: int = (1 << BITS) - 1) -> Column:
    """Bits under the mask in which the fingerprints (head, tail) and (other_head, other_tail) differ."""
    head, tail = np.array([mask >> 64, mask & (1 << 64) - 1], np.uint64).astype(np.int64).tolist()
    differing = lambda half, bits: F.bit_count(F.col(half).bitwiseXOR(F.col(f"other_{half}")).bitwiseAND(F.lit(bits)))
    return differing("head", head) + differing("tail", tail)


def find_close(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint in `queries`, all texts of `prints` within the radius.

    Both have doc_id and fingerprint. Returns fingerprint, n_close (texts, itself included) and
    least_close (their smallest doc_id). Equal fingerprints are searched once.
    """
    half = lambda at: F.conv(F.substring("fingerprint", at, 16), 16, -10).cast("long")
    held = prints.groupBy(half(1).alias("head"), half(17).alias("tail")).agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    asked = queries.select(half(1).alias("head"), half(17).alias("tail")).distinct()
    blocks = _blocks(prints.count(), queries.count(), radius)
    flips = radius // blocks

    earlier = F.lit(False)  # a pair that is close in several blocks counts at the first
    for block in range(blocks - 1):
        start, stop = block * BITS // blocks, (block + 1) * BITS // blocks
        earlier |= (F.col("block") > block) & (_apart((1 << BITS - start) - (1 << BITS - stop)) <= flips)
    table = _in_tables(held, blocks, 0).withColumnsRenamed({"head": "other_head", "tail": "other_tail"})
    # Each query becomes hundreds of rows, but the planner sees only the few before that and would broadcast them all.
    close = _in_tables(asked, blocks, flips).join(table.hint("merge"), ["block", "bits"]).where((_apart() <= radius) & ~earlier)
    found = close.groupBy("head", "tail").agg(F.sum("n").alias("n_close"), F.min("least").alias("least_close"))
    digits = [F.lpad(F.lower(F.hex(part)), 16, "0") for part in ("head", "tail")]
    return found.select(F.concat(*digits).alias("fingerprint"), "n_close", "least_close")


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents; every fiftieth id is also searched for close ones.

    n_close and least_close are NULL for the documents that aren't searched for.
    """
    prints = materialize(fingerprint_texts(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    asked = F.col("doc_id") % QUERY_STEP == 0
    close = find_close(prints, prints.where(asked))
    found = prints.where(asked).join(close, "fingerprint").select(*prints.columns, "n_close", "least_close")
    rest = prints.where(~F.coalesce(asked, F.lit(False)))
    return found.unionByName(rest, allowMissingColumns=True)
