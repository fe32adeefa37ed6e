"""Similarity join of texts on their sets of word shingles, exact at a Jaccard similarity of 0.75.

The join is aware of set sizes. A small set enumerates the subsets that a partner of each
possible size must share with it: two small sets are similar exactly if one of these subsets is
the same. Large sets go into inverted lists under their rarest shingles, as many as a similar
set can't all lack; the lists are scanned for candidates, which are then compared whole. The
boundary between small and large is where the estimated work is least.

A pair of candidates is first compared by parity sketches: bits, at least one for each shingle,
that tell whether an odd number of a set's shingles fall on each. Sets differ in at least as many
shingles as their sketches in bits, which rules out most pairs before whole sets are read.

Texts with the same set are one set throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.candidates import is_marked, link_lists, marked_ids, shared_lists
from relnorm.llm.spans import lower_ascii, mixed, running_sums, span_hashes, text_chunks, word_spans
from relnorm.session import materialize

WORDS = 5
#: Shingles that go last in the order of rarity, by how often they occur; the order affects speed only.
COMMON = 1 << 20
#: Least bits of a parity sketch; sets of more shingles have longer ones, by powers of two.
SKETCH_BITS = 1024
#: Most bits of the sketch that goes with each entry of a list; longer ones are folded.
LIST_BITS = 4096
#: Shingles that a task counts at once.
COUNTED = 3_000_000
#: Largest size that may count as small.
SMALL_LIMIT = 14
#: Work for an entry of an inverted list, against an enumerated subset.
ENTRY_COST = 4
_INDEXED, _PROBE, _SUBSET, _MIXED = range(4)
_FACTORS = mixed(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)


def shared_least(a: int, b: int) -> int:
    """Shingles that sets of sizes a and b share at least if 100 * intersection >= 75 * union."""
    return -(-3 * (a + b) // 7)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of each distinct shingle, ordered by both.

    A text of fewer than five words has its whole sequence as one shingle.
    """
    data = lower_ascii(data)
    starts, ends, text = word_spans(data, bounds)
    words = span_hashes(data, starts, ends)
    last = len(words) - WORDS + 1
    codes, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if last > 0:
        whole = text[:last] == text[WORDS - 1 :]
        codes = sum(words[k : last + k] * _FACTORS[k] for k in range(WORDS))[whole]
        owner = text[:last][whole]
    count = np.bincount(text, minlength=len(bounds) - 1)
    short = np.flatnonzero((count > 0) & (count < WORDS))
    if len(short):
        first = np.searchsorted(text, short)
        place = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
        parts = running_sums(words * _FACTORS[np.minimum(place, WORDS - 1)])
        codes = np.concatenate([codes, (parts[first + count[short]] - parts[first]) ^ count[short].astype(np.uint64)])
        owner = np.concatenate([owner, short])
    codes = mixed(codes)
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], codes[new]


class _Sets:
    """The shingle sets of a chunk: sizes, and an id that texts share if their sets are equal."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.owner, self.codes = shingle_sets(data, bounds)
        self.size = np.bincount(self.owner, minlength=len(bounds) - 1)
        self.first = np.cumsum(self.size) - self.size
        sums = running_sums(mixed(self.codes + np.uint64(1)))
        self.id = mixed(sums[self.first + self.size] - sums[self.first] + self.size.astype(np.uint64)).astype(np.int64)

    def sketches(self) -> pa.ListArray:
        """The parity sketch of each text as 64-bit integers: a power of two of bits, `SKETCH_BITS` at least."""
        bits = np.maximum(1 << np.ceil(np.log2(np.maximum(self.size, 1))).astype(np.int64), SKETCH_BITS)
        stops = np.concatenate([[0], np.cumsum(bits)])
        spot = stops[self.owner] + (self.codes & (bits - 1).astype(np.uint64)[self.owner]).astype(np.int64)
        odd = np.bincount(spot, minlength=stops[-1]) & 1
        return pa.ListArray.from_arrays((stops // 64).astype(np.int32), pa.array(np.packbits(odd.astype(bool)).view(np.int64)))

    def only(self, texts: np.ndarray) -> np.ndarray:
        """Which shingles belong to the texts marked."""
        return texts[self.owner]


def _over_texts(
    documents: DataFrame, work: Callable[..., Iterator[dict]], schema: str, *columns: str, last: Callable[[dict], Iterator[dict]] | None = None
) -> DataFrame:
    """Run `work(sets, batch, state)` on each chunk of texts, and `last(state)` at a task's end.

    Both yield columns of result rows; `state` is the task's own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                for found in work(_Sets(data, bounds), batch.slice(row, len(bounds) - 1), state):
                    yield pa.RecordBatch.from_pydict(found)
        if last:
            for found in last(state):
                yield pa.RecordBatch.from_pydict(found)

    return documents.select("text", *columns).mapInArrow(run, schema)


def _unseen(sets: _Sets, state: dict) -> np.ndarray:
    """Marks the first text of each non-empty set that this task has not met before."""
    seen = state.setdefault("seen", set())
    new = np.zeros(len(sets.id), bool)
    for i in np.flatnonzero(sets.size).tolist():
        if (code := int(sets.id[i])) not in seen:
            seen.add(code)
            new[i] = True
    return new


def _common_shingles(documents: DataFrame) -> np.ndarray:
    """Codes of the most frequent shingles, most frequent last: at most `COMMON`."""

    def counts(state):
        codes, times = np.unique(np.concatenate(state.pop("codes", [np.zeros(0, np.uint64)])), return_counts=True)
        often = times > 1
        yield {"code": pa.array(codes[often].astype(np.int64)), "n": pa.array(times[often].astype(np.int64))}

    def gather(sets, batch, state):
        held = state.setdefault("codes", [])
        held.append(sets.codes[sets.only(_unseen(sets, state))])
        if sum(map(len, held)) > COUNTED:
            yield from counts(state)

    counted = _over_texts(documents, gather, "code long, n long", last=counts).groupBy("code").agg(F.sum("n").alias("n"))
    # As an Arrow table the rows are sorted in a task and arrive packed, not as a million row objects.
    top = counted.orderBy(F.desc("n"), "code").limit(COMMON).select("code").toArrow()
    return top["code"].to_numpy().astype(np.uint64)[::-1]


def small_boundary(sizes: dict[int, int]) -> int:
    """The largest size that counts as small, given how many sets there are of each size."""

    def cost(limit: int) -> int:
        subsets = sum(n * sum(comb(size, shared_least(size, other)) for other in _partners(size, limit)) for size, n in sizes.items() if size <= limit)
        entries = sum(n * (size - (3 * size + 3) // 4 + 1) for size, n in sizes.items() if size * 4 // 3 > limit)
        return subsets + ENTRY_COST * entries

    return min(range(SMALL_LIMIT + 1), key=cost)


def _partners(size: int, limit: int) -> range:
    """Sizes of small sets that can be similar to a set of this size."""
    return range(-(-3 * size // 4), min(size * 4 // 3, limit) + 1)


def _keys(documents: DataFrame, common: np.ndarray, limit: int) -> DataFrame:
    """(key, role, n, id): the subsets of small sets and the rarest shingles of the others."""
    order = np.argsort(common)
    shared = documents.sparkSession.sparkContext.broadcast((common[order], (order + 1).astype(np.int32)))

    def keys(sets, batch, state):
        new = _unseen(sets, state)
        for size in range(1, limit + 1):
            texts = np.flatnonzero(new & (sets.size == size))
            if not len(texts):
                continue
            own = sets.codes[sets.first[texts][:, None] + np.arange(size)]
            for other in _partners(size, limit):
                chosen = np.array(list(combinations(range(size), shared_least(size, other))))
                salt = np.uint64(min(size, other) * 1000 + max(size, other))
                subsets = mixed(mixed(own)[:, chosen].sum(axis=2, dtype=np.uint64) ^ salt)
                yield _rows(subsets.ravel(), _SUBSET if size == other else _MIXED, size, np.repeat(sets.id[texts], len(chosen)))
        codes, ranks = shared.value
        listed = sets.only(new & (sets.size * 4 // 3 > limit))
        own, owner = sets.codes[listed], sets.owner[listed]
        at = np.minimum(np.searchsorted(codes, own), max(len(codes) - 1, 0))
        rank = np.where(codes[at] == own, ranks[at], 0) if len(codes) else np.zeros(len(own), np.int64)
        own = own[np.lexsort((own, rank, owner))]
        place = np.arange(len(own)) - np.searchsorted(owner, owner)
        size = sets.size[owner]
        taken = place <= size - (3 * size + 3) // 4
        role = np.where(place <= size - (6 * size + 6) // 7, _INDEXED, _PROBE)
        yield _rows(own[taken], role[taken], size[taken], sets.id[owner[taken]])

    def _rows(key, role, size, ids):
        whole = lambda x, kind: pa.array(np.broadcast_to(x, len(key)).astype(kind))
        return {"key": pa.array(key.astype(np.int64)), "role": whole(role, np.int8), "n": whole(size, np.int32), "id": pa.array(ids)}

    return _over_texts(documents, keys, "key long, role byte, n int, id long")


def _sketches_allow(differing: Column) -> Column:
    """Whether sets `one` and `other` may link, by their sizes and the bits in which their sketches differ."""
    alike = (3 * F.col("one.n") <= 4 * F.col("other.n")) & (3 * F.col("other.n") <= 4 * F.col("one.n"))
    return alike & (7 * differing <= F.col("one.n") + F.col("other.n"))


def _folded(sketch: str, most: int) -> Column:
    """The column `sketch`, or what it would be with `most` bits if it has more."""
    size = F.lit(most // 64)
    every = lambda i: F.sequence(i, F.size(sketch), size)
    fold = lambda i: F.aggregate(every(i), F.lit(0).cast("long"), lambda x, at: x.bitwiseXOR(F.element_at(sketch, at)))
    return F.when(F.size(sketch) <= size, F.col(sketch)).otherwise(F.transform(F.sequence(F.lit(1), size), fold))


def _difference() -> Column:
    """Bits in which the sketches of `one` and `other` differ, the longer one folded to the other's length.

    Of sets that may link, no sketch is longer than twice the other.
    """
    one, other = F.col("one.sketch"), F.col("other.sketch")
    size = F.least(F.size(one), F.size(other))
    both = lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    folded = lambda a: F.when(F.size(a) > size, both(F.slice(a, 1, size), F.slice(a, size + 1, size))).otherwise(a)
    return F.aggregate(both(folded(one), folded(other)), F.lit(0), lambda total, x: total + F.bit_count(x))


def _screened(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs (node, to) of set ids that their parity sketches don't rule out."""
    one, other = sketches.alias("one"), sketches.alias("other")
    both = pairs.join(one, F.col("node") == F.col("one.id")).join(other, F.col("to") == F.col("other.id"))
    return both.where(_sketches_allow(_difference())).select("node", "to")


def _similar(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs (node, to) of set ids whose sets are similar enough."""
    pairs = materialize(pairs)
    bits = documents.sparkSession.sparkContext.broadcast(marked_ids(pairs.select(F.explode(F.array("node", "to")).alias("id"))))

    def marked(sets, batch, state):
        sets.size = np.where(is_marked(bits.value, sets.id), sets.size, 0)
        new = _unseen(sets, state)
        stops = np.concatenate([[0], np.cumsum(sets.size[new])]).astype(np.int32)
        codes = pa.array(sets.codes[sets.only(new)].astype(np.int64))
        yield {"id": pa.array(sets.id[new]), "codes": pa.ListArray.from_arrays(stops, codes)}

    sets = _over_texts(documents, marked, "id long, codes array<long>").dropDuplicates(["id"])
    one = sets.select(F.col("id").alias("node"), F.col("codes").alias("one"))
    other = sets.select(F.col("id").alias("to"), F.col("codes").alias("other"))
    shared = F.size(F.array_intersect("one", "other"))
    enough = 175 * shared >= 75 * (F.size("one") + F.size("other"))
    return pairs.join(one, "node").join(other, "to").where(enough).select("node", "to")


def _links(documents: DataFrame, sketches: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Components (node, component) of the graph of similar sets."""
    lists = shared_lists(_keys(documents, _common_shingles(documents), small_boundary(sizes)))
    enumerated = lists.where((F.col("role") == _SUBSET) | (F.col("role") == _MIXED) & (F.col("least.n") < F.col("most.n")))
    exact = enumerated.select(F.col("id").alias("node"), F.col("least.id").alias("to")).where("node != to")
    return link_lists(
        lists.where(F.col("role") < _SUBSET),
        lambda pairs: _similar(documents, pairs),
        (F.col("one.role") == _INDEXED) & _sketches_allow(_difference()),
        known=exact,
        screen=lambda pairs: _screened(sketches, pairs),
        details=sketches.select("id", _folded("sketch", LIST_BITS).alias("sketch")),
    )


def group_similar(documents: DataFrame) -> DataFrame:
    """One row for each (doc_id, text): doc_id, n_shingles and component_id.

    Words are runs of characters other than space and U+0009 to U+000D, with A-Z in lower case; a
    set holds a text's distinct shingles of five words, or the whole sequence if it is shorter.
    Texts link at a Jaccard similarity of 0.75 or more, and component_id is the smallest doc_id
    that links lead to. Texts without words, NULL ones included, have no shingles and link with
    nothing, so component_id is their own doc_id. Repeated rows each give a row; a NULL doc_id takes part and
    names a component only if it has no other id; an empty table gives no rows.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def sizes_of(sets, batch, state):
        yield {
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sets.size), "id": pa.array(sets.id),
            "sketch": sets.sketches(),
        }

    schema = f"doc_id {doc_id}, n_shingles long, id long, sketch array<long>"
    texts = materialize(_over_texts(documents, sizes_of, schema, "doc_id"))
    sets = texts.where("n_shingles > 0").groupBy("id").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    sets = materialize(sets)
    small = sets.groupBy(F.least("n", F.lit(2 * SMALL_LIMIT)).alias("n")).count()
    groups = _links(documents, sets.select("id", "n", "sketch"), {row["n"]: row["count"] for row in small.collect()})
    grouped = sets.join(groups, sets["id"] == groups["node"], "left").select("id", "least", F.coalesce("component", "id").alias("group"))
    named = grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("id", "component_id")
    alone = texts.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return texts.where("n_shingles > 0").join(named, "id").select("doc_id", "n_shingles", "component_id").union(alone)


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_similar(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
