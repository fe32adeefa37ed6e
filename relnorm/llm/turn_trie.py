"""The prefix trie of conversations: what they share from their first turn on.

A conversation's path is the chain of its turns' codes. Equal paths are merged first. The rest is
dealt into shards by a prefix of the path: one turn, or more where too many paths begin alike.
A task packs the paths of a shard into a double-array trie over dense turn numbers: the children
of a node stand at BASE[node] + turn, where CHECK names the node. Walking all paths through it
gives each node's members; going back by CHECK adds up its subtree. Nodes above the shards belong
to several of them, so their figures are added up from those of the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.llm.groups import whole_groups
from relnorm.session import materialize

#: Paths that may begin alike in one shard, unless that is less than `SHARD_SHARE` of all.
SHARD_PATHS = 50_000
#: Keeps the prefixes that are split few enough for every task to know them.
SHARD_SHARE = 0.0001
#: Paths packed into one trie, if shards are smaller.
PACKED = 50_000
#: Width of the ranges of conv_id whose members are joined to one text before they are moved.
ID_RANGE = 1 << 16
#: Bytes of a turn's code: four for the length of its text, sixteen for the MD5 of role and text.
CODE = 20
_NO_MEMBERS = sha256(b"").hexdigest()


class DoubleArrayTrie:
    """A trie over non-negative numbers in two arrays; node 0 is the root."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1)
        self.check[0], self.end = 0, 1

    def _fits(self, slots: np.ndarray) -> bool:
        while slots[-1] >= len(self.check):
            self.base = np.concatenate([self.base, np.zeros_like(self.base)])
            self.check = np.concatenate([self.check, np.full_like(self.check, -1)])
        return bool((self.check[slots] < 0).all())

    def add(self, nodes: np.ndarray, turns: np.ndarray) -> None:
        """Give childless nodes their children; pairs (node, turn) may repeat."""
        nodes, turns = np.unique(np.stack([nodes, turns]), axis=1)
        first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
        for at, stop in zip(first.tolist(), [*first[1:].tolist(), len(nodes)]):
            own = turns[at:stop] - turns[at]
            free = np.flatnonzero(self.check[1 : self.end] < 0)[:8] + 1 if stop > at + 1 else ()
            slots = next((own + slot for slot in free if self._fits(own + slot)), own + self.end)
            self._fits(slots)
            self.base[nodes[at]], self.check[slots] = slots[0] - turns[at], nodes[at]
            self.end = max(self.end, int(slots[-1]) + 1)

    def follow(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node for a turn; -1 if it has none."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < self.end)
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)


def _shard_nodes(table: pa.Table) -> pa.RecordBatch:
    """The nodes that belong to the shards in `table`, from one trie over all of their paths."""
    paths = table["path"].combine_chunks().cast(pa.large_binary())
    bounds = np.frombuffer(paths.buffers()[1], np.int64)[paths.offset : paths.offset + len(paths) + 1] // CODE
    codes = np.frombuffer(paths.buffers()[2], f"V{CODE}")[bounds[0] : bounds[-1]]
    start, length = bounds[:-1] - bounds[0], np.diff(bounds)
    different, turns = np.unique(codes, return_inverse=True)
    chars = np.frombuffer(different.tobytes(), ">u4").reshape(-1, CODE // 4)[:, 0].astype(np.int64)
    members, ids, top = (table[c].to_numpy().astype(np.int64) for c in ("n_convs", "conv_id", "top"))

    trie, node = DoubleArrayTrie(), np.zeros(len(length), np.int64)
    levels = []  # nodes of each depth, with a path through each and their last turn
    for depth in range(int(length.max())):
        on = np.flatnonzero(length > depth)
        turn = turns[start[on] + depth]
        trie.add(node[on], turn)
        node[on] = trie.follow(node[on], turn)
        found, some = np.unique(node[on], return_index=True)
        levels.append((found, on[some], turn[some], on, node[on]))

    count, least, n_children, leaves, saved, ends = (np.zeros(trie.end, np.int64) for _ in range(6))
    least[:] = np.iinfo(np.int64).max
    ends[:] = -1
    ends[node] = np.arange(len(node))
    for found, some, turn, on, reached in reversed(levels):
        np.add.at(count, reached, members[on])
        np.minimum.at(least, reached, ids[on])
        leaves[found] += n_children[found] == 0
        saved[found] += (count[found] - 1) * chars[turn]
        above = trie.check[found]
        for total, part in ((n_children, 1), (leaves, leaves[found]), (saved, saved[found])):
            np.add.at(total, above, part)

    found, some = (np.concatenate(parts) for parts in list(zip(*levels))[:2])
    depth = np.repeat(np.arange(1, len(levels) + 1), [len(level[0]) for level in levels])
    own = depth >= top[some]
    found, some, depth = found[own], some[own], depth[own]
    highest = depth == top[some]
    prefixes = [path[: CODE * (d - 1)] if high else None for path, d, high in zip(paths.take(pa.array(some)).to_pylist(), depth.tolist(), highest.tolist())]
    digests = table["ends_sha256"].combine_chunks().take(pa.array(ends[found], mask=ends[found] < 0)).fill_null(_NO_MEMBERS)
    return pa.RecordBatch.from_pydict({
        "conv_id": least[found], "depth": depth, "parent_conv_id": pa.array(least[trie.check[found]], mask=highest), "n_convs": count[found],
        "n_children": n_children[found], "n_leaves": leaves[found], "saved_tokens": saved[found], "ends_sha256": digests,
        "above": pa.array(prefixes, pa.binary()),
    })


def _paths(conversations: DataFrame) -> DataFrame:
    """Each different path with its members: how many, the smallest, and the digest of all."""
    text, role = (lambda turn, c=c: F.coalesce(turn[c], F.lit("")) for c in ("text", "role"))
    code = lambda turn: F.concat(
        F.lpad(F.hex(F.length(text(turn))), 8, "0"), F.md5(F.concat_ws(":", F.length(role(turn)), role(turn), text(turn)).cast("binary"))
    )
    path = F.unhex(F.array_join(F.transform(F.coalesce("turns", F.array()), code), ""))
    coded = conversations.where("conv_id IS NOT NULL").select("conv_id", path.alias("path"))
    part = coded.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("part")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest, count, first = None, sha256(), 0, 0
        for batch in batches:
            done = []
            for own, n, least, ids in zip(*(batch.column(c).to_pylist() for c in ("path", "n", "least", "ids"))):
                if own == path:
                    digest.update(b",")
                    count += n
                else:
                    if path is not None:
                        done.append((path, count, first, digest.hexdigest()))
                    path, digest, count, first = own, sha256(), n, least
                digest.update(ids.encode())
            yield rows(done)
        if path is not None:
            yield rows([(path, count, first, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = {"path": pa.binary(), "n_convs": pa.int64(), "conv_id": pa.int64(), "ends_sha256": pa.string()}
        columns = zip(*done) if done else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], list(kinds))

    ordered = part.repartition("path").sortWithinPartitions("path", "part")
    return ordered.mapInArrow(merge, "path binary, n_convs long, conv_id long, ends_sha256 string")


def _prefix(path: str, turns: Column | str) -> Column:
    """The first `turns` turns of a path."""
    return F.expr(f"substring({path}, 1, {CODE} * ({turns}))")


def _with_shards(paths: DataFrame, shard_paths: int) -> DataFrame:
    """Paths with `top`, the turns of the prefix that names their shard.

    A prefix of too many paths is split by one turn more, again and again. A path that ends at
    such a prefix has fewer turns than its `top`.
    """
    most = max(shard_paths, int(paths.count() * SHARD_SHARE))
    paths, top = paths.withColumn("top", F.lit(1)), 1
    while True:
        open_paths = paths.where((F.col("top") == top) & (F.length("path") >= CODE * top))
        begun = open_paths.groupBy(_prefix("path", f"{top}").alias("begin")).count()
        begun = materialize(begun.where(F.col("count") > most).select("begin"))
        if begun.isEmpty():
            return paths
        # At most one prefix for each `most` paths, so 1 / SHARD_SHARE of them.
        match = (F.col("top") == top) & (_prefix("path", f"{top}") == F.col("begin"))
        paths = materialize(paths.join(F.broadcast(begun), match, "left").withColumn("top", F.col("top") + F.col("begin").isNotNull().cast("int")).drop("begin"))
        top += 1


def _upper_nodes(nodes: DataFrame, ended: DataFrame) -> DataFrame:
    """Nodes above the shards, from the shards' highest nodes and the paths that end above them."""
    sums = {"n_convs": F.sum, "conv_id": F.min, "n_leaves": F.sum, "saved_tokens": F.sum}
    parts = nodes.where("above IS NOT NULL").select("above", *sums, F.lit(1).alias("n_children"), F.lit(None).cast("string").alias("ends_sha256"))
    parts = parts.union(ended.select("path", "n_convs", "conv_id", F.lit(0), F.lit(0), F.lit(0), "ends_sha256"))
    total = [work(c).alias(c) for c, work in sums.items()]
    direct = parts.groupBy("above").agg(*total, F.sum("n_children").alias("n_children"), F.max("ends_sha256").alias("ends_sha256"))

    def up(rows: DataFrame, *columns) -> DataFrame:
        """Rows for the node itself and for each one above it."""
        every = F.explode(F.expr(f"sequence(0, cast(length(above) / {CODE} as int))"))
        return rows.withColumn("depth", every).select(_prefix("above", "depth").alias("node"), "depth", (F.col("depth") * CODE == F.length("above")).alias("own"), *columns)

    own = lambda c: F.when(F.col("own"), F.col(c))
    upper = up(direct, *sums, "n_children", "ends_sha256").groupBy("node", "depth").agg(
        *total, F.coalesce(F.sum(own("n_children")), F.lit(0)).alias("n_children"), F.coalesce(F.max(own("ends_sha256")), F.lit(_NO_MEMBERS)).alias("ends_sha256")
    )
    upper = materialize(upper)
    chars = F.coalesce(F.conv(F.hex(F.expr(f"substring(node, length(node) - {CODE - 1}, 4)")), 16, 10).cast("long"), F.lit(0))
    chars = F.when(F.col("depth") > 0, chars).otherwise(0)
    shared = up(upper.select(F.col("node").alias("above"), ((F.col("n_convs") - 1) * chars).alias("more")), "more").groupBy("node").agg(F.sum("more").alias("more"))
    below = upper.where("depth > 0").groupBy(_prefix("node", "depth - 1").alias("node")).agg(F.count("*").alias("below"))
    upper = upper.join(shared, "node").join(below, "node", "left")
    return materialize(upper.select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", (F.col("n_children") + F.coalesce("below", F.lit(0))).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + F.col("more")).alias("saved_tokens"), "ends_sha256",
    ))


def prefix_nodes(conversations: DataFrame, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """One row for each different beginning of the conversations (conv_id, turns), the empty one included.

    `turns` is an array of (role, text) in order. Conversations that begin so are the node's
    members. Columns: conv_id (the smallest member), depth (turns), parent_conv_id (that of the
    beginning one turn shorter), n_convs (members), n_children, n_leaves (beginnings in its subtree
    that nothing follows), saved_tokens (characters that needn't be stored again, summed over the
    subtree) and ends_sha256 (digest of the members without further turns: their ids, ascending).

    A NULL role or text is empty, NULL turns are none, and rows without a conv_id are left out. Rows that
    repeat a conv_id count each. An empty table gives no rows. A conversation must fit into a task.
    """
    paths = _with_shards(materialize(_paths(conversations)), shard_paths)
    above = F.length("path") < CODE * F.col("top")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard", PACKED):
            yield _shard_nodes(table)

    shards = paths.where(~above).withColumn("shard", _prefix("path", "top")).repartition("shard").sortWithinPartitions("shard")
    figures = "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    nodes = materialize(shards.mapInArrow(pack, f"conv_id long, depth long, parent_conv_id long, {figures}, above binary"))
    upper = _upper_nodes(nodes, paths.where(above))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # Few nodes lie above the shards: see SHARD_SHARE.
    parents = F.broadcast(upper.select(F.col("node").alias("above"), F.col("conv_id").alias("parent")))
    inner = nodes.join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
    outer = upper.withColumn("above", F.when(F.col("depth") > 0, _prefix("node", "depth - 1"))).join(parents, "above", "left")
    return inner.select(*columns).union(outer.withColumn("parent_conv_id", F.col("parent")).select(*columns))
