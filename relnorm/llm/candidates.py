"""From lists of things that might be alike to groups of things that are.

An entry (key, id, n, role) says that the thing `id`, of size `n`, stands in the list `key`. Two
things are compared only if they share a list. Each thing is first compared with the hubs of its
lists: the things that most tasks found there, as the original of many copies is. Things that hang together
afterwards need no further comparison, so a large group of near copies costs about as much as its
size, not its square. All pairs that are still apart are compared then, so no link between groups
is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relnorm.llm.components import connected_components, with_links
from relnorm.session import materialize

#: Most bits that mark ids to read again; if most are set, more than needed are read.
FILTER_BITS = 1 << 26
#: Bits for each id marked, if there are few.
BITS_EACH = 64


def marked_ids(ids: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each `id` (long), of a power of two of bits.

    Every task gets a copy, so it is folded as long as few bits are set.
    """
    spot = F.pmod("id", F.lit(FILTER_BITS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(spot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():  # FILTER_BITS / 32768 rows of 4 KB at most
        at = (row.bucket - 1) * 4096
        bits[at : at + 4096] |= np.frombuffer(row.bits, np.uint8)
    held = int(np.bitwise_count(bits).sum())
    while len(bits) > 1 and 4 * len(bits) >= BITS_EACH * held:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def is_marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids have their bit set; a few others may share it."""
    spot = ids % (8 * len(bits))
    return (bits[spot >> 3] >> (spot & 7).astype(np.uint8) & 1).astype(bool)


def shared_lists(entries: DataFrame) -> DataFrame:
    """Entries of lists that hold two things or more, with the `least` and `most` (n, id) of each.

    Copies share many lists, most of them with nothing else in it. Of lists with the same entries
    one stays, since the others lead to the same pairs.
    """
    entries = entries.where("key IS NOT NULL").repartition("key")
    member, code = F.struct("n", "id"), F.xxhash64("id", "role")
    # Sums of 32 bits each, which don't overflow; entries that several tasks found count each time.
    sums = F.sum(F.shiftright(code, 32)).alias("high"), F.sum(code.bitwiseAND(0xFFFFFFFF)).alias("low")
    ends = entries.groupBy("key").agg(F.min(member).alias("least"), F.max(member).alias("most"), *sums)
    first = ends.where("least.id != most.id").groupBy("high", "low", "least", "most").agg(F.min("key").alias("key"))
    # Both sides need the same columns and no NULL keys, so the entries are made and moved once.
    return materialize(entries.join(first.select("key", "least", "most"), "key"))


def link_lists(
    lists: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    may_pair: Column,
    known: DataFrame | None = None,
    screen: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    hubs_each: int | None = 1,
    link_rest: Callable[[DataFrame], DataFrame] | None = None,
    details: DataFrame | None = None,
) -> DataFrame:
    """(node, component) of all things in `lists` that link to another.

    `similar` takes pairs (node, to) and returns those that link; `screen` is a cheaper test that
    keeps all of these. `hubs_each` limits the hubs that a thing is compared with at first, where
    comparing is costly (None: all). `may_pair` says which entries
    `one` and `other` of a list, in ascending order of (n, id), can be alike; a pair that links
    must meet it in at least one list. It may use columns of `details` (id, ...) too, so that pairs
    in long lists are ruled out where they meet and never become rows. `known` holds links that need no comparison. `link_rest`, if
    there is a way without comparing all pairs, takes the entries (key, id) of lists that still hold
    several groups and returns the links (node, to) within them.
    """
    held = lists.groupBy("key", "id").agg(F.count("*").alias("times"), F.first("n").alias("n"))
    hubs = held.groupBy("key").agg(F.max_by("id", F.struct("times", -F.col("n"), "id")).alias("to"))
    near = held.join(hubs, "key").where("id != to").select(F.col("id").alias("node"), "to").distinct()
    near = screen(near)
    if hubs_each:
        near = materialize(near)
        liked = near.join(near.groupBy("to").count(), "to").groupBy("node")
        best = F.slice(F.reverse(F.array_sort(F.collect_list(F.struct("count", "to")))), 1, hubs_each)
        near = liked.agg(best.alias("best")).select("node", F.explode("best.to").alias("to"))
    found = similar(near)
    found = materialize((found.union(known) if known else found).distinct())

    groups = connected_components(found)
    placed = lists.join(groups, lists["id"] == groups["node"], "left").select(
        "key", "role", "n", "id", F.coalesce("component", "id").alias("group")
    )
    apart = placed.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("key")
    placed = materialize(placed.join(apart, "key").distinct())
    if link_rest:
        return with_links(groups, link_rest(placed))
    if details:
        placed = placed.join(details, "id")
    ordered = (
        (F.col("one.key") == F.col("other.key")) & (F.col("one.group") != F.col("other.group"))
        & (F.struct("one.n", "one.id") < F.struct("other.n", "other.id"))
    )
    rest = placed.alias("one").join(placed.alias("other"), ordered & may_pair)
    rest = rest.select(F.col("one.id").alias("node"), F.col("other.id").alias("to")).distinct()
    return with_links(groups, similar(screen(rest)))
