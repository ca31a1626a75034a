"""Which conversations begin alike: a trie over their turns.

Every distinct beginning of a conversation is a node, so the trie shows which
prompts and openings are shared and how much text training could save by reading
them once. Conversations are put in order of their turns and cut into ranges, so
those that begin alike lie together. Each range becomes a double-array trie: turns
get dense ids, and two arrays say where a node's children lie (BASE) and whose child
a place holds (CHECK). Only the nodes above a range's first and last conversation can
have members in other ranges; their figures are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import staged

IDS_AT_ONCE = 65_536  # conversation ids of equal conversations that travel in one row
PLACES_TRIED = 4_096


def sequences(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``turns``, an array with the identity (a, b) and the ``chars`` of each turn's text.

    Turns are ordered by ``turn``, null first; equal ones by role and text. A null role
    or text counts as empty, repeated rows stay repeated, and rows without a
    ``conv_id`` belong to no conversation. Turns are told apart by 128 bits of hash.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(turns["conv_id"].isNotNull()).select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("t"))
    identity = lambda t: F.struct(F.xxhash64(t["role"], t["text"]).alias("a"), F.xxhash64(F.lit(1), t["role"], t["text"]).alias("b"),
                                  F.length(t["text"]).alias("chars"))
    return rows.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), identity).alias("turns"))


class DoubleArray:
    """A trie in two arrays: the child of node s by code c is t = base[s] + c, if check[t] = s."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(64, np.int64), np.full(64, -1, np.int64)
        self.check[0], self.end, self.holes = 0, 1, np.empty(0, np.int64)  # place 0 is the root; holes are the free places before end

    def reach(self, end: int) -> None:
        """Make room up to ``end``; places that this adds are holes until they are taken."""
        if end > len(self.base):
            more = max(end, 2 * len(self.base)) - len(self.base)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1, np.int64))
        if end > self.end:
            self.holes, self.end = np.append(self.holes, np.arange(self.end, end)), end

    def fitting(self, codes: np.ndarray) -> int:
        """The first base at which all ``codes`` (ascending) fall on free places."""
        for at in range(0, len(self.holes), PLACES_TRIED):
            bases = self.holes[at:at + PLACES_TRIED] - codes[0]
            free = bases + codes[-1] < self.end
            for code in codes[1:]:
                free[free] = self.check[bases[free] + code] < 0
            if free.any():
                return int(bases[free][0])
        return self.end - int(codes[0])

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add children, given by parent and code without repeats and with each parent's children together."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(np.append(first, len(parents)))
        for at, n in zip(first[counts > 1], counts[counts > 1]):
            own = np.sort(codes[at:at + n])
            base = self.fitting(own)
            self.reach(base + int(own[-1]) + 1)
            self.base[parents[at]], self.check[base + own] = base, parents[at]
            self.holes = self.holes[self.check[self.holes] < 0]
        single = first[counts == 1]
        self.reach(self.end + max(0, len(single) - len(self.holes)))
        places, self.holes = self.holes[:len(single)], self.holes[len(single):]
        self.base[parents[single]], self.check[places] = places - codes[single], parents[single]

    def children(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node by its code; -1 where there is none."""
        places = self.base[nodes] + codes
        inside = (places >= 0) & (places < self.end)
        found = np.full(len(nodes), -1, np.int64)
        found[inside] = np.where(self.check[places[inside]] == nodes[inside], places[inside], -1)
        return found


class Sequences:
    """Distinct conversations of one range, in order, with their members counted."""

    def __init__(self) -> None:
        self.turns, self.lengths, self.counts, self.least, self.ends, self.last = [], [], [], [], [], None

    def take(self, batch: pa.RecordBatch) -> None:
        """Add rows (a conversation's turns, its members' ids); the rows of equal conversations follow each other."""
        turns, ids = batch.column("turns"), batch.column("ids")
        values, parts = turns.flatten(), []
        flat = np.stack([values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("a", "b", "chars")], axis=1)
        at = 0
        for n, members in zip(turns.value_lengths().to_pylist(), ids):
            own, at = flat[at:at + n], at + n
            members = members.values.to_numpy(zero_copy_only=False)
            text = ",".join(map(str, members.tolist())).encode()
            if self.last is not None and np.array_equal(own, self.last):
                self.counts[-1] += len(members)
                self.least[-1] = min(self.least[-1], int(members[0]))
                self.ends[-1].update(b"," + text)
                continue
            self.last = own
            parts.append(own)
            self.lengths.append(n)
            self.counts.append(len(members))
            self.least.append(int(members[0]))
            self.ends.append(hashlib.sha256(text))
        if parts:
            self.last = self.last.copy()
            self.turns.append(np.concatenate(parts))


def path_keys(turns: np.ndarray) -> list[bytes]:
    """A key for every beginning of a conversation, the empty one included, which is the same in all ranges."""
    keys = [b""]
    for turn in turns:
        keys.append(hashlib.blake2b(keys[-1] + turn[:2].tobytes(), digest_size=16).digest())
    return keys


NODES = ("key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, chars long, ends_sha256 string")


def nodes_of_range(found: Sequences) -> pd.DataFrame:
    """All nodes of one range's trie.

    Nodes that other ranges may share have a ``key`` and carry their own figures and those
    of the other nodes below them; ``n_children`` then counts only children without a key.
    """
    flat, lengths = np.concatenate(found.turns), np.array(found.lengths)
    starts, counts, least = np.cumsum(lengths) - lengths, np.array(found.counts), np.array(found.least)
    codes = np.unique(np.ascontiguousarray(flat[:, :2]).view([("a", np.int64), ("b", np.int64)]).ravel(), return_inverse=True)[1].ravel()
    trie, at, depth, levels = DoubleArray(), np.zeros(len(lengths), np.int64), 0, []
    active = np.flatnonzero(lengths > 0)
    while len(active):  # pack the arrays level by level
        parents, code = at[active], codes[starts[active] + depth]
        new = np.diff(parents, prepend=-1) != 0
        new[1:] |= code[1:] != code[:-1]
        trie.add(parents[new], code[new])
        at[active] = trie.children(parents, code)
        depth += 1
        active = active[lengths[active] > depth]

    n, low = np.zeros(trie.end, np.int64), np.full(trie.end, np.iinfo(np.int64).max)
    chars, depths, ends = np.zeros(trie.end, np.int64), np.zeros(trie.end, np.int64), {}
    at, active, depth = np.zeros(len(lengths), np.int64), np.arange(len(lengths)), 0
    while len(active):  # walk every conversation down the trie
        np.add.at(n, at[active], counts[active])
        np.minimum.at(low, at[active], least[active])
        levels.append(np.unique(at[active]))
        depths[levels[-1]] = depth
        for i in active[lengths[active] == depth]:
            ends[int(at[i])] = found.ends[i].hexdigest()
        active = active[lengths[active] > depth]
        chars[(below := trie.children(at[active], codes[starts[active] + depth]))] = flat[starts[active] + depth, 2]
        at[active], depth = below, depth + 1

    shared = {}
    for i in {0, len(lengths) - 1}:
        node, own = np.zeros(1, np.int64), slice(starts[i], starts[i] + lengths[i])
        for d, key in enumerate(path_keys(flat[own])):
            shared[int(node[0])] = key
            if d < lengths[i]:
                node = trie.children(node, codes[own][d:d + 1])
    open_ = np.zeros(trie.end, bool)
    open_[list(shared)] = True

    children, leaves, saved = np.zeros(trie.end, np.int64), np.zeros(trie.end, np.int64), np.where(open_, 0, (n - 1) * chars)
    for level in reversed(levels[1:]):  # figures of subtrees, from the deepest nodes up
        leaves[level] += (children[level] == 0) & ~open_[level]
        closed = level[~open_[level]]
        above = trie.check[closed]
        for total, part in ((children, 1), (leaves, leaves[closed]), (saved, saved[closed])):
            np.add.at(total, above, part)
    nodes = np.concatenate(levels)
    above = trie.check[nodes]
    return pd.DataFrame({
        "key": [shared.get(i) for i in nodes.tolist()], "parent_key": [shared.get(i) if d else None for i, d in zip(above.tolist(), depths[nodes].tolist())],
        "depth": depths[nodes], "conv_id": low[nodes], "parent_conv_id": low[above], "n_convs": n[nodes], "n_children": children[nodes],
        "n_leaves": leaves[nodes], "saved_tokens": saved[nodes], "chars": chars[nodes], "ends_sha256": [ends.get(i) for i in nodes.tolist()]})


def merged(parts: DataFrame) -> DataFrame:
    """Final figures of the nodes that ranges share.

    There are at most two such nodes per range and turn of its longest conversation, so
    a single task adds up their subtrees.
    """
    total = lambda c: F.sum(c).alias(c)
    rows = parts.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), total("n_convs"),
        total("n_children"), total("n_leaves"), total("saved_tokens"), F.max("chars").alias("chars"), F.max("ends_sha256").alias("ends_sha256"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [b for b in batches if len(b)]
        if not found:
            return
        nodes = {r["key"]: r for r in pd.concat(found).sort_values("depth", ascending=False).to_dict("records")}
        for node in nodes.values():
            node["n_leaves"] += node["n_children"] == 0
            node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
            above = nodes.get(node["parent_key"]) if node["depth"] else None
            node["parent_conv_id"] = above and above["conv_id"]
            if above:
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved_tokens"] += node["saved_tokens"]
        out = pd.DataFrame(list(nodes.values()))
        yield out.assign(parent_conv_id=out["parent_conv_id"].astype("Int64"))

    return rows.coalesce(1).mapInPandas(add, NODES)


def trie_nodes(conversations: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations (``conv_id``, ``turns`` as of ``sequences``).

    ``conv_id`` is the smallest member, ``n_convs`` counts the members, conversations
    that begin so. ``n_leaves`` and ``saved_tokens`` cover the subtree; the latter is the
    text, in characters, that members other than the first repeat. ``ends_sha256`` is a
    digest of the ids of conversations that end at the node. ``parent_conv_id`` is null
    for the root, the beginning without turns. A table without conversations gives no rows.

    Equal conversations are gathered before the shuffle into ranges, so many copies cost
    little. ``ranges`` defaults to the session's number of shuffle partitions; one range's
    turns, without their texts, must fit into a task.
    """
    spark = conversations.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.floor(F.col("conv_id") / IDS_AT_ONCE)
    rows = conversations.groupBy("turns", part.alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Sequences()
        for batch in batches:
            found.take(batch)
        if found.lengths:
            yield pa.RecordBatch.from_pandas(nodes_of_range(found), preserve_index=False)

    placed = rows.repartitionByRange(ranges, "turns").sortWithinPartitions("turns", "part").select("turns", "ids")
    nodes = staged(placed.mapInArrow(build, NODES), "prefix-trie")
    shared = staged(merged(nodes.where("key is not null")), "prefix-trie")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("key is null")
    top = inner.where("parent_key is not null").drop("parent_conv_id").join(
        shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    return shared.select(columns).unionByName(inner.where("parent_key is null").select(columns)).unionByName(top.select(columns))


def no_ends(ends: Column) -> Column:
    """``ends``, or the digest of an empty text where no conversation ends."""
    return F.coalesce(ends, F.sha2(F.lit(""), 256))
