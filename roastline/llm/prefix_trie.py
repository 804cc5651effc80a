"""The trie of conversations that begin with the same turns.

Every distinct sequence of first turns is a node, known by a digest. Digests
are prefix sums of a polynomial, so numpy makes those of a whole batch at once.
A shard holds whole branches of the trie: a minimal perfect hash gives each of
its n nodes a slot from 0 to n - 1, the digest stored there proves that a node
looked up is really held, counts lie in flat arrays by slot, and an array of
parent slots carries totals upwards, the deepest nodes first.

Nodes shared by very many conversations form the crown. Branches are what hangs
below it, so no shard grows with a popular beginning. The crown itself is
summed last, from the totals of its branches.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.stages import Stages, join_checked
from roastline.llm.words import mix

#: Nodes with more conversations than this belong to the crown.
LARGEST_BRANCH = 1 << 16
_SHARD_NODES = 1 << 19
_BASES = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_NODE = "a long, b long, pa long, pb long, depth long, conv_id long, n_convs long, chars long"
_TOTALS = "n_children long, n_leaves long, saved_tokens long"


class SlotTable:
    """A minimal perfect hash over distinct digests, with the digests to check it against.

    On each level a digest whose place no other wants gets the next free slot;
    the others try again on the next level.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        slots, left, used = np.empty(len(a), np.int64), np.arange(len(a)), 0
        while len(left):
            place = self._place(a[left], b[left], len(self._levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = used + np.cumsum(alone) - 1
            self._levels.append((alone, slot))
            single = alone[place]
            slots[left[single]] = slot[place[single]]
            used += np.count_nonzero(alone)
            left = left[~single]
        self.slots = slots
        self._a, self._b = np.empty_like(a), np.empty_like(b)
        self._a[slots], self._b[slots] = a, b

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a.view(np.uint64) + mix(b.view(np.uint64) + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slots of digests, -1 for those that the table doesn't hold."""
        out, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, slot) in enumerate(self._levels):
            place = self._place(a[left], b[left], level, len(alone))
            single = alone[place]
            at, found = left[single], slot[place[single]]
            same = (self._a[found] == a[at]) & (self._b[found] == b[at])
            out[at[same]] = found[same]
            left = left[~single]
        return out


def sum_branches(nodes: pa.Table) -> pa.Table:
    """Add to whole branches each node's children, leaves and savings, and its parent's ``conv_id``.

    Columns named like the totals hold what branches outside the table add.
    """
    column = {name: nodes[name].to_numpy() for name in nodes.column_names}
    table = SlotTable(column["a"], column["b"])
    at = table.slots
    n = len(at)

    def by_slot(values: np.ndarray) -> np.ndarray:
        out = np.empty(n, np.int64)
        out[at] = values
        return out

    parent, depth, conv = by_slot(table.find(column["pa"], column["pb"])), by_slot(column["depth"]), by_slot(column["conv_id"])
    parent[depth == 0] = -1  # the root names itself
    children, leaves, saved = (by_slot(column.get(name, np.zeros(n, np.int64))) for name in ("n_children", "n_leaves", "saved_tokens"))
    inner = parent >= 0
    children += np.bincount(parent[inner], minlength=n)
    leaves += children == 0
    saved += by_slot((column["n_convs"] - 1) * column["chars"])
    order = np.argsort(-depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order])) + 1
    for level in np.split(order, cuts):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = parent[at]
    out = nodes.select(["a", "b", "pa", "pb", "depth", "conv_id", "n_convs"])
    for name, values in (("n_children", children), ("n_leaves", leaves), ("saved_tokens", saved)):
        out = out.append_column(name, pa.array(values[at]))
    return out.append_column("parent_conv_id", pa.array(conv[above], mask=above < 0))


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum branches, which arrive one after the other, as many at a time as fit a shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        top = batch["top"].to_numpy()
        ends = np.flatnonzero(np.diff(top)) + 1
        if held and len(top) and held[-1]["top"][-1].as_py() != top[0]:
            ends = np.r_[0, ends]
        if len(ends) and sum(map(len, held)) + ends[-1] >= _SHARD_NODES:
            yield from sum_branches(pa.Table.from_batches([*held, batch.slice(0, ends[-1])])).to_batches()
            held, batch = [], batch.slice(ends[-1])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield from sum_branches(pa.Table.from_batches(held)).to_batches()


def _prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all beginnings of conversations, whose turns arrive in order."""
    names = ["conv_id", "a", "b", "pa", "pb", "depth", "chars"]
    conv_id, length, sums = None, 0, [np.uint64(0)] * 2  # of the conversation that the last batch ended in
    waiting = None  # the last turn so far; whether it ends its conversation is not known yet
    for batch in batches:
        if not batch.num_rows:
            continue
        conv = batch["conv_id"].to_numpy()
        n = len(conv)
        first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
        begin = np.repeat(first, np.diff(np.r_[first, n]))
        depth = np.arange(1, n + 1) - begin
        goes_on = conv[0] == conv_id
        ongoing = slice(0, first[1] if len(first) > 1 else n) if goes_on else slice(0, 0)
        columns = []
        for k, base in enumerate(_BASES):
            power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])
            back = np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, pow(base, -1, 2**64), np.uint64)])
            total = np.r_[np.uint64(0), np.cumsum(batch["xy"[k]].to_numpy().view(np.uint64) * power[1:], dtype=np.uint64)]
            own = (total[1:] - total[begin]) * back[begin]
            own[ongoing] = own[ongoing] * np.uint64(pow(base, length, 2**64)) + sums[k]
            before = np.r_[sums[k] if goes_on else np.uint64(0), own[:-1]]
            before[first[1:] if goes_on else first] = 0
            columns += [own, before]
            sums[k] = own[-1]
        depth[ongoing] += length
        conv_id, length = conv[-1], int(depth[-1])
        own_a, before_a, own_b, before_b = (mix(x).view(np.int64) for x in columns)  # mix(0) is 0, the root
        rows = pa.record_batch([batch["conv_id"], *map(pa.array, (own_a, own_b, before_a, before_b)), pa.array(depth), batch["chars"]], names=names)
        if waiting is not None:
            yield waiting.append_column("last", pa.array([not goes_on]))
        yield rows.slice(0, n - 1).append_column("last", pa.array(conv[1:] != conv[:-1]))
        waiting = rows.slice(n - 1)
    if waiting is not None:
        yield waiting.append_column("last", pa.array([True]))


def _lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conversation) rows as pieces of the nodes' comma-joined lists."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, conv = (batch[name].to_numpy() for name in ("a", "b", "conv_id"))
        first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        text = list(map(str, conv.tolist()))
        parts = [",".join(text[i:j]) for i, j in zip(first.tolist(), [*first[1:].tolist(), len(text)])]
        yield pa.record_batch([pa.array(a[first]), pa.array(b[first]), pa.array(conv[first]), pa.array(parts)], names=["a", "b", "conv_id", "part"])


def _list_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list, from its pieces in order; one piece is held at a time."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, part in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["part"].to_pylist()):
            if key == node:
                digest.update(b"," + part.encode())
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(part.encode())
        if out:
            yield _digest_rows(out)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.record_batch(list(map(pa.array, zip(*rows))), names=["a", "b", "ends_sha256"])


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, largest_branch: int = LARGEST_BRANCH) -> DataFrame:
    """All nodes of the trie of conversations, a row each.

    ``turns`` has ``conv_id, turn, role, text``, whatever other columns there
    are; rows without a conv_id are left out. Turns are ordered by ``turn``, null
    first, those with an equal one by a digest of role and text; repeated rows are
    turns of their own. Null roles and texts are empty. ``members`` may name more
    conversations by ``conv_id``: they have no turn and belong to the root only.

    Returns ``conv_id`` (the smallest under the node), ``depth`` (0 for the
    root), ``parent_conv_id``, ``n_convs`` under the node, ``n_children``,
    ``n_leaves`` below or at it, ``saved_tokens`` (code points that nodes from
    here on share: the last text once for each conversation but one) and
    ``ends_sha256`` of the comma-joined ids of conversations that end here.
    Without any conversation there is no node.
    """
    stages = Stages(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.length(text).cast("long").alias("chars"))
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "x", "y").drop("turn")
    steps = stages.keep(ordered.mapInArrow(
        _prefixes, "conv_id long, a long, b long, pa long, pb long, depth long, chars long, last boolean"))

    ends = steps.where("last").select("a", "b", "conv_id")
    if members is not None:
        others = members.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(others.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id"))
    ends = stages.keep(ends)
    n_convs, smallest = ends.agg(F.count(F.lit(1)), F.min("conv_id")).first()

    nodes = stages.keep(steps.groupBy("a", "b").agg(
        F.any_value("pa").alias("pa"), F.any_value("pb").alias("pb"), F.any_value("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.any_value("chars").alias("chars")))
    limit = max(largest_branch, math.isqrt(nodes.count()))  # the crown then stays small as well
    root = turns.sparkSession.createDataFrame([(0, 0, 0, 0, 0, smallest, n_convs, 0)] if n_convs else [], _NODE)
    crown = stages.keep(nodes.where(F.col("n_convs") > limit).unionByName(root))

    below = join_checked(steps, crown.select("a", "b"), ["a", "b"], "left_anti")
    tops = below.groupBy("conv_id").agg(F.min_by("a", "depth").alias("top"))
    branches = nodes.where(F.col("n_convs") <= limit).join(tops, "conv_id")
    lower = stages.keep(branches.select("top", *[f.split()[0] for f in _NODE.split(", ")]).repartition("top").sortWithinPartitions("top").mapInArrow(
        _shards, f"a long, b long, pa long, pb long, depth long, conv_id long, n_convs long, {_TOTALS}, parent_conv_id long"))

    hanging = lower.where("parent_conv_id is null").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    upper = stages.keep(crown.join(hanging, ["a", "b"], "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"]).coalesce(1).mapInArrow(
        lambda batches: (out for whole in [list(batches)] if whole for out in sum_branches(pa.Table.from_batches(whole)).to_batches()),
        lower.schema))

    parents = upper.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("crown_conv_id"))
    found = join_checked(lower, parents, ["pa", "pb"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "crown_conv_id")).drop("crown_conv_id").unionByName(upper)
    lists = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _lists, "a long, b long, conv_id long, part string")
    digests = lists.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_list_digests, "a long, b long, ends_sha256 string")
    return found.join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
