"""Near-duplicate documents by an exact Jaccard join on word shingles.

A grouped prefix join. The shingles of every document are put into one global
order, rare ones first. Two documents whose similarity reaches the threshold
share a shingle among the first few (the prefix), so only prefixes are
compared. Documents with equal prefixes and sizes form one group that is
compared once; group pairs that pass the size and position filters are then
expanded to their members, and members are verified on their whole sets.

Only connected classes are returned, so no step lists all pairs of a group of
copies: equal sets are one node, every shared shingle first compares its
documents with a pivot, and shingles whose documents are then all connected
are settled. Documents that are not connected yet are compared pair by pair.
Similar sets are always in one class, so the links of a set are then counted
among the sets of its class, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastline.llm.stages import Stages, add_counters, arrow_rows, join_checked
from roastline.llm.words import SPACED, by_size, mix, split_words, window_keys

_KEY_BITS = 48
_KEY = np.uint64((1 << _KEY_BITS) - 1)
_BUCKETS = 512
_BITS = 1024
_BLOCK = 256  # sets of a class that are compared at once with as many others
_BLOCK_KEYS = 1 << 20  # and their keys
_BATCH_ROWS = 1000  # documents or pairs that pass to Python at once


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: their text numbers, 48-bit keys in order, and each text's bounds.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    words = split_words(texts, SPACED)
    keys, inside = window_keys(words, size)
    docs = words.doc[:len(keys)][inside]
    keys = keys[inside]
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = n_words[short] > k
            whole[more] = mix(whole[more] + words.key[words.first[short[more]] + k])
        keys, docs = np.r_[keys, whole], np.r_[docs, short]
    both = docs.astype(np.uint64) << np.uint64(_KEY_BITS) | keys >> np.uint64(64 - _KEY_BITS)
    both.sort()
    if len(both):
        both = both[np.r_[True, both[1:] != both[:-1]]]
    docs = (both >> np.uint64(_KEY_BITS)).astype(np.int64)
    return docs, both & _KEY, np.searchsorted(docs, np.arange(len(n_words) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _node(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key for every set; equal sets have equal keys."""
    return mix(_sums(mix(keys + np.uint64(1)), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of ``n`` ordered shingles a similar document must meet."""
    return n - (n * percent + 99) // 100 + 1


def _rows_below(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, most=2 << 20):
        for at in range(0, batch.num_rows, 60_000):  # text numbers have 16 bits
            yield batch.slice(at, 60_000)


def _frequency_classes(docs: DataFrame, size: int) -> np.ndarray:
    """A coarse frequency (its binary logarithm) for every shingle bucket.

    The number of buckets follows the number of documents, up to 64 million,
    so that a bucket's usual load stays the same and frequent shingles stand
    out. The order only decides how many candidates there are, never which
    links are found.
    """
    bits = min(26, max(14, math.ceil(math.log2(max(1, docs.count()) * 8))))

    def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << bits, np.uint32)
        for batch in _rows_below(batches):
            _, keys, _ = shingle_sets(batch.column("text"), size)
            total += np.bincount((keys & np.uint64((1 << bits) - 1)).astype(np.int64), minlength=1 << bits).astype(np.uint32)
        return total

    loads = add_counters(docs.select("text"), count, 1 << bits, "uint32")
    usual = max(1.0, float(np.median(loads)) * 1.5)
    return np.ceil(np.log2(np.maximum(loads / usual, 1))).astype(np.uint8)


def _bitmaps(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """A parity bitmap per set: two sets differ in at least as many keys as their bitmaps in bits."""
    bit = np.bincount(owner * _BITS + (mix(keys) % np.uint64(_BITS)).astype(np.int64), minlength=n * _BITS) & 1
    return np.packbits(bit.astype(np.uint8).reshape(n, _BITS), axis=1)


def _batches_of_sets(batches: Iterable[pa.RecordBatch], rank: np.ndarray, size: int, percent: int) -> Iterator[tuple]:
    """Per batch: ids, sets, and the prefix tokens with their owner, place and group."""
    for batch in _rows_below(batches):
        owner, keys, bounds = shingle_sets(batch.column("text"), size)
        n = np.diff(bounds)
        order = owner.astype(np.uint64) << np.uint64(48)
        order |= rank[(keys & np.uint64(len(rank) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(40)
        order |= keys >> np.uint64(8)
        order.sort()
        place = np.arange(len(order)) - bounds[owner]
        first = place < prefix_length(n, percent)[owner]
        token, holder, place = order[first] & _KEY, owner[first], place[first]
        ends = np.searchsorted(holder, np.arange(len(n) + 1))
        group = mix(_sums(mix(token), ends) * np.uint64(3) + n.astype(np.uint64)).view(np.int64)
        yield batch.column("doc_id"), (owner, keys, bounds), (token, holder, place), group


def _sets_and_groups(docs: DataFrame, classes: Broadcast, size: int, percent: int) -> DataFrame:
    """Per document: the size, key and bitmap of its set, and its group's key."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, (owner, keys, bounds), _, group in _batches_of_sets(batches, classes.value, size, percent):
            n = np.diff(bounds)
            bits = [x.tobytes() for x in _bitmaps(keys, owner, len(n))]
            yield pa.record_batch([ids, pa.array(n), pa.array(_node(keys, bounds)), pa.array(group), pa.array(bits, pa.binary())],
                                  names=["doc_id", "n", "node", "grp", "bits"])

    return docs.mapInArrow(run, "doc_id long, n long, node long, grp long, bits binary")


def _postings(docs: DataFrame, classes: Broadcast, size: int, percent: int) -> DataFrame:
    """Per batch of documents and bucket of shingles: the prefixes of its distinct groups."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (_, _, bounds), (token, holder, place), group in _batches_of_sets(batches, classes.value, size, percent):
            once = np.zeros(len(group), bool)
            once[np.unique(group, return_index=True)[1]] = True
            keep = once[holder]
            posts = np.empty(int(keep.sum()), _POST)
            posts["token"], posts["grp"] = token[keep], group[holder[keep]]
            posts["n"], posts["place"] = np.diff(bounds)[holder[keep]], place[keep]
            bucket = (mix(posts["token"].astype(np.uint64)) % np.uint64(_BUCKETS)).astype(np.int16)
            by = np.argsort(bucket, kind="stable")
            posts, cuts = posts[by], np.searchsorted(bucket[by], np.arange(_BUCKETS + 1))
            full = np.flatnonzero(np.diff(cuts))
            blocks = [_pack(posts[cuts[b]:cuts[b + 1]]) for b in full]
            yield pa.record_batch([pa.array(full, pa.int32()), pa.array(blocks, pa.binary())], names=["bucket", "data"])

    return docs.mapInArrow(run, "bucket int, data binary")


_POST = np.dtype([("token", "<i8"), ("grp", "<i8"), ("n", "<i4"), ("place", "<i4")])


def _pack(posts: np.ndarray) -> bytes:
    """Postings of one bucket, column by column: such columns compress well."""
    return b"".join(np.ascontiguousarray(posts[c]).tobytes() for c in ("token", "grp", "n", "place"))


def _unpack(data: bytes) -> np.ndarray:
    m = len(data) // _POST.itemsize
    posts = np.empty(m, _POST)
    for c, at in (("token", 0), ("grp", 8), ("n", 16), ("place", 20)):
        posts[c] = np.frombuffer(data, _POST[c], m, at * m)
    return posts


def _shared_posts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the postings of a bucket, those whose shingle occurs in two groups or more.

    Postings stream through; only the first one of each shingle is held.
    """
    held = np.empty(0, _POST)
    told = np.empty(0, bool)

    def out(posts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.ascontiguousarray(posts[c])) for c in _POST.names], names=list(_POST.names))

    def take(posts: np.ndarray) -> Iterator[pa.RecordBatch]:
        nonlocal held, told
        posts = posts[np.argsort(posts["token"], kind="stable")]
        at = np.searchsorted(held["token"], posts["token"])
        known = np.zeros(len(posts), bool)
        inside = at < len(held)
        known[inside] = held["token"][at[inside]] == posts["token"][inside]
        new = posts[~known]
        if len(new):
            lead = np.r_[True, new["token"][1:] != new["token"][:-1]]
            firsts = new[lead]
            merged = np.concatenate([held, firsts])
            by = np.argsort(merged["token"], kind="stable")
            held, told = merged[by], np.concatenate([told, np.zeros(len(firsts), bool)])[by]
            at = np.searchsorted(held["token"], posts["token"])
        more = posts["grp"] != held["grp"][at]
        hit = np.unique(at[more])
        fresh = hit[~told[hit]]
        told[fresh] = True
        if len(hit):
            yield out(np.concatenate([posts[more], held[fresh]]))

    waiting, size = [], 0
    for batch in batches:
        for data in batch.column("data"):
            waiting.append(_unpack(data.as_buffer()))
            size += len(waiting[-1])
            if size > 1_000_000:
                yield from take(np.concatenate(waiting))
                waiting, size = [], 0
    if waiting:
        yield from take(np.concatenate(waiting))


def components(stages: Stages, links: DataFrame, most: int | None = None) -> DataFrame:
    """(node, comp) of every node in ``links`` (a, b): the smallest node reachable from it.

    After ``most`` rounds, if given, ``comp`` is the smallest one found so far.

    Every round links all neighbours of a node to its smallest one. A node's
    neighbours are only ever aggregated, so a node with very many is no
    burden, and the number of links never grows.
    """
    edges = stages.keep(links.where("a != b").selectExpr("greatest(a, b) u", "least(a, b) v").distinct())
    state = None
    while True:
        # Larger neighbours go to the smallest one of each node, then smaller ones too.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        wide = wide.union(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        lower = wide.groupBy("u").agg(F.min("v").alias("m"))
        tight = wide.join(lower, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        new = stages.keep(tight.select("e.*").where("u != v").distinct())
        stages.drop(edges)
        edges = new
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("comp"))
        state = now
        most = most and most - 1
        if most == 0:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("comp"))


def _key_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(node, keys) of the documents with the given stored ids."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rows_below(batches):
            _, keys, bounds = shingle_sets(batch.column("text"), size)
            data = [keys[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([pa.array(_node(keys, bounds)), pa.array(data, pa.binary())], names=["node", "keys"])

    texts = join_checked(docs.select("doc_id", "text"), ids, "doc_id", "left_semi")
    return texts.mapInArrow(sets, "node long, keys binary")


def similar_sets(apart: list[np.ndarray], size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets are similar enough, as a square matrix; a set is not similar to itself.

    The sets are given by their sizes and the keys in which each differs from one
    set that they are all compared with. Two sets differ in as many keys as these
    differences do.
    """
    far = np.array([len(x) for x in apart], np.int64)
    _, key, often = np.unique(np.concatenate(apart), return_inverse=True, return_counts=True)
    shared = often[key] > 1
    owner, key = np.repeat(np.arange(len(apart)), far)[shared], key[shared]
    by = np.argsort(key, kind="stable")
    owner, key = owner[by], key[by]
    column = np.cumsum(np.r_[False, key[1:] != key[:-1]]) if len(key) else key
    both = np.zeros((len(apart), len(apart)), np.int64)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        has = np.zeros((len(apart), int(column[b - 1]) + 1 - begin), np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        both += (has @ has.T).astype(np.int64)
    total, differ = size[:, None] + size, far[:, None] + far - 2 * both
    close = 100 * (total - differ) >= percent * (total + differ)
    np.fill_diagonal(close, False)
    return close


def _differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace every set by its size and the keys in which it differs from its pivot; no pivot is an empty set."""
    for batch in batches:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch["keys"]]
        pivots = [np.frombuffer(x.as_buffer() or b"", np.uint64) for x in batch["pivot"]]
        apart = [(np.setxor1d(k, p, assume_unique=True) if len(p) else k).tobytes() for k, p in zip(keys, pivots)]
        rest = batch.select([c for c in batch.schema.names if c not in ("keys", "pivot")])
        yield rest.append_column("n", pa.array([len(k) for k in keys], pa.int64())).append_column("apart", pa.array(apart, pa.binary()))


def _count_links(docs: DataFrame, stages: Stages, classes: DataFrame, comps: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, n_links): how many other sets each set of a class is similar to.

    The two sets of a class of two are similar. A larger class is dealt into
    blocks, by the number and the size of its sets, and every pair of blocks is
    a task's work. So that the sets of a class of many blocks are not sent again
    and again, only their differences from one of them, the pivot, are.
    """
    comps = comps.union(comps.select(F.col("comp").alias("node"), "comp").distinct())  # the smallest node has no row of its own
    known = comps.join(classes.select("node", "doc_id", "n"), "node")
    sizes = known.groupBy("comp").agg(
        F.ceil(F.greatest(F.count("*") / _BLOCK, F.sum("n") / _BLOCK_KEYS)).cast("int").alias("blocks"), F.count("*").alias("sets"))
    members = stages.keep(known.join(sizes, "comp").select(
        "node", "doc_id", "comp", "blocks", "sets", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")))
    pairs = members.where("sets = 2").select("node", F.lit(1).cast("long").alias("n_links"))
    members = members.where("sets > 2").drop("sets")
    sets = stages.keep(_key_sets(docs, members.select("doc_id"), size).dropDuplicates(["node"]).join(members.drop("doc_id"), "node"))
    pivots = stages.keep(sets.where("blocks > 1").groupBy("comp").agg(F.min_by("keys", "node").alias("pivot")))
    apart = sets.join(pivots, "comp", "left").select("comp", "node", "blocks", "block", "keys", "pivot").mapInArrow(
        _differences, "comp long, node long, blocks int, block int, n long, apart binary")
    dealt = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "n", "apart", "comp", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def count(table: pa.Table) -> pa.Table:
        close = similar_sets([np.frombuffer(x.as_buffer(), np.uint64) for x in table["apart"]], table["n"].to_numpy(), percent)
        if table["low"][0].as_py() != table["high"][0].as_py():
            block = table["block"].to_numpy()
            close &= block[:, None] != block
        return pa.table({"node": table["node"], "n_links": close.sum(axis=1)})

    counted = dealt.groupBy("comp", "low", "high").applyInArrow(count, "node long, n_links long")
    return counted.groupBy("node").agg(F.sum("n_links").alias("n_links")).union(pairs)


def _verify(docs: DataFrame, stages: Stages, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the node pairs (a, b), those whose whole sets are similar enough.

    Bitmaps first rule out pairs whose sets must differ too much.
    """

    def possible(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in "xy")
                apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                total = batch.column("n").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * apart <= (100 - percent) * total))

    bits = [classes.select(F.col("node").alias(c), F.col("bits").alias(d), F.col("n").alias(f"n_{c}")) for c, d in ("ax", "by")]
    pairs = stages.keep(pairs.join(bits[0], "a").join(bits[1], "b").select("a", "b", "x", "y", (F.col("n_a") + F.col("n_b")).alias("n"))
                        .mapInArrow(possible, "a long, b long"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = stages.keep(classes.join(wanted, "node", "left_semi").select("doc_id"))

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                both = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    found = stages.keep(_key_sets(docs, ids, size))
    both = (pairs.join(found.select(F.col("node").alias("b"), F.col("keys").alias("y")), "b")
            .join(found.select(F.col("node").alias("a"), F.col("keys").alias("x")), "a"))
    links = stages.keep(both.select("a", "b", "x", "y").mapInArrow(similar, "a long, b long").distinct())
    stages.drop(pairs, ids, found)
    return links


def _fits(percent: int, x: str = "x", y: str = "y") -> str:
    """Size and position filter of two postings of one shingle."""
    need = f"{percent} * ({x}.n + {y}.n)"
    return (f"{percent} * {x}.n <= 100 * {y}.n and {percent} * {y}.n <= 100 * {x}.n and "
            f"{100 + percent} * ({x}.n - {x}.place) >= {need} and {100 + percent} * ({y}.n - {y}.place) >= {need}")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, rounds: int = 1) -> DataFrame:
    """Connected classes of documents that share at least ``percent`` % of their shingles.

    Takes ``doc_id`` and ``text``, whatever other columns there are. Returns a
    row per document: ``doc_id``, ``n_shingles`` (the size of its set of
    ``size``-word shingles), ``component_id`` (the smallest doc_id reachable by
    links, itself included) and ``n_links``, the number of different other sets
    that its set is similar to. A null or wordless text has no shingles and
    is linked with nothing. Repeated rows are kept. A row without doc_id has
    no component. In each of ``rounds`` rounds the documents that share a shingle
    are compared with the one that shares most; the rest is then compared pair
    by pair, so the number changes the work but not the result.
    """
    spark = documents.sparkSession
    stages = Stages(spark, _BATCH_ROWS)
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with arrow_rows(spark, _BATCH_ROWS):
        ranks = spark.sparkContext.broadcast(_frequency_classes(docs, size))
    rows = stages.keep(_sets_and_groups(docs, ranks, size, percent))
    classes = stages.keep(rows.where("doc_id is not null and n > 0").groupBy("node", "n", "grp", "bits")
                          .agg(F.min("doc_id").alias("doc_id")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    posts = stages.keep(_postings(docs, ranks, size, percent).repartition(min(parts, _BUCKETS), "bucket")
                        .mapInArrow(_shared_posts, "token long, grp long, n int, place int").distinct())
    # A group most of whose prefix other groups share is likely what they were copied from.
    typical = stages.keep(posts.groupBy("grp").agg((F.count("*") / F.max("n")).alias("typical")))

    comps, links = None, None
    for turn in range(rounds + 1):
        if comps is None:
            members = classes.select("node", "grp", F.col("node").alias("comp"))
        else:
            members = classes.select("node", "grp").join(comps, "node", "left").select(
                "node", "grp", F.coalesce("comp", "node").alias("comp"))
        members = stages.keep(members)
        groups = members.groupBy("grp").agg(F.min("comp").alias("low"), F.max("comp").alias("high"),
                                            F.min_by("node", F.xxhash64("node", F.lit(turn))).alias("lead"))
        live = posts.join(groups.join(typical, "grp"), "grp")
        open_tokens = live.groupBy("token").agg(
            F.min("low").alias("l"), F.max("high").alias("h"),
            F.max_by(F.struct("lead", "n", "place"), F.struct("typical", F.xxhash64("lead", F.lit(turn)))).alias("p")).where("l != h")
        if turn < rounds:
            pairs = (live.join(open_tokens, "token").where(_fits(percent, "p", "live").replace("live.", ""))
                     .select(F.col("p.lead").alias("a"), "grp").distinct())
            inner = groups.where("low != high").select(F.col("lead").alias("a"), "grp")
            pairs = pairs.union(inner).distinct().join(members, "grp").select("a", F.col("node").alias("b"), "comp")
            pairs = pairs.join(members.select(F.col("node").alias("a"), F.col("comp").alias("other")), "a").where("comp != other")
        else:
            rest = stages.keep(live.join(open_tokens.select("token"), "token").select("token", "grp", "n", "place", "low", "high")
                               .withColumn("band", F.floor(F.log("n") / math.log(100 / percent)).cast("int")))
            near = rest.withColumn("band", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)))
            pairs = (rest.alias("x").join(near.alias("y"), ["token", "band"])
                     .where("x.grp < y.grp and (x.low != y.low or x.high != y.high or x.low != x.high) and " + _fits(percent))
                     .select(F.col("x.grp").alias("g"), F.col("y.grp").alias("h")))
            pairs = pairs.union(groups.where("low != high").select(F.col("grp").alias("g"), F.col("grp").alias("h"))).distinct()
            pairs = (pairs.join(members.select(F.col("grp").alias("g"), F.col("node").alias("a"), F.col("comp").alias("ca")), "g")
                     .join(members.select(F.col("grp").alias("h"), F.col("node").alias("b"), F.col("comp").alias("cb")), "h")
                     .where("ca != cb"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = _verify(docs, stages, classes, pairs, size, percent)
        links = found if links is None else links.union(found)
        # Until the last turn, classes only tell which pairs need no comparison.
        comps = components(stages, links, None if turn == rounds else 2)

    linked = classes.join(comps, "node", "left").withColumn("comp", F.coalesce("comp", "node"))
    lowest = linked.groupBy("comp").agg(F.min("doc_id").alias("component_id"))
    degree = _count_links(docs, stages, classes, comps, size, percent)
    known = linked.select("node", "comp").join(lowest, "comp").join(degree, "node", "left").drop("comp")
    return rows.select("doc_id", F.col("n").alias("n_shingles"), "node").join(known, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
