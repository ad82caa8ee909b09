"""The prefix trie of conversations: which ones start with the same turns, and what sharing these saves.

Conversations are sorted by their turns, so those under one node stand side by
side and the length of the beginning that neighbours share tells where they
part. Each task joins its neighbours by union-find, longest shared beginnings
first: every join of two groups is a branching node, and the turns between two
branching nodes have the same members. Nodes on the edges of a task's stretch
may go on in the next one; these few are added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.llm.tables import store
from areawatch.llm.words import byte_strings, ragged
from areawatch.session import broadcast_if_small

KEY_BYTES = 16
WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
FOREST = "node binary, parent binary, is_open boolean, parent_open boolean, depth long, conv_id long, parent_conv_id long, " + ", ".join(
    f"{c} long" for c in COUNTS
)


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Each conversation as its turns' keys in a row: conv_id, path, node and words per turn.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns
    are ordered by ``turn``, null first, turns of the same number in a
    fixed order of their keys. A null role or text is empty, repeated rows are repeated turns, and
    rows without conv_id belong to no conversation. ``conv_ids`` may name further
    conversations, which have no turns. A turn takes 24 bytes here whatever its
    text, and one conversation's turns stand in one row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    # A named struct sorts by its fields in order, null before all numbers.
    turn = F.struct("turn", key.alias("key"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conv_ids is not None:
        silent = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(silent.distinct(), allowMissingColumns=True)
    said = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    path = F.unhex(F.array_join(F.col("said.key"), ""))
    return said.select("conv_id", path.alias("path"), F.unhex(F.md5(path)).alias("node"), F.col("said.words").alias("words"))


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """How many turns each path shares with the one after it (one number fewer than paths)."""
    shared = np.zeros(max(len(paths) - 1, 0), np.int64)
    for k, (a, b) in enumerate(zip(paths, paths[1:])):
        low, high = 0, min(len(a), len(b)) // KEY_BYTES
        if a[: high * KEY_BYTES] == b[: high * KEY_BYTES]:
            low = high
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[: middle * KEY_BYTES] == b[: middle * KEY_BYTES] else (low, middle - 1)
        shared[k] = low
    return shared


def node_keys(paths: list[bytes], known: np.ndarray) -> list[bytes]:
    """The key of every node that a path reaches first: the MD5 of the turns' keys up to it.

    ``known`` says up to which depth the path before has them; -1 also adds the root.
    """
    so_far, keys = [hashlib.md5()], []
    for path, depth in zip(paths, known.tolist()):
        if depth < 0:
            keys.append(so_far[0].digest())
            depth = 0
        del so_far[depth + 1 :]
        for start in range(depth * KEY_BYTES, len(path), KEY_BYTES):
            one = so_far[-1].copy()
            one.update(path[start : start + KEY_BYTES])
            so_far.append(one)
            keys.append(one.digest())
    return keys


def forest_of(paths: list[bytes], after: bytes | None, words: list[np.ndarray], convs: np.ndarray, lowest: np.ndarray) -> pa.RecordBatch:
    """All nodes of a stretch of sorted, distinct paths; ``after`` is the path that follows it.

    A node's words and its place among its parent's children are counted in the
    stretch where the node ends. So the counts of a node that several stretches
    share add up to its whole.
    """
    n = len(paths)
    depth = np.array([len(p) // KEY_BYTES for p in paths])
    shared = np.append(shared_turns(paths), shared_turns([paths[-1], after])[0] if after is not None else -1)
    known = np.concatenate([[-1], shared[:-1]])
    first_node = np.concatenate([[0], np.cumsum(depth - known)])
    goes_on = int(shared[-1])

    said = [np.concatenate([[0], np.cumsum(w)]).tolist() for w in words]
    leaves = (shared < depth).astype(int).tolist()
    member, low, top = convs.tolist(), lowest.tolist(), depth.tolist()
    start, end, group = list(range(n)), list(range(n)), list(range(n))
    below, children = [0] * n, [0] * n
    chains = []

    def close(a: int, at: int) -> tuple[int, int]:
        """Ends group ``a``'s nodes below depth ``at``; returns their saving and whether the highest one ends here."""
        open_to = goes_on if end[a] == n - 1 else -1
        chains.append((start[a], at + 1, top[a], open_to, member[a], low[a], leaves[a], children[a], below[a]))
        total = said[start[a]]
        above, last = total[max(at, 0)], total[top[a]]
        return below[a] + member[a] * (last - above) - (last - total[max(at, min(open_to, top[a]), 0)]), int(at + 1 > open_to)

    parents = np.full(first_node[-1], -1)
    for k in np.argsort(-shared[:-1], kind="stable").tolist():
        at, a, b = int(shared[k]), k, k + 1
        while group[a] != a:
            group[a] = a = group[group[a]]
        while group[b] != b:
            group[b] = b = group[group[b]]
        if top[a] > at:
            # A new branching node; its chain below becomes its first child.
            below[a], children[a] = close(a, at)
            top[a] = at
        more, ends = close(b, at)
        below[a] += more
        children[a] += ends
        parents[first_node[b]] = first_node[start[a]] + at - known[start[a]] - 1
        member[a] += member[b]
        low[a] = min(low[a], low[b])
        leaves[a] += leaves[b]
        end[a] = end[b]
        group[b] = a
    close(0, -1)

    row, high, deep, open_to, member, low, leaves, children, below = np.array(chains, np.int64).T
    sizes = deep - high + 1
    at = ragged(first_node[row] + high - known[row] - 1, sizes)
    level = ragged(high, sizes)
    said_flat, said_at = np.concatenate([np.array(s, np.int64) for s in said]), np.concatenate([[0], np.cumsum([len(s) for s in said])])[:-1]

    def spread(column: np.ndarray) -> np.ndarray:
        return np.repeat(column, sizes)

    def words_to(some: np.ndarray) -> np.ndarray:
        return said_flat[spread(said_at[row]) + np.maximum(some, 0)]

    last, reach = words_to(spread(deep)), np.minimum(spread(open_to), spread(deep))
    saved = spread(below) + spread(member) * (last - words_to(level - 1)) - (last - words_to(np.maximum(level - 1, reach)))
    columns = {
        "depth": level,
        "conv_id": spread(low),
        "n_convs": spread(member),
        "n_children": np.where(level == spread(deep), spread(children), (level + 1 > spread(open_to)).astype(int)),
        "n_leaves": spread(leaves),
        "saved_tokens": saved,
        "is_open": (spread(row) == 0) | (level <= spread(open_to)),
    }
    order = np.argsort(at)
    columns = {name: values[order] for name, values in columns.items()}
    parents = np.where(parents < 0, np.arange(len(parents)) - 1, parents)
    keys = pa.array(node_keys(paths, known), pa.binary())
    no_parent = parents < 0
    columns |= {
        "node": keys,
        "parent": keys.take(pa.array(parents, mask=no_parent)),
        "parent_open": columns["is_open"][parents] & ~no_parent,
        "parent_conv_id": pa.array(columns["conv_id"][parents], mask=no_parent),
    }
    names = [c.split()[0] for c in FOREST.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in map(columns.get, names)], names)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One forest for every batch of sorted paths; the first path of the next batch ends it."""
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = byte_strings(batch["path"])
        if waiting:
            yield forest_of(waiting[0], paths[0], *waiting[1:])
        own = int(batch["own"].to_numpy(zero_copy_only=False).sum())  # the borrowed path stands last
        lists = batch["words"]
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))[:-1]
        words = np.split(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), ends)
        rest = words[:own], batch["n_convs"].to_numpy()[:own], batch["conv_id"].to_numpy(zero_copy_only=False)[:own]
        waiting = (paths[:own], *rest) if own else None
        if own and own < len(paths):
            yield forest_of(waiting[0], paths[own], *waiting[1:])
            waiting = None
    if waiting:
        yield forest_of(waiting[0], None, *waiting[1:])


def sorted_stretches(paths: DataFrame) -> DataFrame:
    """Distinct paths in order, one stretch of them per task, each with the path that follows it."""
    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = paths.groupBy("path", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    ranged = store(distinct.repartitionByRange(parts, "path").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    firsts = ranged.groupBy("part").agg(F.min("path").alias("path"))
    following = firsts.select(F.lag("part").over(Window.orderBy("part")).alias("part"), "path").where("part is not null")
    lent = following.select("path", F.array().cast("array<int>").alias("words"), F.lit(0).cast("long").alias("n_convs"),
                            F.lit(0).cast("long").alias("conv_id"), "part", F.lit(False).alias("own"))
    rows = ranged.withColumn("own", F.lit(True)).unionByName(lent)
    return rows.repartitionById(parts, F.col("part")).sortWithinPartitions("part", "path")


def build_trie(paths: DataFrame) -> DataFrame:
    """Every node of the conversations' prefix trie.

    ``paths`` come from ``conversation_paths``. Returns node (its key), conv_id (the
    smallest member's), depth, parent and parent_conv_id (null for the root),
    n_convs (members: conversations that start with the node's turns), n_children,
    n_leaves (childless nodes under it, itself included) and saved_tokens: the words
    that need not be read again if all members share the turns from this node on.
    Without conversations there is no node.
    """
    found = store(sorted_stretches(paths).mapInArrow(_forests, FOREST), "conversation-forests")
    shared = found.where("is_open").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS))
    shared = store(shared, "shared-conversation-nodes")
    # Shared nodes lie on the edges of stretches: a few for each task.
    lows = broadcast_if_small(shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    inner = found.where("not is_open and not parent_open")
    outer = found.where("not is_open and parent_open").select(*shared.columns).unionByName(shared).join(lows, "parent", "left")
    columns = ("node", "conv_id", "depth", "parent", "parent_conv_id", *COUNTS)
    return inner.select(*columns).unionByName(outer.select(*columns))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        nodes, found = byte_strings(batch["node"]), []
        for node, conv in zip(nodes, batch["conv_id"].to_pylist()):
            if node == key:
                digest.update(b",%d" % conv)
                continue
            if key is not None:
                found.append((key, digest.hexdigest()))
            key, digest = node, hashlib.sha256(b"%d" % conv)
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def digests_of_ends(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids, ascending and comma-joined.

    The ids of a node stream through its task in order and are never held together.
    """
    return paths.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        _digests, "node binary, ends_sha256 string")
