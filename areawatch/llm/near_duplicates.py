"""Near-duplicate documents by SimHash fingerprints, without missing a link.

Two fingerprints link when few of their 64 bits differ. Candidates come from the
generalised pigeonhole principle: bits are dealt into parts, each part has its
own threshold, and the thresholds are so chosen that any linked pair meets one
of them. Correlated bits share a part, since they tell fingerprints apart only
once, and the thresholds are those with the fewest expected candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areawatch.llm.tables import batches_of, free_name, row_key, store, text_column

BITS = 64
#: Fingerprints that one task compares with each other; fuller buckets are split into blocks.
BLOCK = 100_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: bytes, width: int) -> int:
    """The bits set in over half of the hashes of all runs of ``width`` words; 0 without words."""
    from xxhash import xxh64_intdigest

    joined = b" ".join(text.translate(_LOWER).split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    ends = np.append(spaces, len(joined))[min(width, len(spaces) + 1) - 1 :].tolist()
    starts = [0, *(spaces + 1).tolist()]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k : k + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and the SimHash of each whole text, as a signed 64-bit integer; null texts are empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            values = np.array([simhash(t, width) for t in batch["text"].cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in keys), pa.array(values.view(np.int64))], [*keys, "fp"])

    texts = docs.select(*(F.col(k).cast("long").alias(k) for k in keys), text_column().alias("text"))
    return texts.mapInArrow(hashed, ", ".join(f"{k} long" for k in (*keys, "fp")))


def bit_statistics(distinct: DataFrame) -> tuple[np.ndarray, int]:
    """How often each pair of bits is set together over all fingerprints, and their number."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches_of(batches):
            bits = _bits(batch["fp"].to_numpy().view(np.uint64)).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        rows = {"i": np.repeat(np.arange(BITS), BITS), "j": np.tile(np.arange(BITS), BITS), "n": total.ravel(), "all": np.full(BITS**2, float(n))}
        yield pa.RecordBatch.from_pydict(rows)

    sums = distinct.select("fp").mapInArrow(together, "i long, j long, n double, all double").groupBy("i", "j")
    rows = sums.agg(F.sum("n").alias("n"), F.sum("all").alias("all")).toPandas()
    counts = np.zeros((BITS, BITS))
    counts[rows["i"], rows["j"]] = rows["n"]
    return counts, int(rows["all"].max()) if len(rows) else 0


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(counts: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of like size, strongly correlated ones together."""
    share = np.diag(counts) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(counts / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        room = (BITS + k) // parts
        first = max(left, key=lambda b: (related[b, sorted(left)].sum(), -b))
        group = [first]
        left.remove(first)
        while len(group) < room:
            best = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def expected_cost(group: list[int], share: np.ndarray, n: int, threshold: int) -> float:
    """Rows probed plus pairs compared when ``group`` may differ in ``threshold`` bits.

    Pairs are estimated from how often two fingerprints differ in each bit.
    """
    if threshold < 0:
        return 0.0
    chance = np.zeros(threshold + 1)
    chance[0] = 1.0
    for bit in group:
        differ = 2 * share[bit] * (1 - share[bit])
        chance = chance * (1 - differ) + np.concatenate([[0], chance[:-1]]) * differ
    probes = sum(comb(len(group), k) for k in range(threshold + 1))
    return 200.0 * n * probes + chance.sum() * n * n / 2


def allocate(counts: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits and their thresholds, with the least expected cost.

    A pair within ``distance`` bits is within the threshold of at least one group
    if the thresholds, each plus one, add up to ``distance`` + 1. Dynamic
    programming spreads that sum over the groups; -1 leaves a group out.
    """
    share, best = np.diag(counts) / max(n, 1), None
    for parts in range(max(1, (distance + 2) // 2), distance + 2):
        groups = group_bits(counts, n, parts)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            costs = [expected_cost(group, share, n, t) for t in range(-1, distance + 1)]
            longer: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, taken) in plans.items():
                for more in range(distance + 2 - spent):
                    option = (cost + costs[more], [*taken, more - 1])
                    longer[spent + more] = min(option, longer.get(spent + more, option))
            plans = longer
        cost, thresholds = plans[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _keys(values: np.ndarray, plan: list[tuple[list[int], int]]) -> Iterator[tuple[int, np.ndarray, bool]]:
    """For each group: its number, every fingerprint's bits in it, and those bits with some flipped."""
    for g, (group, threshold) in enumerate(plan):
        kept = values & np.uint64(sum(1 << b for b in group))
        yield g, kept, True
        for k in range(1, threshold + 1):
            for flipped in combinations(group, k):
                yield g, kept ^ np.uint64(sum(1 << b for b in flipped)), False


def spanning_links(values: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that links connect, and no more.

    Each fingerprint is compared only with those not yet reached, so a dense group
    costs about one comparison a member. Pairs of two probes are left to the
    buckets in which one of them is at home.
    """
    left, right = [], []
    waiting = np.arange(len(values))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            k = reached.pop()
            near = np.bitwise_count(values[waiting] ^ values[k]) <= distance
            if not own[k]:
                near &= own[waiting]
            if near.any():
                found = waiting[near]
                waiting = waiting[~near]
                reached.extend(found.tolist())
                left.append(np.full(len(found), values[k]))
                right.append(values[found])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def bucket_links(keys: np.ndarray, values: np.ndarray, own: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each run of equal ``keys``; small runs are compared all at once."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    none = np.zeros(0, np.uint64)
    left, right = [none], [none]
    small = np.repeat(sizes <= 48, sizes)
    for step in range(1, int(sizes[sizes <= 48].max(initial=1))):
        near = small[:-step] & (keys[step:] == keys[:-step]) & (own[step:] | own[:-step])
        near &= np.bitwise_count(values[step:] ^ values[:-step]) <= distance
        left.append(values[:-step][near])
        right.append(values[step:][near])
    for k in np.flatnonzero(sizes > 48):
        part = slice(starts[k], starts[k] + sizes[k])
        a, b = spanning_links(values[part], own[part], distance)
        left.append(a)
        right.append(b)
    return np.concatenate(left), np.concatenate(right)


def links(distinct: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) of fingerprints within ``distance`` bits that connect all linked ones."""
    plan = allocate(*bit_statistics(distinct), distance)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(batches):
            values = batch["fp"].to_numpy().view(np.uint64)
            for g, keys, own in _keys(values, plan):
                columns = [np.full(len(values), g, np.int32), keys.view(np.int64), values.view(np.int64), np.full(len(values), own)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "bits", "fp", "own"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _and_end(batches_of(batches)):
            table = [rest] if rest is not None else []
            if batch is not None:
                table.append([np.asarray(batch[c].to_numpy(zero_copy_only=False)) for c in ("bucket", "fp", "own")])
            if not table:
                return
            keys, values, own = (np.concatenate(c) for c in zip(*table))
            cut = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
            rest = [keys[cut:], values[cut:], own[cut:]]
            if cut:
                a, b = bucket_links(keys[:cut], values[:cut].view(np.uint64), own[:cut].astype(bool), distance)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    rows = distinct.select("fp").mapInArrow(probes, "part int, bits long, fp long, own boolean")
    full = rows.groupBy("part", "bits").agg(F.count("*").alias("n")).where(F.col("n") > block)
    blocks = F.ceil(F.coalesce(F.col("n"), F.lit(1)) / block).cast("int")
    rows = rows.join(full, ["part", "bits"], "left").withColumn("blocks", blocks)
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # Every pair of a full bucket's blocks meets once; a bucket that is not full has one block.
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, mine).alias("x"), F.greatest(k, mine).alias("y"))))
    keyed = rows.select("*", meets.alias("pair")).select(F.xxhash64("part", "bits", "pair.x", "pair.y").alias("bucket"), "fp", "own")
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = keyed.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(compare, "a long, b long")
    return found.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def connected(edges: DataFrame, label: str = "components") -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with: node, root.

    Large-star and small-star steps alternate: every node's neighbours are linked
    to the smallest of them, until all hang on their component's smallest node.
    Each step's edges are stored, so a lost executor costs one step at most.
    """
    edges = store(edges.select("a", "b"), label)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        joined = down.join(least, "a")
        lower = joined.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = store(lower.union(least.select("a", F.col("root").alias("b"))).distinct(), label)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = now


def with_roots(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct`` (fp, first_doc) with the root that all linked fingerprints share."""
    roots = connected(links(distinct, distance))
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first_doc", F.coalesce("root", "fp").alias("root"))


def near_duplicate_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Each document's fingerprint and the group it belongs to.

    ``docs`` needs doc_id and text; other columns are ignored, a null text is empty
    and has fingerprint 0, which links like any other. Returns doc_id, fingerprint
    (16 hexadecimal digits) and component_id: the smallest doc_id that links reach.
    """
    prints = store(fingerprints(docs, width), "fingerprints")
    distinct = store(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    rooted = with_roots(distinct, distance)
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(firsts, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates.

    Every group keeps one row. One without doc_id stays only if no row of its group
    has one; among such rows, and among those with equal doc_id, a hash decides.
    """
    # Two hashes of 64 bits tell rows apart, however many there are.
    hashes = {"row_key": row_key(), "second_key": F.xxhash64("text", "doc_id")}
    keyed = docs.select("doc_id", "text", *(h.alias(name) for name, h in hashes.items()))
    prints = store(fingerprints(keyed, width, ("doc_id", *hashes)), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *hashes))
    distinct = store(prints.groupBy("fp").agg(first.alias("first_doc")), "distinct-fingerprints")
    firsts = with_roots(distinct, distance).groupBy("root").agg(F.min("first_doc").alias("first_doc"))
    free = {name: free_name(docs, name) for name in hashes}
    kept = firsts.select(*(F.col(f"first_doc.{name}").alias(key) for name, key in free.items()))
    # Both steps go by the same keys, so that the texts are shuffled once.
    keys = list(free.values())
    return docs.withColumns({free[n]: h for n, h in hashes.items()}).join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
