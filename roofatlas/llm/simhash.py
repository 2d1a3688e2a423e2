"""Near-duplicate texts by SimHash fingerprints, linked through BK-trees.

A fingerprint has 64 bits; two texts are linked if theirs differ in at most
``radius`` bits, and duplicates are the connected components of the links.

In a BK-tree every child hangs on its parent by their integer Hamming
distance, so a search around a value at distance d from a node follows only
the edges d - radius to d + radius. One tree over all texts would have to
pass through the driver to be broadcast, so the fingerprints are cut into
shards that need no other shard: of ``radius + 1`` blocks of bits, two close
fingerprints share at least one whole block. Each block and its value is a
shard, and its tree is sent, by the shuffle, to the one task that also gets all
its queries. Equal fingerprints are one value in a tree, however
many texts share them.

Defined results: null, empty and blank texts have fingerprint zero and are
linked like any other; a text of fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roofatlas.llm import tables
from roofatlas.llm.components import connected_components
from roofatlas.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: (query, node) pairs that a tree search holds at once.
MOST_PAIRS = 1 << 18


def simhash(text: str, size: int) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if set in over half the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # for bytes, both know ASCII only
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else iter([b" ".join(words)] if words else [])
    ones, n = np.zeros(64, "int64"), 0
    while some := [xxh64_intdigest(s, SEED) for s in islice(shingles, 1 << 16)]:
        ones += np.unpackbits(np.array(some, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
        n += len(some)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash (bigint) of a text column over shingles of ``words`` words."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or "", words) for t in texts], pa.int64())

    return prints(text)


def forest_links(shard: np.ndarray, value: np.ndarray, radius: int) -> np.ndarray:
    """For each value, the position of the first value of its shard that it reaches.

    ``shard`` is sorted; values of a shard differ. One BK-tree per shard is
    built and searched, all trees level by level at the same time.
    """
    n = len(value)
    bits = value.view("u8")
    root = np.searchsorted(shard, shard)
    # edges of all trees, as node * 65 + distance, with the child each leads to
    edge, child = [np.empty(0, "int64")], [np.empty(0, "int64")]
    at, left = root.copy(), np.flatnonzero(root != np.arange(n))
    while left.size:
        step = at[left] * 65 + np.bitwise_count(bits[left] ^ bits[at[left]])
        new, first = np.unique(step, return_index=True)
        edge.append(new)
        child.append(left[first])
        at[left] = left[first][np.searchsorted(new, step)]
        left = left[at[left] != left]
    edge, child = np.concatenate(edge), np.concatenate(child)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]
    near: list[np.ndarray] = []
    todo = [(q := np.arange(k, min(k + MOST_PAIRS // 4, n)), root[q]) for k in range(0, n, MOST_PAIRS // 4)]
    while todo:
        query, node = todo.pop()
        if len(query) > MOST_PAIRS:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        d = np.bitwise_count(bits[query] ^ bits[node]).astype("int64")
        hit = (d <= radius) & (node < query)
        if hit.any():
            near.append(np.stack([query[hit], node[hit]]))
        lo = np.searchsorted(edge, node * 65 + np.maximum(d - radius, 0))
        many = np.searchsorted(edge, node * 65 + np.minimum(d + radius, 64), "right") - lo
        if many.any():
            steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            todo.append((np.repeat(query, many), child[np.repeat(lo, many) + steps]))
    first = np.arange(n)
    if near:
        a, b = np.concatenate(near, axis=1)
        while True:
            old = first.copy()
            np.minimum.at(first, a, first[b])
            np.minimum.at(first, b, first[a])
            first = first[first]
            if (first == old).all():
                break
    return first


def whole_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shards and values of sorted batches, cut only where a shard ends."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        shard, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        if len(shard):
            cut = int(np.searchsorted(shard, shard[-1]))
            if cut or (held and held[-1][0][-1] != shard[-1]):
                held.append((shard[:cut], value[:cut]))
                yield tuple(map(np.concatenate, zip(*held)))
                held = []
            held.append((shard[cut:], value[cut:]))
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``).

    Two fingerprints within the radius are always connected, though not always
    by a link of their own: a shard reports each value with the first value
    that it reaches, so there are never more links than values.
    """
    blocks = radius + 1
    ends = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(ends, ends[1:])]
    signed = [m - (1 << 64 if m >> 63 else 0) for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, value in whole_shards(batches):
            first = forest_links(shard, value, radius)
            linked = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[first[linked]])], ["a", "b"])

    shards = prints.select(F.explode(keys).alias("shard"), "print")
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest doc_id reachable, per row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Rows
    with a null doc_id take part; a component of such rows alone has a null id.
    """
    prints = materialize(docs.select("doc_id", fingerprint(F.col("text"), words).alias("print")))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(classes.select("print"), radius))
    groups = classes.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root")
    )
    groups = materialize(groups)
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(smallest, "root").select("print", "root", "component_id"), "print").select(
        "doc_id", "print", "root", "component_id"
    )


def keep_one_each(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The row with the smallest doc_id of every group of near-duplicates.

    Null ids come last. If different texts share an id, each group still keeps
    a row of its own. If a row is repeated, one of its copies stays.
    """
    id_and_text = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    key = F.sha2(id_and_text, 256)
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", key.alias("key")).alias("doc_id"), "text")
    firsts = near_duplicates(named, words, radius).where(F.col("doc_id") == F.col("component_id"))
    firsts = firsts.select("doc_id.key").distinct()
    kept = docs.select(key.alias("key"), F.struct("*").alias("row")).join(firsts, "key", "left_semi")
    copies = Window.partitionBy("key").orderBy("key")
    return kept.withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = near_duplicates(tables.read(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
