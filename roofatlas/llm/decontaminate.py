"""Finds passages of benchmark items in training texts, edited copies included.

Word n-grams of the items that are rare in the corpus are seeds. Where a text
holds a seed, the item is aligned with the words around it by Smith-Waterman
(match 2, mismatch -1, gap -1), and the score is the share of the best score
that the item could reach. So a copy with some words changed, left out or added
still scores high, while a common phrase alone does not.

How rare is told from the corpus itself: an item's n-gram is rare if it is found
in no more than ``RARE_TIMES`` times as many texts as the median of those of the
item that are found at all. So an item that a third of all texts has copied has
rare n-grams too. One rare n-gram is a seed; of the others it takes two that lie
as near to each other as in the item, which a chance phrase seldom brings.

The items, not the texts, are cut into blocks of bounded size, and each block is
sent to the tasks that scan the texts. Texts are never shuffled.

Defined results: null and empty texts hold nothing; items of fewer words than
an n-gram are too short to tell and are never found; repeated items are found
under the smallest of their ids, null ids last. Different items with the same id,
or with none, are all searched, and each is found under that id.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import tables

SEED_WORDS = 3
RARE_TIMES = 2
LEAST_SCORE = 0.5
#: Words of benchmark items that are sent to the tasks at a time.
BLOCK_WORDS = 1_000_000
#: Id and words of a benchmark item. Ids may be null or repeated.
Item = tuple[int | None, list[str]]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def grams_of(words: list[str], n: int) -> Iterator[tuple[str, ...]]:
    return zip(*(words[i:] for i in range(n)))


def alignment(item: list[str], passage: list[str]) -> float:
    """Smith-Waterman score of the best local alignment, over the item's own best."""
    number = {w: i for i, w in enumerate(dict.fromkeys(item))}
    there = np.array([number.get(w, -1) for w in passage])
    across = np.arange(1, len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, "int64"), 0
    for w in item:
        new = np.maximum(row[:-1] + np.where(there == number[w], 2, -1), row[1:] - 1)
        # a gap along the passage costs one a word: the best start before each place
        new = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + across) - across, 0)
        row[1:] = new
        best = max(best, int(new.max()))
    return best / (2 * len(item))


class Seeds:
    """Seeds of a block of items, and the search for the items in a text."""

    def __init__(self, items: list[Item], seeds: dict[tuple[str, ...], list[tuple[int, int, int]]], n: int):
        self.items, self.seeds, self.n = items, seeds, n  # per n-gram: item's number, place, and 2 if rare, else 1

    def search(self, text: str | None, least: float) -> list[tuple[int | None, float]]:
        """Ids of the items found in the text with their scores, best alignment each."""
        words = words_of(text)
        met = self.seeds.keys() & set(grams_of(words, self.n))
        if not met:
            return []
        starts = defaultdict(list)
        for at, gram in enumerate(grams_of(words, self.n)):
            if gram in met:
                for item, offset, weight in self.seeds[gram]:
                    starts[item].append((at - offset, weight))
        found = []
        for item, at in starts.items():
            if sum(weight for _, weight in at) > 1 and (best := self.best(self.items[item][1], words, sorted(at))) >= least:
                found.append((item, best))
        return [(self.items[item][0], score) for item, score in sorted(found)]

    def best(self, item: list[str], words: list[str], starts: list[tuple[int, int]]) -> float:
        """Best alignment of an item around the places where it may start."""
        size, windows = len(item), []
        for k, weight in starts:
            if k >= 0 and words[k : k + size] == item:
                return 1.0  # what the alignment of an exact copy scores
            lo, hi = max(0, k - size // 2), k + size + size // 2
            if windows and lo <= windows[-1][1]:  # overlapping windows are one
                windows[-1][1:] = hi, windows[-1][2] + weight
            else:
                windows.append([lo, hi, weight])
        return max([alignment(item, words[lo:hi]) for lo, hi, weight in windows if weight > 1], default=0.0)


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[Item]]:
    """The distinct items, each an id and words, in blocks of about ``block_words`` words."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (5 * block_words)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        yield [(r.item_id, words_of(r.text)) for r in rows]


def seeds_of(docs: DataFrame, items: list[Item], n: int = SEED_WORDS) -> Seeds:
    """The items' n-grams that the texts hold, weighted by a count over all texts."""
    places = defaultdict(list)
    for item, (_, words) in enumerate(items):
        for at, gram in enumerate(grams_of(words, n)):
            places[gram].append((item, at))
    number = {gram: i for i, gram in enumerate(places)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(number.keys() & set(grams_of(words_of(text.as_py()), n)))
        yield pa.RecordBatch.from_arrays([pa.array([number[g] for g in held], pa.int64()), pa.array(held.values(), pa.int64())], ["gram", "texts"])

    counted = docs.select("text").mapInArrow(count, "gram bigint, texts bigint").groupBy("gram").agg(F.sum("texts"))
    texts = dict(map(tuple, counted.collect()))  # a row for each n-gram of the block at most
    seeds = defaultdict(list)
    for item, (_, words) in enumerate(items):
        grams = [*grams_of(words, n)]
        seen = [texts[number[g]] for g in grams if number[g] in texts]
        most = RARE_TIMES * np.median(seen) if seen else 0
        for at, gram in enumerate(grams):
            if number[gram] in texts:
                seeds[gram].append((item, at, 1 + (texts[number[gram]] <= most)))
    return Seeds(items, dict(seeds), n)


def leaks(text: Column, seeds: Seeds, least: float = LEAST_SCORE) -> Column:
    """Items of one block found in a text column: array of (item_id, score)."""

    @F.arrow_udf("array<struct<item_id: bigint, score: double>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())]))
        return pa.array([[{"item_id": i, "score": s} for i, s in seeds.search(t.as_py(), least)] for t in texts], kind)

    return found(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` of every item found in a text."""
    found = None
    for items in item_blocks(benchmark):
        pairs = docs.select("doc_id", F.explode(leaks(F.col("text"), seeds_of(docs, items), least)).alias("leak"))
        found = pairs if found is None else found.union(pairs)
    return found.select("doc_id", "leak.item_id", "leak.score")


def clean(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """The rows whose text holds no benchmark item."""
    kept = docs
    for items in item_blocks(benchmark):
        kept = kept.where(F.size(leaks(F.col("text"), seeds_of(docs, items), least)) == 0)
    return kept


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its score."""
    return contaminated(tables.read(spark, base, "documents"), tables.read(spark, base, "benchmark"))
