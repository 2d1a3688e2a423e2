"""Language identification by piece probabilities, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary,
estimated from the pieces of its labelled texts. A word can be written in many
ways as a row of pieces; a forward pass over its bytes sums the probabilities of
all of them, for all languages at once. Words sort into shared beginnings, whose
sums are kept from one word to the next. A text's language is the one under
which its words are most probable, and the score is that language's posterior
among all learned ones, each as likely as any other beforehand.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text if nothing was learned. Of equally probable languages the
first by name wins. Words are runs of letters; one of more than
``MOST_LETTERS`` is scored in parts, and sums that come near the smallest number
are taken as logarithms, so the score is defined however much was learned.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import tables

MOST_LETTERS = 16
#: Added to every count of a piece.
SMOOTHING = 0.5
#: Factor for each byte; it is the same for all languages and keeps sums near 1.
BYTE_FACTOR = 1024.0
#: Words kept by one task between batches; beyond it the store starts anew.
MAX_WORDS_KEPT = 600_000
#: Words whose forward sums are worked out together.
WORDS_AT_ONCE = 50_000
#: Forward sums from this value down are worked out again as logarithms.
SMALLEST_SUM = 1e-250
UNKNOWN = "und"
#: Of the remainders of the id's checksum by 4, the one that is not learned from.
HELD_OUT = 2


def pieces(path: str) -> dict[bytes, int]:
    """The vocabulary: pieces (bytes) and their ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def letters(text: str) -> list[str]:
    """Runs of letters in lower case, of bounded length."""
    import regex

    return regex.findall(r"\p{L}{1,%d}" % MOST_LETTERS, text.lower())


def learn(texts: DataFrame, path: str | None = None) -> dict[str, np.ndarray]:
    """Piece probabilities per language, from columns ``text`` and ``lang``."""
    path = path or vocabulary_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = pieces(path)
        encoding = tiktoken.Encoding("pieces", pat_str=r" \p{L}+", mergeable_ranks=ranks, special_tokens={})
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                words = letters(text.as_py() or "")
                if words:
                    ids = encoding.encode_ordinary(" " + " ".join(words))
                    counts = np.bincount(ids, minlength=len(ranks))
                    seen[lang] = seen[lang] + counts if lang in seen else counts
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "piece", "n"])

    counted = texts.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, piece bigint, n bigint")
    rows = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()  # a row per language and piece at most
    size, found = len(pieces(path)), {}
    for lang, own in sorted(rows.groupby("lang"), key=lambda x: x[0]):
        counts = np.full(size, SMOOTHING)
        counts[own["piece"].to_numpy()] += own["n"].to_numpy()
        found[lang] = counts / counts.sum()
    return found


class Scorer:
    """Log-probabilities of words under all languages."""

    def __init__(self, chances: np.ndarray, path: str):
        ranks = pieces(path)
        sized = [(p, i) for p, i in ranks.items() if len(p) <= 4 * MOST_LETTERS + 1]
        #: Number of each piece; endings of pieces that are none themselves have -1.
        self.number = {p[k:]: -1 for p, _ in sized for k in range(1, len(p))} | dict(sized)
        lengths = np.zeros(chances.shape[1])
        lengths[[i for _, i in sized]] = [len(p) for p, _ in sized]
        self.chance = chances.T * BYTE_FACTOR ** lengths[:, None]
        self.languages = len(chances)
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.logs = np.empty((0, self.languages))

    def pieces_before(self, word: bytes, end: int) -> Iterator[tuple[int, int]]:
        """Start and number of every piece of the word that ends at ``end``."""
        for start in range(end - 1, -1, -1):
            number = self.number.get(word[start:end])
            if number is None:  # nothing longer is a piece either
                return
            if number >= 0:
                yield start, number

    def forward_sums(self, words: list[bytes]) -> np.ndarray:
        """A row of sums for each of the sorted words.

        Every distinct beginning is a node and is summed once. A piece leads from
        one node to a longer one, so all nodes of a length are summed together.
        """
        source, piece, target, length, ends = array("i"), array("i"), array("i"), array("i", [0]), array("i")
        path, nodes = b"", [0]
        for word in words:
            k, most = 0, min(len(path), len(word))
            while k < most and path[k] == word[k]:
                k += 1
            del nodes[k + 1 :]
            for end in range(k + 1, len(word) + 1):
                for start, number in self.pieces_before(word, end):
                    source.append(nodes[start])
                    piece.append(number)
                    target.append(len(length))
                nodes.append(len(length))
                length.append(end)
            path = word
            ends.append(nodes[-1])
        source, piece, target, length, ends = (np.array(a, "i8") for a in (source, piece, target, length, ends))
        order = np.argsort(length[target], kind="stable")
        source, piece, target = source[order], piece[order], target[order]
        sums = np.zeros((len(length), self.languages))
        sums[0] = 1.0
        cuts = np.searchsorted(length[target], np.arange(1, length.max() + 2))
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                to, first = np.unique(target[low:high], return_index=True)
                sums[to] = np.add.reduceat(sums[source[low:high]] * self.chance[piece[low:high]], first)
        return sums[ends]

    def learn_words(self, words: set[str]) -> None:
        """Logarithms of the forward sums of new words."""
        coded = sorted((b" " + w.encode(), w) for w in words)
        self.row.update({w: i for i, (_, w) in enumerate(coded, len(self.row))})
        found = [self.logs]
        for k in range(0, len(coded), WORDS_AT_ONCE):
            some = [word for word, _ in coded[k : k + WORDS_AT_ONCE]]
            sums = self.forward_sums(some)
            logs = np.log(np.maximum(sums, SMALLEST_SUM))
            for i in np.flatnonzero((sums <= SMALLEST_SUM).any(axis=1)):
                logs[i] = self.log_sums(some[i])
            found.append(logs)
        self.logs = np.concatenate(found)

    def log_sums(self, word: bytes) -> np.ndarray:
        """Logarithms of a word's forward sums, for words too rare for plain numbers."""
        sums = [np.zeros(self.languages)]
        for end in range(1, len(word) + 1):
            parts = [sums[start] + np.log(self.chance[number]) for start, number in self.pieces_before(word, end)]
            sums.append(np.logaddexp.reduce(parts) if parts else np.full(self.languages, -np.inf))
        return sums[-1]

    def score(self, texts: list[str]) -> list[np.ndarray | None]:
        """Posterior of each language per text; None where a text has no letter."""
        split = [letters(t) for t in texts]
        new = set().union(*split).difference(self.row)
        if len(self.row) + len(new) > MAX_WORDS_KEPT:
            self.forget()
            new = set().union(*split)
        self.learn_words(new)
        out: list[np.ndarray | None] = []
        for words in split:
            if not words:
                out.append(None)
                continue
            total = self.logs[np.fromiter(map(self.row.__getitem__, words), "i8", len(words))].sum(axis=0)
            chance = np.exp(total - total.max())
            out.append(chance / chance.sum())
        return out


def identify(text: Column, model: dict[str, np.ndarray], path: str | None = None) -> Column:
    """Struct of ``lang`` and ``score`` for a text column."""
    path = path or vocabulary_file()
    names, chances = list(model), np.array(list(model.values())) if model else None

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(chances, path) if names else None
        for batch in batches:
            found = []
            for k in range(0, len(batch), 500):
                texts = [t or "" for t in batch.slice(k, 500).to_pylist()]
                found += scorer.score(texts) if scorer else [None] * len(texts)
            langs = pa.array([UNKNOWN if p is None else names[int(p.argmax())] for p in found], pa.string())
            yield pa.StructArray.from_arrays([langs, pa.array([0.0 if p is None else float(p.max()) for p in found], pa.float64())], ["lang", "score"])

    return best(text)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = tables.read(spark, base, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT)
    model = learn(docs.where(~F.coalesce("held_out", F.lit(False))))
    found = docs.select("doc_id", "held_out", identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
