"""BPE encoding and decoding of whole texts with a public tokenizer file.

The words of a batch that were not seen before form a trie. A depth-first walk
over it carries, for every prefix, the last token of the prefix's encoding. That
token alone determines the rest: cut it off, and what remains is a shorter prefix
whose last token is known already. So a prefix shared by thousands of words is
encoded once, and reading a word's ids is a walk back along its own path.

A token may follow another one exactly if no merge would have joined them
across their border before both were complete (``Merges.stay_apart``).

Defined results: a null or empty text has no ids and decodes to the empty
text. Special tokens written out in a text become their own ids, as in the
tokenizers library. Texts of any length are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofatlas.llm import tables

NEVER = 1 << 60
#: Words kept by one task between batches; beyond it, those not met lately go.
MAX_WORDS_KEPT = 300_000
#: Unicode white space, the characters that separate words.
SPACES = "\t\n\x0b\x0c\r \x85\xa0  -     　"
#: Latin characters, without white space. No two of them combine, and the lower case
#: of each is one of them; U+0130, which becomes two characters, is left out.
LATIN = "\0-\x08\x0e-\x1f!-\x84\x86-\x9f\xa1-įı-ſ"
#: The pieces of a lower-case text, as the tokenizer file gives them.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: How a byte-level vocabulary writes the bytes that are no visible characters.
HIDDEN_BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173]) if b != 32}


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Merges:
    """The vocabulary of a BPE model and the order in which pairs merge."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.rank[self.ids[a], self.ids[b]] = r
            self.parts[self.ids[a + b]] = (r, self.ids[a], self.ids[b])
        self.openings = {t[:k] for t in self.ids for k in range(len(t) + 1)}
        self._steps: dict[tuple[str, str], tuple[str, list[tuple[int, int]]]] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self._apart: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stood at the left (1) or right (2) edge while ``token``
        was built, first to last, each with the rank of the merge that ended it."""
        known = self._edges[side - 1]
        if token not in known:
            steps, end = [], NEVER
            at = token
            while True:
                steps.append((at, end))
                if at not in self.parts:
                    break
                end = self.parts[at][0]
                at = self.parts[at][side]
            known[token] = steps[::-1]
        return known[token]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' characters across their border."""
        if (left, right) in self._apart:
            return self._apart[left, right]
        a, b, i, j, apart = self._edge(left, 2), self._edge(right, 1), 0, 0, True
        while True:
            (x, x_end), (y, y_end) = a[i], b[j]
            r = self.rank.get((x, y), NEVER)
            # of equal merges the leftmost goes first
            if r < x_end and r <= y_end and r != NEVER:
                apart = False
                break
            if x_end == y_end == NEVER:
                break
            if x_end <= y_end:
                i += 1
            else:
                j += 1
        self._apart[left, right] = apart
        return apart

    def _step(self, seen: str, c: str) -> tuple[str, list[tuple[int, int]]]:
        """After ``seen``, the longest end of the prefix that opens a token, comes
        ``c``: the new such end, and the tokens that end here with their lengths."""
        text = seen + c[0]
        whole = text + self.end if len(c) > 1 else text
        return self._steps.setdefault(
            (seen, c),
            (
                next(text[k:] for k in range(len(text) + 1) if text[k:] in self.openings),
                [(self.ids[whole[k:]], len(text) - k) for k in range(len(text)) if whole[k:] in self.ids],
            ),
        )

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each word (byte-level characters), packed as 32-bit integers.

        Sorted, the words are a trie laid out depth first: what a word shares
        with the word before it is the path already walked, and only the
        branch that is new gets new states.
        """
        out: dict[str, bytes] = {}
        steps, step, known, stay_apart = self._steps, self._step, self._apart, self.stay_apart
        closes = self.end or "\0"  # marks the last character of a word
        path, states = "", [("", 0, 0)]  # per prefix length: open end, last token, its start
        for word in sorted(words):
            depth, most = 0, min(len(path), len(word) - 1)
            while depth < most and path[depth] == word[depth]:
                depth += 1
            del states[depth + 1 :]
            seen = states[depth][0]
            for c in [*word[depth:-1], word[-1] + closes]:
                depth += 1
                seen, tokens = steps.get((seen, c)) or step(seen, c)
                for token, size in tokens:
                    k = depth - size
                    if k == 0:
                        break
                    pair = states[k][1], token
                    if known[pair] if pair in known else stay_apart(*pair):
                        break
                else:
                    raise ValueError(f"the vocabulary cannot write {word!r}")
                states.append((seen, token, k))
            states.pop()  # the closing character belongs to this word alone
            path = word[:-1]
            found = [token]
            while k:
                _, token, k = states[k]
                found.append(token)
            found.reverse()
            out[word] = array("i", found).tobytes()
        return out


def latin_pieces(spec: dict) -> re.Pattern | None:
    """The tokenizer's split pattern for lower-case Latin text, or None if the
    tokenizer prepares texts by other steps than those named here."""
    steps = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]
    if [*spec["normalizer"].get("normalizers", []), *spec["pre_tokenizer"].get("pretokenizers", [])] != steps:
        return None
    latin = [chr(c) for c in range(0x180)]
    letters, numbers = "".join(filter(str.isalpha, latin)), "".join(filter(str.isnumeric, latin))
    return re.compile(SPLIT.replace(r"\p{L}", letters).replace(r"\p{N}", numbers).replace(r"\s", SPACES))


class Encoder:
    """Encodes texts whose words are separated by white space that leaves no token.

    Latin text is cut into the tokenizer's pieces at once, so a piece is encoded once
    however it is capitalized and whatever signs surround it. Words with other
    characters are cleaned and split by the tokenizers library.
    """

    other = re.compile(f"[^{LATIN}{SPACES}]")
    other_words = re.compile(f"(?<![^{SPACES}])([{LATIN}]*+[^{LATIN}{SPACES}][^{SPACES}]*)")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # the library only cleans and splits words here, so it gets no vocabulary
        bare = {"added_tokens": [], "model": spec["model"] | {"vocab": {}, "merges": []}}
        library = Tokenizer.from_str(json.dumps(spec | bare))
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.latin = latin_pieces(spec)
        self.merges = Merges(spec["model"])
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words not met since ``known`` was last full

    def words(self, text: str) -> list[str]:
        """The text cut into pieces of Latin text and whole other words; special tokens stand alone."""
        if self.special_at and self.special_at.search(text):
            return [w for part in self.special_at.split(text) for w in ([part] if part in self.special else self.words(part))]
        if not self.latin:
            return [w for w in re.split(f"[{SPACES}]+", text) if w]
        if not self.other.search(text):
            return self.latin.findall(text.lower())
        parts = enumerate(self.other_words.split(text))  # every second one is a word with other characters
        return [w for k, part in parts for w in ([part] if k % 2 else self.latin.findall(part.lower()))]

    def pieces(self, words: list[str]) -> dict[str, list[str]]:
        """The pieces into which the tokenizer splits each word, in one call for all."""
        text = self.normalize(" ".join(words))
        clean = text.split(" ") if words else []
        if len(clean) != len(words):
            raise ValueError("the tokenizer's normalizer must keep words apart")
        found: dict[str, list[str]] = {w: [] for w in words}
        ends = np.cumsum([len(w) + 1 for w in clean]).tolist()
        k = 0
        for piece, (start, _) in self.split(text):
            while start >= ends[k]:
                k += 1
            found[words[k]].append(piece)
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [self.words(t or "") for t in texts]
        if len(self.known) > MAX_WORDS_KEPT // 2:
            self.older, self.known = self.known, {}
        new = set().union(*split).difference(self.known)
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new.difference_update(self.older)
        self.known.update((w, self.special[w]) for w in new if w in self.special)
        new.difference_update(self.special)
        latin = [w for w in new if self.latin and not self.other.search(w)]
        written = " ".join(latin).encode().decode("latin-1").translate(HIDDEN_BYTES).split(" ") if latin else []
        pieces = self.pieces(list(new.difference(latin)))
        packed = self.merges.encode_words({*written, *(p for ps in pieces.values() for p in ps)})
        self.known.update(zip(latin, map(packed.__getitem__, written)))
        self.known.update((w, b"".join(packed[p] for p in ps)) for w, ps in pieces.items())
        return [b"".join(map(self.known.__getitem__, ws)) for ws in split]


class Decoder:
    """Texts of token ids. A tokenizer file without a decoder, as this one,
    gives the tokens as they stand in the vocabulary, joined by one space."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.token = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}

    def decode(self, ids: Iterable[int]) -> str:
        return " ".join(map(self.token.__getitem__, ids))


def parts(array: pa.Array, most: int = 500) -> Iterator[list[str | None]]:
    """The values of a text column, some at a time."""
    for k in range(0, len(array), most):
        yield array.slice(k, most).to_pylist()


def lists_of(rows: list[bytes]) -> pa.Array:
    """Packed ids as an Arrow column of lists."""
    ends = np.cumsum([0] + [len(r) // 4 for r in rows], dtype="int64").astype("int32")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode(text: Column, path: str | None = None) -> Column:
    """Token ids (array<int>) of a text column."""
    path = path or tokenizer_file()

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(path)
        for batch in batches:
            for part in parts(batch):
                yield lists_of(encoder.encode(part))

    return ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """Text of a column of token ids."""
    path = path or tokenizer_file()

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(path)
        for batch in batches:
            yield pa.array([decoder.decode(x.as_py() or ()) for x in batch], pa.string())

    return texts(ids)


def encode_and_decode(text: Column, path: str | None = None) -> Column:
    """Struct of ``ids`` and the text ``decoded`` from them, in one pass."""
    path = path or tokenizer_file()

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(path), Decoder(path)
        for batch in batches:
            for part in parts(batch):  # each leaves the task's memory before the next one
                packed = encoder.encode(part)
                texts = pa.array([decoder.decode(array("i", ids)) for ids in packed], pa.string())
                yield pa.StructArray.from_arrays([lists_of(packed), texts], ["ids", "decoded"])

    return both(text)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's token count, and digests of its ids and decoded text."""
    docs = tables.read(spark, base, "documents")
    both = docs.select("doc_id", encode_and_decode(F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
