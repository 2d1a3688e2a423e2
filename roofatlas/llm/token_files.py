"""Token ids of a corpus in compact binary files.

A file holds the ids of many texts, one after the other, each closed by an end
id. The ids are cut into blocks of ``BLOCK`` and stored by a patched frame of
reference: the block's smallest id is subtracted, the rest is packed at the
width that holds ``PACKED_SHARE`` of the ids, and the few larger ones go to a
list of exceptions with their places. At the end stand the starts of all blocks
and an index of the texts, so any text can be read without reading the file.

    magic | blocks | block starts | text ids | text starts | 4 sizes
    block: smallest id, width, exceptions, ids (4 x uint32) | packed bits | places | values

All numbers are little-endian; starts and text ids are 64-bit, the rest 32-bit.
Files are written in the order of the texts' ids by tasks that each get one
range of them. A task that is repeated writes files under new names, and only
the files that its successful run reports are read.

Defined results: a null or empty text has the end id alone; texts with equal ids
stand next to each other; a null id comes first and is read back as null.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roofatlas.llm import tables
from roofatlas.session import materialize, scratch_path

BLOCK = 4096
PACKED_SHARE = 0.95
END_ID = 2
MAGIC = b"PFORIDS1"
#: Ids after which a task goes on with a new file.
FILE_IDS = 1 << 25
#: White space that tiktoken's split pattern is sure to take in one piece.
LONGEST_SPACE = 100_000
NO_ID = -(1 << 63)
#: The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack(ids: np.ndarray) -> bytes:
    """One block of ids (uint32)."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    width = int(np.quantile(rest, PACKED_SHARE, method="higher")).bit_length()
    large = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = (rest[:, None] >> np.arange(width, dtype="u4")).astype("u1") & 1
    head = np.array([low, width, len(large), len(ids)], "<u4")
    return b"".join([head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), large.astype("<u4").tobytes(), rest[large].astype("<u4").tobytes()])


def unpack(block: bytes) -> np.ndarray:
    low, width, large, n = np.frombuffer(block, "<u4", 4).tolist()
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(block, "u1", size, 16), count=n * width, bitorder="little").reshape(n, width)
    rest = bits.astype("u4") @ (np.uint32(1) << np.arange(width, dtype="u4")) if width else np.zeros(n, "u4")
    places = np.frombuffer(block, "<u4", 2 * large, 16 + size)
    rest[places[:large]] = places[large:]
    return rest + np.uint32(low)


class Writer:
    """Writes one file; ``add`` takes the texts in order."""

    def __init__(self, stream):
        self.stream, self.at, self.ids = stream, len(MAGIC), 0
        self.held: list[np.ndarray] = []
        self.waiting = 0
        self.blocks, self.texts, self.starts = [], [], []
        stream.write(MAGIC)

    def add(self, text_id: int | None, ids: np.ndarray) -> None:
        self.texts.append(NO_ID if text_id is None else text_id)
        self.starts.append(self.ids)
        self.held.append(ids)
        self.ids += len(ids)
        self.waiting += len(ids)
        if self.waiting >= 16 * BLOCK:
            self.flush(self.waiting // BLOCK * BLOCK)

    def flush(self, n: int) -> None:
        ids = np.concatenate([*self.held, np.empty(0, "u4")]).astype("u4")
        for k in range(0, n, BLOCK):
            block = pack(ids[k : min(k + BLOCK, n)])
            self.blocks.append(self.at)
            self.stream.write(block)
            self.at += len(block)
        self.held, self.waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self.flush(self.waiting)
        self.blocks.append(self.at)
        index = [self.blocks, self.texts, self.starts, [len(self.blocks), len(self.texts), self.ids, self.at]]
        self.stream.write(b"".join(np.array(x, "<i8").tobytes() for x in index))
        self.stream.close()


def read(file) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Id, start and token ids of each text of an open file, block after block."""
    file.seek(file.size() - 32)
    blocks, texts, total, at = np.frombuffer(file.read(32), "<i8").tolist()
    file.seek(at)
    index = np.frombuffer(file.read(8 * (blocks + 2 * texts)), "<i8")
    begin, names, starts = index[:blocks], index[blocks : blocks + texts], index[blocks + texts :]
    held, first, block = np.empty(0, "u4"), 0, 0
    for name, start, end in zip(names.tolist(), starts.tolist(), [*starts[1:].tolist(), total]):
        more = []
        while block * BLOCK < end:
            file.seek(int(begin[block]))
            more.append(unpack(file.read(int(begin[block + 1] - begin[block]))))
            block += 1
        if more:
            held, first = np.concatenate([held[start - first :], *more]), start
        yield (None if name == NO_ID else name), start, held[start - first : end - first]


class Encoder:
    """Ids as the tokenizers library gives them.

    tiktoken reads the same vocabulary several times faster, but does not know
    special tokens in a text and fails on very long runs of white space; texts
    that hold either are left to the other library.
    """

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special) or len(text) > LONGEST_SPACE < max(map(len, re.findall(r"\s+", text)), default=0):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def open_folder(folder: str):
    """File system and path of a folder given as a path or URI."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizers: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Writes all texts; returns ``part``, ``number``, ``path``, ``ids`` of every file, in their order."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, number, writer = Encoder(tokenizers), TaskContext.get().partitionId(), 0, None
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        done = []

        def finish() -> None:
            writer.close()
            done.append({"part": part, "number": number, "path": path, "ids": writer.ids})

        for batch in batches:
            for text_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    path = f"{base}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
                    writer = Writer(system.open_output_stream(path))
                writer.add(text_id, np.array([*encoder.encode(text.as_py() or ""), end_id], "u4"))
                if writer.ids >= FILE_IDS:
                    finish()
                    writer, number = None, number + 1
        if writer:
            finish()
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()), ("ids", pa.int64())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(ordered.mapInArrow(write, "part int, number int, path string, ids bigint"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every text, read from the files."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    files = files.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                rows = []
                with system.open_input_file(path) as file:
                    for name, at, ids in read(file):
                        rows.append({"doc_id": name, "start": start + at, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4"))})
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, fields)

    spread = files.repartition(max(1, files.count()))  # given a number, adaptive execution leaves the files apart
    return spread.mapInArrow(load, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Writes every document's ids to files and reads them back: place, length and checksum."""
    folder = scratch_path(spark, "token_ids")
    return read_token_files(write_token_files(tables.read(spark, base, "documents"), folder), folder)
