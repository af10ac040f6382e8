"""Packing of tokenised documents into training sequences of a fixed length, without padding.

Each task packs its documents as they come, with a fixed number of sequences open at a time. A
document goes whole into the open sequence that it fills best. When none has room for it, its
first tokens fill up the fullest one, which is then closed. What the tasks leave open is merged
in the end, and the rest cut into sequences of 512, 256, 128 ... tokens, which need no padding.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.arrays import small
from tallyspark.session import new_run_dir

#: Tokens left open that one task merges.
MERGED_TOKENS = 1 << 25
#: A contraction, a word, a number or other characters, each with the space before it; white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function that turns a text into the token ids of a byte-level BPE tokenizer.

    definition: the tokenizer's JSON file. Its merges are run by the tiktoken library, which needs
    a sixth of the time; this takes ids that count up in the order of the merges, as usual."""
    kind = json.loads(definition)
    words, merges = kind["model"]["vocab"], kind["model"]["merges"]
    level = kind["pre_tokenizer"] or {}
    ordered = all(words["".join(m if isinstance(m, list) else m.split(" "))] == 256 + i for i, m in enumerate(merges))
    if level.get("type") != "ByteLevel" or level["add_prefix_space"] or not level["use_regex"] or kind["normalizer"] or not ordered:
        raise ValueError("not a byte-level BPE tokenizer with ids in the order of its merges")
    special = {t["content"]: t["id"] for t in kind["added_tokens"]}
    # Such files write the bytes that are no visible Latin-1 characters as those from 256 on.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in word): i for word, i in words.items() if word not in special}
    encoding = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


class Packer:
    """Places pieces of token ids in sequences of `size` tokens, at most `most_open` at a time."""

    def __init__(self, size: int, most_open: int, first_sequence: int):
        self.size, self.most_open, self.next = size, most_open, first_sequence
        self.open: list[tuple[int, int, list]] = []  # room, sequence and pieces; the fullest first

    def place(self, doc: tuple, start: int, ids: np.ndarray) -> Iterator[tuple]:
        """Takes in a document's ids from `start` on; yields what can no longer change, as (doc,
        start, ids, sequence, offset)."""
        while len(ids):
            at = bisect_left(self.open, (min(len(ids), self.size),))
            if at < len(self.open):
                room, sequence, pieces = self.open.pop(at)
            elif len(self.open) < self.most_open or len(ids) >= self.size:
                room, sequence, pieces = self.size, self.next, []
                self.next += 1
            else:
                room, sequence, pieces = self.open.pop(0)
            pieces.append((doc, start, ids[:room], sequence, self.size - room))
            start, ids, room = start + room, ids[room:], room - len(pieces[-1][2])
            if room:
                self.open.insert(bisect_left(self.open, (room, sequence)), (room, sequence, pieces))
            else:
                yield from pieces

    def left(self) -> Iterator[tuple]:
        """The pieces of the sequences still open, which have no lasting place yet."""
        for _, _, pieces in self.open:
            for doc, start, ids, _, _ in pieces:
                yield doc, start, ids, None, None
        self.open = []


def _batches(pieces: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pieces as Arrow batches of bounded size."""
    rows, held = [], 0
    for (doc_id, doc_tokens), start, ids, sequence, offset in pieces:
        rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), doc_tokens, sequence, offset))
        held += len(ids)
        if held > 1 << 21:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, most_open: int = 32, end: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, start, length, ids, doc_tokens, sequence_id, offset): where each piece of every
    document goes. ids holds its tokens as little-endian unsigned 32-bit numbers.

    tokenizer: the content of a byte-level BPE tokenizer's JSON file. A document is its tokens and
    the id `end`; a null or empty text is that id alone. `start` counts its tokens before the
    piece. Sequences have `size` tokens (a power of two) without gaps; only the last few of the
    table have 1, 2, 4 ... size / 2. A text longer than a sequence fills several. Repeated rows and
    ids are packed each time; no documents give no rows. Other columns are ignored."""
    if size < 1 or size & (size - 1):
        raise ValueError("the length of a sequence must be a power of two")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    kind = rows.limit(0).toArrow().schema.field("id").type
    schema = pa.schema({"id": kind, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()})

    def packer(most_open: int, last: int) -> Packer:  # sequences of either step and any task differ
        return Packer(size, most_open, (2 * TaskContext.get().partitionId() + last) << 32)

    def first(batches):
        own, encode = packer(most_open, 0), encoder(tokenizer)

        def pieces():
            for batch in small(batches):
                for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                    ids = np.append(encode(text or ""), np.uint32(end))
                    yield from own.place((doc_id, len(ids)), 0, ids)
            yield from own.left()

        yield from _batches(pieces(), schema)

    def merge(batches):
        own = packer(1, 1)

        def pieces():
            for batch in batches:
                for row in batch.to_pylist():
                    yield from own.place((row["id"], row["doc_tokens"]), row["start"], np.frombuffer(row["ids"], "<u4"))
            rest = list(own.left())
            while rest:  # a sequence for each power of two in what is left
                tokens = sum(len(ids) for _, _, ids, _, _ in rest)
                own.size = 1 << (tokens.bit_length() - 1)
                for doc, start, ids, _, _ in rest:
                    yield from own.place(doc, start, ids)
                rest = list(own.left())

        yield from _batches(pieces(), schema)

    def stored(part: DataFrame) -> DataFrame:
        folder = new_run_dir(spark, "packed")
        part.write.option("compression", "zstd").parquet(folder)
        return spark.read.parquet(folder)

    packed = stored(rows.mapInArrow(first, columns))
    open_ = packed.where("sequence_id is null")
    tokens = open_.agg(F.sum("length")).first()[0] or 0
    merged = stored(open_.repartition(1 + tokens // MERGED_TOKENS).mapInArrow(merge, columns))
    return packed.where("sequence_id is not null").union(merged).withColumnRenamed("id", id_column)
