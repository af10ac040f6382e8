"""Documents in blocks of neighbouring ids, and questions that the blocks ask one another.

A block is what one task handles at a time: some megabytes of text, ids in ascending order
from block to block. Each block sends its sorted distinct hashes, cut by value into slices;
the task that holds a slice compares what the blocks sent and answers with one bit a hash.
A hash that occurs in every document is so sent once a block at most, never once a document,
and "an earlier document has it" needs no ids at all.

A block cuts its hashes into about a thousand slices at most. Where there are more blocks than
that, a thousand neighbours first merge what they sent to a slice, which is again as much as one
block holds, and ask on together, with finer slices. So the rows sent grow with the text, not
with its square, and no task holds more than it does for a small table.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
#: A block sends rows to 2 ** FAN_BITS slices at most, and as many blocks merge theirs.
FAN_BITS = 10
#: Blocks beyond this number share partitions, where they are still handled one by one.
MOST_PARTITIONS = 1 << 15
LAST_ID = (1 << 63) - 1
SENT = "slice int, block int, hashes binary, more binary"
ANSWERS = "block int, slice int, bits binary"
_SENT = pa.schema([("slice", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("more", pa.binary())])
_ANSWERS = pa.schema([("block", pa.int32()), ("slice", pa.int32()), ("bits", pa.binary())])


class Blocks(NamedTuple):
    """rows: doc_id, text and block, dealt out by block. slice_bits: the leading bits of a
    hash that name its slice. text_bytes: size of all texts."""

    rows: DataFrame
    count: int
    slice_bits: int
    text_bytes: int
    fan_bits: int


def _limits(rank: str | Column, parts: int) -> Column:
    """The values that part the ranks into so many equal parts."""
    return F.array_distinct(F.percentile_approx(rank, [i / parts for i in range(1, parts)], max(10_000, 20 * parts)))


def _below(limits: Column, rank: Column, parts: int) -> Column:
    """How many of the limits between so many parts lie below the rank, by binary search."""
    steps = F.lit([1 << i for i in reversed(range((parts - 1).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(limits, at + step - 1) < rank, at + step).otherwise(at))


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_bits: int = FAN_BITS) -> Blocks:
    """Deals documents out in blocks of about this many bytes of text. Rows with one id share
    a block; rows without an id come last."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    ranges = min(count, 1 << fan_bits)
    limits = (docs.agg(_limits(rank, ranges)).first()[0] or []) if ranges > 1 else []
    rows = docs.select("doc_id", "text", (_below(F.lit(limits), rank, ranges) if limits else F.lit(0)).cast("int").alias("block"))
    if count > ranges:  # each range has its own limits, in a table, as all of them are too many for the plan
        inner = math.ceil(count / ranges)
        finer = rows.groupBy("block").agg(_limits(rank, inner).alias("limits")).checkpoint()
        rows = rows.join(finer, "block").select("doc_id", "text", (F.col("block") * inner + _below(F.col("limits"), rank, inner)).cast("int").alias("block"))
        count = ranges * inner
    return Blocks(rows.repartition(min(count, MOST_PARTITIONS), "block"), count, min(fan_bits, max(1, count.bit_length() - 1)), size, fan_bits)


def ids(table: pa.Table) -> np.ndarray:
    """The rows' ids for comparing, null as the largest."""
    return table["doc_id"].cast(pa.int64()).fill_null(LAST_ID).to_numpy()


def packed(values: np.ndarray) -> bytes:
    """Ascending whole numbers as differences, in the fewest bytes that hold each of them."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if not len(steps) or steps.max() <= np.iinfo(k).max)
    return bytes([np.dtype(kind).itemsize]) + steps.astype(kind).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, f"u{data[0]}", offset=1), dtype=np.uint64)


def send(block: int, hashes: np.ndarray, bits: int, slice_bits: int, more: np.ndarray | None = None) -> pa.Table:
    """A block's sorted distinct hashes as rows for the slices. bits: how many bits a hash
    has. more: further bits of each hash, sent as they are."""
    limits = np.searchsorted(hashes, np.arange(1, 1 << slice_bits, dtype=np.uint64) << np.uint64(bits - slice_bits))
    cuts = [0, *limits.tolist(), len(hashes)]
    rows = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            base = np.uint64(k << (bits - slice_bits))
            rows.append((k, block, packed(hashes[a:b] - base), b"" if more is None else more[a:b].tobytes()))
    columns = zip(*rows) if rows else [[]] * 4
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _SENT)], schema=_SENT)


class _Heard:
    """What blocks sent to one slice. hashes, more: the distinct ones in order. at: which of
    them each sent one is. again: whether a block of smaller ids sent it too. counts: how often
    each distinct one was sent, or the sum of the numbers sent along (summed)."""

    def __init__(self, table: pa.Table, summed: bool):
        table = table.sort_by("block")
        parts = [unpacked(x) for x in table["hashes"].to_pylist()]
        hashes, more = np.concatenate(parts), np.frombuffer(b"".join(table["more"].to_pylist()), np.uint32)
        self.block, self.slice, self.cuts = table["block"], table["slice"], np.cumsum([len(x) for x in parts])[:-1]
        apart = len(more) > 0 and not summed
        order = np.lexsort((more, hashes)) if apart else np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        if apart:
            new[1:] |= more[order][1:] != more[order][:-1]
        self.again, self.at = np.empty(len(order), bool), np.empty(len(order), np.int64)
        self.again[order] = ~new  # equal hashes stand in the order of their blocks
        self.at[order] = np.cumsum(new) - 1
        self.hashes = hashes[new]
        self.counts = np.bincount(self.at, more if summed else None, len(self.hashes))
        self.more = np.minimum(self.counts, 0xFFFFFFFF).astype(np.uint32) if summed else more[order[new]] if apart else None

    def answer(self, values: np.ndarray) -> pa.Table:
        """One value for each hash that was sent, to the blocks that sent them."""
        rows = [(np.packbits(x) if x.dtype == bool else x).tobytes() for x in np.split(values, self.cuts)]
        return pa.table([self.block, self.slice, pa.array(rows, pa.binary())], schema=_ANSWERS)


def _exchange(sent: DataFrame, count: int, bits: int, fan_bits: int, question: str) -> DataFrame:
    """Answers to what `count` blocks sent. bits: how many bits a hash has within its slice."""
    summed = question == "sum"

    def settle(table: pa.Table, above: np.ndarray | None = None, heard: _Heard | None = None) -> pa.Table:
        heard = heard or _Heard(table, summed)
        if summed:
            return heard.answer((heard.more if above is None else above)[heard.at])
        found = heard.again if question == "earlier" else (heard.counts > 1)[heard.at]
        return heard.answer(found if above is None else found | above[heard.at])

    if count < 2 << fan_bits:
        return sent.groupBy("slice").applyInArrow(lambda table: settle(table), ANSWERS)
    groups = math.ceil(count / (1 << fan_bits))
    slice_bits = min(fan_bits, max(1, groups.bit_length() - 1))

    def merge(table: pa.Table) -> pa.Table:
        heard = _Heard(table, summed)
        rows = send(table["block"][0].as_py() >> fan_bits, heard.hashes, bits, slice_bits, heard.more)
        finer = pc.add(rows["slice"], pa.scalar(table["slice"][0].as_py() << slice_bits, pa.int32()))
        return rows.set_column(0, "slice", finer)

    def pass_on(table: pa.Table, above: pa.Table) -> pa.Table:
        heard = _Heard(table, summed)
        own = pc.bit_wise_and(above["slice"], pa.scalar((1 << slice_bits) - 1, pa.int32()))
        above = above.set_column(above.schema.get_field_index("slice"), "slice", own)
        return settle(table, sums(above) if summed else answers(above, heard.hashes, bits, slice_bits), heard)

    sent = sent.checkpoint()  # read twice
    group = F.shiftright("block", fan_bits)
    told = _exchange(sent.groupBy("slice", group).applyInArrow(merge, SENT), groups, bits - slice_bits, fan_bits, question)
    return sent.groupBy("slice", group).cogroup(told.groupBy(F.shiftright("slice", slice_bits), "block")).applyInArrow(pass_on, ANSWERS)


def in_other_blocks(sent: DataFrame, dealt: Blocks, bits: int) -> DataFrame:
    """For each hash (of so many bits) that a block sent, whether another block sent it too."""
    return _exchange(sent, dealt.count, bits - dealt.slice_bits, dealt.fan_bits, "other")


def in_earlier_blocks(sent: DataFrame, dealt: Blocks, bits: int) -> DataFrame:
    """For each hash that a block sent, whether a block of smaller ids sent it too."""
    return _exchange(sent, dealt.count, bits - dealt.slice_bits, dealt.fan_bits, "earlier")


def summed_up(sent: DataFrame, dealt: Blocks, bits: int) -> DataFrame:
    """For each hash that a block sent, the sum of the numbers that all blocks sent with it."""
    return _exchange(sent, dealt.count, bits - dealt.slice_bits, dealt.fan_bits, "sum")


def sums(table: pa.Table) -> np.ndarray:
    """The sums for the sorted distinct hashes that this block sent, in their order."""
    return np.frombuffer(b"".join(table.sort_by("slice")["bits"].to_pylist()), np.uint32)


def answers(table: pa.Table, hashes: np.ndarray, bits: int, slice_bits: int) -> np.ndarray:
    """The answers to the sorted distinct hashes that this block sent, in their order."""
    limits = np.searchsorted(hashes, np.arange(1, 1 << slice_bits, dtype=np.uint64) << np.uint64(bits - slice_bits))
    cuts = [0, *limits.tolist(), len(hashes)]
    out = np.zeros(len(hashes), bool)
    for k, data in zip(table["slice"].to_pylist(), table["bits"].to_pylist()):
        n = cuts[k + 1] - cuts[k]
        out[cuts[k] : cuts[k + 1]] = np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)
    return out
