"""Removal of word sequences that an earlier document already has."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays, blocks

WINDOW_WORDS = 13
#: Cells of the count-min row for every byte of text; more cells let fewer unrepeated windows
#: through to the exact pass. Sparse rows cost no more for being wide.
CELLS_PER_BYTE = 4

_RESULT = "doc_id long, text string, n_words long, n_removed long"


class _Windows:
    """The windows of one block of documents."""

    def __init__(self, table: pa.Table, size: int):
        self.size = size
        self.data, self.bounds = arrays.utf8(table["text"])
        self.begin, self.end, self.first = arrays.words(self.data, self.bounds, arrays.NOT_SPACE)
        self.hashes = arrays.span_hashes(self.data, self.begin, self.end)
        self.starts = np.flatnonzero(arrays.window_starts(self.first, size))
        self.keys = arrays.window_hashes(self.hashes, size)[self.starts]

    def second_hashes(self, chosen: np.ndarray) -> np.ndarray:
        """32 more bits for telling these windows apart."""
        more = arrays.window_hashes(self.hashes, self.size, second=True)[self.starts[chosen]]
        return (more >> np.uint64(32)).astype(np.uint32)

    def cells(self, bits: int) -> np.ndarray:
        return self.keys >> np.uint64(64 - bits)

    def estimated_repeated(self, told: pa.Table, bits: int, slice_bits: int) -> np.ndarray:
        """Which windows fall in a cell that another block counts too."""
        cells, at = np.unique(self.cells(bits), return_inverse=True)
        return blocks.answers(told, cells, bits, slice_bits)[at]


def _distinct(keys: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, and which of them each pair is."""
    order = np.lexsort((more, keys))
    a, b = keys[order], more[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    at = np.empty(len(a), np.int64)
    at[order] = np.cumsum(new) - 1
    return a[new], b[new], at


def remove_repeated_windows(docs: DataFrame, window_words: int = WINDOW_WORDS, block_bytes: int = blocks.BLOCK_BYTES, fan_bits: int = blocks.FAN_BITS) -> DataFrame:
    """Removes every word covered by a window of consecutive words that also starts in a
    document with a smaller doc_id. Words are runs of characters other than ASCII whitespace.

    Each block of documents counts its windows in a sketch, a count-min row so wide that it is
    kept as a sorted list of its filled cells. Merging the rows overestimates in how many
    blocks a window occurs, never underestimates. A second pass groups exactly the windows
    estimated to occur in two blocks or more, by 96-bit hashes; repeats within a block are
    found there. What a task holds depends on the block size alone, and a window that a third
    of all documents share is sent once a block.

    Returns doc_id, text (the kept words, joined by one space), n_words and n_removed, one row
    for each row of docs. Null and empty texts have no words and give an empty text. Rows with
    one id don't count as earlier than each other; rows without an id come after all others.
    """
    dealt = blocks.in_blocks(docs, block_bytes, fan_bits)
    bits = min(62, max(dealt.slice_bits + 1, math.ceil(math.log2(CELLS_PER_BYTE * dealt.text_bytes + 2))))
    slice_bits, size = dealt.slice_bits, window_words

    def sketch(table: pa.Table) -> pa.Table:
        return blocks.send(table["block"][0].as_py(), np.unique(_Windows(table, size).cells(bits)), bits, slice_bits)

    def candidates(windows: _Windows, told: pa.Table) -> tuple[np.ndarray, ...]:
        chosen = np.flatnonzero(windows.estimated_repeated(told, bits, slice_bits))
        return chosen, *_distinct(windows.keys[chosen], windows.second_hashes(chosen))

    def exact(table: pa.Table, told: pa.Table) -> pa.Table:
        _, keys, more, _ = candidates(_Windows(table, size), told)
        return blocks.send(table["block"][0].as_py(), keys, 64, slice_bits, more)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        windows = _Windows(table, size)
        sketched = told.filter(pc.equal(told["step"], 0))
        chosen, keys, _, at = candidates(windows, sketched)
        earlier = blocks.answers(told.filter(pc.equal(told["step"], 1)), keys, 64, slice_bits)
        repeated = np.zeros(len(windows.keys), bool)
        repeated[chosen] = earlier[at]
        repeated |= _after_first(windows, blocks.ids(table))
        return _kept(table["doc_id"], windows, windows.starts[repeated])

    sketched = blocks.in_other_blocks(dealt.rows.groupBy("block").applyInArrow(sketch, blocks.SENT), dealt, bits)
    sent = dealt.rows.groupBy("block").cogroup(sketched.groupBy("block")).applyInArrow(exact, blocks.SENT)
    told = sketched.withColumn("step", F.lit(0)).union(blocks.in_earlier_blocks(sent, dealt, 64).withColumn("step", F.lit(1)))
    return dealt.rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, _RESULT)


def _after_first(windows: _Windows, ids: np.ndarray) -> np.ndarray:
    """Which windows also start in a document of this block with a smaller id."""
    owner = ids[arrays.text_of(windows.first)[windows.starts]]
    order = np.argsort(windows.keys, kind="stable")
    keys = windows.keys[order]
    shared = np.zeros(len(keys), bool)
    shared[1:] = keys[1:] == keys[:-1]
    shared[:-1] |= shared[1:].copy()
    some = order[shared]
    _, _, at = _distinct(windows.keys[some], windows.second_hashes(some))
    least = np.full(len(some), blocks.LAST_ID)
    np.minimum.at(least, at, owner[some])
    out = np.zeros(len(keys), bool)
    out[some] = owner[some] > least[at]
    return out


def _kept(doc_ids: pa.ChunkedArray, windows: _Windows, repeated: np.ndarray) -> pa.Table:
    """The documents without the words that these windows cover."""
    n = len(windows.begin)
    removed = arrays.covered(repeated, repeated + windows.size, n)
    text = arrays.text_of(windows.first)
    kept = np.flatnonzero(~removed)
    follows = kept[:-1][text[kept[:-1]] == text[kept[1:]]]  # kept words with another behind them
    data, gaps = windows.data.copy(), windows.end[follows]
    data[gaps] = 0x20
    stays = arrays.within(windows.begin[kept], windows.end[kept], len(data))
    stays[gaps] = True
    count = len(doc_ids)
    sizes = np.bincount(text[kept], (windows.end - windows.begin)[kept], count) + np.bincount(text[follows], minlength=count)
    return pa.table({
        "doc_id": doc_ids.cast(pa.int64()),
        "text": arrays.column(data[stays], arrays.limits(sizes), pa.string()),
        "n_words": np.diff(windows.first),
        "n_removed": np.bincount(text[removed], minlength=count),
    })
