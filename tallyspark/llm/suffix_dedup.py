"""Removal of byte strings that an earlier document already has, by sorting suffixes."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays, blocks

STRING_BYTES = 50
#: Leading bytes by which suffixes are chosen, dealt out and sorted first.
TOKEN_BYTES = 24
#: Text sampled for the splitters, which only decide how evenly the buckets fill.
SPLITTER_BYTES = 4 << 20

_CELLS_PER_BYTE = 4
_SENT = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("left", pa.binary()), ("right", pa.binary()), ("texts", pa.binary())])
_FOUND = pa.schema([("block", pa.int32()), ("slice", pa.int32()), ("bits", pa.binary())])
_RESULT = "doc_id long, text binary, n_bytes long, n_removed long, n_spans long"


class _Suffixes(NamedTuple):
    """Suffixes chosen so that each string of the wanted length has one of them at a place
    that its own bytes decide. The strings of suffix i start at the bytes from first[i] to
    last[i]; the suffix starts at at[i], no earlier than the last of them."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _suffixes(data: np.ndarray, bounds: np.ndarray, size: int, token: int) -> _Suffixes:
    """In each string, the suffix whose leading token has the least hash, the leftmost of
    equal ones."""
    n = len(data) - size + 1
    if n <= 0:
        return _Suffixes(*np.zeros((3, 0), np.int64))
    span, at = 1 << 17, np.empty(n, np.int64)
    places = np.uint64((1 << 20) - 1)
    for start in range(0, n, span):
        hashes = arrays.rolling_hashes(data[start : start + span + size - 1], token)
        least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < size - token + 1:  # least of `width` neighbours, doubled each time
            step = min(width, size - token + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at[start : start + len(least)] = (least & places).astype(np.int64) + start
    ends = bounds[1:][np.diff(bounds) > 0]
    whole = np.ones(n + size, bool)  # strings that don't run into the next text
    for k in range(1, size):
        near = ends - k
        whole[near[near >= 0]] = False
    starts = np.flatnonzero(whole[:n])
    at = at[starts]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return _Suffixes(at[first], starts[first], starts[last])


def _columns(data: np.ndarray, start: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Byte ranges as rows of big-endian 8-byte numbers, zero behind their ends, so that
    comparing numbers compares bytes."""
    width = -(-width // 8) * 8
    place = start[:, None] + np.arange(width, dtype=start.dtype)
    rows = np.where(place < end[:, None], np.take(data, place, mode="clip"), np.uint8(0))
    return np.ascontiguousarray(rows).view(">u8").astype(np.uint64)


def _leads(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The leading tokens of the suffixes at these places, as byte strings to compare."""
    rows = np.take(data, at[:, None] + np.arange(TOKEN_BYTES), mode="clip")
    return np.ascontiguousarray(rows).view(f"S{TOKEN_BYTES}")[:, 0]


def _sorted(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort: orders rows by their first number, then only those that are still
    tied by the next, and so on. Returns the order, and for each row in it the number of
    distinct rows before it."""
    order = np.argsort(columns[0], kind="stable")
    group = np.zeros(len(order), np.int64)
    first = columns[0][order]
    group[1:] = np.cumsum(first[1:] != first[:-1])
    for column in columns[1:]:
        tied = np.zeros(len(order), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:].copy()
        some = np.flatnonzero(tied)
        if not len(some):
            break
        values = column[order[some]]
        again = np.lexsort((values, group[some]))
        order[some] = order[some][again]
        values = values[again]
        new = np.zeros(len(order), np.int64)
        new[some[1:]] = (values[1:] != values[:-1]) & (group[some[1:]] == group[some[:-1]])
        group += np.cumsum(new)
    return order, group


def _earlier(data: np.ndarray, found: _Suffixes, owner: np.ndarray, size: int) -> np.ndarray:
    """For each suffix a bit for each of its strings: whether a smaller owner has it too."""
    masks = np.zeros(len(found.at), np.uint32)
    if not len(masks):
        return masks
    # Suffixes with all the same bytes around them share their answer but for the owner.
    right = _columns(data, found.at, found.last + size, size)
    left = _columns(data, found.first, found.at, size)
    shape = ((found.at - found.first) << 16 | (found.last - found.first)).astype(np.uint64)
    order, group = _sorted([*right.T, *left.T, shape])
    head = right[order, 0], right[order, 1], right[order, 2]
    new = np.ones(len(order), bool)
    new[1:] = group[1:] != group[:-1]
    least = np.minimum.reduceat(owner[order], np.flatnonzero(new))
    rank = np.cumsum(new) - 1
    every = (np.uint64(1) << (found.last - found.first + 1).astype(np.uint64)) - np.uint64(1)
    masks[order] = np.where(owner[order] > least[rank], every[order], 0).astype(np.uint32)
    # Neighbours that share the token but differ further out may still share some strings.
    same = np.ones(len(order) - 1, bool)
    for column in head:
        same &= column[1:] == column[:-1]
    differ = np.append(False, same & new[1:])
    token = np.cumsum(np.append(True, ~same)) - 1
    mixed = np.zeros(token[-1] + 1, bool)
    mixed[token[differ]] = True
    # One suffix of each distinct surrounding, with its least owner, stands for the others.
    # Equal strings have their suffix at the same distance, so each distance is compared alone.
    some, groups = order[new & mixed[token]], rank[new & mixed[token]]
    bits = np.zeros(len(least), np.uint32)
    near, far = found.at[some] - found.last[some], found.at[some] - found.first[some]
    for distance in range(int(far.max(initial=-1)) + 1):
        here = np.flatnonzero((near <= distance) & (distance <= far))
        if not len(here):
            continue
        start = found.at[some[here]] - distance
        by_text, text = _sorted(list(_columns(data, start, start + size, size).T))
        owners = least[groups[here]][by_text]
        first = np.minimum.reduceat(owners, np.flatnonzero(np.diff(text, prepend=-1)))
        late = here[by_text[owners > first[text]]]
        bits[groups[late]] |= np.uint32(1) << (far[late] - distance).astype(np.uint32)
    masks[order] |= bits[rank]
    return masks


class _Block:
    """One block's suffixes; those whose leading token other blocks have are compared there."""

    def __init__(self, table: pa.Table, size: int, token: int):
        self.data, self.bounds = arrays.utf8(table["text"])
        self.size = size
        self.found = _suffixes(self.data, self.bounds, size, token)
        self.tokens = arrays.span_hashes(self.data, self.found.at, self.found.at + token)

    def chosen(self, some: np.ndarray) -> _Suffixes:
        return _Suffixes(*(x[some] for x in self.found))

    def sent(self, told: pa.Table, bits: int, slice_bits: int, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes to compare with other blocks', which of the distinct ones each is, one
        suffix for each distinct one in the order of their buckets, and those buckets."""
        cells, at = np.unique(self.tokens >> np.uint64(64 - bits), return_inverse=True)
        some = np.flatnonzero(blocks.answers(told, cells, bits, slice_bits)[at])
        found = self.chosen(some)
        around = arrays.span_hashes(self.data, found.first, found.last + self.size)
        around ^= arrays.mix((found.at - found.first).astype(np.uint64))
        _, one, which = np.unique(around, return_index=True, return_inverse=True)
        bucket = np.searchsorted(splitters, _leads(self.data, found.at[one]), "right")
        order = np.argsort(bucket, kind="stable")
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return some, back[which], some[one[order]], bucket[order]


def remove_repeated_strings(docs: DataFrame, size: int = STRING_BYTES, block_bytes: int = blocks.BLOCK_BYTES, fan_bits: int = blocks.FAN_BITS) -> DataFrame:
    """Removes every byte covered by a string of `size` bytes that also starts in a document
    with a smaller doc_id. Texts are UTF-8 bytes; strings never cross documents.

    Sorting a suffix for every byte would multiply the input, so one suffix stands for about
    fourteen neighbouring strings: in each string, the one whose leading token has the least
    hash, which equal strings choose alike. A sketch drops the suffixes whose leading token
    occurs in one block alone. Splitters sampled from the texts deal the others out by their
    leading tokens; each bucket orders its own by multikey quicksort and compares neighbours,
    by the bytes themselves. A splitter never parts suffixes with equal leading tokens, so no
    equal strings face each other across a boundary. A block sends each distinct surrounding
    once, however many documents share it.

    Returns doc_id, text (the remaining bytes), n_bytes, n_removed and n_spans (maximal
    removed runs), one row for each row of docs. Null counts as an empty text. Rows with one id
    don't count as earlier than each other; rows without an id come after all others.
    """
    token = min(TOKEN_BYTES, size)
    if size - token > 31 or size < 24:
        raise ValueError("size must be from 24 to 55 bytes")
    dealt = blocks.in_blocks(docs, block_bytes, fan_bits)
    slice_bits = dealt.slice_bits
    bits = min(62, max(slice_bits + 1, math.ceil(math.log2(_CELLS_PER_BYTE * dealt.text_bytes + 2))))
    splitters = _splitters(docs, dealt, size, token)

    def sketch(table: pa.Table) -> pa.Table:
        cells = np.unique(_Block(table, size, token).tokens >> np.uint64(64 - bits))
        return blocks.send(table["block"][0].as_py(), cells, bits, slice_bits)

    def send(table: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(table, size, token)
        _, _, one, bucket = block.sent(told, bits, slice_bits, splitters)
        found, rows = block.chosen(one), []
        left, right = (found.at - found.first).astype(np.uint8), (found.last + size - found.at).astype(np.uint8)
        cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                texts = b"".join(block.data[i:j].tobytes() for i, j in zip(found.first[a:b].tolist(), (found.last[a:b] + size).tolist()))
                rows.append((int(bucket[a]), table["block"][0].as_py(), left[a:b].tobytes(), right[a:b].tobytes(), texts))
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, _SENT)], schema=_SENT)

    def compare(table: pa.Table) -> pa.Table:
        left, right = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint8).astype(np.int64) for c in ("left", "right"))
        data = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint8)
        counts = [len(x) for x in table["left"].to_pylist()]
        first = arrays.limits(left + right)[:-1]
        found = _Suffixes(first + left, first, first + left + right - size)
        masks = _earlier(data, found, np.repeat(table["block"].to_numpy(), counts), size)
        parts = [x.tobytes() for x in np.split(masks, np.cumsum(counts)[:-1])]
        return pa.table([table["block"], table["bucket"], pa.array(parts, pa.binary())], schema=_FOUND)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(table, size, token)
        some, which, _, _ = block.sent(told.filter(pc.equal(told["step"], 0)), bits, slice_bits, splitters)
        masks = np.zeros(len(block.found.at), np.uint32)
        answers = told.filter(pc.equal(told["step"], 1)).sort_by("slice")["bits"].to_pylist()
        masks[some] = np.frombuffer(b"".join(answers), np.uint32)[which]
        _, at, count = np.unique(block.tokens, return_inverse=True, return_counts=True)
        again = np.flatnonzero(count[at] > 1)
        owner = np.repeat(blocks.ids(table), np.diff(np.searchsorted(block.found.at, block.bounds)))
        masks[again] |= _earlier(block.data, block.chosen(again), owner[again], size)
        return _remaining(table["doc_id"], block, masks)

    sketched = blocks.in_other_blocks(dealt.rows.groupBy("block").applyInArrow(sketch, blocks.SENT), dealt, bits)
    sent = dealt.rows.groupBy("block").cogroup(sketched.groupBy("block")).applyInArrow(send, "bucket int, block int, left binary, right binary, texts binary")
    found = sent.groupBy("bucket").applyInArrow(compare, blocks.ANSWERS)
    told = sketched.withColumn("step", F.lit(0)).union(found.withColumn("step", F.lit(1)))
    return dealt.rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(cut, _RESULT)


def _splitters(docs: DataFrame, dealt: blocks.Blocks, size: int, token: int) -> np.ndarray:
    """Leading tokens that part the suffixes of a sample into equal buckets. Whole tokens tell
    apart the many suffixes that begin with the same frequent words."""

    def leads(batches):
        for batch in batches:
            data, bounds = arrays.utf8(batch["text"])
            found = _leads(data, _suffixes(data, bounds, size, token).at)
            yield pa.record_batch({"lead": pa.array(found.tolist(), pa.binary())})

    buckets = 1 << max(1, dealt.count.bit_length() - 1)
    sample = docs.select("text").sample(min(1.0, SPLITTER_BYTES / max(1, dealt.text_bytes)), seed=1)
    found = np.sort(np.array(sample.mapInArrow(leads, "lead binary").toArrow()["lead"].to_pylist(), f"S{TOKEN_BYTES}"))
    return np.unique(found[np.arange(1, buckets) * len(found) // buckets]) if len(found) else found


def _remaining(doc_ids: pa.ChunkedArray, block: _Block, masks: np.ndarray) -> pa.Table:
    """The documents without the strings whose bits are set."""
    n, bounds = len(block.data), block.bounds
    change = np.zeros(n + 1, np.int8)  # starts and ends of strings: one each at a byte at most
    for k in range(32):
        starts = block.found.first[(masks >> np.uint32(k)) & np.uint32(1) > 0] + k
        change[starts] += 1
        change[starts + block.size] -= 1
    removed = np.cumsum(change[:n], dtype=np.int8) > 0  # at most `size` strings cover a byte
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    opens[starts] = removed[starts]
    lost = np.diff(arrays.limits(removed)[bounds])
    return pa.table({
        "doc_id": doc_ids.cast(pa.int64()),
        "text": arrays.column(block.data[~removed], arrays.limits(np.diff(bounds) - lost), pa.binary()),
        "n_bytes": np.diff(bounds),
        "n_removed": lost,
        "n_spans": np.diff(np.searchsorted(np.flatnonzero(opens), bounds)),
    })
