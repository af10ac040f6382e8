"""Benchmark text in training documents, found through a positional inverted index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm import arrays

PHRASE_WORDS = 10
#: How many of a phrase's terms, rarest first, have their lists intersected.
RAREST_TERMS = 2

_FILTER_BITS = 20


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def phrases(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """The items' phrases of `size` consecutive words (all of a shorter item's), each once:
    first and second (hashes of the phrase), size, terms (hashes of its words), and items (the
    ids, as text, of those that have it). Items without words have none."""

    def cut(batches):
        for batch in arrays.small(batches):
            data, bounds = arrays.utf8(batch["text"])
            begin, end, first = arrays.words(data, bounds, arrays.ALPHANUMERIC)
            terms = arrays.span_hashes(data, begin, end, fold_case=True)
            length = np.diff(first)
            for n in np.unique(np.minimum(length, size)).tolist():
                starts = np.flatnonzero(arrays.window_starts(first, n)) if n else np.zeros(0, np.int64)
                item = arrays.text_of(first)[starts]
                starts, item = (x[(length[item] == n) | (n == size)] for x in (starts, item))
                both = [pa.array(arrays.window_hashes(terms, n, second)[starts].view(np.int64)) for second in (False, True)] if n else [pa.array([], pa.int64())] * 2
                lists = terms[starts[:, None] + np.arange(n)].view(np.int64).tolist()
                columns = [*both, pa.array(np.full(len(starts), n), pa.int32()), pa.array(lists, pa.list_(pa.int64())), batch["item_id"].take(pa.array(item))]
                yield pa.record_batch(columns, names=["first", "second", "size", "terms", "item_id"])

    texts = items.select(F.col("item_id").cast("string"), "text")
    found = texts.mapInArrow(cut, "first long, second long, size int, terms array<long>, item_id string")
    return found.groupBy("first", "second", "size").agg(F.first("terms").alias("terms"), F.collect_set("item_id").alias("items"))


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bit for each leading part of a hash: whether any of the terms starts so. Its size is
    fixed, however many terms there are; it lets all of them through."""
    bits = np.zeros(1 << _FILTER_BITS, bool)
    lead = F.shiftrightunsigned("term", 64 - _FILTER_BITS)
    bits[[r[0] for r in terms.select(lead).distinct().collect()]] = True
    return bits


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The inverted index of these terms: term, row_key (of the document row) and positions,
    the places of the term among the words of the text. A few other terms that pass the filter
    are in it too; joining with the wanted ones leaves them out."""
    wanted = _term_filter(terms)

    def index(batches):
        for batch in arrays.small(batches):
            data, bounds = arrays.utf8(batch["text"])
            begin, end, first = arrays.words(data, bounds, arrays.ALPHANUMERIC)
            hashes = arrays.span_hashes(data, begin, end, fold_case=True)
            some = np.flatnonzero(wanted[hashes >> np.uint64(64 - _FILTER_BITS)])
            text = arrays.text_of(first)[some]
            order = np.lexsort((some, text, hashes[some]))
            some, text = some[order], text[order]
            new = np.ones(len(some), bool)
            new[1:] = (hashes[some[1:]] != hashes[some[:-1]]) | (text[1:] != text[:-1])
            heads = np.flatnonzero(new)
            lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(some)), pa.int32()), pa.array(some - first[text], pa.int32()))
            yield pa.record_batch([pa.array(hashes[some[heads]].view(np.int64)), batch["row_key"].take(pa.array(text[heads])), lists], names=["term", "row_key", "positions"])

    return docs.select(_row_key(), "text").mapInArrow(index, "term long, row_key long, positions array<int>")


def frequencies(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of these terms occurs in all texts: term and n."""
    wanted = _term_filter(terms)

    def count(batches):
        for batch in arrays.small(batches):
            data, bounds = arrays.utf8(batch["text"])
            begin, end, _ = arrays.words(data, bounds, arrays.ALPHANUMERIC)
            hashes = arrays.span_hashes(data, begin, end, fold_case=True)
            found, n = np.unique(hashes[wanted[hashes >> np.uint64(64 - _FILTER_BITS)]], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def rarest_terms(docs: DataFrame, wanted: DataFrame, n: int = RAREST_TERMS) -> DataFrame:
    """The n terms of each phrase that the documents have least often, with their offsets in
    the phrase: first, second, size, term, offset and n_terms (how many there are). Phrases
    with a term that no document has are left out: they can't occur."""
    terms = wanted.select("first", "second", "size", F.posexplode("terms").alias("offset", "term"))
    counted = terms.join(frequencies(docs, terms), "term")
    phrase = Window.partitionBy("first", "second", "size")
    ranked = counted.withColumns({"found": F.count("*").over(phrase), "rank": F.row_number().over(phrase.orderBy("n", "offset"))})
    return ranked.where((F.col("found") == F.col("size")) & (F.col("rank") <= n)).select("first", "second", "size", "term", "offset", F.least("size", F.lit(n)).alias("n_terms"))


def near_matches(docs: DataFrame, items: DataFrame, within: int, size: int = PHRASE_WORDS) -> DataFrame:
    """Proximity matches: places where a phrase's rarest terms all stand within `within` words
    of each other, in any order. Returns row_key, items, start and end (word positions)."""
    wanted = phrases(items, size).checkpoint()
    terms = rarest_terms(docs, wanted).checkpoint()
    order = Window.partitionBy("row_key", "first", "second", "size").orderBy("position")
    slot = F.row_number().over(Window.partitionBy("first", "second", "size").orderBy("offset"))
    placed = postings(docs, terms).join(terms.withColumn("slot", slot), "term").withColumn("position", F.explode("positions"))
    last = [F.max(F.when(F.col("slot") == i + 1, F.col("position"))).over(order) for i in range(RAREST_TERMS)]
    start = F.least(*last)  # of the terms' latest places so far
    whole = sum(F.when(x.isNotNull(), 1).otherwise(0) for x in last) == F.col("n_terms")
    near = placed.select("row_key", "first", "second", "size", start.alias("start"), (F.col("position") + 1).alias("end"), whole.alias("whole"))
    near = near.where(F.col("whole") & (F.col("end") - F.col("start") <= within)).drop("whole").distinct()
    return near.join(wanted, ["first", "second", "size"]).select("row_key", "items", "start", "end")


def find_benchmark_text(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Marks the words of every whole document that belong to a phrase of a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII, with A to Z in lower case.
    A phrase is `size` consecutive words of an item, or all words of a shorter item. The
    documents' postings of each phrase's rarest terms are shifted by the terms' offsets and
    intersected; where all agree, the whole phrase is compared by a 128-bit hash.

    Returns doc_id, row_key (tells apart rows with one id), n_words, n_hit (words in a phrase),
    spans (start and end of each occurrence, as word positions) and items (ids, as text, of
    the items found), one row for each row of docs. Null and empty texts have no words.
    """
    wanted = phrases(items, size).checkpoint()
    terms = rarest_terms(docs, wanted).checkpoint()
    lists = postings(docs, terms).join(terms, "term")
    phrase = F.xxhash64("first", "second", "size").alias("phrase")
    starts = lists.select("row_key", phrase, "offset", F.explode("positions").alias("position"))
    starts = starts.select("row_key", "phrase", (F.col("position") - F.col("offset")).alias("start"), "offset")
    agreed = starts.where("start >= 0").groupBy("row_key", "phrase", "start").agg(F.bit_or(F.expr("shiftleft(1, offset)")).alias("offsets"))
    agreed = agreed.join(wanted.drop("terms").withColumn("phrase", phrase), "phrase")
    agreed = agreed.where(F.bit_count("offsets") == F.least("size", F.lit(RAREST_TERMS)))
    places = agreed.groupBy("row_key").agg(F.collect_list(F.struct("start", "size", "first", "second", "items")).alias("places"))
    joined = docs.select("doc_id", "text", _row_key()).join(places, "row_key", "left")
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def verify(batches):
        for batch in arrays.small(batches):
            data, bounds = arrays.utf8(batch["text"])
            begin, end, first = arrays.words(data, bounds, arrays.ALPHANUMERIC)
            n_hit, spans, found = np.zeros(len(batch), np.int64), [[]] * len(batch), [[]] * len(batch)
            for i in np.flatnonzero(batch["places"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                a, b = first[i], first[i + 1]
                terms = arrays.span_hashes(data, begin[a:b], end[a:b], fold_case=True)
                places, hashes = batch["places"][i].as_py(), {}
                for n in {p["size"] for p in places}:
                    hashes[n] = [arrays.window_hashes(terms, n, second).view(np.int64) for second in (False, True)]
                places = [p for p in places if p["start"] + p["size"] <= b - a and all(hashes[p["size"]][k][p["start"]] == p[w] for k, w in enumerate(("first", "second")))]
                if places:
                    ranges = sorted({(p["start"], p["start"] + p["size"]) for p in places})
                    n_hit[i] = arrays.covered(*np.array(ranges).T, int(b - a)).sum()
                    spans[i] = [{"start": x, "end": y} for x, y in ranges]
                    found[i] = sorted({item for p in places for item in p["items"]})
            columns = [batch["doc_id"].cast(pa.int64()), batch["row_key"], pa.array(np.diff(first)), pa.array(n_hit), pa.array(spans, span), pa.array(found, pa.list_(pa.string()))]
            yield pa.record_batch(columns, names=["doc_id", "row_key", "n_words", "n_hit", "spans", "items"])

    return joined.mapInArrow(verify, "doc_id long, row_key long, n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>")


def without_benchmark_text(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """The documents, all their columns unchanged, that hold no phrase of a benchmark item."""
    hit = find_benchmark_text(docs, items, size).where("n_hit > 0").select(F.col("row_key").alias("hit_key")).distinct()
    return docs.join(hit, F.xxhash64(docs["doc_id"], docs["text"]) == hit["hit_key"], "left_anti")
