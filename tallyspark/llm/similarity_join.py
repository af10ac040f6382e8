"""Documents whose sets of word sequences are alike, by a token-group matrix."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays, blocks
from tallyspark.llm.components import connected

SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked documents, in percent.
SIMILARITY = 80
#: Documents in a group of the matrix, about.
GROUP_DOCUMENTS = 32

_CELLS_PER_BYTE = 4
_SETS = "doc_id long, n_shingles long, key binary, tokens binary, prefix array<long>, parities array<long>"
#: Parities that tell most unlike sets apart without their tokens.
_PARITIES = 512


class _Shingles:
    """The distinct shingles of each text of a block, ordered by text and hash."""

    def __init__(self, table: pa.Table, size: int):
        data, bounds = arrays.utf8(table["text"])
        begin, end, first = arrays.words(data, bounds, arrays.NOT_SPACE)
        words = arrays.span_hashes(data, begin, end, fold_case=True)
        starts = np.flatnonzero(arrays.window_starts(first, size))
        hashes, text = arrays.window_hashes(words, size)[starts], arrays.text_of(first)[starts]
        length, short = np.diff(first), []
        for n in range(1, size):  # the whole sequence of a shorter text is its only shingle
            some = np.flatnonzero(length == n)
            if len(some):
                short.append((arrays.window_hashes(words, n)[first[some]] ^ np.uint64(n), some))
        hashes, text = (np.concatenate([x, *(s[i] for s in short)]) for i, x in enumerate((hashes, text)))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.limits = np.searchsorted(self.text, np.arange(len(bounds)))


def _sets(docs: DataFrame, size: int, percent: int, block_bytes: int, fan_bits: int) -> DataFrame:
    """Each document's shingle count and, unless too few of its shingles occur elsewhere for
    any link, its set: a key that equal sets share, the tokens (the shingles that occur
    elsewhere), the prefix, the tokens of which any linked document's prefix has one, and
    parities: for each value of a token's last bits, whether an odd number of tokens has it."""
    dealt = blocks.in_blocks(docs, block_bytes, fan_bits)
    slice_bits = dealt.slice_bits
    bits = min(62, max(slice_bits + 1, math.ceil(math.log2(_CELLS_PER_BYTE * dealt.text_bytes + 2))))

    def sketch(table: pa.Table) -> pa.Table:
        cells, texts = np.unique(_Shingles(table, size).hashes >> np.uint64(64 - bits), return_counts=True)
        return blocks.send(table["block"][0].as_py(), cells, bits, slice_bits, texts.astype(np.uint32))

    def choose(table: pa.Table, told: pa.Table) -> pa.Table:
        found = _Shingles(table, size)
        _, cell = np.unique(found.hashes >> np.uint64(64 - bits), return_inverse=True)
        spread = blocks.sums(told)[cell]  # in how many texts a shingle occurs, or a few more
        shared = spread > 1
        rows = []
        for i, doc_id in enumerate(table["doc_id"].to_pylist()):
            part = slice(found.limits[i], found.limits[i + 1])
            hashes, n = found.hashes[part], int(found.limits[i + 1] - found.limits[i])
            tokens = hashes[shared[part]]
            if not n or 100 * len(tokens) < percent * n:
                rows.append((doc_id, n, None, None, None, None))
                continue
            # Rarest first, by an order that all documents share; unshared shingles lead it. Those of
            # one passage are equally rare and so stay together, and few documents meet by chance.
            least = -(-percent * n // 100)
            order = np.lexsort((tokens, spread[part][shared[part]]))
            prefix = tokens[order[: len(tokens) - least + 1]]
            odd = np.packbits(np.bincount((tokens % _PARITIES).astype(np.int64), minlength=_PARITIES) % 2 > 0)
            rows.append((doc_id, n, hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), tokens.tobytes(), prefix.view(np.int64), odd.view(np.int64)))
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = ["doc_id", "n_shingles", "key", "tokens", "prefix", "parities"]
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    told = blocks.summed_up(dealt.rows.groupBy("block").applyInArrow(sketch, blocks.SENT), dealt, bits)
    return dealt.rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(choose, _SETS)


def _overlap(a: bytes, b: bytes) -> int:
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if not len(x) or not len(y):
        return 0
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return int((y[at] == x).sum())


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (columns a and b: keys) that are similar enough."""
    of = [sets.select(F.col("key").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("tokens").alias(f"tokens_{k}")) for k in "ab"]
    near = pairs.join(of[0].drop("tokens_a"), "a").join(of[1].drop("tokens_b"), "b")
    near = near.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent).select("a", "b")

    def compare(batches):
        for batch in batches:
            same = np.array([_overlap(x.as_py(), y.as_py()) for x, y in zip(batch["tokens_a"], batch["tokens_b"])], np.int64)
            union = batch["n_a"].to_numpy() + batch["n_b"].to_numpy() - same
            yield batch.select(["a", "b"]).filter(pa.array(100 * same >= percent * union))

    return near.join(of[0], "a").join(of[1], "b").mapInArrow(compare, "a binary, b binary")


def _central_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs each document (a) with the one (b) that is most often the most central among the
    documents of about its size that share one of its rare tokens. Near copies of one original
    are often too different from each other to link, but not from the original, which has the
    fewest shingles that no other document has."""
    scale = F.log("n_shingles") / math.log(100 / percent)
    sizes = F.array(F.floor(scale), -1 - F.floor(scale + 0.5))  # similar sizes agree in one
    own = F.col("n_shingles") - F.octet_length("tokens") / 8
    tokens = sets.select("key", own.alias("own"), F.explode("prefix").alias("token"), sizes.alias("sizes")).withColumn("size", F.explode("sizes")).drop("sizes")
    central = tokens.groupBy("token", "size").agg(F.min(F.struct("own", "key")).alias("center"), F.max("key").alias("last"), F.min("key").alias("first"))
    central = central.where("first != last").select("token", "size", "center")
    votes = tokens.join(central, ["token", "size"]).where("key != center.key").groupBy(F.col("key").alias("a"), "center").count()
    return votes.groupBy("a").agg(F.max_by("center.key", F.struct("count", -F.col("center.own"), "center.key")).alias("b"))


def _within_reach(met: DataFrame, percent: int) -> DataFrame:
    """The groups that a document may link with by the places of the rare tokens they share. met:
    one row for each such token, with how many tokens stand behind it in the document and, at
    most, in a member of the group.

    All documents order their tokens alike, so what two of them share is the rare tokens counted
    here and, at most, all that stands behind the last of these. In a group of several members
    the last one differs, and what stands behind the first is taken."""
    behind = F.least("behind", "other_behind")
    room = F.when(F.col("other_members") == 1, F.min(behind)).otherwise(F.max(behind))
    shared = met.groupBy("key", "other", "other_group", "other_members").agg((F.count("*") + room).alias("most"), (F.first("n") + F.min("other_n")).alias("both"))
    near = shared.where((100 + percent) * F.col("most") >= percent * F.col("both"))
    return near.select("key", "other", "other_group", (F.col("other_members") == 1).alias("alone"))


def _without_odd_ones(queries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The queries but for those to a single document whose parities differ in more places than
    the two sets may differ in tokens; each differing place takes one such token at least."""
    of = [sets.select(F.col("key").alias(k), F.col("n_shingles").alias(f"n_{k}"), (F.octet_length("tokens") / 8).alias(f"size_{k}"), F.col("parities").alias(f"parities_{k}")) for k in ("key", "other")]
    pairs = queries.where("alone").join(of[0], "key").join(of[1], "other")
    places = F.zip_with("parities_key", "parities_other", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(places, F.lit(0), lambda n, x: n + x)
    # Tokens in common, at most, against those that a link takes.
    most = (F.col("size_key") + F.col("size_other") - differ) / 2
    alike = pairs.where((100 + percent) * most >= percent * (F.col("n_key") + F.col("n_other")))
    return alike.select("key", "other", "other_group").union(queries.where("not alone").select("key", "other", "other_group"))


def _matrix_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between documents of different components. groups: key, component,
    members (of the component) and group."""
    # The shared tokens of a document limit how large a document it can link with at all.
    largest = F.floor(F.octet_length("tokens") / 8 * (100 + percent) / percent + 1e-6) - F.col("n_shingles")
    placed = sets.select("key", F.col("n_shingles").alias("n"), largest.alias("largest"), (F.octet_length("tokens") / 8).alias("size"), F.posexplode("prefix").alias("place", "token"))
    placed = placed.withColumn("behind", F.col("size").cast("int") - F.col("place") - 1).drop("size", "place").join(groups, "key")
    sizes = placed.groupBy("token").agg(F.min("n").alias("least_n"), F.max("largest").alias("most_largest"))
    placed = placed.join(sizes, "token").where("least_n <= largest and n <= most_largest").drop("least_n", "most_largest")
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = placed.join(mixed.select("token"), "token").checkpoint()
    matrix = placed.groupBy("token", F.col("members").alias("other_members"), F.col("component").alias("other"), F.col("group").alias("other_group")).agg(F.min("n").alias("other_n"), F.max("largest").alias("other_largest"), F.max("behind").alias("other_behind"))
    # Documents of the smaller component ask the groups of the larger, which are fewer.
    asks = F.struct("members", "component") < F.struct("other_members", "other")
    fits = asks & (F.col("other_n") <= F.col("largest")) & (F.col("n") <= F.col("other_largest"))
    met = placed.join(matrix, (placed["token"] == matrix["token"]) & fits)
    queries = _without_odd_ones(_within_reach(met, percent).checkpoint(), sets, percent)

    def unite(table: pa.Table) -> pa.Table:
        union = np.unique(np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint64))
        return pa.table({"other": table["component"][:1], "other_group": table["group"][:1], "union": pa.array([union.tobytes()], pa.binary()), "least": [pc.min(table["n_shingles"]).as_py()]})

    stored = sets.select("key", "n_shingles", "tokens").join(groups, "key")
    opened = stored.join(matrix.select(F.col("other").alias("component"), F.col("other_group").alias("group")).distinct(), ["component", "group"], "left_semi")
    unions = opened.groupBy("component", "group").applyInArrow(unite, "other binary, other_group int, union binary, least long")

    def bound(batches):
        for batch in batches:
            most = np.array([_overlap(x.as_py(), y.as_py()) for x, y in zip(batch["tokens"], batch["union"])], np.int64)
            # No member is smaller than the least, and what it has beyond the overlap counts too.
            union = batch["n_shingles"].to_numpy() + np.maximum(batch["least"].to_numpy() - most, 0)
            kept = pa.array(100 * most >= percent * union)
            yield batch.select(["key", "other", "other_group"]).filter(kept)

    asked = queries.join(sets.select("key", "n_shingles", "tokens"), "key").join(unions, ["other", "other_group"])
    qualified = asked.mapInArrow(bound, "key binary, other binary, other_group int")
    pairs = qualified.join(groups.select(F.col("key").alias("b"), F.col("component").alias("other"), F.col("group").alias("other_group")), ["other", "other_group"])
    return _linked(pairs.select(F.col("key").alias("a"), "b"), sets, percent)


def link_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY, block_bytes: int = blocks.BLOCK_BYTES, fan_bits: int = blocks.FAN_BITS) -> DataFrame:
    """Joins documents whose sets of `size`-word shingles have a Jaccard similarity of at least
    `percent`, and gives each its connected component. No link is missed.

    Words are runs of characters other than ASCII whitespace, with A to Z in lower case; a text
    of fewer words has one shingle, all of them. Documents with equal sets become one. Each is
    then compared with the most central document that shares its rarest tokens, and what links
    so far forms groups of similar documents. The matrix holds which tokens occur
    in which group. A document is a query to the groups of other components that share one of
    its rare tokens; the overlap with a group's token union bounds the similarity with every
    member, and only groups that pass are opened and compared one by one. Large components
    need no pairs among themselves, and are cut into groups of about 32.

    Returns doc_id, n_shingles and component_id (the smallest doc_id of the component, its own
    without links), one row for each row of docs. Null and empty texts have no shingles and no
    links. Rows without an id take part, but name no component.
    """
    every = _sets(docs, size, percent, block_bytes, fan_bits).checkpoint()
    sets = every.where("key is not null").groupBy("key").agg(F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"), F.first("prefix").alias("prefix"), F.first("parities").alias("parities")).checkpoint()
    links = _linked(_central_partners(sets, percent), sets, percent).checkpoint()
    near = connected(links)
    placed = sets.select("key").join(near.withColumnRenamed("node", "key"), "key", "left").select("key", F.coalesce("component", "key").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("members"))
    groups = placed.join(sizes, "component").select("key", "component", "members", F.pmod(F.xxhash64("key"), F.ceil(F.col("members") / GROUP_DOCUMENTS)).cast("int").alias("group")).checkpoint()
    more = _matrix_links(sets, groups, percent)
    whole = connected(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = every.join(whole.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key")).checkpoint()
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY) -> DataFrame:
    """The documents, all their columns unchanged, with one of each component: that with the
    smallest doc_id. Equal rows become one; rows without an id are kept if one of them is its
    component's only document."""
    linked = link_similar(docs, size, percent)
    # One key for the join and for equal rows, null ids included, so that texts are shuffled once.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    kept = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(key.alias("id_of_kept"))
    keyed = docs.withColumn("id_of_document", key)
    return keyed.join(kept, keyed["id_of_document"] == kept["id_of_kept"], "left_semi").dropDuplicates(["id_of_document", "text"]).drop("id_of_document")
