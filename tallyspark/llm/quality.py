"""Quality rules: fixed limits first, then documents unlike the others of their kind."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import arrays

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many positions are marked between each two neighbouring bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, which occurrence in its own text it is (0: the first), and how many
    there are."""
    keys = arrays.mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    heads = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    place, count = np.empty((2, len(keys)), np.int64)
    place[order] = np.arange(len(keys)) - heads[group]
    count[order] = np.diff(np.append(heads, len(keys)))[group]
    return place, count


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the rules judge, for each text."""
    data, bounds = arrays.utf8(texts)
    begin, end, first = arrays.words(data, bounds, arrays.NOT_SPACE)
    n = len(bounds) - 1
    chars = arrays.limits((data & 0xC0) != 0x80)  # UTF-8 bytes that start a character
    text = arrays.text_of(first)
    windows = np.flatnonzero(arrays.window_starts(first, 3))
    hashes = arrays.window_hashes(arrays.span_hashes(data, begin, end), 3)[windows]
    again = windows[_repeats(hashes, text[windows])[1] > 1]
    # Lines start at a text's start and behind each line feed; empty texts have one empty line.
    feeds = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([bounds[:-1], feeds + 1]))
    stop = np.sort(np.concatenate([bounds[1:], feeds]))
    of = np.searchsorted(bounds, start, "right") - 1
    full = np.searchsorted(begin, stop) > np.searchsorted(begin, start)
    start, stop, of = start[full], stop[full], of[full]
    copies = _repeats(arrays.span_hashes(data, start, stop), of)[0] > 0
    return {
        "n_words": np.diff(first),
        "word_chars": np.bincount(text, chars[end] - chars[begin], n).astype(np.int64),
        "n_symbols": _sums(_SYMBOL[data], bounds),
        "n_dup_lines": np.bincount(of[copies], minlength=n),
        "n_repeat_words": np.bincount(text[arrays.covered(again, again + 3, len(begin))], minlength=n),
    }


#: How the statistics become a vector whose clean values spread evenly, and for each part the
#: least standard deviation that counts: less than this is never a reason to reject.
FEATURES = [
    ("word length", lambda c: F.log(c["word_chars"] / c["n_words"]), 0.06),
    ("text length", lambda c: F.log(c["n_words"]), 0.5),
    ("symbols", lambda c: F.sqrt(c["n_symbols"] / c["n_words"]), 0.08),
    ("repeated lines", lambda c: F.log1p(c["n_dup_lines"]), 0.5),
    ("repeated words", lambda c: F.sqrt(c["n_repeat_words"] / c["n_words"]), 0.25),
]
#: Share of a group's documents that the estimates rest on; up to as many others may be junk.
CORE = 0.5
#: Factor from the covariance of the core to that of all, for a normal distribution of five
#: parts: 0.5 / P(chi-square with 7 degrees of freedom < 4.35).
CORE_FACTOR = 1.91
#: Documents that a group needs for estimates of its own, five for each part.
LEAST_DOCUMENTS = 25
#: Squared distance that one clean document in a million exceeds (chi-square, 5 degrees).
LIMIT = 35.9

_STEPS = 8
#: A group: level 0 is a language and source, 1 a language, 2 all documents.
_GROUP = ["g_level", "g_lang", "g_source"]


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance from the columns `center` and `inverse`."""
    n = len(x)
    away = [x[i] - F.get("center", F.lit(i)) for i in range(n)]
    return sum(away[i] * away[j] * F.get("inverse", F.lit(i * n + j)) for i in range(n) for j in range(n))


def _estimates(sums: DataFrame) -> DataFrame:
    """Center and inverse covariance of each group from the sums of its core."""
    n = len(FEATURES)
    floors = np.diag([floor**2 for _, _, floor in FEATURES])

    def invert(batches):
        for batch in batches:
            total = batch["total"].to_numpy(zero_copy_only=False)
            rows = []
            for count, first, second in zip(total, batch["first"].to_pylist(), batch["second"].to_pylist()):
                center = np.array(first) / count
                spread = np.array(second).reshape(n, n) / count - np.outer(center, center)
                spread = CORE_FACTOR * spread + floors
                rows.append((center.tolist(), np.linalg.inv(spread).ravel().tolist(), float(np.linalg.slogdet(spread)[1])))
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.list_(pa.float64()), pa.list_(pa.float64()), pa.float64()])]
            yield pa.record_batch([*(batch[c] for c in _GROUP), *columns], names=[*_GROUP, "center", "inverse", "volume"])

    return sums.mapInArrow(invert, "g_level int, g_lang string, g_source string, center array<double>, inverse array<double>, volume double")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts what junk has too much of, and rejects documents by fixed limits and as outliers
    among those of their language and source.

    Fixed limits: fewer than 50 words, or over half of the words in 3-word sequences that the
    text repeats. For the rest, each language and source gets robust estimates of the center
    and covariance of its transformed statistics, by minimum covariance determinant: starting
    from medians and quartiles, it is estimated anew from the half of the documents nearest to
    the last estimate, until the determinant stops falling. Documents too far off, by Mahalanobis
    distance, are rejected. Sources too small for an estimate are judged by all documents of their
    language, and those of a language too small by all documents. Every step aggregates over all documents, so a
    source with a third of them is no burden to one task.

    Returns doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance (squared, null if base_failed) and kept, one row for each row of
    docs. Null and empty texts have no words and fail. Null languages and sources are groups
    of their own.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{s} long" for s in _STATISTICS)

    def count(batches):
        for batch in arrays.small(batches):
            found = statistics(batch["text"])
            columns = [batch["doc_id"].cast(pa.int64()), batch["lang"], batch["source"], *(pa.array(found[s], pa.int64()) for s in _STATISTICS)]
            yield pa.record_batch(columns, names=["doc_id", "lang", "source", *_STATISTICS])

    own = docs.select("doc_id", F.col("lang").cast("string"), F.col("source").cast("string"), "text")
    counted = own.mapInArrow(count, schema).checkpoint()  # texts are read once
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    x = [transform(counted) for _, transform, _ in FEATURES]
    judged = counted.where("not base_failed").select("lang", "source", *(v.alias(f"x{i}") for i, v in enumerate(x)))
    x = [F.col(f"x{i}") for i in range(len(x))]
    none = F.lit(None).cast("string")
    levels = [(F.col("lang"), F.col("source")), (F.col("lang"), none), (none, none)]
    levels = [F.struct(F.lit(i).alias("g_level"), lang.alias("g_lang"), source.alias("g_source")) for i, (lang, source) in enumerate(levels)]
    judged = judged.select(F.inline(F.array(*levels)), *x)

    def joined(rows: DataFrame, groups: DataFrame) -> DataFrame:
        groups = groups.withColumnsRenamed({c: f"of_{c}" for c in _GROUP})
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in _GROUP]
        return rows.join(groups, same, "left").drop(*(f"of_{c}" for c in _GROUP))

    quartiles = judged.groupBy(*_GROUP).agg(F.count("*").alias("size"), *(F.percentile_approx(v, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, v in enumerate(x)))
    weights = [1 / ((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) ** 2 / 1.82 + floor**2) for i, (_, _, floor) in enumerate(FEATURES)]
    diagonal = [weights[i] if i == j else F.lit(0.0) for i in range(len(x)) for j in range(len(x))]
    quartiles = quartiles.checkpoint()
    groups = quartiles.select(*_GROUP, F.array(*(F.get(f"q{i}", F.lit(1)) for i in range(len(x)))).alias("center"), F.array(*diagonal).alias("inverse"))
    groups, last = groups.checkpoint(), None
    for _ in range(_STEPS):
        near = joined(judged, groups).withColumn("distance", _distance(x)).drop("center", "inverse")
        core = near.groupBy(*_GROUP).agg(F.percentile_approx("distance", CORE).alias("edge"))
        inner = joined(near, core).where("distance <= edge")
        sums = inner.groupBy(*_GROUP).agg(
            F.count("*").alias("total"),
            F.array(*(F.sum(v) for v in x)).alias("first"),
            F.array(*(F.sum(v * w) for v in x for w in x)).alias("second"),
        )
        estimated = _estimates(sums).checkpoint()
        volume = estimated.agg(F.sum("volume")).first()[0]
        groups = estimated.drop("volume")
        if volume is None or last is not None and volume > last - 0.01:
            break
        last = volume
    # Each document goes to the smallest of its groups that has enough documents.
    sizes = quartiles.select(*_GROUP, "size")
    of_lang = sizes.where("g_level = 1").select(F.col("g_lang").alias("of_lang"), F.col("size").alias("lang_size"))
    level = F.when(F.col("size") >= LEAST_DOCUMENTS, 0).when(F.col("lang_size") >= LEAST_DOCUMENTS, 1).otherwise(2)
    small = sizes.where("g_level = 0").join(of_lang, F.col("g_lang").eqNullSafe(F.col("of_lang"))).withColumn("level", level)
    small = small.where("level > 0").select(F.col("g_lang").alias("of_lang"), F.col("g_source").alias("of_source"), "level")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    far = counted.join(small, same, "left").drop("of_lang", "of_source").withColumn("g_level", F.coalesce("level", F.lit(0)))
    far = far.withColumns({"g_lang": F.when(F.col("g_level") < 2, F.col("lang")), "g_source": F.when(F.col("g_level") < 1, F.col("source"))})
    far = joined(far, groups).drop("level", *_GROUP)
    of = [F.when(~F.col("base_failed"), transform(far)) for _, transform, _ in FEATURES]
    far = far.withColumn("distance", _distance(of)).drop("center", "inverse")
    return far.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(True)))
