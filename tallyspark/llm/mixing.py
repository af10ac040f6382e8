"""Mixing of sources: how often each is repeated, and in which order its documents come."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCKS = 4096
MAX_REPEATS = 4.0
#: Most sources whose budgets are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000

_EXPONENTS = 32
_WORDS = r"[^ \t\n\x0B\f\r]+"


def _exponent(sources: DataFrame, growth: float, max_repeats: float | None, entropy: float | None) -> float:
    """The least exponent from 0 (all sources alike) to 1 (as they are) that keeps the limits.
    Each pass over the sources tries 32 exponents at once and keeps the interval between the
    last that fails and the first that holds."""
    low, high = 0.0, 1.0
    log_share = F.log("share")
    for _ in range(4):
        tried = [low + (high - low) * i / _EXPONENTS for i in range(_EXPONENTS)]
        sums = []
        for i, a in enumerate(tried):
            weight = F.exp(a * log_share)
            sums += [F.sum(weight).alias(f"z{i}"), F.sum(weight * log_share).alias(f"l{i}"), F.max(F.exp((a - 1) * log_share)).alias(f"r{i}")]
        row = sources.agg(*sums).first()
        for i, a in enumerate(tried):
            z = row[f"z{i}"]
            if z is None:
                return 1.0
            holds = max_repeats is None or growth * row[f"r{i}"] / z <= max_repeats
            # The entropy falls as the exponent grows, so the target is met where it is first reached.
            holds &= entropy is None or math.log(z) - a * row[f"l{i}"] / z <= entropy
            if holds:
                high = a
                break
            low = a
        if high == 0.0:
            break
    return high


def mix_sources(
    docs: DataFrame,
    budget_words: int | None = None,
    max_repeats: float | None = MAX_REPEATS,
    entropy: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Draws documents so that each source has its target share of a budget of words (default:
    as many as there are).

    A source's weight is its share of all words raised to an exponent, and normalised. The
    exponent is the least one from 0 to 1 for which no source is repeated more than
    `max_repeats` times and the weights' entropy (in nats) is no more than `entropy`; if even
    1 breaks a limit, the sources keep their own shares. A source's documents are dealt into
    4096 blocks by a keyed hash. It is read in full as often as its budget allows, then block
    by block until the budget is used up, which meets it to within one block.

    Returns the columns of docs with, for each time a document is drawn, one row with n_words,
    epoch (how often it was drawn before) and slot and place: ordering by epoch, slot and place
    gives the order to train in, a new permutation of the blocks in each epoch. Columns of docs
    with these names are replaced. Documents without words are never drawn; a null source is
    a source of its own; equal rows are drawn alike.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    marked = docs.withColumns({
        "n_words": F.regexp_count("text", F.lit(_WORDS)).cast("long"),
        "slot": F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(seed)), F.lit(BLOCKS)).cast("int"),
        "place": source,
    }).where("n_words > 0")
    blocks = marked.groupBy("place", "slot").agg(F.sum("n_words").alias("words")).checkpoint()
    total = blocks.agg(F.sum("words")).first()[0] or 1
    growth = (budget_words or total) / total
    sources = blocks.groupBy("place").agg(F.sum("words").alias("own"), (F.sum("words") / total).alias("share"))
    exponent = _exponent(sources, growth, max_repeats, entropy)
    weight = F.exp(exponent * F.log("share"))
    norm = sources.agg(F.sum(weight)).first()[0] or 1.0
    budgets = sources.select("place", "own", (weight * (growth * total / norm) / F.col("own") + 1e-9).alias("repeats"))
    # Full rounds, then blocks as long as their middle lies within what is left of the budget.
    middle = F.sum("words").over(Window.partitionBy("place").orderBy("slot")) - F.col("words") / 2
    left = (F.col("repeats") - F.floor("repeats")) * F.col("own")
    drawn = (
        blocks.withColumn("middle", middle)
        .join(budgets, "place")
        .groupBy("place")
        .agg(F.first(F.floor("repeats")).alias("rounds"), F.max(F.when(F.col("middle") < left, F.col("slot"))).alias("last"))
    )
    drawn = drawn.checkpoint()
    if drawn.count() <= BROADCAST_SOURCES:
        drawn = F.broadcast(drawn)
    times = F.col("drawn.rounds") + F.when(F.col("docs.slot") <= F.col("drawn.last"), 1).otherwise(0)
    rows = marked.alias("docs").join(drawn.alias("drawn"), "place")
    kept = [F.col(f"docs.`{c}`") for c in marked.columns if c.lower() not in ("epoch", "place")]
    rows = rows.select(*kept, F.posexplode(F.array_repeat(F.lit(0), times.cast("int"))).alias("epoch", "place"))
    turn = F.pmod(F.xxhash64("epoch", F.lit(seed)), F.lit(BLOCKS))  # an odd factor permutes the blocks
    return rows.withColumns({
        "slot": F.pmod(F.col("slot") * (2 * turn + 1) + turn, F.lit(BLOCKS)).cast("int"),
        "place": F.xxhash64("doc_id", "epoch", F.lit(seed)),
    })
