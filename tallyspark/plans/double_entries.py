"""Incidents that were entered twice under different ids.

Two entries of one incident rarely agree in everything: names are misspelt, places moved, counts
corrected. Each pair is compared field by field; how much an agreement or a difference says is
learnt from the data (the Fellegi-Sunter model). How often unrelated incidents agree comes from
pairs drawn at random, how often entries of one incident do from the candidates themselves.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import strict_date
from tallyspark.plans.incidents import latest_reports, state_key

#: Levels of agreement per field, from the closest (0) to none; the last one is for missing values.
LEVELS = {"day": 4, "spot": 4, "city": 4, "address": 4, "counts": 4}
#: Random pairs for each incident.
RANDOM_PAIRS = 8


def _entries(incidents: DataFrame) -> DataFrame:
    """What is compared of each incident, from its latest report."""

    def letters(c: str) -> Column:
        return F.regexp_replace(F.lower(c), "[^\\p{L}\\p{N}]+", "")

    latest = latest_reports(incidents, ["incident_date", "state", "city_or_county", "address", "n_killed", "n_injured", "latitude", "longitude"])
    rows = latest.select(
        "incident_id", F.unix_date(strict_date("incident_date")).alias("day"), state_key("state").alias("state"), letters("city_or_county").alias("city"),
        letters("address").alias("address"), F.regexp_extract(F.lower("address"), "\\d+|\\p{L}{1,5}", 0).alias("house"), "latitude", "longitude", "n_killed", "n_injured",
    )
    return rows.where("day is not null")


def _levels(a: str, b: str) -> list[Column]:
    """The level of agreement of each field between the rows named a and b."""

    def pair(c: str) -> tuple[Column, Column]:
        return F.col(f"{a}.{c}"), F.col(f"{b}.{c}")

    def graded(known: Column, *steps: Column) -> Column:
        level = F.when(~F.coalesce(known, F.lit(False)), 3)
        for i, step in enumerate(steps):
            level = level.when(step, i)
        return level.otherwise(2)

    def text(c: str) -> Column:
        x, y = pair(c)
        typos = F.greatest(F.lit(1), F.floor(F.least(F.length(x), F.length(y)) / 4)).cast("int")
        return graded((x != "") & (y != ""), x == y, F.levenshtein(x, y) <= typos)

    (day, other_day), (lat, other_lat), (lon, other_lon) = pair("day"), pair("latitude"), pair("longitude")
    km = F.hypot((lat - other_lat) * 111, (lon - other_lon) * 111 * F.cos(F.radians(lat)))
    (killed, other_killed), (injured, other_injured) = pair("n_killed"), pair("n_injured")
    counts = F.abs(killed - other_killed) + F.abs(injured - other_injured)
    found = {
        "day": graded(day.isNotNull(), day == other_day, F.abs(day - other_day) == 1),
        "spot": graded(km.isNotNull(), km < 1, km < 10),
        "city": text("city"),
        "address": text("address"),
        "counts": graded(counts.isNotNull(), counts == 0, counts == 1),
    }
    return [level.alias(c) for c, level in found.items()]


def candidates(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of incidents at most a day apart that agree in two of three: their rough
    location, the number or first letters of their address, and the sound of their city's name. One agreement alone would
    pair ever more unrelated incidents as the table grows."""
    day = F.explode(F.array("day", F.col("day") + 1)).alias("key_day")
    located, housed, named = F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.col("house") != "", F.col("city") != ""
    # Two grids, one moved by half a cell, so that close places share a cell in one of them.
    cells = [F.concat_ws(",", F.lit(half), F.floor(F.col("latitude") * 5 + half / 2), F.floor(F.col("longitude") * 5 + half / 2)) for half in (0, 1)]
    sound = F.soundex("city")
    keys = [F.when(located & housed, F.concat_ws("|", cell, "house")) for cell in cells]
    keys += [F.when(located & named, F.concat_ws("|", cell, sound)) for cell in cells]
    keys += [F.when(housed & named, F.concat_ws("|", "house", sound, "state"))]
    keyed = entries.select("incident_id", day, F.array_compact(F.array(*keys)).alias("keys")).select("incident_id", "key_day", F.explode("keys").alias("key"))
    a, b = keyed.withColumnRenamed("incident_id", "a"), keyed.withColumnRenamed("incident_id", "b")
    return a.join(b, ["key_day", "key"]).where("a < b").select("a", "b").distinct()


def learn_weights(patterns: np.ndarray, counts: np.ndarray, unrelated: list[np.ndarray], pairs: float) -> np.ndarray:
    """The probability of each pattern of agreement to come from one incident. patterns: a level
    per field; counts: candidates with it; unrelated: how often random pairs show each level;
    pairs: number of all pairs of incidents. Expectation maximisation, on a row per pattern."""
    by_chance = np.prod([u[column] for u, column in zip(unrelated, patterns.T)], axis=0)
    own = [np.array([0.8, 0.12, 0.05, 0.03]) for _ in unrelated]
    share = 0.01 * counts.sum() / pairs
    for _ in range(200):
        same = share * np.prod([m[column] for m, column in zip(own, patterns.T)], axis=0)
        chance = same / (same + (1 - share) * by_chance)
        expected = chance * counts
        share = max(expected.sum(), 1e-9) / pairs
        own = [(np.bincount(column, expected, len(m)) + 0.1) / (expected.sum() + 0.1 * len(m)) for m, column in zip(own, patterns.T)]
    return chance


def double_entries(incidents: DataFrame, least: float = 0.9) -> DataFrame:
    """(incident_id, same_as, probability): incidents that are most likely further entries of an
    earlier one, which has the smaller id. Leaving them out counts each incident once.

    Incidents without a real date are not compared. The weights are learnt when the function is
    called; what reaches the driver is a count for each of at most 1024 patterns."""
    entries = _entries(incidents).checkpoint()
    n = entries.count()
    places = max(1, n // RANDOM_PAIRS)
    draw = [entries.withColumn("place", F.pmod(F.xxhash64("incident_id", F.lit(side)), F.lit(places))).alias(side) for side in ("x", "y")]
    drawn = draw[0].join(draw[1], (F.col("x.place") == F.col("y.place")) & (F.col("x.incident_id") != F.col("y.incident_id")))
    random = drawn.select(*_levels("x", "y")).groupBy(*LEVELS).count().collect()
    unrelated = []
    for field, levels in LEVELS.items():
        seen = np.bincount([r[field] for r in random], [r["count"] for r in random], levels) + 0.5
        unrelated.append(seen / seen.sum())

    compared = candidates(entries).join(entries.alias("x"), F.col("a") == F.col("x.incident_id")).join(entries.alias("y"), F.col("b") == F.col("y.incident_id"))
    compared = compared.select("a", "b", *_levels("x", "y")).checkpoint()
    seen = compared.groupBy(*LEVELS).count().collect()
    kept: list[tuple] = []
    if seen:
        patterns = np.array([r[:-1] for r in seen])
        chance = learn_weights(patterns, np.array([r["count"] for r in seen], float), unrelated, math.comb(n, 2))
        kept = [(*map(int, p), float(c)) for p, c in zip(patterns, chance) if c >= least]
    known = entries.sparkSession.createDataFrame(kept, ", ".join(f"{f} int" for f in LEVELS) + ", probability double")
    doubles = compared.join(F.broadcast(known), list(LEVELS))
    best = doubles.groupBy(F.col("b").alias("incident_id")).agg(F.max_by(F.struct("a", "probability"), F.struct("probability", -F.col("a"))).alias("of"))
    return best.select("incident_id", F.col("of.a").alias("same_as"), "of.probability")
