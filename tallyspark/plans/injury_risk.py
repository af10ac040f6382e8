"""How the circumstances of an accident change the odds that it injures someone.

A logistic regression estimates all factors together, so that each effect holds with the others
equal. Accidents are first counted for each combination of values; the model is fitted to these
counts, which stay few however many accidents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.hours import hour_of, is_night

FACTORS = ("road_type", "weather", "vehicle_type", "vehicle_color", "light")


def _value(name: str) -> Column:
    """The column's value trimmed and lower-cased; 'unknown' where there is none."""
    folded = F.lower(F.trim(name))
    known = (folded != "") & (folded != "0") if name == "vehicle_color" else folded != ""
    return F.when(known, folded).otherwise("unknown").alias(name)


def count_combinations(accidents: DataFrame) -> DataFrame:
    """(road_type, weather, vehicle_type, vehicle_color, light, injured, n): accidents, each once,
    by their circumstances and by whether someone was injured (1) or not (0)."""
    hour = hour_of("acc_time")
    light = F.when(hour.isNull(), "unknown").when(is_night(hour), "night").otherwise("day")
    once = accidents.where("injured is not null").dropDuplicates(["accident_id"])
    rows = once.select(*[_value(c) for c in FACTORS[:-1]], light.alias("light"), (F.col("injured") > 0).cast("int").alias("injured"))
    return rows.groupBy(*FACTORS, "injured").agg(F.count(F.lit(1)).alias("n"))


def injury_risk_factors(accidents: DataFrame) -> DataFrame:
    """(factor, value, accidents, injury_accidents, odds_ratio) for each value of each factor.

    odds_ratio says how the value multiplies the odds of an injury, compared with the average
    accident and with all other factors equal. Effects are drawn towards 1 by half their summed
    squares (ridge), which settles those of rare values. The model is fitted when the function
    is called."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    counts = count_combinations(accidents).checkpoint()
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in FACTORS])).alias("p")
    sums = counts.select(pairs, "injured", "n").groupBy("p.factor", "p.value").agg(
        F.sum("n").alias("accidents"), F.sum(F.col("n") * F.col("injured")).alias("injury_accidents")
    )
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return sums.withColumn("odds_ratio", F.lit(1.0))
    places, flags = [f"{f}_place" for f in FACTORS], [f"{f}_flags" for f in FACTORS]
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(FACTORS), outputCols=places),
        OneHotEncoder(inputCols=places, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=flags, outputCol="features"),
        # Spark divides the likelihood by the number of accidents, and so the penalty here.
        LogisticRegression(labelCol="injured", weightCol="n", regParam=1 / total, standardization=False, tol=1e-12, maxIter=1000),
    ]).fit(counts)
    values = [(f, v) for f, labels in zip(FACTORS, model.stages[0].labelsArray) for v in labels]
    effects = [(f, v, float(e)) for (f, v), e in zip(values, model.stages[-1].coefficients)]
    found = counts.sparkSession.createDataFrame(effects, "factor string, value string, effect double")
    return sums.join(found, ["factor", "value"]).select("factor", "value", "accidents", "injury_accidents", F.exp("effect").alias("odds_ratio"))
