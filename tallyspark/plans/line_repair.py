"""Incident records from quarantined feed lines.

A comma inside an address moves the fields behind it, and spaces keep numbers from being read. Such
a line still holds its record if only one reading of it makes sense.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import strict_int
from tallyspark.plans.feeds import incident_quarantine

#: The first field that can hold the number of people killed: id, date, state, city and address come before it.
FIRST_COUNT = 5
DEGREES = r"\A([+-]?[0-9]+(\.[0-9]+)?)?\z"


def read_again(lines: DataFrame) -> DataFrame:
    """The quarantined ones of the lines, with date, state, killed and injured where exactly one
    reading is possible, and NULL in all four otherwise.

    In a reading, the address takes up any number of fields; two integers and two coordinates (a
    decimal number or nothing) follow, and then anything. Spaces around these four don't count."""
    fields = F.split("value", ",", -1)

    def part(i: Column) -> Column:
        return F.trim(F.get("fields", i))

    def possible(i: Column) -> Column:
        return strict_int(part(i)).isNotNull() & strict_int(part(i + 1)).isNotNull() & part(i + 2).rlike(DEGREES) & part(i + 3).rlike(DEGREES)

    last = F.size("fields") - 4
    places = F.when(last >= FIRST_COUNT, F.filter(F.sequence(F.lit(FIRST_COUNT), F.greatest(last, F.lit(FIRST_COUNT))), possible))
    rows = incident_quarantine(lines).withColumn("fields", fields).withColumn("places", places)
    at = F.when(F.size("places") == 1, F.get("places", 0))
    rows = rows.withColumn("at", at)
    found = {"date": F.get("fields", 1), "state": F.get("fields", 2), "killed": strict_int(part(F.col("at"))), "injured": strict_int(part(F.col("at") + 1))}
    return rows.select("file_name", "line_no", "value", "reason", *[F.when(F.col("at").isNotNull(), c).alias(name) for name, c in found.items()])
