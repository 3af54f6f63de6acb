"""Missing regions and coordinators taken from the city's earlier sales."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotapace.functions.text import MISSING_TEXT
from quotapace.operators.ranking import last_known

MISSING = MISSING_TEXT.upper()
FILLED = ["region", "coordinator"]


def _known(column: str):
    return ~F.col(column).isin(MISSING, "")


def repair_missing_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows without a region or coordinator, filled as their city last had it.

    ``sources`` names clean fact tables with one row per ``row_id``. The value
    comes from the row of the same source and city with the latest event time up
    to the row's own; of several, from the highest ``row_id``. Later sales never
    change it. What can't be found reads 'NAN'.

    The facts shrink to one row per city and moment before they are put in order,
    and a city with many moments is spread over several tasks.
    """
    facts = reduce(DataFrame.union, [table.select(F.lit(name).alias("source"), "row_id", "city", "event_ts", *FILLED)
                                     for name, table in sources.items()])
    placed = facts.where(F.col("event_ts").isNotNull() & _known("city"))
    moments = placed.groupBy("source", "city", "event_ts").agg(
        *[F.max(F.when(_known(c), F.struct("row_id", F.col(c).alias("value")))).alias(f"last_{c}") for c in FILLED])
    known = last_known(moments, ["source", "city"], ["event_ts"], [f"last_{c}" for c in FILLED])
    incomplete = facts.where(~_known("region") | ~_known("coordinator"))
    found = incomplete.join(known, ["source", "city", "event_ts"], "left")
    values = [F.when(_known(c), F.col(c)).otherwise(F.coalesce(F.col(f"last_{c}.value"), F.lit(MISSING))).alias(c) for c in FILLED]
    origins = [F.when(~_known(c), F.col(f"last_{c}.row_id")).alias(f"{c}_row_id") for c in FILLED]
    return found.select("source", "row_id", "city", "event_ts", *values, *origins)
