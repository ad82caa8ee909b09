"""Every state that the clean incident table went through as records were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areawatch.operators import cleaning

#: A version's values in the order in which versions are compared; nulls are smallest.
COMPARED = ("date", "fetched_at", "primary_type", "description", "location_description", "arrest", "domestic",
            "beat", "district", "ward", "community_area", "latitude", "longitude")


def incident_history(records: DataFrame) -> DataFrame:
    """One row per id and stretch of time in which its clean row stayed the same.

    valid_from is the delivery that brought the state, valid_to the one that ended it (null:
    still valid). The clean table of any moment is the rows valid then. Versions that lose to the
    one already kept, or that say the same, begin no stretch; what was delivered at the same moment
    takes effect together. Each id's versions are first cut down to one per moment, and a running
    maximum then follows them in order, so no id has to fit into memory.
    """
    parsed = cleaning.with_event_time(records.select(*cleaning.FEED_COLUMNS, "fetched_at"))
    typed = parsed.select(*cleaning.typed_columns(), "fetched_at").withColumn("value", F.struct(*COMPARED))
    best = cleaning.latest_version(typed, [F.desc("value")], "id", "fetched_at")
    in_order = Window.partitionBy("id").orderBy("fetched_at")
    content = F.struct(*(c for c in COMPARED if c != "fetched_at"))
    winners = best.withColumn("best_so_far", F.max("value").over(in_order)).where("value = best_so_far").withColumn("content", content)
    states = winners.withColumn("before", F.lag("content").over(in_order)).where(F.col("before").isNull() | (~F.col("content").eqNullSafe(F.col("before"))))
    dated = states.withColumns({"valid_from": F.col("fetched_at"), "valid_to": F.lead("fetched_at").over(in_order)})
    typed_names = [c for c in ("date", *cleaning.FEED_COLUMNS[2:])]
    return dated.select("id", "valid_from", "valid_to", *typed_names, *cleaning.derived_columns())
