"""What became of delivered feed records, and how counts grew from delivery to delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areawatch.functions.time import parse_event_time
from areawatch.operators import cleaning
from areawatch.streaming.upsert import clean_versions


def delivery_day(fetched_at: str) -> Column:
    """UTC date of a fetch time, whatever the session's time zone."""
    return F.date_from_unix_date(F.expr(f"cast(unix_micros({fetched_at}) div 86400000000 as int)"))


def unreadable_records(records: DataFrame) -> DataFrame:
    """Records whose event time cannot be read, unchanged."""
    return records.where(parse_event_time("date").isNull())


def intake_outcomes(records: DataFrame) -> DataFrame:
    """Number of records per delivery day and outcome on their way to the panel.

    The kept version of each id is looked at one by one; the number of
    superseded records of a day is what remains of its readable ones. So an id
    with very many versions never has to be numbered through in one task.
    """
    delivered = records.groupBy(delivery_day("fetched_at").alias("delivered_on")).agg(
        F.count("*").alias("records"), F.count_if(parse_event_time("date").isNull()).alias("unreadable"))
    outcome = (F.when(~F.col("gun_related"), "not_gun_related").when(F.col("community_area").isNull(), "no_area")
               .when(F.col("id").isNull(), "no_id").otherwise("counted"))
    kept = clean_versions(records).groupBy(delivery_day("_fetched_at").alias("delivered_on"), outcome.alias("outcome")).agg(
        F.count("*").alias("row_count"))
    rest = delivered.join(kept.groupBy("delivered_on").agg(F.sum("row_count").alias("kept")), "delivered_on", "left").select(
        "delivered_on", F.expr("""stack(2, 'unreadable_date', unreadable,
            'superseded', records - unreadable - coalesce(kept, 0)) as (outcome, row_count)"""))
    return kept.unionByName(rest.where("row_count <> 0"))


def known_counts(records: DataFrame) -> DataFrame:
    """Gun-related incidents per month as deliveries changed them: month_start, since, next and count.

    A count holds from the delivery month ``since`` until the one named ``next``
    (null: to the end); counts of 0 are left out. A version of a record counts from
    the delivery month in which it beats all earlier ones until a better one
    arrives. Each such change adds or takes one from a month's count, so every
    delivery month is answered in one pass.
    """
    delivered = F.trunc(delivery_day("fetched_at"), "month")
    parsed = cleaning.with_event_time(records.select(*cleaning.FEED_COLUMNS, "fetched_at"))
    typed = parsed.select(*cleaning.typed_columns(), "fetched_at", delivered.alias("since"))
    # Fields in the order in which versions are compared; nulls are smallest.
    value = F.struct("date", "fetched_at", "primary_type", "description", "location_description", "arrest", "domestic",
                     "beat", "district", "ward", "community_area", "latitude", "longitude")
    best = cleaning.latest_version(typed.withColumn("value", value), [F.desc("value")], "id", "since")
    by_delivery = Window.partitionBy("id").orderBy("since")
    winners = (best.withColumn("best_so_far", F.max("value").over(by_delivery)).where("value = best_so_far")
               .withColumn("until", F.lead("since").over(by_delivery))
               .select("since", "until", F.trunc("date", "month").alias("month_start"), *cleaning.derived_columns()[-1:])
               .where("gun_related"))
    changes = (winners.select("month_start", F.expr("stack(2, since, 1, until, -1) as (since, change)"))
               .where("since is not null").groupBy("month_start", "since").agg(F.sum("change").alias("change")))
    by_month = Window.partitionBy("month_start").orderBy("since")
    return changes.select("month_start", "since", F.lead("since").over(by_month).alias("next"),
                          F.sum("change").over(by_month).alias("count")).where("count > 0")


def count_maturity(records: DataFrame) -> DataFrame:
    """Gun-related incidents per month as known at each delivery month, and their share of the final count."""
    as_of = records.select(F.trunc(delivery_day("fetched_at"), "month").alias("as_of_month")).distinct()
    last = as_of.agg(F.max("as_of_month")).scalar()
    until = F.coalesce(F.add_months("next", -1), last)
    known = known_counts(records).select(
        "month_start", "count", F.explode(F.sequence("since", until, F.expr("interval 1 month"))).alias("as_of_month"))
    final = F.max(F.when(F.col("as_of_month") == last, F.col("count"))).over(Window.partitionBy("month_start"))
    return known.join(as_of, "as_of_month", "left_semi").select(
        "as_of_month", "month_start", "count", (F.col("count") / final).alias("completeness"))


def estimate_incomplete_months(known: DataFrame) -> DataFrame:
    """What recent months' counts will grow to, judged by how earlier months grew after as many months.

    ``known`` are the stored ``known_counts``. The estimate is made at the end of the
    latest month with incidents. The counts of all months that were one month older
    later on tell by which factor counts grow at each age; a month's estimate is its
    count so far times the factors of all ages ahead of it. Returns month_start,
    known_count, factor, estimate and final_count (what the whole table shows).
    """
    final = known.where("next is null").select("month_start", F.col("count").alias("final_count"))
    now = final.agg(F.max("month_start")).scalar()
    start, end = F.greatest("since", "month_start"), F.least(F.coalesce(F.add_months("next", -1), now), now)
    ages = known.where(start <= end).select(
        "month_start", "count", F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("as_of")).withColumn(
        "age", F.months_between("as_of", "month_start").cast("int"))
    # One row per age: as many as the table has months.
    before = F.sum(F.when(F.col("as_of") < now, F.col("count")))
    grown = ages.groupBy("age").agg(before.alias("lower"), F.sum("count").alias("count")).select(
        "age", "lower", F.lead("count").over(Window.orderBy("age")).alias("upper"),
        (F.lead("age").over(Window.orderBy("age")) == F.col("age") + 1).alias("follows"))
    growth = F.when(F.col("follows"), F.col("upper")).otherwise(0) / F.col("lower")
    factors = grown.where("lower > 0").agg(F.array_sort(F.collect_list(F.struct("age", growth.alias("growth"))))).scalar()
    factor = F.aggregate(F.filter("factors", lambda g: g["age"] >= F.col("age")), F.lit(1.0), lambda total, g: total * g["growth"])
    today = ages.where(F.col("as_of") == now).withColumn("factors", factors).withColumn("factor", factor)
    return today.join(final, "month_start", "left").select(
        "month_start", F.col("count").alias("known_count"), "factor", (F.col("count") * F.col("factor")).alias("estimate"), "final_count")
