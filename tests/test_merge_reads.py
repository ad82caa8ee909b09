"""A merge into the clean table reads only the months in which its ids have been."""

from __future__ import annotations

import datetime as dt
import pathlib

from conftest import as_multiset

from areawatch.operators import cleaning
from areawatch.streaming import feed_stream, upsert


def feed(spark, *versions):
    """Made-up feed records of (id, event day, fetch day)."""
    rows = [(i, f"{day}T10:00:00.000", "BATTERY", dt.datetime.fromisoformat(fetched)) for i, day, fetched in versions]
    some = spark.createDataFrame(rows, "id string, date string, primary_type string, fetched_at timestamp")
    return spark.createDataFrame([], feed_stream.FEED_SCHEMA).unionByName(some, allowMissingColumns=True)


def test_merges_read_only_months_of_their_ids(spark, tmp_path):
    table = f"{tmp_path}/clean"
    first = feed(spark, ("a", "2023-01-05", "2023-02-01"), ("b", "2023-02-05", "2023-03-01"), ("c", "2023-03-05", "2023-04-01"),
                 (None, "2023-01-07", "2023-02-01"))
    upsert.write_clean_table(upsert.clean_versions(first), table)
    nothing_new = feed(spark, ("a", "2023-01-05", "2023-02-01"))
    upsert.merge_clean_batch(spark, table, nothing_new)

    # From here on, reading March fails.
    unreadable = pathlib.Path(table, "month_start=2023-03-01", "part-broken.parquet")
    unreadable.write_text("not a table")
    merges = [
        feed(spark, ("a", "2023-02-09", "2023-05-01"), ("d", "2023-04-02", "2023-05-01")),  # a moves to February
        feed(spark, ("a", "2023-04-09", "2023-06-01")),  # and on to April
        feed(spark, (None, "2023-02-20", "2023-06-02"), ("b", "2023-01-01", "2023-06-02")),  # b's older date loses
    ]
    touched = [{m.isoformat() for m in upsert.merge_clean_batch(spark, table, batch)} for batch in merges]
    assert touched == [{"2023-01-01", "2023-02-01", "2023-04-01"}, {"2023-02-01", "2023-04-01"}, {"2023-01-01", "2023-02-01"}]

    unreadable.unlink()
    everything = first
    for batch in merges:
        everything = everything.unionByName(batch)
    assert as_multiset(feed_stream.read_clean(spark, table).collect()) == as_multiset(cleaning.clean_incidents(everything).collect())


def test_overwritten_table_gets_a_new_list_of_months(spark, tmp_path):
    table = f"{tmp_path}/clean"
    upsert.write_clean_table(upsert.clean_versions(feed(spark, ("a", "2023-01-05", "2023-02-01"))), table)
    upsert.merge_clean_batch(spark, table, feed(spark, ("b", "2023-01-06", "2023-02-02")))
    upsert.write_clean_table(upsert.clean_versions(feed(spark, ("b", "2023-05-06", "2023-06-01"))), table)
    upsert.merge_clean_batch(spark, table, feed(spark, ("b", "2023-07-06", "2023-08-01")))
    assert [(r.id, r.month) for r in feed_stream.read_clean(spark, table).collect()] == [("b", 7)]


def test_all_workers_clean_a_merged_batch(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/clean"
    upsert.write_clean_table(upsert.clean_versions(feed(spark, ("a", "2023-01-05", "2023-02-01"))), table)
    prepare, tasks = upsert.prepare_merge, []

    def prepare_and_note(session, path, batch, saved):
        tasks.append(batch.rdd.getNumPartitions())
        prepare(session, path, batch, saved)

    monkeypatch.setattr(upsert, "prepare_merge", prepare_and_note)
    upsert.merge_clean_batch(spark, table, feed(spark, ("b", "2023-01-06", "2023-02-02")).coalesce(1))
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_many_tasks_leave_few_files_a_month(spark, tmp_path):
    records = feed(spark, *((str(k), f"2024-0{k % 3 + 1}-05", "2024-04-01") for k in range(120)))
    table = f"{tmp_path}/clean"
    upsert.write_clean_table(upsert.clean_versions(records).repartition(8), table)
    assert len(list(pathlib.Path(table).glob("month_start=*/*.parquet"))) == 3
    assert spark.read.parquet(table).count() == 120


def test_a_merge_finds_its_winners_once(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/clean"
    upsert.write_clean_table(upsert.clean_versions(feed(spark, ("a", "2023-01-05", "2023-02-01"), (None, "2023-01-07", "2023-02-01"))), table)
    latest, found = upsert.latest_fetched, spark.sparkContext.accumulator(0)

    def counted(rows):
        for some in rows:
            found.add(some.num_rows)
            yield some

    def latest_and_count(versions):
        winners = latest(versions)
        return winners.mapInArrow(counted, winners.schema)

    monkeypatch.setattr(upsert, "latest_fetched", latest_and_count)
    batch = feed(spark, ("a", "2023-02-09", "2023-05-01"), ("b", "2023-02-09", "2023-05-01"), (None, "2023-01-01", "2023-05-01"))
    upsert.merge_clean_batch(spark, table, batch)
    assert found.value == 3 + 3  # once when the batch is cleaned, once when it meets the stored versions
    stored = feed_stream.read_clean(spark, table).select("id", "month", "day").collect()
    assert as_multiset(stored) == as_multiset([("a", 2, 9), ("b", 2, 9), (None, 1, 7)])


def test_a_batch_without_readable_records_changes_nothing(spark, tmp_path):
    table = f"{tmp_path}/clean"
    upsert.write_clean_table(upsert.clean_versions(feed(spark, ("a", "2023-01-05", "2023-02-01"))), table)
    assert upsert.merge_clean_batch(spark, table, feed(spark, ("a", "no day", "2023-03-01"))) == []
    assert [(r.id, r.day) for r in feed_stream.read_clean(spark, table).collect()] == [("a", 5)]


def test_stored_months_are_searched_for_listed_ids_only(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/clean"
    upsert.write_clean_table(upsert.clean_versions(feed(spark, ("a", "2023-01-05", "2023-02-01"), (None, "2023-01-07", "2023-02-01"))), table)
    look_up, sought = upsert.with_ids_of, []

    def look_up_and_note(others, rows, how="left_semi"):
        sought.append(others.count())
        return look_up(others, rows, how)

    monkeypatch.setattr(upsert, "with_ids_of", look_up_and_note)
    new = [(str(k), "2023-01-09", "2023-05-01") for k in range(20)]
    upsert.merge_clean_batch(spark, table, feed(spark, *new, ("a", "2023-01-08", "2023-05-01"), (None, "2023-01-01", "2023-05-01")))
    assert sought == [22, 2, 2]  # the whole batch in the list, then the two known ids in the stored months
    assert feed_stream.read_clean(spark, table).count() == 22
