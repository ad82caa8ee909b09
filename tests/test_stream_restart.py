"""A feed stream that stops at a bad moment and starts again ends like a full rebuild."""

from __future__ import annotations

import pytest
from conftest import as_multiset, data_dir

from areawatch.operators import cleaning, panel
from areawatch.plans import jobs
from areawatch.streaming import feed_stream, upsert


def stop_before_recount(monkeypatch):
    """The second merge is applied, but its months are not recounted."""
    recount, calls = upsert.recount_months, []

    def recount_or_stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped before the recount")
        recount(*args)

    monkeypatch.setattr(upsert, "recount_months", recount_or_stop)


def stop_within_swap(monkeypatch):
    """Of the second merge only some months are in place, and one has lost its rows."""
    overwrite, merges = upsert.overwrite_months, []

    def overwrite_or_stop(rows, path, months):
        if path.endswith("/clean"):
            merges.append(path)
            if len(merges) == 2:
                some, lost = sorted(months)[:3], sorted(months)[-1]
                overwrite(rows.where(rows.month_start.isin(some)), path, [*some, lost])
                raise RuntimeError("stopped within the swap")
        overwrite(rows, path, months)

    monkeypatch.setattr(upsert, "overwrite_months", overwrite_or_stop)


@pytest.mark.parametrize("stop", [stop_before_recount, stop_within_swap])
def test_restarted_stream_equals_rebuild(spark, tmp_path, monkeypatch, stop):
    records = jobs.records(spark, data_dir("sf0.001"))
    source, clean, progress, counts = (f"{tmp_path}/{n}" for n in ("source", "clean", "progress", "counts"))
    records.repartitionByRange(3, "fetched_at").write.parquet(source)
    with monkeypatch.context() as patched:
        stop(patched)
        with pytest.raises(Exception, match="stopped"):
            feed_stream.run_feed_stream(spark, source, clean, progress, counts)
    feed_stream.run_feed_stream(spark, source, clean, progress, counts)
    rebuilt = cleaning.clean_incidents(records)
    want = panel.monthly_area_metrics(rebuilt)
    assert as_multiset(feed_stream.read_clean(spark, clean).collect()) == as_multiset(rebuilt.collect())
    assert as_multiset(feed_stream.read_counts(spark, counts).select(want.columns).collect()) == as_multiset(want.collect())


def test_all_workers_clean_a_feed_file(spark, tmp_path, monkeypatch):
    source, clean, progress = (f"{tmp_path}/{n}" for n in ("source", "clean", "progress"))
    jobs.records(spark, data_dir("sf0.001")).coalesce(1).write.parquet(source)
    prepare, tasks = upsert.prepare_merge, []

    def prepare_and_note(session, table, batch, saved):
        tasks.append(batch.rdd.getNumPartitions())
        prepare(session, table, batch, saved)

    monkeypatch.setattr(upsert, "prepare_merge", prepare_and_note)
    feed_stream.run_feed_stream(spark, source, clean, progress)
    assert tasks == [spark.sparkContext.defaultParallelism]
