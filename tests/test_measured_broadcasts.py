"""Only sides that were measured to be small are sent whole to all workers."""

from __future__ import annotations

import pytest

from areawatch.session import broadcast_if_small


@pytest.mark.parametrize("rows, step", [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")])
def test_exploded_lists_count(spark, capsys, rows, step):
    side = spark.range(1).selectExpr(f"explode(sequence(1, {rows})) as id")
    joined = spark.range(5).join(broadcast_if_small(side, limit=100), "id")
    capsys.readouterr()
    joined.explain()
    assert step in capsys.readouterr().out
