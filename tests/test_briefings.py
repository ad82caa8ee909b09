"""Area briefings against SQL, and indicator effects against the likelihood's own slope on a made-up panel."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pandas as pd
import pytest
from conftest import as_multiset, data_dir
from areawatch.operators.reference_sql import AREA_BRIEFINGS
from areawatch.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_briefings_equal_sql(spark, scale):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    con.execute(f"create view incident_records as select * from read_parquet('{data_dir(scale)}/incident_records.parquet')")
    got = jobs.area_briefings(spark, data_dir(scale))
    want = con.execute(AREA_BRIEFINGS)
    assert got.columns == [*(d[0] for d in want.description), "risk_rank"]
    rows = got.collect()
    assert as_multiset(r[:-1] for r in rows) == as_multiset(want.fetchall())
    assert sorted(r.risk_rank for r in rows) == list(range(1, len(rows) + 1))


def made_up_panel(spark, areas: int, repeat: int = 1, same: bool = False):
    rng, rows = random.Random(3), []
    for area in range(areas):
        a, b = rng.gauss(0, 1), rng.gauss(0, 1)
        for month in range(1, 13):
            count = np.random.default_rng(area * 100 + month).poisson(np.exp(1 + 0.4 * a - 0.2 * b))
            rows.append((area, dt.date(2024, month, 1), int(count), 10 + round(a), 50.0 + b, a, a if same else b))
    rows.append((99, dt.date(2024, 1, 1), 1000, None, 1.0, None, 1.0))
    schema = ("community_area int, month_start date, incident_count long, hardship_index double, per_capita_income double, "
              "z_hardship_index double, z_per_capita_income double")
    return spark.createDataFrame([(*r[:3], *(None if v is None else float(v) for v in r[3:])) for r in rows] * repeat, schema)
