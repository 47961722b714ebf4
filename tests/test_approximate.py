"""Sketch-based jobs against exact brute force on the sf0.01 and odd-rows tables: quantile
ranks within the Greenwald-Khanna bound, distinct counts within a few
HyperLogLog standard errors, plain counts exact."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from monthwise.plans import regional
from monthwise.plans.facts import survey_fact
from monthwise.sources.tables import as_tables


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_rate_quantiles_hold_the_rank_bound(spark, request, which):
    base = request.getfixturevalue(which)
    accuracy = 10000
    got = regional.approx_rate_quantiles(spark, base, accuracy=accuracy).toPandas()
    t = as_tables(spark, base)
    fact = regional._with_province(survey_fact(t), t).select("province_id", "year_month", "unemployment_rate")
    rows = fact.toPandas()
    rows["year"] = rows["year_month"].str[:4].astype(int)
    groups = {k: g["unemployment_rate"] for k, g in rows.groupby(["province_id", "year"])}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        all_rates = groups[(r.province_id, r.year)]
        assert r.n == len(all_rates)
        xs = sorted(v for v in all_rates if v is not None and not math.isnan(v))
        n = len(xs)
        eps = n / accuracy + 1
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            below = sum(x < v for x in xs)
            upto = sum(x <= v for x in xs)
            assert v in xs
            assert below < target + eps and upto >= target - eps, (r, q)


def _year_month(text):
    if text is None:
        return None
    m = re.match(r"^([0-9]{4})[.년]([0-9]{1,2})", text.strip(" "))
    if not m or not 1 <= int(m.group(2)) <= 12:
        return None
    return f"{m.group(1)}-{int(m.group(2)):02d}"
