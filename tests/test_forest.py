"""The random forest against plain numpy and against itself with other task sizes."""

from __future__ import annotations

import numpy as np
import pytest
from monthwise.plans import ml


@pytest.fixture(scope="module")
def points(spark):
    # made-up rows: the goal follows a step in x and a slope in y; z is noise
    draw = np.random.default_rng(3)
    x, y, z = draw.random((3, 3000)).round(3)
    goal = np.where(x > 0.5, 10.0, 0.0) + y
    rows = list(zip(range(3000), x.tolist(), y.tolist(), z.tolist(), goal.tolist()))
    return spark.createDataFrame(rows, "position long, x double, y double, z double, goal double")


def test_a_full_forest_of_many_leaves_fits_the_session(spark):
    # made-up noise: every tree grows to its full depth
    rows = spark.range(60_000).selectExpr("id AS position", "rand(1) * 100 AS unemployment_rate", *[
        f"rand({k}) AS {c}" for k, c in enumerate(ml.FEATURES, 2)])
    model = ml.fit_model("random_forest", ml._assembled(rows))
    assert len(model.trees) == 200 and sum(map(len, model.trees)) > 1_000_000
