"""The probability of a window's drift under unchanged traffic, against sums over all possible histograms."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.operators.significance import chance_of_distance, distances
from attrition.plans import drift
from tests.support import compare, tables


def exact_chance(history, n, distance):
    p = np.array([h for h in history if h]) / sum(history)
    total = 0.0
    for counts in itertools.product(range(n + 1), repeat=len(p)):
        if sum(counts) == n and distances(np.array([counts]), p)[0] >= distance - 1e-9:
            total += math.factorial(n) * math.prod(x**c / math.factorial(c) for x, c in zip(p, counts))
    return total


@pytest.mark.parametrize("history, drawn", [([5, 3, 0, 2], [2, 2, 0]), ([1, 1], [6, 0]), ([90, 9, 1], [0, 0, 1]), ([7, 0], [3])])
def test_probability_is_close_to_the_exact_one(history, drawn):
    p = np.array([h for h in history if h]) / sum(history)
    distance = distances(np.array([drawn]), p)[0]
    found = chance_of_distance(np.array(history), sum(drawn), distance, [1, 2])
    assert abs(found - exact_chance(history, sum(drawn), distance)) < 0.02


def test_significance_of_every_hourly_window(spark):
    folder = tables("sf0.001")
    found = drift.drift_alert_significance(spark, folder)
    expected = drift.drift_over_windows(spark, folder).select("window_start", "feature", "n_rows", "distance")
    assert not compare(found.drop("alert", "p_value").toPandas(), expected.toPandas())
    assert found.where("p_value is null or p_value < 0 or p_value > 1").isEmpty()
    alerts = drift.drift_alerts(spark, folder).select("window_start", "feature")
    assert found.where("alert").select("window_start", "feature").exceptAll(alerts).isEmpty()
    assert found.where(F.col("alert")).count() == alerts.count()
    assert not compare(found.toPandas(), drift.drift_alert_significance(spark, folder).toPandas())
