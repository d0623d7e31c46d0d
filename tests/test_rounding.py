"""The two cent-rounding rules against Python's and NumPy's own rounding."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vendra.functions.numbers import round_cents_exact, round_cents_half_even

RATES = [0.01, 0.0115, 0.0135, 0.015, 0.02, 0.0215, 0.0235, 0.025, 0.03, 0.0315, 0.0335,
         0.035, 0.7, 0.3]


def products(seed: int, n: int = 20000):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        cents = rnd.randint(-5_000_000, 50_000_000)
        out.append(round(cents / 100, 2) * rnd.choice(RATES))
    # Exact binary ties and values just beside them.
    out += [0.125, 2.675, 1.005, -0.125, 0.375, 1e-9, -2.675, 1234.565, 0.0]
    return out


def test_exact_rounding_matches_python(spark):
    xs = products(7)
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_cents_exact("x")).collect()]
    mismatches = [(x, g, round(x, 2)) for x, g in zip(xs, got) if g != round(x, 2)]
    assert not mismatches, mismatches[:5]


def test_half_even_matches_numpy(spark):
    xs = [x / 1.16 for x in products(11, 5000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round_cents_half_even("x")).collect()]
    want = [float(np.rint(x * 100) / 100) for x in xs]
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=200))
def test_exact_rounding_property(spark, xs):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(round_cents_exact("x")).collect()]
    assert got == [round(float(x), 2) for x in xs]
