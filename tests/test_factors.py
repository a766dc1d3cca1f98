"""Revenue factors against an ordinary least-squares fit of all films in memory."""

from __future__ import annotations

import numpy as np
import pytest

from filmlytics.operators.factors import FACTORS, gross_factors
from filmlytics.plans import catalog


def test_equals_a_fit_in_memory(spark, small):
    rows = catalog.film_table(spark, small).select(*FACTORS, "gross").dropna().toPandas().to_numpy(float)
    z = (rows - rows.mean(axis=0)) / rows.std(axis=0)
    x, y = z[:, :5], z[:, 5]
    weights = np.linalg.lstsq(x, y, rcond=None)[0]
    errors = np.sqrt(np.sum((y - x @ weights) ** 2) / (len(y) - 6) * np.diag(np.linalg.inv(x.T @ x)))
    got = {r.column_name: (r.films, r.coefficient, r.std_error) for r in catalog.gross_factors(spark, small).collect()}
    assert list(got) == FACTORS and all(v[0] == len(y) for v in got.values())
    assert [v[1] for v in got.values()] == pytest.approx(weights.tolist(), abs=1e-9)
    assert [v[2] for v in got.values()] == pytest.approx(errors.tolist(), abs=1e-9)


def test_without_a_unique_fit(spark):
    # Films made up for the test: in the first table runtime follows from the year, in the second it never changes.
    schema = ", ".join(f"{c} double" for c in [*FACTORS, "gross"])
    some = np.random.default_rng(3).random((20, 6))
    tied, constant = some.copy(), some.copy()
    tied[:, 1] = 3 * tied[:, 0] + 1
    constant[:, 1] = 90.1
    for table in (tied.tolist(), constant.tolist(), []):
        got = gross_factors(spark.createDataFrame(table, schema)).collect()
        assert [tuple(r)[1:] for r in got] == [(len(table), None, None)] * 5
    six = gross_factors(spark.createDataFrame(some[:6].tolist(), schema)).collect()
    assert all(r.coefficient is not None and r.std_error is None for r in six)
