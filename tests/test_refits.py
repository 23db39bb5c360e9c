"""Models from stored sums equal full fits on the merged history."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from tillcast.operators import model as M
from tillcast.operators.clean import daily_sales
from tillcast.plans import forecast, refits
from tillcast.plans.forecast import ForecastRun
from tillcast.plans.uploads import merge_uploads


def _same(got, weights, bias, n, mse) -> None:
    assert got.train_windows == n and np.isclose(got.train_mse, mse, atol=1e-9)
    assert np.allclose([*got.weights, got.bias], [*weights, bias], atol=1e-6)


@pytest.mark.parametrize("parts", [1, 3])
def test_sums_of_parts_add_up(spark, parts):
    random = np.random.default_rng(parts)
    x = random.normal(size=(200, 3))
    rows = [(None if k % 3 == 2 else "ab"[k % 3], k % 2, v.tolist(), float(v.sum() + k % 5)) for k, v in enumerate(x)]
    table = spark.createDataFrame(rows, "a string, b int, x array<double>, y double").repartition(parts)
    every = M.added_sums(M.window_sums(table, ("a", "b"), 3), ("a", "b"), 3)
    assert every.count() == 6
    weights, bias, n, mse = M.solve_sums(M.added_sums(every, (), 3).first().sums, 3)
    assert np.allclose([*weights, bias, n, mse], np.hstack(M.fit_linear(table, 3)))


def _full_fit(sales: dict) -> tuple:
    """Trainable series and, if there are train windows, the model of a merged history, from all of its rows."""
    series, pairs = {}, []
    for sku, day, store in sorted(sales, key=lambda k: (k[0], k[1], k[2] or "")):
        series.setdefault(sku, []).append(sales[sku, day, store])
    long = [np.array(units) for units in series.values() if len(units) >= 20]
    for units in long:
        z = (units - units.mean()) / (units.std() or 1.0)
        pairs += [[1.0, *z[k : k + 15]] for k in range(len(z) - 14)]
    rows = np.array(pairs[: int(len(pairs) * 0.8)]).reshape(-1, 16)
    return len(long), M.solve_gram(rows.T @ rows) if len(rows) else None


def test_versions_follow_changed_and_new_series_without_copies(spark, monkeypatch):
    """Sales are put between, over, before and after those at hand, so that the end of the train windows wanders."""
    random = np.random.default_rng(4)

    def some(sku: str, n: int) -> dict:
        days = random.integers(0, 60, n)
        return {(sku, int(day), [None, "a", "b"][day % 2 + k % 2]): float(random.integers(0, 9)) for k, day in enumerate(days)}

    history = some("b", 12) | {("c", day, "a"): 5.0 for day in range(24)} | some("d", 90) | some("e", 40)
    brought = [{}, some("d", 3), some("a", 70), some("b", 30), {("c", 9, "a"): 6.0, ("c", 9, None): 1.0}, {}, some("f", 300)]
    brought += [some("abcdefg"[k % 7], 5) for k in range(40)]

    def rows(sales: dict, *version: int) -> list:
        return [(sku, datetime.date(2024, 1, 1) + datetime.timedelta(day), store, units, *version) for (sku, day, store), units in sales.items()]

    written, store = [], refits.stored
    monkeypatch.setattr(refits, "SPAN", 10)
    monkeypatch.setattr(refits, "FAN", 2)
    monkeypatch.setattr(refits, "stored", lambda table: written.append(store(table)) or written[-1])
    schema = "sku_id string, date date, store_id string, units_sold double"
    uploaded = [row for k, sales in enumerate(brought) for row in rows(sales, k + 1)]
    models = refits.refit_models(
        spark.createDataFrame(rows(history), schema), spark.createDataFrame(uploaded, schema + ", version bigint"), len(brought)
    )
    got, merged = {r.version: r for r in models.collect()}, dict(history)
    assert sorted(got) == list(range(len(brought) + 1))
    for version, sales in enumerate([{}, *brought]):
        merged |= sales
        n_series, model = _full_fit(merged)
        assert got[version].n_series == n_series
        _same(got[version], *model)
    assert max(table.count() for table in written) == len(history) + len(uploaded)


def test_versions_without_train_windows_have_no_model(spark):
    schema = "sku_id string, date date, store_id string, units_sold double"
    history = spark.createDataFrame([("a", datetime.date(2024, 1, k + 1), None, float(k)) for k in range(19)], schema)
    uploaded = spark.createDataFrame([("a", datetime.date(2024, 2, 1), None, 3.0, 2)], schema + ", version bigint")
    got = {r.version: (r.n_series, r.train_windows, r.weights is None, r.train_mse is None) for r in refits.refit_models(history, uploaded, 2).collect()}
    assert got == {0: (0, 0, True, True), 1: (0, 0, True, True), 2: (1, 4, False, False)}
