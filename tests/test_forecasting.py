import datetime

import numpy as np
import pytest
from tessera.plans import loans, sales
from tessera.plans import statistical_forecasts as sf


def plain_forecast(method, train, day):
    """The three methods on a list of (day, value)."""
    days, values = np.array([d for d, _ in train], float), np.array([v for _, v in train])
    same = [i for i, d in enumerate(days) if d < day and (day - d) % 364 == 0]
    if method == "drift":
        slope = (values[-1] - values[0]) / (days[-1] - days[0]) if len(train) > 1 else 0.0
        return values[-1] + slope * (day - days[-1])
    if method == "seasonal_naive":
        return values[same[-1]] if same else values[-1]
    slope = np.cov(days, values)[0, 1] / np.var(days, ddof=1) if len(train) > 1 else 0.0
    line = lambda d: values.mean() + slope * (d - days.mean())
    return line(day) + (np.mean([values[i] - line(days[i]) for i in same]) if same else 0.0)


def test_methods_match_plain_versions(spark, sf_small):
    rows = sf.observed_rows(sales.clean_sales(spark, sf_small)).orderBy("day").collect()
    series = {}
    for r in rows:
        series.setdefault((r.store_id, r.dept_id), []).append((r.day, r.weekly_sales))
    found = {(r.store_id, r.dept_id, r.method): r for r in sf.statistical_method_selection(spark, sf_small).collect()}
    assert len(found) == 3 * len(series)
    rmse = lambda m, train, valid: np.sqrt(np.mean([(plain_forecast(m, train, d) - v) ** 2 for d, v in valid]))
    for key, own in list(series.items())[:12]:
        n, b = len(own), len(own) // 6
        for m in sf.METHODS:
            folds = [rmse(m, own[:n - (6 - f) * b], own[n - (6 - f) * b:n - (5 - f) * b]) for f in range(1, 6)]
            cut = int(0.8 * n)
            row = found[(*key, m)]
            assert row.cv_rmse == pytest.approx(np.mean(folds), rel=1e-6, abs=1e-6)
            assert row.holdout_rmse == pytest.approx(rmse(m, own[:cut], own[cut:]), rel=1e-6, abs=1e-6)
    forecast = sf.statistical_sales_forecast(spark, sf_small).collect()
    assert len(forecast) == 12 * len(series)
    for r in forecast[:200]:
        day = (r.week_date - datetime.date(1970, 1, 1)).days
        assert found[r.store_id, r.dept_id, r.method].selected
        assert r.forecast == pytest.approx(plain_forecast(r.method, series[r.store_id, r.dept_id], day), rel=1e-6, abs=1e-6)


def test_roles_follow_the_table(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "loan_id int, note string").write.parquet(str(tmp_path / "loan_applications.parquet"))
    assert [tuple(r) for r in loans.loan_feature_roles(spark, str(tmp_path)).collect()] == [
        ("loan_id", "int", "id"), ("note", "string", "categorical")]
