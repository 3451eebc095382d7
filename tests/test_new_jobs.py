"""Jobs for one series, unseen ratings, the movie catalogue and undecided loans."""

import pytest
from tessera.plans import loans, sales
from tessera.plans import statistical_forecasts as sf


def test_one_series_equals_its_part_of_all_series(spark, sf_small):
    history, ahead = sales.seasonal_decomposition(spark, sf_small).collect(), sf.statistical_sales_forecast(spark, sf_small).collect()
    longest = sales.choose_longest_series(spark, sf_small).first()
    short = sales.series_sizes(spark, sf_small).orderBy("n_rows").first()
    for store, dept, chosen in ((longest.store_id, longest.dept_id, {}), (short.store_id, short.dept_id, None)):
        found = sf.chosen_series_timeline(spark, sf_small, **(chosen if chosen is not None else {"store_id": store, "dept_id": dept}))
        expected = [(store, dept, r.week_date, "history", r.observed, r.trend, r.seasonal, r.resid)
                    for r in history if (r.store_id, r.dept_id) == (store, dept)]
        expected += [(store, dept, r.week_date, "forecast", r.forecast, None, None, None)
                     for r in ahead if (r.store_id, r.dept_id) == (store, dept)]
        rows = sorted(found.collect(), key=lambda r: r.week_date)
        assert len(rows) == len(expected)
        for r, e in zip(rows, sorted(expected, key=lambda e: e[2])):
            assert tuple(r[:4]) == e[:4] and list(r[4:]) == [x if x is None else pytest.approx(x) for x in e[4:]]
    assert sf.chosen_series_timeline(spark, sf_small, 10**9, 1).count() == 0


def test_one_series_reads_only_its_part_of_the_table(spark, sf_small):
    plan = sf.chosen_series_timeline(spark, sf_small, 1, 1)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(store_id,1)" in s and "EqualTo(dept_id,1)" in s for s in scans)


def test_loans_survive_csv(spark, odd_dir):
    raw, back = loans.raw_loans(spark, odd_dir), loans.loan_csv_round_trip(spark, odd_dir)
    assert back.dtypes == raw.dtypes
    assert sorted(map(repr, back.collect())) == sorted(map(repr, raw.collect()))
