from tessera.sources import ingest, tables
from tests.helpers import assert_matches_sql


def test_clean_weekly_sales_matches_sql(spark, sf_mid):
    df = ingest.load_weekly_sales(spark, sf_mid)
    assert_matches_sql(df, ingest.CLEAN_WEEKLY_SALES_SQL, sf_mid, ingest.SALES_KEY)


def test_clean_weekly_sales_odd(spark, odd_dir):
    df = ingest.load_weekly_sales(spark, odd_dir)
    assert_matches_sql(df, ingest.CLEAN_WEEKLY_SALES_SQL, odd_dir, ingest.SALES_KEY)


def test_clean_store_features_matches_sql(spark, sf_mid):
    df = ingest.load_store_features(spark, sf_mid)
    assert_matches_sql(df, ingest.CLEAN_STORE_FEATURES_SQL, sf_mid, ["store_id", "week_date"])


def test_clean_loans_matches_sql(spark, odd_dir):
    df = ingest.load_loan_applications(spark, odd_dir)
    assert_matches_sql(df, ingest.CLEAN_LOANS_SQL, odd_dir, ["loan_id"])


def test_clean_ratings_matches_sql(spark, sf_mid):
    df = ingest.load_ratings(spark, sf_mid)
    assert_matches_sql(df, ingest.CLEAN_RATINGS_SQL, sf_mid, ingest.RATING_KEY)


def test_label_codes_vocabulary_and_fallback():
    rows = [{"label_text": "y", "_first": (1, 1)}, {"label_text": "n", "_first": (0, 2)}]
    assert ingest.label_codes(rows) == {"y": 1, "n": 0}
    rows = [{"label_text": "approved", "_first": (1, 1)}, {"label_text": "rejected", "_first": (2, 2)}]
    assert ingest.label_codes(rows) == {"approved": 0, "rejected": 1}


def test_quarantine_reasons(spark):
    import datetime as dt
    from tessera.sources.tables import WEEKLY_SALES_SCHEMA
    t = dt.datetime(2022, 1, 1)
    rows = [
        (1, 1, dt.date(2021, 1, 1), 10.0, False, t),
        (1, 1, dt.date(2021, 1, 1), 12.0, False, dt.datetime(2022, 2, 1)),  # restated later
        (1, None, dt.date(2021, 1, 1), 5.0, False, t),
        (1, 2, dt.date(2021, 1, 2), 5.0, False, t),  # a Saturday
        (1, 2, None, 5.0, False, t),
    ]
    cleaned = ingest.clean_weekly_sales(spark.createDataFrame(rows, WEEKLY_SALES_SCHEMA))
    clean = cleaned.clean.collect()
    assert len(clean) == 1 and clean[0]["weekly_sales"] == 12.0
    reasons = sorted(r["reason"] for r in cleaned.quarantine.collect())
    assert reasons == ["null dept_id", "null week_date", "week_date is not a Friday"]


def test_csv_keeps_text_numbers_and_nulls(spark, tmp_path):
    import datetime as dt
    # Made-up values that CSV readers are known to change.
    texts = [" lead", "trail ", "  ", "a,b", 'say "hi"', '"', '""', "'", "two\nlines", "cr\rhere", "crlf\r\nend\r\n", "\n", "\r",
             "back\\slash", "\\", '\\"', "tab\t", "#note", "null", "NaN", "na", "NA ", "Ünï 日本 😀", ",", "x" * 70_000, "\ufeffbom", "a b"]
    time = dt.datetime(2023, 5, 6, 7, 8, 9, 123456)
    rows = [(i, t, float(i) / 7, i % 3, time, t, i % 2 == 0, dt.date(1999, 12, i % 28 + 1)) for i, t in enumerate(texts)]
    rows += [(100, None, None, None, None, None, None, None), (101, "end", 5e-324, -2**31, time, None, None, None),
             (102, None, 1.7976931348623157e308, 2**31 - 1, time, "x", None, None), (102, None, float("inf"), 0, time, "x", None, None)]
    schema = "`id` long, `a b` string, x double, n int, t timestamp_ntz, z string, b boolean, d date"
    df = spark.createDataFrame(rows, schema).repartition(3)
    tables.write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(repr, tables.read_csv(spark, str(tmp_path / "csv"), df.schema).collect())) == sorted(map(repr, df.collect()))
    tables.write_csv(spark.createDataFrame([(1, "NA"), (2, "")], "id int, s string"), str(tmp_path / "gone"), ["id"])
    assert [r.s for r in tables.read_csv(spark, str(tmp_path / "gone"), "id int, s string").collect()] == [None, None]
    (tmp_path / "other.csv").write_text('id,x,s\n1,NA,"NA"\n2,, a\n3,1.5,""\n')
    assert [tuple(r) for r in tables.read_csv(spark, str(tmp_path / "other.csv"), "id int, x double, s string").collect()] == [
        (1, None, None), (2, None, " a"), (3, 1.5, None)]
