import pytest
from pyspark.sql import functions as F

from tessera.operators.regression import fit_polynomial
from tessera.plans import profiles, students
from tests.helpers import assert_matches_sql, duck

# The eleven rows of the small exam-score example.
ELEVEN = [(2.5, 21), (5.1, 47), (3.2, 27), (8.5, 75), (3.5, 30), (1.5, 20), (9.2, 88), (5.5, 60), (8.3, 81),
          (2.7, 25), (7.7, 85)]


def test_known_fits(spark):
    df = spark.createDataFrame(ELEVEN, "study_hours double, exam_scores int")
    line = fit_polynomial(df, "study_hours", "exam_scores", 1)
    assert line.intercept == pytest.approx(-0.499173, abs=1e-6) and line.coef_x == pytest.approx(9.783205, abs=1e-6)
    quad = fit_polynomial(df, "study_hours", "exam_scores", 2)
    assert quad.intercept == pytest.approx(-1.808275, abs=1e-6)
    assert quad.coef_x == pytest.approx(10.407651, abs=1e-6)
    assert quad.coef_x2 == pytest.approx(-0.056981, abs=1e-6)


def test_degenerate_fits(spark):
    same_x = spark.createDataFrame([(1.0, 3), (1.0, 4)], "study_hours double, exam_scores int")
    assert fit_polynomial(same_x, "study_hours", "exam_scores", 1).intercept is None
    two_x = spark.createDataFrame([(1.0, 3), (2.0, 4), (2.0, 5)], "study_hours double, exam_scores int")
    assert fit_polynomial(two_x, "study_hours", "exam_scores", 2).coef_x2 is None


@pytest.mark.parametrize("name,key", [
    ("student_linear_fit", ["n"]), ("student_quadratic_fit", ["n"]),
    ("student_actual_vs_predicted", ["student_id"]), ("student_fit_metrics", ["degree"]),
])
def test_student_queries_match_sql(spark, sf_mid, name, key):
    assert_matches_sql(getattr(students, name)(spark, sf_mid), getattr(students, name.upper() + "_SQL"), sf_mid, key)


def test_random_split_exact_size_and_stable(spark, sf_mid):
    split = students.student_random_split(spark, sf_mid)
    n = split.count()
    test = split.where("split = 'test'").count()
    assert test == -(-n // 5)
    again = students.student_random_split(spark, sf_mid)
    assert split.join(again.withColumnRenamed("split", "s2"), "student_id").where("split <> s2").count() == 0


def test_score_regressions(spark, sf_mid):
    out = {r["degree"]: r for r in students.student_score_regressions(spark, sf_mid).collect()}
    assert out[1]["coef_x2"] is None and out[2]["coef_x2"] is not None
    assert out[1]["train_rows"] == out[2]["train_rows"] and out[1]["test_rows"] == out[2]["test_rows"]
    assert out[1]["r2"] > 0


def test_table_shapes_and_profile(spark, odd_dir):
    assert_matches_sql(profiles.table_shapes(spark, odd_dir), profiles.TABLE_SHAPES_SQL, odd_dir, ["table_name"])
    prof = profiles.column_profile(spark, odd_dir)
    shapes = {r["table_name"]: r["n_rows"] for r in profiles.table_shapes(spark, odd_dir).collect()}
    for r in prof.collect():
        assert r["non_null"] + r["missing"] == shapes[r["table_name"]]
    con = duck(odd_dir)
    expected = con.sql("SELECT count(*) FILTER (WHERE study_hours IS NULL OR isnan(study_hours)) FROM student_scores"
                       ).fetchall()[0][0]
    got = prof.where("table_name = 'student_scores' AND column_name = 'study_hours'").first()["missing"]
    assert got == expected


def test_approx_medians_within_rank_error(spark, sf_mid):
    out = profiles.approx_column_medians(spark, sf_mid).collect()
    con = duck(sf_mid)
    for r in out:
        if r["table_name"] != "loan_applications" or r["approx_median"] is None:
            continue
        col = r["column_name"]
        below, upto, n = con.sql(f"SELECT count(*) FILTER (WHERE {col} < {r['approx_median']}), "
                                 f"count(*) FILTER (WHERE {col} <= {r['approx_median']}), count({col}) "
                           f"FROM (SELECT DISTINCT * FROM loan_applications WHERE loan_status IS NOT NULL)"
                           ).fetchall()[0]
        assert n == r["n"]
        # With ties the value spans ranks below + 1 .. upto; some rank must be near n / 2.
        assert below + 1 <= n / 2 + 0.01 * n + 1 and upto >= n / 2 - 0.01 * n - 1
