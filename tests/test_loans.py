import pytest
from tessera.plans import loans
from tessera.sources import ingest
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("name,key", [
    ("impute_loan_medians", ["column_name"]),
    ("impute_loan_modes", ["column_name"]),
    ("scale_loan_unit_variance", ["column_name"]),
    ("one_hot_loan_categories", ["loan_id", "column_name", "category"]),
    ("loan_class_weights", ["label"]),
    ("credit_rule_confusion_matrix", ["actual", "predicted"]),
    ("credit_rule_classification_report", ["row_name"]),
    ("credit_score_roc_auc", ["n_pos"]),
    ("credit_score_roc_curve", ["point"]),
])
def test_loan_queries_match_sql(spark, odd_dir, name, key):
    df = getattr(loans, name)(spark, odd_dir)
    assert_matches_sql(df, getattr(loans, name.upper() + "_SQL"), odd_dir, key)


def test_label_mapping_matches_sql(spark, odd_dir):
    assert_matches_sql(ingest.loan_label_mapping(spark, odd_dir), loans.LOAN_LABEL_MAPPING_SQL, odd_dir,
                       ["label_text"])


def test_feature_roles(spark, sf_small):
    rows = {r["column_name"]: (r["data_type"], r["role"]) for r in loans.loan_feature_roles(spark, sf_small).collect()}
    assert rows["loan_id"] == ("bigint", "id")
    assert rows["loan_status"] == ("string", "target")
    assert rows["applied_at"][1] == "excluded"
    assert rows["education"] == ("string", "categorical")
    assert rows["credit_score"] == ("int", "numeric")


def test_class_weights_known(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "label int")
    w = {r["label"]: r["weight"] for r in loans.class_weights(df).collect()}
    assert w == {0: 0.625, 1: 2.5}


def test_stratified_split_quotas_and_repeatability(spark, sf_mid):
    split = loans.stratified_loan_split(spark, sf_mid)
    clean, _ = loans.clean_loans(spark, sf_mid)
    n = clean.count()
    by = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    t = -(-n // 5) if n % 5 else n // 5
    assert sum(v for (l, s), v in by.items() if s == "test") == t
    again = loans.stratified_loan_split(spark, sf_mid).repartition(7)
    diff = split.join(again.withColumnRenamed("split", "s2"), "loan_id").where("split <> s2").count()
    assert diff == 0


def test_folds_balanced(spark, sf_mid):
    folds = loans.stratified_loan_folds(spark, sf_mid)
    counts = folds.groupBy("label", "fold").count().collect()
    by_label = {}
    for r in counts:
        by_label.setdefault(r["label"], []).append(r["count"])
    for values in by_label.values():
        assert len(values) == 5 and max(values) - min(values) <= 1


def test_preprocessed_matrix_shape(spark, sf_small):
    m = loans.loan_preprocessed_matrix(spark, sf_small)
    rows = m.collect()
    widths = {len(r["features"]) for r in rows}
    assert len(widths) == 1
    assert all(v is not None for r in rows for v in r["features"])
