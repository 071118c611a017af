"""Ingest and feature queries against their reference SQL, on the regular and the odd tables."""

import pytest

from tabml.plans import features as FP
from tabml.plans import ingest as I
from tests.oracle import assert_same

CASES = [
    (I.bronze_ingest, I.BRONZE_INGEST_SQL),
    (I.extract_quarantine, I.EXTRACT_QUARANTINE_SQL),
    (I.extract_file_audit, I.EXTRACT_FILE_AUDIT_SQL),
    (I.map_label, I.MAP_LABEL_SQL),
    (I.clean_names, I.CLEAN_NAMES_SQL),
    (I.one_hot_vocabulary, I.ONE_HOT_VOCABULARY_SQL),
    (I.csv_scan_inferred, I.CSV_SCAN_INFERRED_SQL),
    (FP.bronze_upsert, FP.BRONZE_UPSERT_SQL),
    (FP.churn_feature_table, FP.CHURN_FEATURE_TABLE_SQL),
    (FP.impute_mean, FP.IMPUTE_MEAN_SQL),
    (FP.impute_mode, FP.IMPUTE_MODE_SQL),
    (FP.standardize, FP.STANDARDIZE_SQL),
    (FP.preview, FP.PREVIEW_SQL),
    (FP.orders_one_hot, FP.ORDERS_ONE_HOT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)
