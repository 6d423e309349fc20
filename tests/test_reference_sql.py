"""Each query with a reference statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from tabflow.plans import bank, listings, training
from tests.conftest import dataset, duck
from tests.helpers import assert_same_rows

CASES = [
    (listings.index_neighborhood, listings.NEIGHBORHOOD_DICTIONARY_SQL),
    (listings.new_rows_whole_row, listings.NEW_ROWS_WHOLE_ROW_SQL),
    (listings.new_rows_strict_nulls, listings.NEW_ROWS_STRICT_SQL),
    (listings.new_rows_by_key, listings.NEW_ROWS_BY_KEY_SQL),
    (listings.row_count, listings.NEW_ROW_COUNT_SQL),
    (listings.repeated_loads_into_buckets, listings.BUCKETED_LOADS_SQL),
    (listings.head_by_position, listings.HEAD_BY_POSITION_SQL),
    (listings.position_range_slice, listings.POSITION_RANGE_SLICE_SQL),
    (listings.first_n_by_order, listings.FIRST_N_BY_ORDER_SQL),
    (listings.latest_by_id, listings.LATEST_BY_ID_SQL),
    (listings.dedupe_listings, listings.DEDUPE_LISTINGS_SQL),
    (listings.warehouse_duplicate_report, listings.WAREHOUSE_DUPLICATES_SQL),
    (listings.deleted_rows_by_id, listings.DELETED_ROWS_SQL),
    (listings.changed_rows_by_id, listings.CHANGED_ROWS_SQL),
    (listings.load_reconciliation, listings.LOAD_RECONCILIATION_SQL),
    (listings.column_profile, listings.COLUMN_PROFILE_SQL),
    (listings.normalize_categories, listings.NORMALIZE_CATEGORIES_SQL),
    (listings.validate_listings, listings.VALIDATE_LISTINGS_SQL),
    (listings.late_listing_rows, listings.LATE_LISTINGS_SQL),
    (listings.regression_metrics, listings.REGRESSION_METRICS_SQL),
    (listings.sql_select_limit, listings.SELECT_LIMIT_SQL),
    (listings.full_load_warehouse, listings.FULL_LOAD_SQL),
    (bank.index_bank_categories, bank.BANK_DICTIONARIES_SQL),
    (bank.keyed_train_test_split, bank.KEYED_SPLIT_SQL),
    (bank.cv_fold_assignment, bank.FOLD_ASSIGNMENT_SQL),
    (bank.index_label_values, bank.LABEL_DICTIONARY_SQL),
    (bank.education_class_counts, bank.CLASS_COUNTS_SQL),
    (bank.prediction_accuracy, bank.RULE_ACCURACY_SQL),
    (bank.binary_auc, bank.BALANCE_AUC_SQL),
    (bank.select_columns_in_order, bank.TRAINING_COLUMNS_SQL),
    (bank.drop_named_columns, bank.WITHOUT_IDENTITY_SQL),
    (bank.row_positions, bank.ROW_POSITIONS_SQL),
    (bank.skip_first_row, bank.SKIP_FIRST_ROW_SQL),
    (bank.upper_case_job, bank.UPPER_JOB_SQL),
    (bank.cast_columns_to_double, bank.PROSPECT_DOUBLES_SQL),
    (bank.prospect_schema_check, bank.PROSPECT_SCHEMA_SQL),
    (training.assemble_feature_vector, training.HOUSE_VECTOR_SQL),
    (training.prepare_price_features, training.PRICE_FEATURES_SQL),
    (training.held_out_rows_seen_in_training, training.SEEN_IN_TRAINING_SQL),
    (training.prepare_bank_features, training.BANK_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql):
    root = dataset(folder)
    res = duck(root).execute(sql)
    expected_columns = [d[0] for d in res.description]
    assert_same_rows(query(spark, root), res.fetchall(), expected_columns)
