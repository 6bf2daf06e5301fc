"""Export jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from commentflow.plans import export as X
from tests.conftest import assert_same_rows

CASES = [
    (X.read_comment_export, X.READ_COMMENT_EXPORT_SQL),
    (X.drop_incomplete_comments, X.DROP_INCOMPLETE_COMMENTS_SQL),
    (X.training_rows, X.TRAINING_ROWS_SQL),
    (X.sentiment_class_counts, X.SENTIMENT_CLASS_COUNTS_SQL),
    (X.class_keep_rates_job, X.CLASS_KEEP_RATES_SQL),
    (X.index_sentiment_labels, X.INDEX_SENTIMENT_LABELS_SQL),
    (X.balance_classes_hashed, X.BALANCE_CLASSES_HASHED_SQL),
    (X.count_batches, X.COUNT_BATCHES_SQL),
    (X.count_batches_with_partial, X.COUNT_BATCHES_WITH_PARTIAL_SQL),
    (X.first_three_batches, X.FIRST_THREE_BATCHES_SQL),
    (X.batch_class_counts, X.BATCH_CLASS_COUNTS_SQL),
    (X.cumulative_training_sets, X.CUMULATIVE_SETS_SQL),
    (X.disjoint_row_slices, X.DISJOINT_ROW_SLICES_SQL),
    (X.fractional_training_sets, X.FRACTIONAL_SETS_SQL),
    (X.training_set_class_counts, X.TRAINING_SET_CLASS_COUNTS_SQL),
    (X.balanced_set_class_counts, X.BALANCED_SET_CLASS_COUNTS_SQL),
    (X.label_order_per_version, X.LABEL_ORDER_PER_VERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), sql, folder)
