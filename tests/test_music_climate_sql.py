"""Music and climate jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cuadro.plans import climate as c
from cuadro.plans import climate_sql as cq
from cuadro.plans import music as m
from cuadro.plans import music_sql as mq
from tests.conftest import assert_same_rows, duck

CASES = [
    (m.table_profile, mq.MUSIC_TABLE_PROFILE_SQL),
    (m.impute_median, mq.IMPUTE_MEDIAN_SQL),
    (m.iqr_fences, mq.IQR_FENCES_SQL),
    (m.outlier_filter, mq.OUTLIER_FILTER_SQL),
    (m.outlier_count, mq.OUTLIER_COUNT_SQL),
    (m.standardize, mq.STANDARDIZE_SQL),
    (m.clean_features, mq.STANDARDIZE_SQL),
    (m.renumber_rows, mq.RENUMBER_ROWS_SQL),
    (m.one_hot_country, mq.ONE_HOT_COUNTRY_SQL),
    (m.country_centroids, mq.COUNTRY_CENTROIDS_SQL),
    (m.country_inertia, mq.COUNTRY_INERTIA_SQL),
    (m.country_silhouette, mq.COUNTRY_SILHOUETTE_SQL),
    (c.table_profile, cq.CLIMATE_TABLE_PROFILE_SQL),
    (c.split_70_30, cq.SPLIT_70_30_SQL),
    (c.scale_by_train_std, cq.SCALE_BY_TRAIN_STD_SQL),
    (c.one_hot_drop_first, cq.ONE_HOT_DROP_FIRST_SQL),
    (c.binarize_labels, cq.BINARIZE_LABELS_SQL),
    (c.rule_regression_metrics, cq.RULE_REGRESSION_METRICS_SQL),
    (c.rule_confusion, cq.RULE_CONFUSION_SQL),
    (c.feature_means, cq.FEATURE_MEANS_SQL),
    (c.matrix_std, cq.MATRIX_STD_SQL),
    (c.country_vulnerability, cq.COUNTRY_VULNERABILITY_SQL),
    (c.correlations, cq.CORRELATIONS_SQL),
    (c.knn_classifier, cq.KNN_CLASSIFIER_SQL),
    (c.knn_class_scores, cq.KNN_CLASS_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}-{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), duck(root), sql, rel=1e-7)
