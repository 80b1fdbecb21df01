"""Migration jobs against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cuadro.plans import migration as m
from cuadro.plans import migration_sql as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (m.shape, q.SHAPE_SQL),
    (m.null_counts, q.NULL_COUNTS_SQL),
    (m.column_info, q.COLUMN_INFO_SQL),
    (m.origins_gdp_over_4000, q.ORIGINS_GDP_OVER_4000_SQL),
    (m.destinations_gdp_over_40000, q.DESTINATIONS_GDP_OVER_40000_SQL),
    (m.missing_origin, q.MISSING_ORIGIN_SQL),
    (m.origin_regions, q.ORIGIN_REGIONS_SQL),
    (m.reasons_by_region, q.REASONS_BY_REGION_SQL),
    (m.distinct_reasons, q.DISTINCT_REASONS_SQL),
    (m.duplicate_ids, q.DUPLICATE_IDS_SQL),
    (m.upsert_latest_job, q.LATEST_PER_ID_SQL),
    (m.head, q.FIRST_TEN_RECORDS_SQL),
    (m.parquet_roundtrip_job, "SELECT * FROM migration_records"),
    (m.reason_index, q.REASON_INDEX_SQL),
    (m.reason_one_hot, q.REASON_ONE_HOT_SQL),
    (m.split_80_20, q.SPLIT_80_20_SQL),
    (m.rule_confusion, q.RULE_CONFUSION_SQL),
    (m.rule_accuracy, q.RULE_ACCURACY_SQL),
    (m.unemployment_roc, q.UNEMPLOYMENT_ROC_SQL),
    (m.unemployment_auc, q.UNEMPLOYMENT_AUC_SQL),
    (m.lines_without_headers, q.LINES_WITHOUT_HEADERS_SQL),
    (m.lines_quality_by_file, q.LINE_QUALITY_BY_FILE_SQL),
    (m.lines_resent_copies, q.RESENT_COPIES_SQL),
    (m.lines_ingest, q.VALID_LINES_SQL),
    (m.reason_profile_by_destination, q.REASON_PROFILE_BY_DESTINATION_SQL),
    (m.main_countries, q.MAIN_COUNTRIES_SQL),
    (m.csv_infer_schema, q.CSV_INFER_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), duck(root), sql)
