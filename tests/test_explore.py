from collections import Counter

from tests.compare import run_sql
from tests.rows import Trip, write_monthly_files
from tripstrata.explore.crosscheck_sql import INGEST_SCHEMA_DRIFT
from tripstrata.explore.profile import profile
from tripstrata.explore.raw import PREVIEW_COLUMNS, preview_rows


def test_preview_returns_ten_raw_rows(spark, small_dir):
    raw_rows = Counter(
        run_sql(
            small_dir,
            f"SELECT {', '.join(PREVIEW_COLUMNS)} FROM ({INGEST_SCHEMA_DRIFT})",
        )
    )
    preview = Counter(map(tuple, preview_rows(spark, small_dir).collect()))
    assert preview.total() == 10 and preview <= raw_rows


def test_profile_handles_schema_drift_across_files(spark, tmp_path):
    raw_dir = write_monthly_files(
        tmp_path,
        [Trip("2019-01-01")] * 4 + [Trip("2025-01-01")] * 3,
        [Trip("2019-02-01")],
    )
    columns_df, sample_df = profile(spark, f"{raw_dir}/yellow_*.parquet")
    column_stats = {
        row.column_name: (row.data_type, row.row_count) for row in columns_df.collect()
    }
    assert column_stats["passenger_count"] == ("double", 7)
    assert [row.passenger_count for row in sample_df.collect()] == [1.0] * 5
