import pytest

from tests.compare import assert_rows_equal
from tests.rows import Trip, write_snapshot
from tripstrata.analysis.prices import fare_price_index


def make_priced_trips(year, short_count, long_count, dearer=1.0):
    day = f"{year}-05-05"
    return [Trip(day, destination=2, fare=10 * dearer)] * short_count + [
        Trip(day, destination=3, fare=40 * dearer)
    ] * long_count


@pytest.mark.parametrize(
    "later, price, mix",
    [
        (make_priced_trips(2025, 4, 2, dearer=1.2), 120, 100),
        (make_priced_trips(2025, 1, 2), 100, 150),
    ],
    ids=["higher prices", "longer trips"],
)
def test_fare_index_separates_price_and_mix_effects(spark, tmp_path, later, price, mix):
    index_df = fare_price_index(
        spark, write_snapshot(tmp_path, make_priced_trips(2019, 2, 1) + later)
    )
    assert_rows_equal(
        index_df.select("year", "price_index", "mix_index"),
        [(2019, 100, 100), (2025, price, mix)],
    )
