"""Tests that revenue mart facts have all foreign keys, each identifying one dimension member."""

import pytest

from tests.datasets import frame, trip
from tests.stopping import stopped_at
from tripmart.sources.load_table import LoadTable, IncompleteTableError
from tripmart.star.publishing import TemporaryCatalogError
from tripmart.star.revenue_mart import FACT_KEYS, RevenueMart


@pytest.fixture
def zones(spark):
    return frame(
        spark,
        [{"location_id": 1, "district": "Harbour"}, {"location_id": 7}],
        "taxi_zones",
    )


def test_null_and_unknown_values_become_dimension_members(
    spark, zones, tmp_path, either_scale
):
    trips = [
        trip(),
        trip(),
        trip(None, pu_location_id=None, do_location_id=1, vendor_id=None),
    ]
    mart = RevenueMart(spark, str(tmp_path))
    mart.rebuild(frame(spark, [*trips, trip(fare=-1.0, pu_location_id=99)]), zones)
    mart.publish()
    zone_keys = dict(
        spark.sql("SELECT location_id, zone_key FROM zone_dimension").collect()
    )
    assert set(zone_keys) == {None, 1, 2, 7} and len(set(zone_keys.values())) == 4
    payment_keys = dict(
        spark.sql("SELECT vendor_id, payment_key FROM payment_dimension").collect()
    )
    assert sorted(spark.table("revenue_facts").select(*FACT_KEYS).collect()) == sorted(
        [(zone_keys[1], zone_keys[2], payment_keys[1])] * 2
        + [(zone_keys[None], zone_keys[1], payment_keys[None])]
    )
    assert len(list(tmp_path.glob("revenue_facts/*/pickup_date=*"))) == 2
    with pytest.raises(TemporaryCatalogError):
        mart.publish_to("revenue")


def test_publish_rejects_partially_rebuilt_mart(spark, zones, tmp_path):
    mart = RevenueMart(spark, str(tmp_path))
    mart.rebuild(frame(spark, [trip()]), zones)
    with stopped_at(LoadTable, "write", call=3):
        mart.rebuild(frame(spark, [trip(pu_location_id=0)]), zones)
    with pytest.raises(IncompleteTableError):
        mart.publish()
