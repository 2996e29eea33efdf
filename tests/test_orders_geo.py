"""Order-state and geography reports agree with their SQL statements."""

from __future__ import annotations

import pytest
from comparisons import assert_same_rows

from marketlake.plans import geography, orders
from marketlake.plans.orders_geo_sql import ORDERS_GEO_SQL

MODULES = {
    "order_latest_state": orders,
    "order_status_funnel": orders,
    "seller_shipping_sla": orders,
    "order_approval_delay": orders,
    "seller_cancellation_rate": orders,
    "zip_centroids": geography,
    "customer_location_enrichment": geography,
    "shipping_distance_by_lane": geography,
    "delivery_time_by_distance_band": geography,
}


@pytest.mark.parametrize("name", list(ORDERS_GEO_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(MODULES[name], name)(spark, root), ORDERS_GEO_SQL[name], root)


def test_latest_state_ignores_order_and_repeats(spark, sf001):
    from pyspark.sql import functions as F

    from marketlake.sources.raw import read_raw

    raw = read_raw(spark, sf001, "order_headers")
    shuffled = raw.unionByName(raw).orderBy(F.rand(7)).repartition(5)
    a = sorted(orders.current_order_rows(raw).collect())
    b = sorted(orders.current_order_rows(shuffled).collect())
    assert a == b


def test_incremental_merge_equals_batch_state(spark, sf001, tmp_path):
    from marketlake.sources.raw import read_raw

    raw = read_raw(spark, sf001, "order_headers")
    target = str(tmp_path / "orders")
    first = raw.where("order_status IS NULL OR order_status <> 'delivered'")
    second = raw.where("order_status = 'delivered'")
    for number, batch in ((0, first), (1, second), (1, second)):
        orders.merge_order_batch(target, batch, number)
    merged = sorted(orders.read_order_table(spark, target).collect())
    assert merged == sorted(orders.current_order_rows(raw).collect())


def test_centroids_survive_huge_and_broken_coordinates(spark):
    # Made-up points: a valid one, an exponent form far outside any map, and unparseable text.
    rows = [("01001", "-23.5", "-46.6", "sp", "SP"), ("01001", "1e30", "-46.6", "sp", "SP"), ("01002", "x", "y", "sp", "SP")]
    schema = ", ".join(f"{c} string" for c in ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"))
    got = [tuple(r) for r in geography.build_zip_centroids(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("01001", -23.5, -46.6, 1, "SP")]
