"""Silver tables agree with their SQL statements over real tables."""

from __future__ import annotations

import pytest
from comparisons import assert_same_rows

from marketlake.plans import gold, silver
from marketlake.plans.silver_sql import DIM_PRODUCTS_UNKNOWN_CATEGORY_SQL, SILVER_SQL


@pytest.mark.parametrize("name", list(SILVER_SQL))
def test_silver_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(silver, name)(spark, sf001), SILVER_SQL[name], sf001)


def test_unknown_category(spark, sf001):
    df = silver.dim_products_unknown_category(spark, sf001)
    assert df.where("category_name IS NULL").count() == 0
    assert_same_rows(df, DIM_PRODUCTS_UNKNOWN_CATEGORY_SQL, sf001)


def test_regional_equals_segment_spend(spark, sf001):
    seg = gold.customer_segmentation(spark, sf001).groupBy("customer_state").sum("total_spent")
    reg = {r.customer_state: r.total_revenue for r in gold.regional_sales(spark, sf001).collect()}
    for r in seg.collect():
        assert abs(r[1] - reg[r.customer_state]) < 0.01 * 100
