"""Test the row counts, schemas, distributions and referential integrity of a synthetic export."""

import pytest

from stallbook import Shop
from stallbook.maintenance.audit import audit_foreign_keys
from stallbook.reports.catalog import category_paths
from stallbook.seeding.job import seed_marketplace
from stallbook.seeding.tables import STATUS_WEIGHTS
from stallbook.sources.schemas import EXPORT_SCHEMAS
from tests.support.frames import rows


def test_seeded_export(spark, output):
    counts = dict(
        rows(
            seed_marketplace(
                spark, output, customers=100, sellers=4, orders=5000, ratings=30
            )
        )
    )
    assert (
        counts["users"],
        counts["addresses"],
        counts["inventory"],
        counts["feedback"],
    ) == (104, 100, 150, 60)
    assert counts["orders"] == counts["payments"] == 5000
    assert counts["returns"] > 0 and 50 <= counts["product_images"] <= 150

    shop = Shop.open(spark, output)
    shop.check_schemas(EXPORT_SCHEMAS)
    assert set(rows(audit_foreign_keys(spark, shop), "dangling_rows")) == {(0,)}
    assert rows(category_paths(spark, shop).groupBy("depth").count()) == [
        (0, 5),
        (1, 22),
    ]
    assert shop["order_items"].select("id").distinct().count() == counts["order_items"]
    assert set(rows(shop["order_items"].groupBy("order_id").count(), "count")) == {
        (1,),
        (2,),
        (3,),
        (4,),
    }
    status_percentages = {
        status: count / 50
        for status, count in rows(shop["orders"].groupBy("status").count())
    }
    assert status_percentages == pytest.approx(STATUS_WEIGHTS, abs=2)

    with pytest.raises(Exception, match="already exists"):
        seed_marketplace(spark, output, orders=1)
