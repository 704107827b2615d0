"""Initial load of the product catalog and opening stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.functions.text import slug
from stallbook.loading.marketplace import append_new_rows
from stallbook.maintenance.ratings import with_default_rating
from stallbook.sources.changes import Replace
from stallbook.sources.schemas import LEDGER_SCHEMAS, STOCK_KEY, conform_to_schema
from stallbook.sources.shop import Shop, Source
from stallbook.sources.store import Store

OPENING_STOCK = "opening_stock"
OPENING_STOCK_NOTE = "Initial stock"


def load_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load products with their slugs and default ratings, and initialize the stock ledger from the inventory.

    Existing product and stock rows keep their values. Returns each stored product
    with its opening movement count and opening units.
    """
    shop = Shop.open(spark, source)
    store = Store(spark, output)
    if "products" in store and "slug" not in store.tables["products"].columns:
        store.commit(
            [
                Replace(
                    "products", store.read("products").withColumn("slug", slug("name"))
                )
            ]
        )
    products = with_default_rating(shop["products"].withColumn("slug", slug("name")))
    inventory = shop["inventory"].join(
        products.selectExpr("id as product_id"), "product_id"
    )
    opening_movements = inventory.selectExpr(
        *STOCK_KEY,
        "'stock_in' as movement_type",
        "quantity_available as quantity",
        f"'{OPENING_STOCK_NOTE}' as note",
        f"'{OPENING_STOCK}' as cause",
    )
    ledger = conform_to_schema(opening_movements, LEDGER_SCHEMAS["stock_movements"])
    store.commit(
        [
            append_new_rows(store, "products", products, ["id"]),
            append_new_rows(store, "stock_movements", ledger, [*STOCK_KEY, "cause"]),
        ]
    )
    opening_totals = (
        store.read("stock_movements")
        .filter(f"cause = '{OPENING_STOCK}'")
        .groupBy("product_id")
        .agg(
            expr("count(*) as opening_movements"),
            expr("sum(quantity) as opening_units"),
        )
    )
    stored_products = store.read("products").selectExpr(
        "id as product_id", "sku", "slug", "avg_rating"
    )
    return stored_products.join(opening_totals, "product_id", "left").fillna(
        0, ["opening_movements", "opening_units"]
    )
