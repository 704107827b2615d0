"""Generate synthetic marketplace tables in the export schema."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from stallbook.functions.dates import timestamp_literal
from stallbook.functions.draws import draw, random_amount, random_choice
from stallbook.functions.text import slug, render_template
from stallbook.loading.payments import with_payment_details

HISTORY_DAYS = 180
BRANDS = 20
ROOT_CATEGORIES = 5
CATEGORIES = 27
WAREHOUSES = 3
COUPONS = 5
MAX_LINES = 4

# Percentage of orders in each status.
STATUS_WEIGHTS = {
    "pending": 5,
    "confirmed": 10,
    "shipped": 15,
    "delivered": 65,
    "cancelled": 5,
}

# 1-in-N chance that a delivered order uses a coupon, and that a paid order item is returned.
COUPON_ODDS = 20
RETURN_ODDS = 50

# Possible values for generated returns and refunds.
RETURN_REASONS = ["damaged", "wrong_item", "not_needed", "quality_issue"]
ITEM_CONDITIONS = ["unopened", "opened", "damaged"]
REFUND_METHODS = ["original", "wallet", "bank"]

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class SeedConfig:
    """Size settings for a synthetic marketplace. Sellers get the first user ids, and customers the rest."""

    spark: SparkSession
    customers: int
    sellers: int
    products: int
    orders: int
    ratings: int
    as_of: datetime
    seed: int

    def ids(self, count: int) -> DataFrame:
        """Return a DataFrame with ids from 1 to ``count``."""
        return self.spark.range(1, count + 1)

    def salt(self, label: str, key: str = "id") -> str:
        """Return the SQL hash arguments that determine one pseudorandom value per row."""
        return f"{self.seed:d}, '{label}', {key}"

    def customer(self, label: str) -> Column:
        """Return a pseudorandom customer id."""
        return draw(self.sellers + 1, self.sellers + self.customers, self.salt(label))

    def past_time(self, label: str) -> Column:
        """Return a pseudorandom timestamp up to ``HISTORY_DAYS`` days before ``as_of``."""
        return timestamp_literal(self.as_of) - make_dt_interval(
            secs=draw(0, HISTORY_DAYS * 86_400, self.salt(label))
        )


def build_parties(config: SeedConfig) -> Tables:
    """Generate users with seller or customer profiles, and one address per customer that shares the user's id."""
    is_seller = col("id") <= config.sellers
    role = when(is_seller, "seller").otherwise("customer")
    user_roles = config.ids(config.sellers + config.customers).withColumn("role", role)
    users = user_roles.withColumns(
        {
            "email": render_template("{role}{id}@example.com"),
            "created_at": timestamp_literal(config.as_of)
            - make_dt_interval(lit(HISTORY_DAYS)),
            "loyalty_points": when(~is_seller, draw(0, 5000, config.salt("points"))),
            "business_name": when(is_seller, render_template("Stall {id}")),
            "commission_rate": when(
                is_seller, random_amount(2, 15, config.salt("commission"))
            ),
            "is_verified": when(is_seller, True),
        }
    )
    addresses = user_roles.filter(~is_seller).select(
        "id",
        col("id").alias("user_id"),
        format_string("%d Market Street", draw(1, 999, config.salt("house"))).alias(
            "street"
        ),
        format_string("City %d", draw(1, 8, config.salt("city"))).alias("city"),
        draw(100_000, 999_999, config.salt("pincode")).cast("string").alias("pincode"),
        random_choice(["billing", "shipping"], config.salt("address type")).alias(
            "type"
        ),
    )
    return {"users": users, "addresses": addresses}


def build_catalog(config: SeedConfig) -> Tables:
    """Generate a two-level category tree, products with images, inventory for every warehouse, and coupons."""
    categories = config.ids(CATEGORIES).selectExpr(
        "'c' || id as id",
        f"if(id > {ROOT_CATEGORIES}, 'c' || (1 + id % {ROOT_CATEGORIES}), null) as parent_id",
        "'Category ' || id as name",
    )
    products = config.ids(config.products).withColumns(
        {
            "seller_id": draw(1, config.sellers, config.salt("seller")),
            "brand_name": format_string(
                "Brand %d", draw(1, BRANDS, config.salt("brand"))
            ),
            "sku": render_template("SKU-{id}"),
            "name": render_template("Product {id}"),
            "base_price": random_amount(299, 149_999, config.salt("list price")),
            "status": lit("active"),
            "category_ids": array(
                format_string("c%d", draw(1, CATEGORIES, config.salt("category")))
            ),
        }
    )
    images = products.select(
        col("id").alias("product_id"),
        explode(sequence(lit(0), draw(0, 2, config.salt("images")))).alias(
            "sort_order"
        ),
    )
    product_warehouses = products.selectExpr(
        "id as product_id", f"explode(sequence(1, {WAREHOUSES})) as warehouse_id"
    )
    inventory = product_warehouses.withColumns(
        {
            "warehouse_name": render_template("Warehouse {warehouse_id}"),
            "warehouse_location": render_template("City {warehouse_id}"),
            "quantity_available": draw(
                100, 5000, config.salt("stock", "product_id, warehouse_id")
            ),
            "reorder_threshold": draw(
                10, 50, config.salt("threshold", "product_id, warehouse_id")
            ),
        }
    )
    coupons = config.ids(COUPONS).selectExpr(
        "id",
        "'OFFER' || id as code",
        "if(id % 2 = 0, 'flat', 'percentage') as type",
        "if(id % 2 = 0, 50, 10) * id as discount_value",
        "100 * id as max_uses",
        "0 as used_count",
        "200 * id as min_order_value",
    )
    return {
        "categories": categories.withColumn("slug", slug("name")),
        "products": products,
        "product_images": images.withColumn(
            "image_url", render_template("images/{product_id}/{sort_order}.jpg")
        ),
        "inventory": inventory,
        "coupons": coupons.withColumn(
            "expires_at",
            timestamp_literal(config.as_of) + make_dt_interval(lit(HISTORY_DAYS)),
        ),
    }


def build_orders(config: SeedConfig) -> Tables:
    """Generate orders, each with one to four items and a single-attempt payment that shares the order's id."""
    weighted_statuses = [
        status for status, weight in STATUS_WEIGHTS.items() for _ in range(weight)
    ]
    is_delivered = col("status") == "delivered"
    uses_coupon = is_delivered & (draw(1, COUPON_ODDS, config.salt("uses coupon")) == 1)
    transit_time = make_dt_interval(draw(1, 7, config.salt("transit")))
    orders = (
        config.ids(config.orders)
        .withColumns(
            {
                "customer_id": config.customer("buyer"),
                "status": random_choice(weighted_statuses, config.salt("status")),
                "total_amount": random_amount(299, 149_999, config.salt("total")),
                "created_at": config.past_time("ordered"),
            }
        )
        .withColumns(
            {
                "shipping_address_id": col("customer_id"),
                "delivered_at": when(is_delivered, col("created_at") + transit_time),
                "coupon_id": when(uses_coupon, draw(1, COUPONS, config.salt("coupon"))),
            }
        )
    )
    line_numbers = sequence(lit(1), draw(1, MAX_LINES, config.salt("lines")))
    order_items = (
        orders.withColumn("line", explode(line_numbers))
        .selectExpr(
            f"(id - 1) * {MAX_LINES} + line as id",
            "id as order_id",
            "customer_id",
            "status",
        )
        .withColumn("product_id", draw(1, config.products, config.salt("product")))
        .withColumns(
            {
                "seller_id": draw(
                    1, config.sellers, config.salt("seller", "product_id")
                ),
                "quantity": draw(1, 5, config.salt("quantity")),
                "unit_price": random_amount(299, 49_999, config.salt("price")),
            }
        )
    )
    attempts = expr(
        "array(struct(attempt_number, status, response_code, attempted_at))"
    )
    payments = with_payment_details(
        orders.selectExpr("*", "id as order_id", "id as payment_id")
    )
    return {
        "orders": orders,
        "order_items": order_items,
        "payments": payments.withColumn("attempts", attempts),
    }


def build_feedback(config: SeedConfig) -> Tables:
    """Generate a rating and a review for each sampled product-customer pair."""
    pairs = config.ids(config.ratings).withColumns(
        {
            "product_id": draw(1, config.products, config.salt("rated")),
            "customer_id": config.customer("rater"),
            "created_at": config.past_time("posted"),
        }
    )
    ratings = pairs.withColumns(
        {
            "kind": lit("rating"),
            "stars": draw(1, 5, config.salt("stars")),
            "moderation_status": lit("approved"),
        }
    )
    reviews = pairs.withColumns(
        {
            "id": col("id") + config.ratings,
            "kind": lit("review"),
            "title": render_template("Review {id}"),
            "body": render_template(
                "What customer {customer_id} thinks of product {product_id}."
            ),
            "is_verified_purchase": lit(True),
            "helpful_votes": draw(0, 200, config.salt("votes")),
        }
    )
    return {"feedback": ratings.unionByName(reviews, allowMissingColumns=True)}


def derive_after_sales(config: SeedConfig, order_items: DataFrame) -> Tables:
    """Generate returns, each with one refund, for a sample of the paid order items from ``build_orders``."""
    paid_items = order_items.filter("status in ('confirmed', 'shipped', 'delivered')")
    refund = struct(
        random_amount(100, 5000, config.salt("refund")).alias("amount"),
        random_choice(REFUND_METHODS, config.salt("refund method")).alias("method"),
    )
    returns = paid_items.filter(
        draw(1, RETURN_ODDS, config.salt("returned")) == 1
    ).withColumns(
        {
            "order_item_id": col("id"),
            "reason_code": random_choice(RETURN_REASONS, config.salt("reason")),
            "item_condition": random_choice(ITEM_CONDITIONS, config.salt("condition")),
            "return_window_valid": lit(True),
            "refunds": array(refund),
        }
    )
    return {"returns": returns}
