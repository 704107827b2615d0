"""Coupon lookups and discount quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from stallbook.functions.money import TOTAL_TYPE, percent_of
from stallbook.functions.text import lower_case, render_template
from stallbook.lifecycle.outcomes import validate_requests
from stallbook.operators.joins import attach
from stallbook.operators.ranking import top_n_rows
from stallbook.sources.requests import get_distinct_requests
from stallbook.sources.shop import Shop, Source

# Quote rejection reasons in order of precedence.
QUOTE_REJECTION_RULES = {
    "Coupon does not exist": "coupon_id is null",
    "Coupon has expired": "expires_at < requested_at",
    "Coupon maximum uses reached": "uses_left <= 0",
    "Minimum order value is Rs {min_order_value}": "amount < min_order_value",
}
QUOTE_MESSAGE = "Coupon applied successfully — discount Rs {discount}"


def with_coupon(requests: DataFrame, coupons: DataFrame) -> DataFrame:
    """Left join coupon terms on ``coupon_code``, ignoring case; duplicate codes resolve to the lowest id."""
    keyed_coupons = coupons.withColumn("_code", lower_case("code"))
    terms = top_n_rows(keyed_coupons, ["_code"], ["id"], 1).selectExpr(
        "_code",
        "id as coupon_id",
        "type as coupon_type",
        "discount_value",
        "min_order_value",
        "expires_at",
        "cast(max_uses as bigint) - used_count as uses_left",
    )
    keyed_requests = requests.withColumn("_code", lower_case("coupon_code"))
    return attach(
        keyed_requests, terms.filter("_code is not null"), ["_code"], "left"
    ).drop("_code")


def calculate_discount(amount: str) -> Column:
    """Return the coupon's flat or percentage discount; flat discounts are not capped at ``amount``."""
    flat_discount = when(expr("coupon_type = 'flat'"), col("discount_value"))
    return flat_discount.otherwise(percent_of(amount, "discount_value"))


def quote_discounts(requests: DataFrame) -> DataFrame:
    """Validate requests already joined to their coupon terms, and add ``discount`` and ``message``."""
    discount = (
        when(col("accepted"), calculate_discount("amount"))
        .otherwise(0)
        .cast(TOTAL_TYPE)
    )
    quotes = validate_requests(requests, QUOTE_REJECTION_RULES).withColumn(
        "discount", discount
    )
    return quotes.withColumn(
        "message", coalesce("reason", render_template(QUOTE_MESSAGE))
    )


def apply_coupons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the discount or rejection reason for each coupon code and basket total.

    Quotes do not consume coupon uses, so they are independent of each other.
    """
    shop = Shop.open(spark, source)
    requests = get_distinct_requests(shop["request_log"], "apply_coupon")
    return quote_discounts(with_coupon(requests, shop["coupons"])).select(
        "seq", "discount", "message"
    )
