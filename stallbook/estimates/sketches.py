"""Approximate distinct counts and quantiles using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from stallbook.functions.dates import month_label
from stallbook.functions.money import from_cents, line_cents
from stallbook.reports.measures import delivered_spend, order_months
from stallbook.sources.shop import Shop, Source

# 2^14 registers give a standard error of 0.8% and use at most 8 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTS = (25, 50, 75, 90, 99)


def approx_seller_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each seller's distinct customer count per month and overall (period ``all``).

    Only HyperLogLog sketches are shuffled by seller; the overall count comes from merging the monthly sketches.
    """
    shop = Shop.open(spark, source)
    return (
        shop["order_items"]
        .filter("seller_id is not null")
        .join(order_months(shop["orders"]), "order_id")
        .groupBy("seller_id", "month")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
        .withColumn("period", explode(array(month_label("month"), lit("all"))))
        .groupBy("seller_id", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(customers)) as approx_customers"))
    )


def approx_revenue_quantiles(
    spark: SparkSession, source: Source, *, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate the revenue percentiles that divide products, sellers and customers into tiers.

    Customer revenue includes delivered orders only. Each cutoff is an observed value, not an interpolated one.
    """
    shop = Shop.open(spark, source)
    sales = (
        shop["order_items"]
        .groupingSets([["product_id"], ["seller_id"]], "product_id", "seller_id")
        .agg(F.sum(line_cents()).alias("cents"))
        .filter("product_id is not null or seller_id is not null")
        .selectExpr("if(product_id is null, 'seller', 'product') as measure", "cents")
    )
    entity_revenue = sales.union(
        delivered_spend(shop).selectExpr("'customer' as measure", "cents")
    )
    cutoffs = percentile_approx(
        "cents", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        entity_revenue.filter("cents is not null")
        .groupBy("measure")
        .agg(
            expr("count(*) as population"),
            map_from_arrays(lit(list(percents)), cutoffs).alias("tiers"),
        )
        .selectExpr("measure", "population", "explode(tiers) as (pct, cents)")
        .select("measure", "pct", "population", from_cents("cents").alias("cutoff"))
    )
