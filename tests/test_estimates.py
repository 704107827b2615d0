"""Compare approximate aggregates with exact results and evaluate models on held-out rows."""

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, expr, reverse

from stallbook import Shop
from stallbook.estimates.predictions import predict_line_returns, predict_ratings
from stallbook.estimates.sketches import (
    approx_revenue_quantiles,
    approx_seller_customers,
)
from tests.support.exports import make_records
from tests.support.frames import rows


@pytest.fixture(params=["large", "messy"])
def shop(spark, request, data_dir, messy):
    return Shop.open(spark, messy if request.param == "messy" else data_dir / "sf0.1")


def test_approx_customer_counts_are_close_to_exact_counts(spark, shop):
    orders = shop["orders"].selectExpr(
        "id as order_id", "customer_id", "left(string(created_at), 7) as month"
    )
    exact = (
        shop["order_items"]
        .where("seller_id is not null")
        .join(orders, "order_id")
        .withColumn("period", expr("explode(array(month, 'all'))"))
        .groupBy("seller_id", "period")
        .agg(count_distinct("customer_id").alias("exact"))
    )
    joined = (
        approx_seller_customers(spark, shop)
        .join(exact, ["seller_id", "period"], "full")
        .toArrow()
        .to_pandas()
    )
    assert (
        (joined.approx_customers - joined.exact).abs()
        <= np.maximum(0.05 * joined.exact, 2)
    ).all()


def test_quantiles_are_observed_values_within_rank_tolerance(spark, shop):
    items = shop["order_items"].withColumn("amount", expr("unit_price * quantity"))
    delivered = (
        shop["orders"]
        .where("status = 'delivered'")
        .withColumnRenamed("total_amount", "amount")
    )
    populations = {
        measure: [
            total
            for _, total in facts.groupBy(f"{measure}_id")
            .sum("amount")
            .dropna()
            .collect()
        ]
        for measure, facts in {
            "product": items,
            "seller": items,
            "customer": delivered,
        }.items()
    }
    quantiles = rows(approx_revenue_quantiles(spark, shop))
    assert len(quantiles) == 15
    for measure, pct, size, cutoff in quantiles:
        values, target_rank, tolerance = (
            populations[measure],
            pct * size / 100,
            0.001 * size + 1,
        )
        assert size == len(values) and cutoff in values
        assert sum(value < cutoff for value in values) <= target_rank + tolerance
        assert sum(value <= cutoff for value in values) >= target_rank - tolerance


def test_rating_predictions_outperform_mean_baseline_on_holdout(spark, sample):
    ratings = Shop.open(spark, sample)["feedback"].where(
        "kind = 'rating' and stars is not null"
    )
    train_mean = (
        ratings.where("year(created_at) < 2026").selectExpr("avg(stars)").first()[0]
    )
    scored = (
        predict_ratings(spark, sample)
        .join(ratings.select("id", "stars"), "id")
        .toArrow()
        .to_pandas()
    )
    assert np.linalg.norm(
        scored.stars - scored.predicted_stars
    ) <= 0.85 * np.linalg.norm(scored.stars - train_mean)


def test_return_probabilities_meet_auc_and_calibration_thresholds_on_holdout(
    spark, sample
):
    scored = predict_line_returns(spark, sample).toArrow().to_pandas()
    positives = scored.was_returned.sum()
    u_statistic = (
        scored.return_probability.rank()[scored.was_returned].sum()
        - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * (len(scored) - positives)) >= 0.70
    assert abs(scored.return_probability.mean() - scored.was_returned.mean()) < 0.01


def test_holdout_labels_do_not_leak_into_predictions(spark, messy):
    shop = Shop.open(spark, messy)
    stars = rows(predict_ratings(spark, shop), "id", "predicted_stars")
    flipped = shop["feedback"].withColumn(
        "stars", expr("if(year(created_at) < 2026, stars, 6 - stars)")
    )
    rescored = rows(
        predict_ratings(spark, shop.with_tables(feedback=flipped)),
        "id",
        "predicted_stars",
    )
    assert rescored == stars
    assert stars and all(1 <= predicted <= 5 for _, predicted in stars)

    scored_items = predict_line_returns(spark, shop)
    all_returned = shop["returns"].unionByName(
        scored_items.select("order_item_id"), allowMissingColumns=True
    )
    probabilities = rows(scored_items, "order_item_id", "return_probability")
    rescored = predict_line_returns(spark, shop.with_tables(returns=all_returned))
    assert rows(rescored, "order_item_id", "return_probability") == probabilities
    assert probabilities and all(
        0 <= probability <= 1 for _, probability in probabilities
    )


def test_models_return_defaults_without_training_data(spark, export):
    folder = export(
        feedback=make_records(
            "id kind product_id created_at", (1, "rating", 1, "2026-02-01")
        ),
        orders=make_records("id status created_at", (1, "delivered", "2026-02-01")),
        order_items=make_records("id order_id product_id", (1, 1, 1)),
    )
    assert rows(predict_ratings(spark, folder)) == [(1, 1, None, 3.0)]
    assert rows(predict_line_returns(spark, folder)) == [(1, False, 0.0)]
    assert rows(approx_revenue_quantiles(spark, folder)) == []


def test_predictions_are_independent_of_category_order(spark, shop):
    reordered = shop.with_tables(
        products=shop["products"].withColumn("category_ids", reverse("category_ids"))
    )
    assert rows(predict_line_returns(spark, reordered)) == rows(
        predict_line_returns(spark, shop)
    )
