"""Predict ratings and returns using models trained on data before a cutoff time.

Both models start from the global mean and adjust it with one effect per product, customer and so on.
Effects are fitted sequentially to the residuals, with one aggregation each. They are shrunk towards a
neutral value, so small groups have little influence and unseen keys have none.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, expr, lit
from pyspark.sql.types import ArrayType

from stallbook.defaults import TRAIN_BEFORE
from stallbook.functions.dates import timestamp_literal
from stallbook.reports.measures import delivered_orders, filter_ratings
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source


@dataclass(frozen=True)
class EffectsModel:
    """Baseline model that adjusts the global mean with regularized group effects.

    ``priors`` maps each grouping column, in fitting order, to its shrinkage strength. ``fit`` is the SQL
    expression that aggregates ``label`` and ``estimate`` into an ``effect``, and ``apply`` computes the updated
    estimate. ``fallback`` is the estimate used when there are no training labels. For array columns, an effect
    is fitted per element, and each array gets the mean of its elements' effects.
    """

    priors: dict[str, float]
    fit: str
    apply: str
    fallback: float

    def predict(self, train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        """Fit on the ``label`` column of ``train_df`` only, and add an ``estimate`` column to ``scoring_df``."""
        global_mean = train_df.selectExpr("avg(label)").first()[0]
        baseline = lit(self.fallback if global_mean is None else global_mean)
        train_df, scoring_df = (
            df.withColumn("estimate", baseline) for df in (train_df, scoring_df)
        )
        for key, prior in self.priors.items():
            effects = self._effects(train_df, key, prior)
            if isinstance(train_df.schema[key].dataType, ArrayType):
                arrays = train_df.select(key).union(scoring_df.select(key)).distinct()
                elements = arrays.withColumn("entry", explode(key)).join(
                    effects.toDF("entry", "effect"), "entry"
                )
                effects = materialize(
                    elements.groupBy(key).agg(F.round(avg("effect"), 9).alias("effect"))
                )
            train_df, scoring_df = (
                df.join(effects, key, "left")
                .withColumn("estimate", expr(self.apply))
                .drop("effect")
                for df in (train_df, scoring_df)
            )
        return scoring_df

    def _effects(self, train_df: DataFrame, key: str, prior: float) -> DataFrame:
        if isinstance(train_df.schema[key].dataType, ArrayType):
            train_df = train_df.withColumn(key, explode(key))
        grouped = train_df.filter(f"{key} is not null").groupBy(key)
        # Round away differences caused by floating-point summation order so that reruns are deterministic.
        return materialize(
            grouped.agg(F.round(expr(self.fit.format(prior=prior)), 6).alias("effect"))
        )


# Additive effects on the mean star rating; each prior is a pseudo-count of ratings.
RATING_MODEL = EffectsModel(
    priors={"product_id": 2, "customer_id": 3},
    fit="sum(label - estimate) / (count(*) + {prior})",
    apply="estimate + coalesce(effect, 0)",
    fallback=3.0,
)

# Multiplicative effects on the return rate (observed / expected returns); each prior is a pseudo-count of returns.
RETURN_RATE_MODEL = EffectsModel(
    priors={
        "price_band": 5,
        "quantity_band": 5,
        "categories": 3,
        "product_id": 3,
        "customer_id": 4,
    },
    fit="(sum(label) + {prior}) / (sum(estimate) + {prior})",
    apply="least(estimate * coalesce(effect, 1), 1)",
    fallback=0.0,
)


def predict_ratings(
    spark: SparkSession, source: Source, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict stars for ratings created at or after ``train_before``, training on earlier ratings."""
    ratings = filter_ratings(Shop.open(spark, source)["feedback"])
    is_training = col("created_at") < timestamp_literal(train_before)
    train_df = (
        ratings.filter(is_training)
        .filter("stars is not null")
        .withColumnRenamed("stars", "label")
    )
    scoring_df = ratings.filter(~is_training).select("id", "product_id", "customer_id")
    predictions = RATING_MODEL.predict(train_df, scoring_df)
    return predictions.selectExpr(
        *scoring_df.columns, "least(greatest(estimate, 1), 5) as predicted_stars"
    )


def predict_line_returns(
    spark: SparkSession, source: Source, *, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the return probability of each delivered order line.

    Trains on lines from orders created before ``train_before`` and scores the later ones.
    """
    shop = Shop.open(spark, source)
    orders = delivered_orders(shop).withColumn(
        "is_past", col("created_at") < timestamp_literal(train_before)
    )
    returned_lines = (
        shop["returns"].selectExpr("order_item_id as id", "true as returned").distinct()
    )
    categories_expr = (
        "sort_array(array_distinct(array_compact(category_ids))) as categories"
    )
    categories = shop["products"].selectExpr("id as product_id", categories_expr)
    features = materialize(
        shop["order_items"]
        .join(orders.selectExpr("id as order_id", "customer_id", "is_past"), "order_id")
        .join(returned_lines, "id", "left")
        .join(categories, "product_id", "left")
        .selectExpr(
            "id",
            "is_past",
            "product_id",
            "customer_id",
            "categories",
            "floor(log2(1 + unit_price)) as price_band",
            "if(quantity > 5, 5, quantity) as quantity_band",
            "cast(returned is true as int) as label",
        )
    )
    predictions = RETURN_RATE_MODEL.predict(
        features.filter("is_past"), features.filter("not is_past")
    )
    return predictions.selectExpr(
        "id as order_item_id",
        "label = 1 as was_returned",
        "estimate as return_probability",
    )
