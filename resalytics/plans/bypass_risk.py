"""Risk that a refunded sale was completed off the marketplace, learned from staff verdicts.

A logistic regression over what is known when a refund comes in: its reason
and amount, who is held responsible, how the item was to be delivered, how
often the buyer was refunded before, and whether the listing changed soon
after the order. It is fitted on refunds that staff judged `off_platform` or
`genuine`; pending and unclear reviews teach nothing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resalytics.functions.dates import utc_date
from resalytics.operators.orders import current_order_lines
from resalytics.plans.catalogue import product_last_update

OFF_PLATFORM = "off_platform"
GENUINE = "genuine"
SOON_DAYS = 5
LINE = ["order_number", "sku"]
CATEGORIES = ["reason", "party", "provider"]
NUMBERS = ["log_amount", "log_earlier_refunds", "changed_soon"]
# Accented letters that refund reasons are written with, and their plain forms.
ACCENTED, PLAIN = "àâäçéèêëîïôöùûü", "aaaceeeeiioouuu"


def _label(text: str) -> Column:
    """Free text without case, accents and outer spaces; a missing one is a label of its own."""
    return F.coalesce(F.translate(F.lower(F.trim(text)), ACCENTED, PLAIN), F.lit("unknown"))


def refund_features(
    refunds: DataFrame, order_lines: DataFrame, products: DataFrame, product_history: DataFrame
) -> DataFrame:
    """One row per refunded (order number, sku) with the features of the risk model; unknown orders and skus keep their row."""
    refunded = refunds.distinct().groupBy(*LINE).agg(
        F.sum("amount").cast("double").alias("amount"), F.max_by(F.struct("type", "respo"), "amount").alias("main")
    )
    lines = (
        current_order_lines(order_lines)
        .groupBy("order_number", F.col("product_sku").alias("sku"))
        .agg(F.min(F.struct("created_at", "customer_id", "delivery_provider")).alias("line"))
    )
    changes = product_last_update(product_history).select("product_id", "last_status_update_date")
    listing = products.groupBy("sku").agg(F.min("product_id").alias("product_id")).join(changes, "product_id", "left")
    # Lines without a known buyer have no earlier refunds and are spread by order.
    buyer = F.coalesce("line.customer_id", F.concat(F.lit("order "), "order_number"))
    earlier = F.rank().over(Window.partitionBy(buyer).orderBy(F.col("line.created_at"))) - 1
    lag = F.datediff(utc_date("last_status_update_date"), utc_date("line.created_at"))
    return refunded.join(lines, LINE, "left").join(listing, "sku", "left").select(
        *LINE,
        _label("main.type").alias("reason"),
        _label("main.respo").alias("party"),
        _label("line.delivery_provider").alias("provider"),
        F.log1p(F.greatest("amount", F.lit(0.0))).alias("log_amount"),
        F.log1p(earlier).alias("log_earlier_refunds"),
        F.coalesce(lag.between(0, SOON_DAYS - 1).cast("double"), F.lit(0.0)).alias("changed_soon"),
    )


def fit_bypass_risk(features: DataFrame, reviews: DataFrame) -> PipelineModel:
    """Fit the risk model on the refunds that `reviews` decided; both verdicts must occur."""
    decided = reviews.where(F.col("verdict").isin(OFF_PLATFORM, GENUINE)).select(
        *LINE, (F.col("verdict") == OFF_PLATFORM).cast("double").alias("label")
    )
    codes, flags = [f"{c}_code" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    steps = [
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags),
        VectorAssembler(inputCols=[*flags, *NUMBERS], outputCol="features"),
        LogisticRegression(regParam=0.01),
    ]
    return Pipeline(stages=steps).fit(features.join(decided, LINE))


def bypass_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """The chance of an off-platform sale for every refund in `features`."""
    return model.transform(features).select(*LINE, vector_to_array("probability")[1].alias("risk"))


def open_refund_risks(
    refunds: DataFrame,
    reviews: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_history: DataFrame,
) -> DataFrame:
    """Risk of every refund that staff have not decided yet, learned from those they have."""
    features = refund_features(refunds, order_lines, products, product_history)
    closed = reviews.where(F.col("verdict").isNotNull()).select(*LINE)
    return bypass_risk(fit_bypass_risk(features, reviews), features.join(closed, LINE, "left_anti"))
