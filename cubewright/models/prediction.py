"""Order-time prediction of delivery duration and rejection risk for each item.

Both models are linear in hashed features, so model size is independent of seller and region
cardinality, no vocabulary is collected, and a null or unseen value contributes nothing.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.rules import order_platform
from cubewright.jobs.workspace import Workspace
from cubewright.milestones import CREATED, FIRST_DELIVERED, REJECTED
from cubewright.models.store import ModelStore
from cubewright.operators.lookups import with_category
from cubewright.schemas import ITEM_KEY
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, Warehouse, open_warehouse

_log = logging.getLogger(__name__)

# Models are trained on data before this date and score orders placed on or after it.
TRAINING_CUTOFF = date(2023, 4, 1)

NUM_HASH_FEATURES = 2**15

# Relative convergence tolerance for the loss, and the maximum iterations before training fails.
TOLERANCE, PATIENCE = 1e-5, 1000

# L2 regularisation: shrink each coefficient towards 0 as if this many extra items had no effect.
PRIOR_ITEMS = 8

# Numeric features are log ratios to these values, so a missing value is imputed as typical.
TYPICAL_PRICE, TYPICAL_SLA_DAYS = 1000, 10


class ConvergenceError(RuntimeError):
    """Training did not converge within the iteration limit. No model was saved."""


def _order_time_features() -> dict[str, Column]:
    """Return all feature expressions by name. Each uses only data available at order time."""

    def normalise(column: str) -> Column:
        return F.lower(F.trim(column))

    def log_ratio(column: str, typical: int) -> Column:
        return F.when(F.col(column) > 0, F.log(F.col(column) / typical)).otherwise(0.0)

    return {
        "category": F.col("commercial_cat"),
        "seller": F.col("seller_key").cast("string"),
        "region": normalise("region_name"),
        "shipper": normalise("shipping_by"),
        "payment": normalise("payment_method"),
        "platform": order_platform(),
        "weekday": F.dayofweek(CREATED).cast("string"),
        "log_price": log_ratio("price", TYPICAL_PRICE),
        "log_sla": log_ratio("sla_max_days", TYPICAL_SLA_DAYS),
    }


def with_features(items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add feature columns to fact rows for training or for the `predict_*` functions."""
    return with_category(items, warehouse).withColumns(_order_time_features())


def predict_delivery_days(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_days` by a model that `delivery_days_model` stored."""
    days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(orders).select(*orders.columns, days.alias("predicted_days"))


def predict_rejection_risk(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `risk` by a model that `rejection_risk_model` stored."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(orders).select(*orders.columns, risk.alias("risk"))


def _build_examples(warehouse: Warehouse, label: Column) -> DataFrame:
    """Materialise each item's features, label, and the dates for the training/scoring split."""
    items = with_features(warehouse.items, warehouse)
    examples = items.select(
        ITEM_KEY, CREATED, FIRST_DELIVERED, label, *_order_time_features()
    )
    return materialise(examples, "examples")


def _promised_days_baseline() -> PipelineModel:
    """Return a cold-start model that predicts the promised (SLA) delivery time."""
    prediction = f"log1p(exp(log_sla) * {TYPICAL_SLA_DAYS}) AS prediction"
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {prediction} FROM __THIS__")]
    )


def _uniform_risk_baseline() -> PipelineModel:
    """Return a cold-start model that predicts a rejection probability of 0.5."""
    priors = SQLTransformer(
        statement="SELECT *, 0.5D AS accepts, 0.5D AS refuses FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=["accepts", "refuses"], outputCol="probability"
    )
    return PipelineModel([priors, assembler])


def _fit(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    baseline: PipelineModel,
) -> PipelineModel:
    """Fit an L2-regularised `estimator` on hashed features. Return `baseline` for empty input."""
    row_count = train_df.count()
    if row_count == 0:
        _log.warning("there is nothing to learn from, so the model is the prior alone")
        return baseline
    hasher = FeatureHasher(
        inputCols=list(_order_time_features()),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    estimator.setParams(
        regParam=PRIOR_ITEMS / row_count, standardization=False, tol=TOLERANCE
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    iterations = model.stages[-1].summary.totalIterations
    if iterations >= estimator.getMaxIter():
        raise ConvergenceError(
            f"the loss was still falling after {iterations} iterations"
        )
    _log.info("converged on %d items after %d iterations", row_count, iterations)
    return model


def delivery_days_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
    patience: int = PATIENCE,
) -> DataFrame:
    """Predict the working days to first delivery for items ordered on or after `cutoff`.

    The model is trained on items delivered before `cutoff`. The target is log-transformed, so
    effects are multiplicative and predictions estimate the median, not an outlier-inflated mean.
    """
    warehouse = open_warehouse(spark, source)
    store = ModelStore(spark, f"{Workspace(spark, output).folder}/delivery_days_model")
    has_valid_dates = F.col(CREATED) <= F.col(FIRST_DELIVERED)
    days = F.when(
        has_valid_dates, warehouse.calendar.days_between(CREATED, FIRST_DELIVERED)
    )
    examples = _build_examples(warehouse, days.alias("actual_days"))

    delivered = examples.where(has_valid_dates & (F.col(FIRST_DELIVERED) < cutoff))
    train_df = delivered.withColumn("log_days", F.log1p("actual_days"))
    estimator = LinearRegression(labelCol="log_days", solver="l-bfgs", maxIter=patience)
    model = store.save(_fit(estimator, train_df, _promised_days_baseline()))
    scored = predict_delivery_days(examples.where(F.col(CREATED) >= cutoff), model)
    return scored.select(ITEM_KEY, "actual_days", "predicted_days")


def rejection_risk_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
    patience: int = PATIENCE,
) -> DataFrame:
    """Predict the probability of rejection on delivery for items ordered on or after `cutoff`.

    The model is trained on earlier orders that were delivered or rejected. A rejection after a
    delivery is a refused return and is not labelled as rejected.
    """
    store = ModelStore(spark, f"{Workspace(spark, output).folder}/rejection_risk_model")
    label = F.when(F.col(FIRST_DELIVERED).isNotNull(), 0).when(
        F.col(REJECTED).isNotNull(), 1
    )
    examples = _build_examples(open_warehouse(spark, source), label.alias("rejected"))

    train_df = examples.where(F.col("rejected").isNotNull() & (F.col(CREATED) < cutoff))
    estimator = LogisticRegression(
        labelCol="rejected", family="binomial", maxIter=patience
    )
    model = store.save(_fit(estimator, train_df, _uniform_risk_baseline()))
    scored = predict_rejection_risk(examples.where(F.col(CREATED) >= cutoff), model)
    return scored.select(ITEM_KEY, "rejected", "risk")
