"""An additive model that predicts an order's outcome from attributes known when it is placed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    when,
)

from orderline.sources.workspace import checkpoint

# An attribute value seen in this many orders gets half of its observed effect.
SHRINKAGE_ORDERS = 30

_SOLVER_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Target:
    """A prediction target: its label column, prediction column and input attributes.

    An order's label is the aggregate `observed` over its lines that meet `is_usable`.
    """

    label: str
    prediction: str
    attributes: tuple[str, ...]
    is_flag: bool
    observed: Callable[[], Column]
    is_usable: Callable[[], Column] = lambda: lit(True)


@dataclass(frozen=True)
class OrderModel:
    """A ridge regression with one coefficient per attribute value; logistic for a binary label.

    Every value seen in training gets a coefficient, with no cap on cardinality. The values come
    from the dimension tables, so their number does not grow with the orders.

    Null is treated as its own category, and values not seen in training have no effect, so every
    order gets a prediction.
    """

    target: Target
    fitted: PipelineModel

    @classmethod
    def fit(cls, target: Target, orders: DataFrame) -> OrderModel:
        """Fit the model on historical orders.

        Orders with identical attributes are aggregated into one weighted row. That gives the same
        fit, and makes the cost of a solver iteration independent of the number of orders.
        """
        aggregated_df = orders.groupBy(*target.attributes).agg(
            avg(target.label).alias("label"), count("*").cast("double").alias("weight")
        )
        # A weak, neutral prior keeps the fit defined when there is little or no training data.
        prior = orders.sparkSession.sql("SELECT 0.5D AS label, 0.1D AS weight")
        train_df = aggregated_df.unionByName(prior, allowMissingColumns=True)
        train_df = checkpoint(train_df.select(_terms(target), "label", "weight"))

        total_weight = train_df.agg(F.sum("weight")).first()[0]
        terms = train_df.select(explode("_terms")).distinct().collect()
        encoder = CountVectorizerModel.from_vocabulary(
            sorted(term for (term,) in terms), inputCol="_terms", outputCol="_features"
        )
        common_params = {
            "featuresCol": "_features",
            "weightCol": "weight",
            "regParam": SHRINKAGE_ORDERS / total_weight,
            "standardization": False,
            "tol": _SOLVER_TOLERANCE,
        }
        if target.is_flag:
            regression = LogisticRegression(**common_params)
            train_df = _split_by_label(train_df)
        else:
            regression = LinearRegression(solver="l-bfgs", **common_params)
        return cls(target, Pipeline(stages=[encoder, regression]).fit(train_df))

    @classmethod
    def load(cls, target: Target, path: str) -> OrderModel:
        """Load a model written by `save`."""
        return cls(target, PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model for scoring later orders. Fails if a model already exists at `path`."""
        self.fitted.save(path)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the prediction, which is never null or negative. The label column is not required."""
        scored_df = self.fitted.transform(orders.select("*", _terms(self.target)))
        model_output = (
            vector_to_array(col("probability"))[1]
            if self.target.is_flag
            else "prediction"
        )
        prediction = greatest(model_output, lit(0.0)).alias(self.target.prediction)
        return scored_df.select(*orders.columns, prediction)


def _split_by_label(aggregated_df: DataFrame) -> DataFrame:
    """Split each aggregated row into two weighted rows, for its positive and negative orders."""
    share = when(col("outcome") == 1, col("label")).otherwise(1 - col("label"))
    return aggregated_df.withColumn("outcome", explode(lit([0.0, 1.0]))).select(
        "_terms", col("outcome").alias("label"), (share * col("weight")).alias("weight")
    )


def _terms(target: Target) -> Column:
    """Encode an order as tokens such as `market=North`, one per attribute."""
    terms = [concat_ws("=", lit(n), col(n).cast("string")) for n in target.attributes]
    return array(*terms).alias("_terms")
