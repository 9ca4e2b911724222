"""Evaluation metrics for order models on held-out orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, var_pop

from orderline.functions.numbers import safe_divide
from orderline.models.order_model import Target
from orderline.operators.frames import merge_summaries
from orderline.operators.ranking import running_totals


def evaluate(target: Target, train_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row with the MSE of the model and two baselines, plus `auc` for a binary target.

    The baselines predict the training mean of all orders, and that of the order's shipping mode.
    """
    label = col(target.label)
    scored_count = col("scored")
    mode_stats = merge_summaries(
        train_df.groupBy("shipping_id").agg(avg(label).alias("mode_mean")),
        scores.groupBy("shipping_id").agg(
            count("*").alias("scored"),
            avg(label).alias("mean"),
            var_pop(label).alias("variance"),
            avg((label - col(target.prediction)) ** 2).alias("model_error"),
        ),
        on=["shipping_id"],
    ).withColumn("overall_mean", train_df.select(avg(label)).scalar())

    def weighted_mean(error: Column) -> Column:
        return safe_divide(F.sum(scored_count * error), F.sum(scored_count))

    def baseline_mse(prediction: Column) -> Column:
        return weighted_mean(col("variance") + (col("mean") - prediction) ** 2)

    errors = mode_stats.agg(
        F.sum(scored_count).alias("scored_orders"),
        weighted_mean(col("model_error")).alias("model_error"),
        baseline_mse(col("overall_mean")).alias("overall_mean_error"),
        baseline_mse(coalesce("mode_mean", "overall_mean")).alias("mode_mean_error"),
    )
    if not target.is_flag:
        return errors
    return merge_summaries(
        errors, area_under_roc(scores, target.label, target.prediction)
    )


def area_under_roc(scores: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with the exact `auc`.

    This is the probability that a positive row outscores a negative one, with ties counting half.
    """
    is_positive = col(label_col) == 1
    counts_by_score = scores.groupBy(score_col).agg(
        count_if(is_positive).cast("double").alias("flagged"),
        count_if(~is_positive).alias("others"),
    )
    ranked_df = running_totals(counts_by_score, [score_col], {"others": col("others")})
    u_statistic = F.sum(col("flagged") * (col("running_others") - col("others") / 2))
    return ranked_df.agg(
        safe_divide(u_statistic, F.sum("flagged") * F.sum("others")).alias("auc")
    )
