"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the same labels as the trees. To avoid target leakage, each training
text gets out-of-fold features, computed with a lexicon learned without its fold. Calibration uses
texts held out from tree training.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from orderline.functions.numbers import wilson_lower_bound
from orderline.llm.batches import text_udf
from orderline.llm.columns import text_or_empty
from orderline.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    distinct_terms,
)
from orderline.operators.frames import unused_column_name
from orderline.sources.workspace import temporary_folder

_NUM_FOLDS = 8
_FULL_LEXICON_VARIANT = _NUM_FOLDS
_CALIBRATION_MODULUS = 4
_MIN_TERM_WEIGHT = 0.3
_EXAMPLES_PER_TASK = 25_000
_TREE_PARAMS = {"maxDepth": 3, "stepSize": 0.2, "minInstancesPerNode": 2, "seed": 0}


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, classifier and calibration model fitted by `fit_toxicity`."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `toxicity`, the probability that a text would be labelled toxic.

        Only `text` is read, and null text is treated as empty. Rows are scored independently,
        without a shuffle. An existing `toxicity` column is replaced.
        """
        features_col, raw_col, score_col = (
            unused_column_name(documents, n) for n in ("features", "raw", "score")
        )
        features_df = documents.withColumn(
            features_col,
            _build_feature_vector(self.lexicon, lit(_FULL_LEXICON_VARIANT)),
        )
        calibrator = (
            self.calibration.copy().setFeaturesCol(raw_col).setPredictionCol(score_col)
        )
        scored_df = calibrator.transform(
            _with_tree_score(self.trees, features_df, features_col, raw_col)
        )
        return scored_df.withColumn("toxicity", col(score_col)).drop(
            features_col, raw_col, score_col
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000, trees: int = 20
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` value in `labels` is 0 or 1.

    At most `max_examples` labelled documents are used, sampled by a hash of their id. That also
    bounds the lexicon size. Null labels and labels without a document are ignored. Duplicate texts
    become one example, which is toxic if any of their labels is. Empty text is treated as
    non-toxic, so without any toxic example every score is 0.
    """
    with temporary_folder(documents.sparkSession, "toxicity") as scratch:
        examples = scratch.write(
            "examples", _sample_training_examples(documents, labels, max_examples)
        )
        lexicon = _fit_lexicon(examples)
        features = _build_feature_vector(lexicon, col("fold")).alias("features")
        features_df = scratch.write(
            "described", examples.select("lot", "label", "text", features)
        )

        num_partitions = features_df.count() // _EXAMPLES_PER_TASK + 1
        is_empty = col("text") == ""
        is_holdout = col("lot") % _CALIBRATION_MODULUS == 0
        train_df = features_df.where(is_empty | ~is_holdout).select(
            "lot", "label", "features"
        )
        classifier = GBTClassifier(maxIter=trees, **_TREE_PARAMS)
        model = classifier.fit(
            train_df.repartition(num_partitions).sortWithinPartitions("lot")
        )
        holdout_df = _with_tree_score(
            model, features_df.where(is_empty | is_holdout), "features", "raw"
        )
        calibration = IsotonicRegression(featuresCol="raw").fit(
            _add_calibration_anchors(holdout_df)
        )
    return ToxicityModel(lexicon, model, calibration)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, one row per `text`, with `label`, `fold` and a text hash, `lot`."""
    valid_labels = labels.select("doc_id", col("toxic").cast("double").alias("label"))
    valid_labels = valid_labels.where(col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).where(
        col("text") != ""
    )
    labelled_df = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label"))
    )
    empty_example = documents.sparkSession.sql("VALUES ('', 0D) AS blank(text, label)")
    fold = pmod(xxhash64(lit("fold"), "text"), lit(_NUM_FOLDS))
    return empty_example.union(labelled_df).withColumns(
        {"fold": fold, "lot": xxhash64("text")}
    )


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    """Fit term weights once with each fold held out, and once on all examples.

    A term's weight is the Wilson lower bound of the toxic rate among texts containing it, rescaled
    so that the base rate maps to 0 and a rate of 1 maps to 1.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    terms = explode(text_udf(distinct_terms, "array<string>")("text")).alias("term")
    fold_counts = (
        examples.select("fold", "label", terms)
        .groupBy("term", "fold")
        .agg(F.sum("label").alias("toxic"), count("*").alias("texts"))
    )

    def out_of_fold_weight(fold: int) -> Column:
        toxic_count, text_count = (
            F.sum(when(col("fold") != fold, col(n))) for n in ("toxic", "texts")
        )
        weight = (wilson_lower_bound(toxic_count, text_count) - base_rate) / (
            1 - base_rate
        )
        return when(weight >= _MIN_TERM_WEIGHT, weight).otherwise(0.0)

    weights = array(*map(out_of_fold_weight, range(_NUM_FOLDS + 1))).alias("weights")
    toxic_terms = (
        fold_counts.groupBy("term").agg(weights).where(array_max("weights") > 0)
    )
    return Lexicon(dict(toxic_terms.collect()), _NUM_FOLDS + 1)


def _build_feature_vector(lexicon: Lexicon, variant: Column) -> Column:
    def toxicity_features(texts: pa.Array, variants: pa.Array) -> pa.Array:
        return extract_dense_features(texts, lexicon, variants)

    return array_to_vector(
        text_udf(toxicity_features, "array<double>")("text", variant)
    )


def _with_tree_score(
    trees: GBTClassificationModel, rows: DataFrame, features_col: str, output_col: str
) -> DataFrame:
    output_params = {
        trees.probabilityCol: output_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    scored_df = trees.transform(
        rows, {trees.featuresCol: features_col, **output_params}
    )
    return scored_df.withColumn(output_col, vector_to_array(col(output_col))[1])


def _add_calibration_anchors(scored_df: DataFrame) -> DataFrame:
    """Add (0, 0) and (1, 1), so calibrated scores keep rising beyond a small sample's range."""
    anchors = scored_df.sparkSession.sql(
        "VALUES (0D, 0D), (1D, 1D) AS ends(raw, label)"
    )
    return scored_df.select("raw", "label").union(anchors)
