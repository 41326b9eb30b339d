"""Train, save, apply and evaluate a binary classifier, with the latest terms held out."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, floor, lit

from milepost.sources.outputs import Outputs
from milepost.sources.scratch import materialize

# Number of equal-width probability bins used to compute evaluation metrics.
_PROBABILITY_STEPS = 1_000


def predict_outcome(
    examples: DataFrame,
    key_cols: list[str],
    label_col: str,
    features: Mapping[str, Column],
    first_scored_term: str,
    outputs: Outputs,
    model_name: str,
) -> DataFrame:
    """Train a logistic regression on earlier terms and predict a ``probability`` for later ones.

    The model is saved to ``models/<model_name>`` and reloaded for scoring. Holdout metrics are
    written to the report of the same name, along with those of a baseline that always predicts the
    training base rate. Returns the key columns, the label column and the probability.
    """
    feature_array = array(*(feature.cast("double") for feature in features.values()))
    prepared = materialize(
        examples.select(*key_cols, label_col, feature_array.alias("values"))
    )
    prepared = prepared.withColumn("label", col(label_col).cast("double"))
    is_training = col("term") < first_scored_term

    # One all-zero example per class acts as a prior, so fitting works even with no training data.
    zero_features = array_repeat(lit(0.0), len(features))
    prior = outputs.spark.range(0, 2, 1, 1).select(
        col("id").cast("double"), zero_features
    )
    training = prepared.filter(is_training).select("label", "values").union(prior)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        _with_feature_vector(training)
    )
    model_path = outputs.folder(f"models/{model_name}").publish(model.save)

    scored = (
        LogisticRegressionModel.load(model_path)
        .transform(_with_feature_vector(prepared.filter(~is_training)))
        .withColumn("probability", vector_to_array(col("probability"))[1])
    )
    base_rate = prepared.filter(is_training).agg(avg("label")).first()[0]
    outputs.report(model_name).write(
        model=model_path,
        coefficients=dict(zip(features, model.coefficients.toArray().tolist())),
        **_compute_metrics(scored, 0.5 if base_rate is None else base_rate),
    )
    return scored.select(*key_cols, label_col, "probability")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(col("values")))


def _compute_metrics(scored: DataFrame, base_rate: float) -> dict[str, float | None]:
    probability = col("probability")
    label = col("label")
    bins = (
        scored.groupBy(floor(probability * _PROBABILITY_STEPS))
        .agg(F.sum(label), F.sum(1 - label), F.sum((probability - label) ** 2))
        .collect()
    )
    positives = negatives = concordant = squared_error = 0.0
    for _, bin_positives, bin_negatives, bin_error in sorted(bins):
        concordant += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        squared_error += bin_error
    row_count = positives + negatives
    baseline_error = positives * (1 - base_rate) ** 2 + negatives * base_rate**2
    return {
        "scored_rows": int(row_count),
        "area_under_roc": (
            concordant / positives / negatives if positives and negatives else None
        ),
        "baseline_area_under_roc": 0.5,
        "mean_squared_error": squared_error / row_count if row_count else None,
        "baseline_mean_squared_error": (
            baseline_error / row_count if row_count else None
        ),
    }
