"""Predict transaction failure from features available while the transaction is pending.

The model is a logistic regression over hashed features. Feature hashing keeps the model size fixed
regardless of the number of addresses, and needs no special handling for unseen ones.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from ledgerloom.functions.sql import project
from ledgerloom.storage import checkpoint

_HASH_BUCKETS = 1 << 16

# The four bytes after 0x identify the contract method being called.
_METHOD_SELECTOR = "lower(substring(input, 1, 10))"
_FEATURE_EXPRS = {
    "recipient": "lower(to_address)",
    "method": _METHOD_SELECTOR,
    "is_call": "octet_length(input) > 2",
    "pays_method": f"{_METHOD_SELECTOR}, value > 0",
    "gas_for_method": f"{_METHOD_SELECTOR}, floor(log2(gas) * 4)",
    "tip": "floor(log2(max_priority_fee_per_gas))",
    "sender_age": "floor(log2(nonce) / 4)",
}


def with_features(transactions: DataFrame, *keep: str) -> DataFrame:
    """Return the ``keep`` columns and a ``traits`` array of hashed features. No feature uses receipt data."""
    feature_hashes = ", ".join(
        f"hash('{name}', {exprs})" for name, exprs in _FEATURE_EXPRS.items()
    )
    return project(transactions, *keep, traits=f"array({feature_hashes})")


def train(
    examples: DataFrame, regularization: float = 0.1, max_iter: int = 10
) -> LogisticRegressionModel:
    """Fit a model on the ``traits`` and ``failed`` columns, merging duplicate examples into one weighted row.

    One failure and one success with no features are added so that training succeeds even when the
    input is empty or contains a single class.
    """
    placeholders = project(
        examples.sparkSession.range(2, numPartitions=1),
        traits="array()",
        label="double(id)",
    )
    labelled = project(examples, "traits", label="double(failed)").unionByName(
        placeholders
    )
    weighted = checkpoint(_hash_features(labelled.groupBy("traits", "label").count()))
    return LogisticRegression(
        weightCol="count", regParam=regularization, maxIter=max_iter
    ).fit(weighted)


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace ``traits`` with ``score``, the predicted probability of failure."""
    other_cols = df.drop("traits").columns
    return model.transform(_hash_features(df)).select(
        *other_cols, vector_to_array("probability")[1].alias("score")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: transaction count, failure rate, mean score and ROC AUC."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return predictions.agg(
        count("*").alias("transactions"),
        expr("avg(int(failed))").alias("failure_rate"),
        avg("score").alias("mean_score"),
        lit(
            evaluator.evaluate(project(predictions, "score", label="double(failed)"))
        ).alias("area_under_roc"),
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_HASH_BUCKETS
    ).transform(df)
