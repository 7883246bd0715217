"""Predict whether a job is remote from its description."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.ml.splits import is_held_out
from wagelens.ml.training import TrainingSet


class _ProbabilityModel(Transformer):
    """Adds a classifier's probability of the positive class as ``prediction``."""

    def __init__(self, classifier: LogisticRegressionModel) -> None:
        super().__init__()
        self.classifier = classifier

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positive_prob = vector_to_array(F.col("probability"))[1].alias("prediction")
        return self.classifier.transform(dataset).select(
            *dataset.columns, positive_prob
        )


@dataclass(frozen=True)
class WeightedLogisticRegression:
    """Logistic regression where each label is the positive rate among an example's duplicates."""

    penalty: float = 0.001
    max_iterations: int = 30

    def fit(self, training: TrainingSet) -> Transformer:
        binary_examples = training.examples.selectExpr(
            "features",
            "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)",
        )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=self.penalty,
            maxIter=self.max_iterations,
            standardization=False,
        )
        return _ProbabilityModel(
            estimator.fit(binary_examples.filter(F.col("weight") > 0))
        )


def predict_remote_probabilities(raw: DataFrame) -> DataFrame:
    """Predict the probability that each posting with a description is remote.

    Trains on postings with a non-null ``is_remote``, holding out a fifth for evaluation. The split
    is by description, so duplicates cannot leak into the test set and inflate the metrics.
    """
    is_remote = F.col("is_remote")
    postings = raw.filter(F.col("description").isNotNull()).select(
        "posting_id",
        "description",
        is_remote,
        F.when(is_remote.isNotNull(), is_held_out("description")).alias("is_test"),
    )
    label = F.when(~F.col("is_test"), is_remote.cast("double"))
    training = TrainingSet.of(postings, label, labelled_terms_only=True)
    scored = training.score(
        postings, {"remote_probability": training.fit(WeightedLogisticRegression())}
    )
    return scored.drop("description")
