"""Estimate each description term's marginal effect on predicted salary with ridge regression."""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.ml import features
from wagelens.ml.linear import LeastSquares
from wagelens.ml.training import TrainingSet, aggregate_distinct_texts
from wagelens.operators.ordering import with_prefix_sum
from wagelens.workspace import checkpoint, checkpoint_to_parquet

# Block fits and backfitting stop once the relative decrease in the objective falls below this.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _BlockFit:
    """The ridge fit of one block of terms, with its weights as a DataFrame."""

    weights: DataFrame
    intercept: float
    squared_weights: float


def _fit_block(
    texts: DataFrame, terms: DataFrame, learner: LeastSquares
) -> tuple[_BlockFit, PipelineModel]:
    training = TrainingSet(texts, terms)
    model = training.model(learner)
    if isinstance(regressor := model.stages[-1], LinearRegressionModel):
        weights = regressor.coefficients.toArray()
        intercept = regressor.intercept
    else:
        weights = np.zeros(training.width)
        intercept = training.labels.mean
    table = pa.table({"term_index": np.arange(training.width), "term_weight": weights})
    weighted_terms = terms.join(texts.sparkSession.createDataFrame(table), "term_index")
    weights_df = checkpoint(weighted_terms.select("term", "postings", "term_weight"))
    return _BlockFit(weights_df, intercept, float(weights @ weights)), model


def _backfit(
    texts: DataFrame, blocks: list[DataFrame], learner: LeastSquares
) -> list[_BlockFit]:
    """Fit each block in turn to the residuals of the others until the objective converges."""
    fits: dict[int, _BlockFit] = {}
    # `parts` holds each block's current contribution to a text's prediction.
    state = texts.withColumns(
        {"salary": F.col("label"), "parts": F.lit([0.0] * len(blocks))}
    )
    residual = F.col("salary") - F.aggregate(
        "parts", F.lit(0.0), lambda acc, x: acc + x
    )
    objective, is_improving = math.inf, True
    while is_improving:
        for index, terms in enumerate(blocks):
            partial_residuals = state.withColumn(
                "label", residual + F.col("parts")[index]
            )
            fits[index], model = _fit_block(partial_residuals, terms, learner)
            parts = F.expr(
                f"transform(parts, (part, i) -> if(i = {index}, prediction, part))"
            )
            state = checkpoint_to_parquet(
                model.transform(state).withColumn("parts", parts)[state.columns]
            )
        mse = state.agg(
            F.sum(F.col("weight") * residual**2) / F.sum("weight")
        ).first()[0]
        previous_objective = objective
        objective = mse + learner.penalty * sum(
            fit.squared_weights for fit in fits.values()
        )
        is_improving = previous_objective - objective > _TOLERANCE * objective
    return list(fits.values())


def term_weights(
    curated: DataFrame,
    penalty: float = 0.01,
    min_postings: int = 10,
    terms_per_fit: int = features.MAX_TERMS,
) -> DataFrame:
    """Return the ridge coefficient of every term that occurs in at least ``min_postings`` postings.

    The vocabulary size is unlimited. Vocabularies larger than ``terms_per_fit`` are split into
    blocks and fitted by block coordinate descent, which converges to the same minimum.
    """
    texts = aggregate_distinct_texts(curated)
    counts = features.count_terms(features.build_tokenizer().transform(texts), "copies")
    frequent_terms = counts.filter(
        (F.col("term") != "") & (F.col("postings") >= min_postings)
    )
    learner = LeastSquares(penalty, max_iterations=300, tolerance=_TOLERANCE)

    num_blocks = math.ceil(frequent_terms.count() / terms_per_fit)
    if num_blocks <= 1:
        fits = [
            _fit_block(
                texts, features.vocabulary(frequent_terms, terms_per_fit), learner
            )[0]
        ]
    else:
        # Ordering by frequency keeps the common terms, which co-occur most, in the same block.
        ranked = checkpoint(
            with_prefix_sum(frequent_terms, ["postings", "term"], F.lit(1), "place")
        )
        block_id = F.floor(
            (frequent_terms.count() - 1 - F.col("place")) / terms_per_fit
        )
        blocks = (ranked.filter(block_id == n) for n in range(num_blocks))
        fits = _backfit(
            texts, [features.vocabulary(b, terms_per_fit) for b in blocks], learner
        )
    weights = reduce(DataFrame.union, (fit.weights for fit in fits))
    return weights.withColumn("intercept", F.lit(sum(fit.intercept for fit in fits)))
