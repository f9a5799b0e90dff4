"""Which words of a text speak for its predicted label."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import Word2VecModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _stage(model: PipelineModel, kind: type):
    found = [s for s in model.stages if isinstance(s, kind)]
    if not found:
        raise ValueError(f"words can only be weighed in a model with a {kind.__name__}")
    return found[0]


def _odds(scores: np.ndarray) -> np.ndarray:
    """Probabilities from the class scores in the last axis."""
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def word_weights(spark: SparkSession, model: PipelineModel, k: int = 5):
    """A column function of a verse and its predicted class: the ``k`` words that speak most for it, as ``stem, weight``.

    A word's weight is the probability of that class minus its probability once all occurrences of the word are taken
    out.  The highest come first, ties by word in code-point order; negative weights count, and the empty word is never
    listed.

    The model embeds a verse as the mean of its word vectors and classifies that by logistic regression, so each word adds
    a fixed amount to the score of every class.  These amounts, one per class and word of the model's vocabulary, are
    sent to the tasks, and all weights of a verse are worked out where it is.
    """
    classifier, words = _stage(model, LogisticRegressionModel), _stage(model, Word2VecModel).getVectors().toPandas()
    slopes, base = classifier.coefficientMatrix.toArray(), classifier.interceptVector.toArray()
    if len(slopes) == 1:  # a model of two classes states the second against the first
        slopes, base = np.vstack([0 * slopes, slopes]), np.append(0.0, base)
    amounts = np.array([v.toArray() for v in words["vector"]]).reshape(len(words), -1) @ slopes.T
    amounts = np.vstack([amounts, 0 * base])  # the last row is for words without a vector
    sent = spark.sparkContext.broadcast(({word: i for i, word in enumerate(words["word"])}, amounts))

    def weigh(verse: np.ndarray, label: int) -> list[tuple[str, float]]:
        places, amounts = sent.value
        stems, times = np.unique(np.asarray(verse, object), return_counts=True)
        own = amounts[[places.get(stem, -1) for stem in stems]] * times[:, None]
        total, left = own.sum(0), len(verse) - times[:, None]
        without = np.where(left > 0, (total - own) / np.maximum(left, 1), 0.0)
        weights = _odds(total / len(verse) + base)[label] - _odds(without + base)[:, label]
        order = [i for i in np.argsort(-weights, kind="stable") if stems[i]][:k]
        return [(stems[i], float(weights[i])) for i in order]

    @F.pandas_udf("array<struct<stem:string,weight:double>>")
    def strongest(verses: pd.Series, labels: pd.Series) -> pd.Series:
        return pd.Series([weigh(v, int(label)) if len(v) else [] for v, label in zip(verses, labels)], dtype=object)

    return strongest
