"""Genre classification: logistic regression, scoring with label names, accuracy and confusion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.functions.labels import decode_index, labels_array, probability_map
from refrain.sources.models import model_labels


def logistic_regression(reg_param: float = 0.01, max_iter: int = 50, features: str = "features",
                        label: str = "label") -> LogisticRegression:
    """Regularised logistic regression: L2, standardised features, multinomial above two classes."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=reg_param, maxIter=max_iter,
                              elasticNetParam=0.0, standardization=True, family="auto")


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """One row per class index: label, intercept and coefficients.

    A binomial model states the odds of class 1 against class 0, so class 0 gets zeros.
    """
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    if model.numClasses == 2 and matrix.shape[0] == 1:
        rows.append((0.0, 0.0, [0.0] * matrix.shape[1]))
        rows.append((1.0, float(intercepts[0]), [float(x) for x in matrix[0]]))
    else:
        for i in range(matrix.shape[0]):
            rows.append((float(i), float(intercepts[i]), [float(x) for x in matrix[i]]))
    return spark.createDataFrame(rows, "label double, intercept double, coefficients array<double>")


def _scored(model: PipelineModel, df: DataFrame, verse: str) -> DataFrame:
    labels = model_labels(model)
    out = model.transform(df)
    p = vector_to_array("probability")
    has_words = F.size(verse) > 0
    return out.withColumn("_p", F.when(has_words, p)).withColumn(
        "predicted_genre", F.when(has_words, F.get(labels_array(labels), F.col("prediction").cast("int")))
    ).withColumn("probabilities", probability_map("_p", labels))


def score_text(model: PipelineModel, df: DataFrame, keep: Sequence[str], verse: str = "verse") -> DataFrame:
    """Score every row: ``predicted_genre`` and ``probabilities`` (name to probability).

    Null texts and texts with no word left get null predictions; nothing is filtered.
    """
    return _scored(model, df, verse).select(*keep, "predicted_genre", "probabilities")


def probability_of(name: str | Column, probabilities: str = "probabilities") -> Column:
    """A name's entry in a probability map; 0 when it has none."""
    return F.coalesce(F.try_element_at(probabilities, F.lit(name) if isinstance(name, str) else name), F.lit(0.0))


def suggest_labels(scored: DataFrame, label: str = "genre", tolerance: float = 1e-9) -> DataFrame:
    """Add ``suggested_genre``: the label that a row's probabilities speak for, where it is not the given one.

    A label stands to reason for a row when it is at least as probable there as it is, on average, for the rows that carry it.
    Of these the most probable counts, the first name on ties.  ``scored`` is read twice, so it should be a table.
    """
    own = probability_of(F.col(label))
    # One row per label name, so the list is bounded by the label domain.
    least = {r[label]: r["p"] for r in scored.groupBy(label).agg(F.avg(own).alias("p")).collect()}
    options = [F.when(probability_of(name) >= least[name] - tolerance, F.struct(probability_of(name).alias("p"), F.lit(-i).alias("at"), F.lit(name).alias("name")))
               for i, name in enumerate(sorted(least))]
    if not options:
        return scored.withColumn("suggested_genre", F.lit(None).cast("string"))
    best = F.array_max(F.array(*options))["name"]
    return scored.withColumn("suggested_genre", F.when(best != F.col(label), best))


def accuracy_summary(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Verses, correct verses, accuracy and the largest single-label share, in one aggregation."""
    per_label = scored.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(prediction) == F.col(label), 1)).alias("c"),
    )
    totals = per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_verses"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_correct"),
        F.max("n").alias("_max"),
    )
    return totals.select(
        "n_verses", "n_correct",
        F.when(F.col("n_verses") > 0, F.col("n_correct") / F.col("n_verses")).alias("accuracy"),
        F.when(F.col("n_verses") > 0, F.col("_max") / F.col("n_verses")).alias("majority_share"),
    )


def confusion_counts(scored: DataFrame, labels: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Verses per (true genre, predicted genre) pair that occurs."""
    counts = scored.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        decode_index(label, labels).alias("true_genre"),
        decode_index(prediction, labels).alias("predicted_genre"),
        "n",
    )
