"""Multinomial naive Bayes with the model stored as a DataFrame, so it scales to any vocabulary size.

Weights are scaled to integers, which makes their sums, and therefore the predictions, independent of
row order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.skew import lookup
from termlake.workspace import run_concurrently, save_scratch

_SCALE = 1_000_000


@dataclass(frozen=True)
class NaiveBayesModel:
    """A fitted model.

    Attributes:
        classes: the classes seen in training, most frequent first.
        priors: their scaled log frequencies.
        weights: per ``feature``, a column ``w<n>`` with its scaled log likelihood in class ``n``.
    """

    classes: list[str]
    priors: list[int]
    weights: DataFrame

    @property
    def constant_guess(self) -> str | None:
        return self.classes[0] if self.classes else None

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``features`` with its ``predicted`` class. Rows are keyed by ``id``.

        Features that were not seen in training are ignored. Ties go to the more frequent class.
        """
        if not self.classes:
            return df.drop("features").withColumn(
                "predicted", F.lit(None).cast("string")
            )
        scores_sql = ", ".join(
            f"sum(w{n}) + {prior}" for n, prior in enumerate(self.priors)
        )
        best_classes = (
            lookup(
                df.selectExpr("id", "explode(features) AS feature"),
                self.weights,
                "feature",
            )
            .groupBy("id")
            .agg(F.expr(f"array({scores_sql}) AS scores"))
            .selectExpr(
                "id", "int(array_position(scores, array_max(scores))) - 1 AS best"
            )
        )
        predicted = F.get(F.lit(self.classes), F.coalesce("best", F.lit(0)))
        return (
            df.drop("features")
            .join(best_classes, "id", "left")
            .withColumn("predicted", predicted)
            .drop("best")
        )


def fit(examples: DataFrame, classes: Sequence[str]) -> NaiveBayesModel:
    """Fit a model on rows with a ``features`` array and a ``truth`` label from a small set of ``classes``."""
    count_exprs = [
        F.count_if(F.col("truth") == name).alias(f"in_{n}")
        for n, name in enumerate(classes)
    ]
    occurrences = (
        examples.selectExpr("truth", "explode(features) AS feature")
        .groupBy("feature")
        .agg(*count_exprs)
    )
    feature_counts, class_sizes = run_concurrently(
        examples.sparkSession,
        lambda: save_scratch(
            occurrences,
            **{f"in_{n}": f"coalesce(sum(in_{n}), 0)" for n in range(len(classes))},
        ),
        examples.agg(*count_exprs).first,
    )
    class_order = sorted(
        (n for n, size in enumerate(class_sizes) if size),
        key=lambda n: (-class_sizes[n], classes[n]),
    )
    weight_exprs = (
        f"bigint(ln((in_{n} + 1) / {feature_counts.figures[f'in_{n}'] + feature_counts.count}) * {_SCALE}) AS w{rank}"
        for rank, n in enumerate(class_order)
    )
    return NaiveBayesModel(
        [classes[n] for n in class_order],
        [int(math.log(class_sizes[n]) * _SCALE) for n in class_order],
        feature_counts.rows.selectExpr("feature", *weight_exprs),
    )
