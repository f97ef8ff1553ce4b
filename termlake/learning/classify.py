"""Predict synonym types and terms' top-level branches from text features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.terms import label_words
from termlake.functions.text import words
from termlake.learning import naive_bayes
from termlake.operators.hierarchy import sole_branches
from termlake.operators.skew import lookup
from termlake.workspace import materialize, save_scratch

SYNONYM_TYPES = ("exact", "broad", "narrow", "related")

# Labelled rows whose id is divisible by this number form the holdout set.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Predictions:
    """A model's predictions, with holdout metrics for the model and a constant baseline."""

    rows: DataFrame
    quality: dict[str, float | int | None]

    @classmethod
    def scored(
        cls,
        rows: DataFrame,
        metric: str,
        held_out: int,
        right: int,
        constant_right: int,
    ) -> "Predictions":
        scores = [
            count / held_out if held_out else None for count in (right, constant_right)
        ]
        return cls(
            rows,
            {"held_out": held_out, metric: scores[0], f"constant_{metric}": scores[1]},
        )


def train_and_predict(examples: DataFrame, classes: Sequence[str]) -> Predictions:
    """Train on non-holdout rows with a ``truth`` label, then predict the ``held_out`` and unlabelled rows."""
    is_held_out = F.expr(f"truth IS NOT NULL AND id % {HOLDOUT_MODULUS} = 0")
    hashed_features = F.expr("transform(features, feature -> xxhash64(feature))")
    examples = materialize(
        examples.withColumns({"held_out": is_held_out, "features": hashed_features})
    )
    model = naive_bayes.fit(
        examples.filter("truth IS NOT NULL AND NOT held_out"), classes
    )
    baseline = F.lit(model.constant_guess).cast("string")
    predictions = save_scratch(
        model.predict(examples.filter("truth IS NULL OR held_out")).withColumn(
            "guess", baseline
        ),
        held_out="count_if(held_out)",
        right="count_if(truth = predicted)",
        constant_right="count_if(truth = guess)",
    )
    return Predictions.scored(
        predictions.rows.drop("guess"), "accuracy", **predictions.figures
    )


def _synonym_features() -> Column:
    """Build features comparing a synonym's tokens (``own``) with those of its term's label (``named``).

    Broad synonyms drop words and narrow ones add words, while exact ones are spelling variants, reorderings
    or abbreviations. No single signal separates the classes, so feature crosses are included.
    """
    num_added = "least(size(array_except(own, named)), 3)"
    num_dropped = "least(size(array_except(named, own)), 3)"
    is_fuzzy_match = "levenshtein(array_join(own, ' '), array_join(named, ' '), 2) >= 0"
    is_acronym = (
        "array_join(own, '') = array_join(transform(named, word -> left(word, 1)), '')"
    )
    is_single_word = "size(own) = 1"
    return F.expr(f"""array(
            concat_ws(' ', 'shape', {num_added}, {num_dropped}, {is_fuzzy_match}, {is_acronym}, {is_single_word}),
            concat_ws(' ', 'words', {num_added}, {num_dropped}, {is_fuzzy_match}),
            concat_ws(' ', 'length', sign(size(own) - size(named)), {is_single_word}, {is_fuzzy_match}),
            concat_ws(' ', 'capitals', synonym = upper(synonym)))""")


def predict_synonym_types(synonyms: DataFrame, terms: DataFrame) -> Predictions:
    """Predict the type of each synonym that has no curated type or is in the holdout set."""
    synonyms_with_terms = lookup(
        synonyms.withColumnRenamed("term_id", "owner"),
        terms.selectExpr("id AS owner", "term_id", "label"),
        "owner",
    )
    examples = synonyms_with_terms.withColumns(
        {"own": words("synonym"), "named": label_words("label")}
    ).select(
        "id",
        "term_id",
        "synonym",
        F.expr(f"if(synonym_type IN {SYNONYM_TYPES}, synonym_type, NULL) AS truth"),
        _synonym_features().alias("features"),
    )
    result = train_and_predict(examples, SYNONYM_TYPES)
    rows = result.rows.selectExpr(
        "id", "term_id", "synonym", "held_out", "predicted AS predicted_type"
    )
    return Predictions(rows, result.quality)


def predict_branches(
    terms: DataFrame, edges: DataFrame, branch_roots: Sequence[str]
) -> Predictions:
    """Predict one of ``branch_roots`` from the label and description of terms under none or several, or held out."""
    examples = terms.join(
        sole_branches(edges, terms, branch_roots), "id", "left"
    ).select(
        "id",
        "term_id",
        F.col("branch").alias("truth"),
        F.array_distinct(words(F.concat_ws(" ", "label", "description"))).alias(
            "features"
        ),
    )
    result = train_and_predict(examples, branch_roots)
    rows = result.rows.selectExpr(
        "term_id", "truth AS known_branch", "held_out", "predicted AS predicted_branch"
    )
    return Predictions(rows, result.quality)
