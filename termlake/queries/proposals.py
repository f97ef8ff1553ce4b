"""Suggestions for curators. Each model writes its holdout metrics to ``report.json`` in its output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termlake.learning import classify, suggest
from termlake.operators import mentions, similarity
from termlake.sources.outputs import JobOutputs
from termlake.sources.tables import TableReader

BRANCH_ROOT_IDS = tuple(f"CORE:{number:07d}" for number in range(3, 9))


def _report_predictions(
    predictions: classify.Predictions, outputs: JobOutputs
) -> DataFrame:
    outputs.report(predictions.quality)
    return predictions.rows


def similar_label_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Suggest mappings between vocabularies by fuzzy matching their labels."""
    return similarity.find_similar_labels(TableReader(spark, data_dir).terms, threshold)


def term_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full label and synonym matches in term descriptions and link them to the terms they refer to."""
    reader = TableReader(spark, data_dir)
    descriptions = reader.terms.selectExpr("term_id AS text_id", "description AS text")
    return mentions.tag_term_mentions(
        descriptions, reader.terms, reader.synonyms
    ).withColumnRenamed("text_id", "term_id")


def synonym_type_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify untyped synonyms as exact, broad, narrow or related, using a model trained on curated synonyms."""
    reader = TableReader(spark, data_dir)
    predictions = classify.predict_synonym_types(reader.synonyms, reader.terms)
    return _report_predictions(
        predictions, JobOutputs(spark, "synonym_type_predict", out_dir)
    )


def branch_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    root_ids: Sequence[str] = BRANCH_ROOT_IDS,
) -> DataFrame:
    """Predict a top-level branch for each unassigned or ambiguous term, training on the text of assigned terms."""
    reader = TableReader(spark, data_dir)
    return _report_predictions(
        classify.predict_branches(reader.terms, reader.edges, root_ids),
        JobOutputs(spark, "branch_predict", out_dir),
    )


def parent_suggest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest parents for orphan terms (e.g. after a failed parent fetch), using a model trained on the hierarchy."""
    reader = TableReader(spark, data_dir)
    return _report_predictions(
        suggest.suggest_parents(reader.terms, reader.edges),
        JobOutputs(spark, "parent_suggest", out_dir),
    )


def xref_suggest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_confidence: float = suggest.MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest thesaurus ids for unmapped terms, training on the names and neighbours of mapped terms."""
    predictions = suggest.suggest_xrefs(
        TableReader(spark, data_dir).catalog, min_confidence
    )
    return _report_predictions(predictions, JobOutputs(spark, "xref_suggest", out_dir))
