"""Tests for model quality on held-out data, label leakage and invariance to input partitioning."""

import pytest
from pyspark.sql import functions as F

from termlake.learning import classify, clues, naive_bayes, suggest
from termlake.schema import EDGES, SYNONYMS, TERMS, XREFS, Catalog
from termlake.sources.tables import TableReader
from tests.building import make_df, term
from tests.comparing import bag
from tests.shuffling import shuffles


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Catalog:
    return TableReader(spark, sample_dir).catalog


def test_naive_bayes_falls_back_to_majority_class(spark):
    ddl = "id int, truth string, features array<string>"
    train_rows = [(1, "rare", ["x", "y"]), (2, "common", ["y", "z"]), (3, "common", [])]
    test_df = make_df(
        spark,
        ddl,
        [
            (1, None, ["x", "x", "x"]),
            (2, None, ["unseen"]),
            (3, None, []),
            (4, None, None),
        ],
    )
    classes = ("absent", "rare", "common")
    model = naive_bayes.fit(make_df(spark, ddl, train_rows), classes)
    assert bag(model.predict(test_df).select("id", "predicted")) == bag(
        enumerate(["rare", *["common"] * 3], 1)
    )
    assert (
        naive_bayes.fit(make_df(spark, ddl, []), classes)
        .predict(test_df)
        .filter("predicted IS NULL")
        .count()
        == 4
    )


def test_synonym_type_predictions_beat_baseline_without_label_leakage(sample):
    result = classify.predict_synonym_types(sample.synonyms, sample.terms)
    held_out_rows = (
        result.rows.filter("held_out")
        .join(sample.synonyms.select("id", "synonym_type"), "id")
        .collect()
    )
    accuracy = sum(
        row.predicted_type == row.synonym_type for row in held_out_rows
    ) / len(held_out_rows)
    assert len(held_out_rows) >= 100 and all(row.id % 5 == 0 for row in held_out_rows)
    assert (
        accuracy
        == result.quality["accuracy"]
        >= result.quality["constant_accuracy"] + 0.25
    )

    masked_type = F.expr(
        "if(id % 5 = 0 AND synonym_type IS NOT NULL, 'broad', synonym_type)"
    )
    masked_df = sample.synonyms.withColumn("synonym_type", masked_type).repartition(5)
    assert bag(classify.predict_synonym_types(masked_df, sample.terms).rows) == bag(
        result.rows
    )


def test_parent_suggestions_beat_baseline_without_label_leakage(sample):
    term_ids = {row.id: row.term_id for row in sample.terms.collect()}
    edges = [(row.child_id, row.parent_id) for row in sample.edges.collect()]
    edges = [
        (child, parent)
        for child, parent in edges
        if child != parent and child in term_ids and parent in term_ids
    ]
    held_out_edges = {
        (term_ids[child], term_ids[parent])
        for child, parent in edges
        if child % 10 == 0
    }

    result = suggest.suggest_parents(sample.terms, sample.edges)
    rows = result.rows.collect()
    assert {row.term_id for row in rows if row.held_out} == {
        child for child, _ in held_out_edges
    }
    parentless = set(term_ids.values()) - {term_ids[child] for child, _ in edges}
    assert {row.term_id for row in rows if not row.held_out} == parentless
    for row in rows:
        assert (
            len(set(row.suggestions) & set(term_ids.values()) - {row.term_id})
            == len(row.suggestions)
            <= 3
        )
    hits = sum(
        any((row.term_id, parent) in held_out_edges for parent in row.suggestions)
        for row in rows
    )
    assert (
        hits / result.quality["held_out"]
        == result.quality["hit_rate"]
        >= result.quality["constant_hit_rate"] + 0.4
    )

    masked_edges = {
        (child, min(term_ids) if child % 10 == 0 else parent) for child, parent in edges
    }
    masked_df = make_df(
        sample.terms.sparkSession,
        EDGES,
        [(n, *edge) for n, edge in enumerate(masked_edges)],
    )
    assert bag(
        suggest.suggest_parents(sample.terms.repartition(3), masked_df).rows
    ) == bag(rows)


def test_xref_suggestions_favor_predictive_evidence(spark):
    # Terms 2n and 2n + 1 share a synonym and a MeSH ID. All are siblings, so sibling evidence is uninformative.
    mapped, unmapped = range(2, 400), range(400, 404)
    catalog = Catalog(
        make_df(spark, TERMS, [term(n) for n in (1, *mapped, *unmapped)]),
        make_df(
            spark,
            SYNONYMS,
            [(n, n, f"Name {n // 2}") for n in mapped]
            + [(n, n, f"NAME {n - 399}") for n in unmapped],
        ),
        make_df(spark, EDGES, [(n, n, 1) for n in (*mapped, *unmapped)]),
        make_df(spark, XREFS, [(n, n, f"D{n // 2}") for n in mapped]),
    )
    result = suggest.suggest_xrefs(catalog)
    top_ranked = result.rows.filter(
        "rank_no = 1 AND NOT held_out AND term_id <> 'T:1'"
    ).collect()
    assert bag((row.term_id, row.mesh_id) for row in top_ranked) == bag(
        (f"T:{n}", f"D{n - 399}") for n in unmapped
    )
    assert all(row.confidence > 0.9 and "synonym" in row.evidence for row in top_ranked)
    assert result.rows.filter("rank_no > 1 AND confidence > 0.1").isEmpty()
    assert result.quality["hit_rate"] == 1 and result.quality["constant_hit_rate"] < 0.1
    assert (
        result.quality["confident_proposals"],
        result.quality["confident_precision"],
    ) == (39, 1)
    excluded_count = (
        result.quality["terms_without_evidence"]
        + result.quality["terms_under_min_confidence"]
    )
    assert (
        excluded_count
        == result.quality["terms_wanted"]
        - result.rows.select("term_id").distinct().count()
        > 0
    )
    assert all(row.confident for row in top_ranked)


def test_parent_suggestions_match_on_full_label(spark):
    train_pairs = [
        (term(n, label=f"kind{n} a b"), term(n + 1, description=f"Of kind{n} a b."))
        for n in range(100, 500, 2)
    ]
    distractors = [term(20 + n, label=f"red blood cell variant{n}") for n in range(10)]
    parents = [term(1, label="Red blood cell"), term(2, label="Organ")]
    orphans = [
        term(11, description="Some red blood cell, at rest."),
        term(12, description="An organ that pumps."),
    ]
    terms = make_df(
        spark,
        TERMS,
        [
            *(row for pair in train_pairs for row in pair),
            *distractors,
            *parents,
            *orphans,
        ],
    )
    edges = make_df(
        spark,
        EDGES,
        [
            (n, child["id"], parent["id"])
            for n, (parent, child) in enumerate(train_pairs)
        ],
    )
    suggestions = {
        row.term_id: row.suggestions
        for row in suggest.suggest_parents(terms, edges).rows.collect()
    }
    assert (suggestions["T:11"][0], suggestions["T:12"][0]) == ("T:1", "T:2")


def test_candidate_pruning_preserves_rankings(sample, monkeypatch):
    def compute_rankings():
        return bag(suggest.suggest_parents(sample.terms, sample.edges).rows), bag(
            suggest.suggest_xrefs(sample).rows
        )

    pruned_rankings = compute_rankings()
    monkeypatch.setattr(clues, "_contenders", lambda candidates, count: candidates)
    assert compute_rankings() == pruned_rankings


def test_candidates_with_unmatched_join_keys_are_not_shuffled(spark, settings):
    # Each term has a unique vocabulary and label, giving it five join keys that no other term shares.
    terms = spark.range(3000).selectExpr(
        "id", "id || ':0' term_id", "'word' || id label", "'word1' description"
    )
    labeled_df = make_df(spark, "id bigint, answer string", [(2, "1:0")])
    targets_df = spark.range(1)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffles(
        "shuffleRecordsWritten"
    ) as record_counts:
        ranked_df = clues.rank_candidates(
            suggest.ParentEvidence(terms), labeled_df, targets_df, 3
        )
        assert bag(ranked_df.select("id", "answer")) == bag([(0, "1:0")])
    assert sum(record_counts) < 4 * 3000
