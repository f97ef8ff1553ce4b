"""Suggest parents for orphan terms and thesaurus ids for unmapped terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.terms import label_words
from termlake.functions.text import vocabulary_of, words
from termlake.learning.classify import Predictions
from termlake.learning.clues import KeyFilter, rank_candidates
from termlake.operators.hierarchy import upward_links, with_public_ids
from termlake.operators.mentions import find_name_matches
from termlake.operators.narrowing import sieve
from termlake.operators.reports import term_names
from termlake.operators.skew import lookup, force_shuffle_join
from termlake.schema import Catalog
from termlake.workspace import run_concurrently, materialize

MAX_SUGGESTIONS = 3

# Terms with known answers are held out for evaluation if their id is divisible by this number.
HOLDOUT_MODULUS = 10

# Thesaurus id suggestions below this confidence are not worth a curator's review.
MIN_CONFIDENCE = 0.02

# Above this confidence, a suggestion is more likely to be correct than not.
HIGH_CONFIDENCE_THRESHOLD = 0.5

_HOLDOUT_CONDITION = f"id % {HOLDOUT_MODULUS} = 0"


def _evidence_key(kind: str, *values: Column | str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.xxhash64(*values).alias("key"))


def _name_suffix(name_col: str = "name") -> Column:
    return F.substring_index(name_col, " ", -2)


def _name_keys(name_col: str) -> list[Column]:
    return [
        _evidence_key("named_at_home", "vocabulary", name_col),
        _evidence_key("named", name_col),
    ]


def _peer_keys() -> list[Column]:
    suffix_key = _evidence_key("peer_ending", "vocabulary", _name_suffix())
    return [
        suffix_key,
        _evidence_key("peer_vocabulary", "vocabulary"),
        _evidence_key("any_term", F.lit(0)),
    ]


def _get_candidates_by_key(term_keys: DataFrame, known_answers: DataFrame) -> DataFrame:
    """Return each key's candidate answers, with the share of the key's known terms that have each answer."""
    joined = lookup(term_keys, force_shuffle_join(known_answers), "id")
    support = joined.groupBy("kind", "key").agg(F.count_distinct("id").alias("support"))
    answer_counts = lookup(
        joined.groupBy("kind", "key", "answer").count(), support, ["kind", "key"]
    )
    return answer_counts.selectExpr(
        "kind", "key", "answer", "count / support AS share", "support"
    )


class ParentEvidence:
    """Evidence for predicting a term's parent.

    A term often mentions its parent: the parent's full label is a suffix of its label or appears in its
    description. Parent and child labels also tend to share a suffix. When several terms match, those
    with more children are more likely. Further candidates are the parents of the term's peers: terms
    with the same suffix, terms in the same vocabulary, or all terms.
    """

    calibrate_every = 10

    # Pseudocount that gives terms without children a nonzero share.
    _CHILDLESS = 0.125

    def __init__(self, terms: DataFrame):
        self._texts = terms.select("id", words("description").alias("words"))
        labels = terms.select(
            "id", "term_id", vocabulary_of("term_id").alias("vocabulary"), "label"
        )
        labels = labels.withColumn("words", label_words("label")).withColumn(
            "name", F.array_join("words", " ")
        )
        self._labels = materialize(labels.drop("label"))

    def clues(self, query_ids: DataFrame) -> DataFrame:
        query_count = query_ids.count()
        labels, texts = (
            sieve(df, query_ids, query_count).join(query_ids, "id")
            for df in (self._labels, self._texts)
        )
        labels = materialize(labels)
        texts = texts.selectExpr("(id, false AS is_label) AS text_id", "words")
        texts = materialize(
            texts.union(labels.selectExpr("(id, true AS is_label)", "words"))
        )
        tokens = texts.selectExpr("explode(words) AS word")
        hits = find_name_matches(
            texts,
            sieve(
                self._labels.selectExpr("words", "get(words, 0) AS word"),
                tokens,
                tokens.count(),
            ),
        )
        matches = hits.selectExpr(
            "text_id.*", "word_pos", "name AS other", "outermost"
        ).join(labels, "id")
        features = (
            F.expr(
                "min(if(is_label AND endswith(name, ' ' || other), least(word_pos, 3), NULL)) AS tail_from"
            ),
            F.expr("max(if(is_label, NULL, outermost)) AS mentioned_alone"),
            F.some(_name_suffix() == _name_suffix("other")).alias("same_ending"),
            F.expr("some(name = other) AS same_label"),
        )
        mentions = matches.groupBy("id", "term_id", "vocabulary", "other").agg(
            F.to_json(F.struct(*features)).alias("how")
        )
        base_keys = F.array(
            _evidence_key("same_ending", "vocabulary", _name_suffix()), *_peer_keys()
        )
        return labels.select(
            "id", "term_id", F.inline(base_keys), F.lit("").alias("strength")
        ).union(
            mentions.select(
                "id", "term_id", F.inline(F.array(*_name_keys("other"))), "how"
            )
        )

    def offers(self, known_answers: DataFrame, key_filter: KeyFilter) -> DataFrame:
        label_keys = F.array(
            _evidence_key("same_ending", "vocabulary", _name_suffix()),
            *_name_keys("name"),
        )
        candidates = materialize(
            key_filter(
                self._labels.filter("name <> ''").select(
                    F.inline(label_keys), F.col("term_id").alias("answer")
                )
            )
            .join(known_answers.groupBy("answer").count(), "answer", "left")
            .selectExpr("kind", "key", "answer", "coalesce(count, 0) AS children")
        )
        totals = candidates.groupBy("kind", "key").agg(
            F.sum("children").alias("support"), F.count("*").alias("terms")
        )
        share = (F.col("children") + self._CHILDLESS) / (
            F.col("support") + self._CHILDLESS * F.col("terms")
        )
        by_label = lookup(candidates, totals, ["kind", "key"]).select(
            "kind", "key", "answer", share, "support"
        )
        peers = key_filter(self._labels.select("id", F.inline(F.array(*_peer_keys()))))
        return _get_candidates_by_key(peers, known_answers).union(by_label)


class XrefEvidence:
    """Evidence for predicting a term's thesaurus id.

    Candidate ids come from mapped terms with the same label, synonym or description, from aliases (one
    term's label is the other's synonym), and from the term's parents, children and siblings.
    """

    # Few terms are mapped and few of those have strong evidence, so calibration needs a high sampling rate.
    calibrate_every = 3

    def __init__(self, catalog: Catalog):
        terms = self._terms = catalog.terms
        links = upward_links(catalog.edges, terms)
        names = term_names(terms, catalog.synonyms)
        # A query term's ``key`` is joined to the ``own_key`` of mapped terms.
        aliases = names.selectExpr(
            "id",
            "'alias'",
            "xxhash64(name_key, NOT is_label)",
            "xxhash64(name_key, is_label)",
        )
        self._relations = materialize(
            terms.select(
                "id",
                F.lit("label").alias("kind"),
                F.xxhash64(label_words("label")).alias("key"),
            )
            .union(
                terms.filter("description <> ''").selectExpr(
                    "id", "'description'", "xxhash64(description)"
                )
            )
            .union(
                names.filter("NOT is_label").selectExpr(
                    "id", "'synonym'", "xxhash64(name_key)"
                )
            )
            .union(links.selectExpr("src", "'sibling'", "dst"))
            .selectExpr("*", "key AS own_key")
            .union(aliases)
            .union(
                links.selectExpr(
                    "src", "stack(2, 'parent', dst, NULL, 'child', NULL, dst)"
                )
            )
            .union(
                terms.selectExpr(
                    "id", "stack(2, 'parent', NULL, id, 'child', id, NULL)"
                )
            )
        )

    def clues(self, query_ids: DataFrame) -> DataFrame:
        query_keys = lookup(
            self._relations.filter("key IS NOT NULL"),
            self._terms.join(query_ids, "id"),
            "id",
        )
        return query_keys.selectExpr("id", "term_id", "kind", "key", "0 AS strength")

    def offers(self, known_answers: DataFrame, key_filter: KeyFilter) -> DataFrame:
        term_keys = self._relations.filter("own_key IS NOT NULL").selectExpr(
            "id", "kind", "own_key AS key"
        )
        return _get_candidates_by_key(key_filter(term_keys).distinct(), known_answers)


def _select_terms_to_predict(terms: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the terms that have no known answer, plus the ``held_out`` terms."""
    known_ids = answers.selectExpr("id", "true AS known").distinct()
    return (
        terms.join(known_ids, "id", "left")
        .filter(f"known IS NULL OR {_HOLDOUT_CONDITION}")
        .selectExpr("id", "term_id", "label", "known IS TRUE AS held_out")
    )


def _evaluate_predictions(
    suggestions: DataFrame, ranked: DataFrame, answers: DataFrame
) -> Predictions:
    """Compare the hit rate on held-out terms with a baseline that always predicts the most frequent answers."""
    train_counts = answers.filter(f"NOT {_HOLDOUT_CONDITION}").groupBy("answer").count()
    baseline = train_counts.orderBy(F.desc("count"), "answer").limit(MAX_SUGGESTIONS)
    metrics = (
        answers.filter(_HOLDOUT_CONDITION)
        .join(ranked, ["id", "answer"], "left")
        .join(F.broadcast(baseline), "answer", "left")
        .groupBy("id")
        .agg(
            F.expr("count(place) > 0 AS hit"),
            F.expr("count(count) > 0 AS constant_hit"),
        )
        .selectExpr(
            "count(*) AS held_out",
            "count_if(hit) AS right",
            "count_if(constant_hit) AS constant_right",
        )
    )
    return Predictions.scored(suggestions, "hit_rate", **metrics.first().asDict())


def suggest_parents(terms: DataFrame, edges: DataFrame) -> Predictions:
    """Suggest up to three parents, best first, for each orphan or held-out term."""
    parents = with_public_ids(
        upward_links(edges, terms), terms, dst="answer"
    ).withColumnRenamed("src", "id")
    answers, evidence = run_concurrently(
        terms.sparkSession, lambda: materialize(parents), lambda: ParentEvidence(terms)
    )
    targets = _select_terms_to_predict(terms, answers)
    ranked = materialize(
        rank_candidates(
            evidence,
            answers.filter(f"NOT {_HOLDOUT_CONDITION}"),
            targets,
            MAX_SUGGESTIONS,
        )
    )
    by_term = ranked.groupBy("id").agg(
        F.expr("sort_array(collect_list((place, answer))).answer AS best")
    )
    suggestions = targets.join(by_term, "id", "left").selectExpr(
        "term_id", "held_out", "coalesce(best, array()) AS suggestions"
    )
    return _evaluate_predictions(suggestions, ranked, answers)


def suggest_xrefs(
    catalog: Catalog, min_confidence: float = MIN_CONFIDENCE
) -> Predictions:
    """Suggest up to three thesaurus ids for each unmapped or held-out term, for curators to review.

    Each row lists its ``evidence`` and a ``confidence``: the estimated precision of that evidence on mapped
    terms. Suggestions that are more likely to be correct than not are flagged as ``confident``.
    Terms without sufficient evidence produce no rows and are counted in the quality metrics.
    """
    terms = catalog.terms
    mapped = lookup(
        catalog.xrefs.selectExpr("term_id AS id", "mesh_id AS answer"),
        terms.select("id"),
        "id",
    )
    answers, evidence = run_concurrently(
        terms.sparkSession, lambda: materialize(mapped), lambda: XrefEvidence(catalog)
    )
    targets = _select_terms_to_predict(terms, answers)
    ranked = materialize(
        rank_candidates(
            evidence,
            answers.filter(f"NOT {_HOLDOUT_CONDITION}"),
            targets,
            MAX_SUGGESTIONS,
        )
    )
    confidence = F.col("confidence")
    candidates = ranked.filter(confidence >= min_confidence).withColumn(
        "confident", confidence > HIGH_CONFIDENCE_THRESHOLD
    )
    suggestions = targets.join(candidates, "id").selectExpr(
        "term_id",
        "place AS rank_no",
        "answer AS mesh_id",
        "confidence",
        "confident",
        "evidence",
        "label",
        "held_out",
    )
    evaluation, confidence_metrics, coverage_metrics = run_concurrently(
        terms.sparkSession,
        lambda: _evaluate_predictions(suggestions, candidates, answers),
        lambda: _compute_high_confidence_metrics(candidates, answers),
        lambda: _count_terms_without_suggestions(targets, ranked, min_confidence),
    )
    return Predictions(
        suggestions, evaluation.quality | confidence_metrics | coverage_metrics
    )


def _compute_high_confidence_metrics(candidates: DataFrame, answers: DataFrame) -> dict:
    """Compute the count and precision of high-confidence suggestions for held-out terms."""
    holdout = answers.filter(_HOLDOUT_CONDITION).withColumn("hit", F.lit(True))
    confident = candidates.filter("confident").join(
        holdout.select("id").distinct(), "id"
    )
    metric_exprs = (
        "count(*) AS confident_proposals",
        "try_divide(count(hit), count(*)) AS confident_precision",
    )
    return (
        confident.join(holdout, ["id", "answer"], "left")
        .selectExpr(*metric_exprs)
        .first()
        .asDict()
    )


def _count_terms_without_suggestions(
    targets: DataFrame, ranked: DataFrame, min_confidence: float
) -> dict:
    """Count the terms that have no candidates, and those whose top candidate is below ``min_confidence``."""
    metrics = targets.join(ranked.filter("place = 1"), "id", "left").select(
        F.count("*").alias("terms_wanted"),
        F.count_if(F.isnull("confidence")).alias("terms_without_evidence"),
        F.count_if(F.col("confidence") < min_confidence).alias(
            "terms_under_min_confidence"
        ),
    )
    return metrics.first().asDict()
