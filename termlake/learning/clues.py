"""Rank candidate answers for a term by their supporting clues, and calibrate the reliability of each clue category.

A clue is a term's lookup ``key`` of a given ``kind``, such as the last two words of its label. A candidate
(see ``Evidence.offers``) assigns a ``share`` of a key's evidence to an ``answer``. The reliability of these
shares is measured per clue category (kind, strength and maturity), on known terms whose answers are held out
of candidate generation. An answer's score is the maximum of reliability times share over the term's clues.

For a single clue, scores are ordered by share. An answer in a term's top ``n`` is therefore in the top
``n + 1`` of the key that determines its score, where the extra slot allows for the term itself. Joining only
those gives the same ranking as joining all candidates, and avoids a self-join of terms that share a key.
"""

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.operators.narrowing import sieve
from termlake.operators.skew import lookup
from termlake.workspace import run_concurrently, materialize, save_scratch

# Smoothing weight: above this many trials, a clue category's own hit rate outweighs the prior from its kind.
PRIOR_TRIALS = 3

_KEY = ["kind", "key"]
_SORT = ["kind", "strength", "maturity"]

# Group keys into a few logarithmic buckets by support.
_MATURITY = "int(least(log2(support + 1), 5)) AS maturity"

# Filters rows by ``kind`` and ``key``. Keeps every row that matches a clue, and may keep false positives.
KeyFilter = Callable[[DataFrame], DataFrame]


class Evidence(Protocol):
    """A source of clues and candidates that links terms to one type of answer."""

    # One in this many terms with known answers is sampled for calibration.
    calibrate_every: int

    def clues(self, query_ids: DataFrame) -> DataFrame:
        """Return ``term_id``, ``kind``, ``key`` and a low-cardinality ``strength`` for each ``id`` in ``query_ids``."""

    def offers(self, known_answers: DataFrame, key_filter: KeyFilter) -> DataFrame:
        """Generate candidates from known pairs of ``id`` and ``answer``.

        Returns ``kind``, ``key``, ``answer``, ``share`` and ``support``. ``support`` is the number of known
        terms behind the key, so it is constant per key. ``key_filter`` drops unneeded keys before the shuffle.
        """


def _first(rows: DataFrame, count: int, partition_by: str, order_by: str) -> DataFrame:
    """Return the top ``count`` rows per group, ranked by ``place``. Spark drops the rest before the shuffle."""
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place",
    )
    return ranked.filter(f"place <= {count}")


def _contenders(candidates: DataFrame, count: int) -> DataFrame:
    """Prune candidates to those that can rank in a term's top ``count``."""
    return _first(candidates, count + 1, "kind, key", "share DESC, answer").drop(
        "place"
    )


def _compute_evidence_reliability(
    clues: DataFrame, candidates: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Compute reliability per clue category and per kind: correct answers over the sum of candidate shares."""
    # Sum as decimals so that the result does not depend on row order.
    shares = candidates.groupBy(*_KEY, "maturity").agg(
        F.expr("sum(CAST(share AS DECIMAL(18, 9))) AS tried")
    )
    trials = lookup(clues.join(holdout, "id", "left_semi"), shares, _KEY).selectExpr(
        *_SORT, "tried", "0 AS right"
    )
    hits = lookup(
        lookup(clues, holdout, "id"), candidates, [*_KEY, "answer"]
    ).selectExpr(*_SORT, "0", "1")
    totals = (F.sum(name).cast("double").alias(name) for name in ("tried", "right"))
    kind_window = Window.partitionBy("kind")
    return (
        trials.union(hits)
        .groupBy(*_SORT)
        .agg(*totals)
        .withColumn(
            "of_kind",
            F.sum("right").over(kind_window) / (F.sum("tried").over(kind_window) + 1),
        )
        .withColumn(
            "reliability",
            F.expr(f"(right + {PRIOR_TRIALS} * of_kind) / (tried + {PRIOR_TRIALS})"),
        )
    )


def rank_candidates(
    evidence: Evidence, known_answers: DataFrame, targets: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` answers per ``id`` in ``targets``, with ``place``, ``confidence`` and ``evidence``.

    The ``evidence`` column lists the kinds of all the term's clues that support the answer.
    """
    is_calibration = F.expr(f"pmod(xxhash64(id), {evidence.calibrate_every}) = 0")
    holdout, targets = known_answers.filter(is_calibration), targets.select("id")
    all_clues = materialize(
        evidence.clues(materialize(targets.union(holdout.select("id")).distinct()))
    )

    def build_clues_and_candidates(
        clue_subset: DataFrame, train_answers: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        saved = save_scratch(clue_subset)
        key_filter = partial(sieve, keys=saved.rows.select(*_KEY), at_most=saved.count)
        return saved.rows, materialize(
            evidence.offers(train_answers, key_filter).selectExpr("*", _MATURITY)
        )

    (clues, candidates), (calibration_clues, calibration_candidates) = run_concurrently(
        known_answers.sparkSession,
        lambda: build_clues_and_candidates(
            all_clues.join(targets, "id"), known_answers
        ),
        lambda: build_clues_and_candidates(
            all_clues.filter(is_calibration), known_answers.filter(~is_calibration)
        ),
    )
    # Safe to broadcast: there are only a few hundred clue categories, regardless of data size.
    reliability = materialize(
        _compute_evidence_reliability(
            calibration_clues, calibration_candidates, holdout
        )
    )
    scored = (
        lookup(clues, _contenders(candidates, count), _KEY)
        .filter("answer <> term_id")
        .join(F.broadcast(reliability.select(*_SORT, "reliability")), _SORT, "left")
        .join(
            F.broadcast(reliability.select("kind", "of_kind").distinct()),
            "kind",
            "left",
        )
        .groupBy("id", "answer")
        .agg(
            F.expr(
                "max((coalesce(reliability, of_kind, 0) * share AS score, share)) AS best"
            )
        )
    )
    ranked = _first(scored, count, "id", "best DESC, answer")
    return (
        lookup(lookup(clues, ranked, "id"), candidates, [*_KEY, "answer"], "left_semi")
        .groupBy("id", "answer", "place", F.expr("least(best.score, 1) AS confidence"))
        .agg(F.sort_array(F.collect_set("kind")).alias("evidence"))
    )
