"""A similarity join on the character trigrams of labels, using MinHash locality-sensitive hashing (LSH).

Each distinct label is sketched once and joined only to labels from other vocabularies that share one
of its band signatures. The join filters candidates by fingerprint, and the few remaining pairs are
verified with their exact Jaccard similarity, so there are no false positives. Labels with identical
trigram sets are always found, and other matching pairs are found with high probability.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.minhash import trigram_sketch
from termlake.functions.text import trigrams, vocabulary_of
from termlake.operators.narrowing import sieve
from termlake.operators.skew import lookup, force_shuffle_join
from termlake.session import rebind_to_session, new_session_with_settings
from termlake.workspace import MaterializedResult, materialize, save_scratch

# Long bands avoid collisions between labels that only share a common suffix.
HASHES_PER_BAND = 8

# False negative rate for a pair exactly at the threshold. It drops steeply at higher similarities.
MISS_RATE = 0.004

# Signatures shared by more labels than this are salted on both sides of the join to avoid skew.
LABELS_PER_SALT = 2000

# Nearly all signatures are distinct, so a task that groups more than a few million of them spills.
SIGNATURES_PER_TASK = 1_000_000

# Target bundle size when pairing up the terms of matching labels, and target number of term pairs per task.
TERMS_PER_BUNDLE = 200
PAIRS_PER_TASK = 5_000_000


def find_similar_labels(terms: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return cross-vocabulary term pairs whose label trigrams have a Jaccard similarity of at least ``threshold``."""
    if not 0.6 <= threshold <= 1:
        raise ValueError(f"threshold must lie between 0.6 and 1, not {threshold}")
    num_bands = (
        1
        if threshold == 1
        else math.ceil(math.log(MISS_RATE) / math.log(1 - threshold**HASHES_PER_BAND))
    )
    term_labels = terms.select(
        "id",
        "term_id",
        vocabulary_of("term_id").alias("vocabulary"),
        F.lower("label").alias("label"),
    ).filter("length(label) >= 3")
    # `home` is the hash of the label's only vocabulary, or null if the label appears in several.
    vocabulary_hash = F.expr(
        "if(min(vocabulary) = max(vocabulary), xxhash64(min(vocabulary)), NULL) AS home"
    )
    small_file_session = new_session_with_settings(
        terms.sparkSession,
        {"spark.sql.files.maxRecordsPerFile": SIGNATURES_PER_TASK // num_bands},
    )
    sketches = save_scratch(
        rebind_to_session(small_file_session, term_labels)
        .groupBy("label")
        .agg(F.expr("min(id) AS id"), vocabulary_hash)
        .withColumn("sketch", trigram_sketch("label", num_bands, HASHES_PER_BAND))
        .selectExpr("label", "id", "home", "length(label) - 2 AS size", "sketch.*")
    )
    labels = rebind_to_session(terms.sparkSession, sketches.rows)
    shared_signatures = _find_cross_vocabulary_signatures(sketches, num_bands)
    exact_matches = labels.filter("home IS NULL").selectExpr("label", "label", "1D")
    scored_pairs = materialize(
        _verified(_candidates(labels, shared_signatures, threshold), labels).union(
            exact_matches
        )
    )
    return _expand_to_term_pairs(
        scored_pairs.filter(F.col("similarity") >= threshold), term_labels
    )


def _find_cross_vocabulary_signatures(
    labels: MaterializedResult, num_bands: int
) -> MaterializedResult:
    """Return each ``signature`` shared by multiple labels, unless they all belong to a single vocabulary.

    This is the only step that shuffles every signature.
    """
    spark = labels.rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(labels.count * num_bands / SIGNATURES_PER_TASK),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": 16 * SIGNATURES_PER_TASK,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return save_scratch(
        rebind_to_session(new_session_with_settings(spark, settings), labels.rows)
        .selectExpr(
            "coalesce(home, xxhash64(label, id)) AS home", "explode(bands) AS signature"
        )
        .groupBy("signature")
        .agg(F.expr("min(home) <> max(home) AS across"))
        .filter("across")
        .select("signature")
    )


def _plan_signature_salts(label_signatures: DataFrame) -> DataFrame:
    """Compute the ``host`` and the salt count for each join side of every cross-vocabulary signature.

    ``host`` is the most common ``home`` vocabulary among a signature's labels. ``guests`` counts its other labels.
    """
    single_vocabulary_count = "if(home IS NULL, 0, count)"
    return (
        label_signatures.groupBy("signature", "home")
        .count()
        .groupBy("signature")
        .agg(
            F.expr("sum(count) AS labels"),
            F.expr(f"sum(count) - max({single_vocabulary_count}) AS guests"),
            F.expr(f"max_by(home, {single_vocabulary_count}) AS host"),
        )
        .filter("labels > 1 AND guests > 0")
        .selectExpr(
            "signature",
            "host",
            f"ceil(guests / {LABELS_PER_SALT}) AS salts_a",
            f"ceil(labels / {LABELS_PER_SALT}) AS salts_b",
        )
    )


def _candidates(
    labels: DataFrame, signatures: MaterializedResult, threshold: float
) -> DataFrame:
    """Return candidate label pairs that share a signature and pass the vocabulary and fingerprint filters.

    The left side of the join holds only labels outside the signature's dominant vocabulary (``guest``). The cost
    therefore scales with the number of cross-vocabulary pairs, regardless of near-duplicates within one vocabulary.
    """
    label_signatures = labels.selectExpr(
        "id", "home", "size", "low", "high", "explode(bands) AS signature"
    )
    label_signatures = materialize(
        sieve(label_signatures, signatures.rows, signatures.count)
    )
    # Vocabularies can tie for `host`, so materialize the choice to make sure every task sees the same one.
    with_salt_counts = lookup(
        label_signatures,
        force_shuffle_join(materialize(_plan_signature_salts(label_signatures))),
        "signature",
    )
    join_input = materialize(
        with_salt_counts.selectExpr(
            "* EXCEPT (host)", "(home = host) IS NOT TRUE AS guest"
        )
    )

    def salt_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            "signature",
            f"pmod(xxhash64(id), salts_{side}) AS salt_{side}",
            f"explode(sequence(0L, salts_{other_side} - 1)) AS salt_{other_side}",
            *(
                f"{column} AS {column}_{side}"
                for column in ("id", "home", "guest", "size", "low", "high")
            ),
        )

    # Each bit that differs between two fingerprints implies a trigram present in only one of the labels.
    hamming_distance = F.expr("bit_count(low_a ^ low_b) + bit_count(high_a ^ high_b)")
    max_distance = (F.col("size_a") + F.col("size_b")) * (
        (1 - threshold) / (1 + threshold)
    ) + 1e-6
    return (
        salt_join_side(join_input.filter("guest"), "a", "b")
        .join(salt_join_side(join_input, "b", "a"), ["signature", "salt_a", "salt_b"])
        .filter("(id_a < id_b OR NOT guest_b) AND (home_a = home_b) IS NOT TRUE")
        .filter(hamming_distance <= max_distance)
        .selectExpr("least(id_a, id_b) AS id_a", "greatest(id_a, id_b) AS id_b")
        .distinct()
    )


def _verified(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    for side in "ab":
        candidates = lookup(
            candidates,
            labels.selectExpr(f"id AS id_{side}", f"label AS label_{side}"),
            f"id_{side}",
        )
    trigram_arrays = trigrams("label_a"), trigrams("label_b")
    similarity = F.size(F.array_intersect(*trigram_arrays)) / F.size(
        F.array_union(*trigram_arrays)
    )
    return candidates.select("label_a", "label_b", similarity.alias("similarity"))


def _expand_to_term_pairs(pairs: DataFrame, term_labels: DataFrame) -> DataFrame:
    """Expand label pairs to term pairs, pairing vocabularies first so duplicates within one are never joined.

    Spark cannot anticipate the fan-out, so the bundle pairs are repartitioned before they are exploded.
    """
    matched_labels = pairs.selectExpr(
        "explode(array(label_a, label_b)) AS label"
    ).distinct()
    term_labels = materialize(
        lookup(
            term_labels.select("label", "vocabulary", "term_id"),
            matched_labels,
            "label",
        )
    )
    term_counts = term_labels.groupBy("label", "vocabulary").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            term_counts.toDF(f"label_{side}", f"vocabulary_{side}", f"count_{side}"),
            f"label_{side}",
        )
    group_pairs = save_scratch(
        pairs.filter(
            "if(label_a = label_b, vocabulary_a < vocabulary_b, vocabulary_a <> vocabulary_b)"
        ),
        pairs="coalesce(sum(double(count_a) * count_b), 0)",
    )
    num_partitions = max(
        pairs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(group_pairs.figures["pairs"] / PAIRS_PER_TASK),
    )
    bundles = (
        lookup(term_labels, term_counts, ["label", "vocabulary"])
        .groupBy(
            "label",
            "vocabulary",
            F.expr(f"pmod(xxhash64(term_id), ceil(count / {TERMS_PER_BUNDLE}))"),
        )
        .agg(F.collect_list("term_id"))
    )
    pairs = group_pairs.rows
    for side in "ab":
        bundle_keys = [f"label_{side}", f"vocabulary_{side}", f"bundle_{side}"]
        bundle_index_expr = f"explode(sequence(0L, ceil(count_{side} / {TERMS_PER_BUNDLE}) - 1)) AS bundle_{side}"
        pairs = lookup(
            pairs.selectExpr("*", bundle_index_expr),
            bundles.toDF(*bundle_keys, f"terms_{side}"),
            bundle_keys,
        )
    return (
        pairs.repartition(num_partitions, F.xxhash64("terms_a", "terms_b"))
        .selectExpr("explode(terms_a) AS a", "terms_b", "similarity")
        .selectExpr("a", "explode(terms_b) AS b", "similarity")
        .selectExpr(
            "least(a, b) AS term_id_a", "greatest(a, b) AS term_id_b", "similarity"
        )
    )
