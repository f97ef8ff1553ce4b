"""Check the similarity join against a brute-force pairwise comparison of labels."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from termlake.operators import similarity
from termlake.schema import TERMS
from tests.building import make_df, term
from tests.comparing import bag
from tests.shuffling import shuffles


def generate_label_variants(seed: int) -> list[dict]:
    """Generate groups of terms whose labels differ by a few edits, with lengths from very short to very long."""
    rng = Random(seed)
    alphabet = "abcdefghijklmnop İ𝔸\n"
    labels = ["", "ab", "ab", "abc", "ABC", "aaaa", "aaaaaaa", "abcdef", "abcdefg"]
    for length in [*range(4, 45), *range(4, 45), 60, 80, 120, 200, 300, 700]:
        original = rng.choices(alphabet, k=length)
        for _ in range(6):
            label = list(original)
            for _ in range(rng.randint(0, 1 + length // 30)):
                position = rng.randrange(len(label) + 1)
                label[position : position + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 2)
                )
            labels.append(
                "".join(label[: len(label) - rng.choice([0, 0, length // 6])])
            )
    return [
        term(n, f"{'ABa'[n % 3]}:{n}", label=label) for n, label in enumerate(labels)
    ]


def brute_force_similar_pairs(terms: list[dict], threshold: float) -> list[tuple]:
    lowercase_labels = {row["term_id"]: row["label"].lower() for row in terms}
    trigrams = {
        term_id: {label[n : n + 3] for n in range(len(label) - 2)}
        for term_id, label in lowercase_labels.items()
        if len(label) > 2
    }
    pairs = (
        (a, b)
        for a, b in combinations(sorted(trigrams), 2)
        if a[0].lower() != b[0].lower()
    )
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


@pytest.mark.parametrize(
    "threshold, labels_per_salt", [(0.8, 2000), (0.8, 2), (0.6, 2000), (1, 2000)]
)
def test_finds_each_similar_pair_exactly_once(
    spark, monkeypatch, threshold, labels_per_salt
):
    monkeypatch.setattr(similarity, "LABELS_PER_SALT", labels_per_salt)
    terms = generate_label_variants(seed=labels_per_salt % 10)
    expected = brute_force_similar_pairs(terms, threshold)
    assert len(expected) > 100
    assert bag(
        similarity.find_similar_labels(make_df(spark, TERMS, terms), threshold)
    ) == bag(expected)


def test_false_negative_rate_at_threshold_is_bounded(spark):
    # A 10-character prefix has 8 of the 10 trigrams in a random 12-character label (Jaccard similarity 0.8).
    terms_df = spark.range(20_000).selectExpr(
        "id",
        "if(id % 2 = 0, 'A:', 'B:') || id AS term_id",
        "left(md5(string(id DIV 2)), int(10 + id % 2 * 2)) AS label",
    )
    rows = [row.asDict() for row in terms_df.collect()]
    expected = bag(
        pair
        for n in range(0, len(rows), 2)
        for pair in brute_force_similar_pairs(rows[n : n + 2], 0.8)
    )
    actual = bag(similarity.find_similar_labels(terms_df))
    assert expected.total() > 9000 and actual <= expected
    assert (expected - actual).total() <= 2 * similarity.MISS_RATE * expected.total()


def test_duplicates_within_same_vocabulary_are_not_paired(spark):
    duplicates_df = spark.range(300_000).selectExpr(
        "id", "if(id = 0, 'B:0', 'A:' || id) AS term_id", "'the same label' AS label"
    )
    assert similarity.find_similar_labels(duplicates_df).count() == 299_999


def test_near_duplicates_within_same_vocabulary_are_not_compared(spark):
    # Comparing these labels pairwise would take over a billion comparisons.
    prefix = "a long label that a whole family of terms has in common, but for the number at its end: "
    terms = [
        term(n, f"{'A' if n else 'B'}:{n}", label=f"{prefix}{n}") for n in range(50_000)
    ]
    expected = [
        pair
        for other in terms[1:]
        for pair in brute_force_similar_pairs([terms[0], other], 0.8)
    ]
    assert len(expected) == 49_999
    assert bag(similarity.find_similar_labels(make_df(spark, TERMS, terms))) == bag(
        expected
    )


def test_rejects_threshold_too_low_for_signatures(spark):
    with pytest.raises(ValueError):
        similarity.find_similar_labels(make_df(spark, TERMS, []), 0.3)


def test_skewed_label_pairs_are_distributed_across_partitions(spark, settings):
    terms_df = make_df(
        spark,
        TERMS,
        [term(n, f"{'AB'[n % 2]}:{n}", label="the same label") for n in range(3000)],
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = similarity.find_similar_labels(terms_df)
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 1500 * 1500
    assert max(partition_sizes) <= 2.5 * sum(partition_sizes) / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_unique_signatures_are_shuffled_once(spark, settings):
    terms_df = spark.range(2001).selectExpr(
        "id", "if(id = 0, 'B:', 'A:') || id term_id", "md5(string(id % 2000)) label"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffles(
        "shuffleRecordsWritten"
    ) as shuffle_counts:
        assert bag(similarity.find_similar_labels(terms_df)) == bag(
            [("A:2000", "B:0", 1.0)]
        )
    assert sum(count > 2001 for count in shuffle_counts) == 1
