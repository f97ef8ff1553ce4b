"""Small synthetic corpora covering a wide range of edge cases."""

import random
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.workspace import materialize

SEPARATORS = [" "] * 12 + ["\n", "\n", "  ", "\t", "\r\n", " \v\f "]
EDGE_CASE_WORDS = [
    "É",
    "é",
    "ß",
    "İ",
    "😀",
    "a b",
    "\x00",
    "\x1c",
    "漢字",
    "A",
    "a",
    "The",
    "the",
]

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "block identity key_hash text_hash suspects dropped verdict source_key weight ceiling position carried_0 "
    "content_digest part shard length node count stays turn a.b `quoted`"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 400) -> str:
    def generate_word() -> str:
        return (
            rng.choice(EDGE_CASE_WORDS)
            if rng.random() < 0.05
            else f"w{rng.randrange(vocab_size)}"
        )

    return "".join(generate_word() + rng.choice(SEPARATORS) for _ in range(num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"edit{rng.randrange(50)}"]
    return " ".join(words)


def generate_edge_case_documents(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate (id, text) pairs that cover edge cases.

    These include exact and near duplicates, shared passages, repetitive texts, a long text,
    blank and null texts, and null and duplicate ids.
    """
    rng = random.Random(seed)
    passages = [generate_text(rng, length) for length in (8, 19, 20, 21, 45, 70, 120)]
    texts = [generate_text(rng, rng.randrange(150)) for _ in range(40)]
    for _ in range(60):
        texts.append(
            f"{generate_text(rng, rng.randrange(40))}\n{rng.choice(passages)}\n{generate_text(rng, 9)}"
        )
    texts += [
        edited(rng, rng.choice(texts[:8] + passages), rng.randrange(5))
        for _ in range(70)
    ]
    texts += [
        texts[0].upper(),
        texts[1] * 3,
        "a" * 700,
        "ab " * 300,
        generate_text(rng, 12_000) + texts[2],
    ]
    texts += ["One two", "one  TWO", None, None, "", "", " \n\t", "\n", "x"]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    docs += [
        docs[3],
        docs[3],
        docs[50],
        (None, texts[4]),
        (None, generate_text(rng, 60)),
        (None, None),
    ]
    docs += [(docs[5][0], texts[6] + texts[5]), (2**62, texts[7])]
    rng.shuffle(docs)
    return docs


def make_parquet_df(
    spark: SparkSession, rows: list, ddl: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame backed by a few Parquet files."""
    return materialize(spark.createDataFrame(rows, ddl).coalesce(3))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add literal columns whose values are their own names, plus a struct column with mixed field types."""
    struct_col = F.expr(
        "(timestamp_seconds(86400) AS time, map('a', array(1.5)) AS map, int(NULL) AS none) AS assorted"
    )
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
        struct_col,
    )


def preserves_conflicting_columns(rows: list) -> bool:
    expected = {name: name for name in CONFLICTING_COLUMN_NAMES}
    expected["assorted"] = (datetime.fromtimestamp(86400), {"a": [1.5]}, None)
    return bool(rows) and all(
        row[name] == value for row in rows for name, value in expected.items()
    )


def assert_same_rows(actual, expected) -> bool:
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)[:2]}, missing {list(expected - actual)[:2]}"
    return True
