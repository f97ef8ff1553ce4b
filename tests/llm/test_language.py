import random
from collections import Counter
from itertools import accumulate

import pytest
import zstandard

from termlake.llm.language import LanguageModel, fit_language_model, identify_languages
from tests.llm.corpora import (
    make_parquet_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

DDL = "doc_id bigint, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "sch ung ein ber keit ach",
    "cc": "да нет про сто ви ка",
}


def generate_text(lang: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    docs = [
        (n, generate_text(lang, 80, n), lang)
        for n, lang in enumerate(["aa", "bb", "bb", "cc"] * 30)
    ]
    docs += [
        (None, None, "aa"),
        (1, "", "aa"),
        (2, "unlabelled", None),
        *[docs[1]] * 50,
    ]
    return fit_language_model(
        with_conflicting_columns(make_parquet_df(spark, docs, DDL)),
        texts_per_language=20,
        dictionary_bytes=4000,
    )


def test_dictionaries_are_size_limited_and_ordered_by_language_frequency(model):
    assert list(model.dictionaries) == ["bb", "aa", "cc"]
    assert all(3000 < len(content) <= 4002 for content in model.dictionaries.values())


def test_identifies_unseen_texts_of_any_length_and_case(spark, model):
    docs = [
        (n, generate_text(lang, n, 1000 + n), lang)
        for lang in SYLLABLES
        for n in (5, 20, 300, 60_000)
    ]
    docs += [
        (None, text.upper().replace(" ", "!! "), lang) for _, text, lang in docs
    ] + docs[:1]
    result = identify_languages(
        with_conflicting_columns(make_parquet_df(spark, docs, DDL), "score"), model
    ).collect()
    assert len(result) == len(docs) and preserves_conflicting_columns(result)
    assert all(
        row.lang_pred == row.lang and not row.rejected and 0 < row.score < 1
        for row in result
    )


def test_dictionaries_and_margins_match_brute_force(spark):
    def build_dictionary(lang: str) -> bytes:
        texts = {text.encode() for _, text, label in docs if label == lang}
        doc_frequency = Counter(word for text in texts for word in set(text.split()))
        ranked_words = sorted(
            doc_frequency, key=lambda word: (-doc_frequency[word], len(word), word)
        )
        num_words = sum(
            total_bytes <= 900
            for total_bytes in accumulate(len(word) + 1 for word in ranked_words)
        )
        return b" " + b" ".join(reversed(ranked_words[:num_words])) + b" "

    def predict_language(text: str) -> tuple:
        compressed_sizes = []
        for lang, words in expected_dictionaries.items():
            zstd_dict = zstandard.ZstdCompressionDict(
                b" " * 8 + words + b" " * 8, zstandard.DICT_TYPE_RAWCONTENT
            )
            zstd_dict.precompute_compress(level=5)
            compressor = zstandard.ZstdCompressor(
                5, zstd_dict, write_content_size=False
            )
            compressed_sizes.append(
                (len(compressor.compress(f" {text} ".encode() + bytes(48))), lang)
            )
        (best_size, lang), (second_best_size, _), _ = sorted(compressed_sizes)
        return (
            lang,
            1 - best_size / second_best_size,
            1 - best_size / second_best_size < 0.1,
        )

    docs = [
        (n, generate_text(lang, 40, n % 45), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    expected_dictionaries = {lang: build_dictionary(lang) for lang in SYLLABLES}
    fitted_model = fit_language_model(
        make_parquet_df(spark, docs, DDL), dictionary_bytes=900
    )
    assert fitted_model.dictionaries == expected_dictionaries

    mixed_texts = [
        f"{generate_text('aa', n, 100 + n)} {generate_text('bb', 30 - n, 200 + n)}"
        for n in range(1, 30)
    ]
    result = (
        identify_languages(
            make_parquet_df(spark, list(enumerate(mixed_texts))), fitted_model, 0.1
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[2:] for row in result] == list(map(predict_language, mixed_texts)) and {
        row.rejected for row in result
    } == {True, False}


def test_prediction_uses_full_text(spark, model):
    docs_df = make_parquet_df(
        spark,
        [(1, f"{generate_text('aa', 2000, 1)} {generate_text('bb', 9000, 2)}", "aa")],
        DDL,
    )
    assert identify_languages(docs_df, model).first().lang_pred == "bb"


def test_rejects_texts_without_letters_or_a_clear_language(spark, model):
    docs_df = make_parquet_df(
        spark, list(enumerate([None, "", " \n", "12 + 3 = ½ € 😀", "漢字"]))
    )
    predictions = [
        row[2:]
        for row in identify_languages(docs_df, model).orderBy("doc_id").collect()
    ]
    assert predictions == [("und", 0, True)] * 4 + [("bb", 0, True)]


def test_handles_empty_and_single_language_models(spark):
    empty_df = make_parquet_df(spark, [], DDL)
    single_language_df = make_parquet_df(
        spark, [(1, "7", "aa"), (2, "word", None)], DDL
    )
    empty_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert {
        row[3:] for row in identify_languages(single_language_df, empty_model).collect()
    } == {("und", 0, True)}
    predictions = {
        row[3:]
        for row in identify_languages(
            single_language_df, fit_language_model(single_language_df)
        ).collect()
    }
    assert predictions == {("und", 0, True), ("aa", 1, False)}
