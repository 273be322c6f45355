import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_final_plan
from wellcast.llm.language import LanguageModel, letter_vectors

DIMENSIONS = 2048

EXAMPLES = [
    (prose(seed, 40, language), language)
    for language in SYLLABLES
    for seed in range(15)
]
EXAMPLES += [EXAMPLES[0], (None, "north"), ("42", "digits"), ("unlabelled", None)]


def reference_profile(text):
    normalized = f" {' '.join(regex.findall(r'[\p{L}\p{M}]+', (text or '').lower()))} "
    profile = np.zeros(DIMENSIONS)
    for trigram in set(zip(normalized, normalized[1:], normalized[2:])):
        bits = letter_vectors(np.array(list(map(ord, trigram))), DIMENSIONS)
        signs = 1 - 2.0 * np.unpackbits(bits.view(np.uint8), axis=1)
        profile += np.prod(
            [np.roll(vector, 64 * i) for i, vector in enumerate(signs)], axis=0
        )
    return profile


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        spark.createDataFrame(EXAMPLES, "text string, lang string")
    )


def test_prototypes_equal_sum_of_training_profiles(model):
    assert model.languages == ("east", "north", "south")
    for language, prototype in zip(model.languages, model.prototypes):
        profiles = [
            reference_profile(text) for text, label in EXAMPLES if label == language
        ]
        assert np.array_equal(prototype, sum(profiles))


def test_predictions_match_reference_cosine_similarity(spark, model):
    cjk_text = "".join(map(chr, range(0x4E00, 0x5400)))
    texts = [*EDGE_CASE_TEXTS * 2, "́", cjk_text, prose(99, 300, "south")]
    expected = []
    for doc_id, text in enumerate(texts):
        if not any(map(str.isalpha, text or "")):
            expected.append((doc_id, "und", 0.0))
            continue
        profile = reference_profile(text)
        cosines = model.prototypes @ profile / np.linalg.norm(model.prototypes, axis=1)
        score = max(float(cosines.max() / np.linalg.norm(profile)), 0.0)
        expected.append((doc_id, model.languages[cosines.argmax()], score))
    predictions = model.predict(with_conflicting_columns(documents(spark, texts)))
    assert_rows(
        predictions.select("doc_id", "lang_pred", "score"), expected, tolerance=1e-9
    )


def test_identifies_unseen_texts_without_truncation(model):
    for language in SYLLABLES:
        texts = [prose(-seed, 6, language) for seed in range(1, 30)]
        texts.append("0 " * 1_500_000 + texts[0])
        assert {predicted for predicted, _ in model.identify(pa.array(texts))} == {
            language
        }


def test_filter_preserves_rows_and_evaluates_udf_once(spark, model):
    texts = [
        prose(50, 30, "north"),
        prose(50, 30, "east"),
        None,
        "1 2 3",
        "αβγδ εζηθ ικλμ νξοπ",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    filtered_df = model.keep_identified(docs, 0.1)
    assert_rows(filtered_df, docs.filter("doc_id < 2").collect())
    assert get_final_plan(filtered_df).count("ArrowEvalPython") == 1
    assert [
        row.doc_id for row in model.keep_identified(docs, 0.1, ("east",)).collect()
    ] == [1]


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs = spark.createDataFrame(
        [("same", "b"), ("same", "a")], "text string, lang string"
    )
    assert LanguageModel.fit(docs).predict(docs).first().lang_pred == "a"
    assert LanguageModel.fit(docs.limit(0)).predict(docs).first().lang_pred == "und"


def test_model_round_trip_preserves_predictions(spark, model, tmp_path):
    texts = pa.array(
        [*EDGE_CASE_TEXTS, *[prose(99, 30, language) for language in SYLLABLES]]
    )
    for i, original in enumerate([model, LanguageModel((), np.zeros((0, DIMENSIONS)))]):
        original.write(spark, path := f"{tmp_path}/{i}.json")
        assert list(LanguageModel.read(spark, path).identify(texts)) == list(
            original.identify(texts)
        )
