"""Test the language and toxicity classifiers on held-out, synthetic languages and insults."""

from __future__ import annotations

import random
from string import ascii_lowercase

import numpy as np
import pytest

from buyerscore.llm.documents import SampleLimits
from buyerscore.llm.language_id import identify_languages, train_language_model
from buyerscore.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key

SYLLABLES = {"aa": "ka ki ta na mo", "bb": "ak ik at an mo", "cc": "ля жи ну да ка"}
INSULTS = ["grumblor", "snarfwit", "Plonkle"]


def generate_language_text(language, num_words, rng):
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def generate_language_samples(seed, count, mislabelled=0.0):
    rng = random.Random(seed)
    for n in range(count):
        language, random_label = rng.choices(list(SYLLABLES), k=2)
        label = random_label if rng.random() < mislabelled else language
        yield n, generate_language_text(language, rng.randrange(3, 30), rng), label


def generate_toxicity_samples(seed, count):
    """Yield (doc_id, text, toxic sentence or None). Every fifth text has one toxic sentence."""
    rng = random.Random(seed)
    for n in range(count):
        sentences = [
            f"{generate_language_text('aa', 6, rng)}."
            for _ in range(rng.randrange(1, 12))
        ]
        toxic_sentence = (
            None
            if n % 5
            else f"😀 {generate_language_text('aa', 3, rng)}, {rng.choice(INSULTS)}!"
        )
        sentences.insert(rng.randrange(len(sentences) + 1), toxic_sentence or "\n")
        yield n, " ".join(sentences), toxic_sentence


def make_toxicity_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def language_model(spark):
    """Train a model on texts that each end in a random token, which adds uninformative n-grams."""
    rng = random.Random(0)
    rows = [
        (n, f"{text} {''.join(rng.choices(ascii_lowercase, k=6))}", language)
        for n, text, language in generate_language_samples("training", 300)
    ]
    return train_language_model(documents(spark, rows))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = list(generate_toxicity_samples("training", 400))
    labels = make_toxicity_labels(
        spark, [(n, int(toxic_sentence is not None)) for n, _, toxic_sentence in rows]
    )
    return train_toxicity_model(documents(spark, [row[:2] for row in rows]), labels)


def test_language_model_is_sparse_and_accurate_on_held_out_data(spark, language_model):
    rows = list(generate_language_samples("held out", 300))
    predictions = collect_by_key(
        identify_languages(documents(spark, [row[:2] for row in rows]), language_model)
    )
    assert (
        np.mean([predictions[n].lang_pred == language for n, _, language in rows])
        >= 0.99
    )
    num_observed_features = np.sum(language_model.idf < language_model.idf.max())
    assert len(language_model.features) < num_observed_features / 2


def test_confidence_matches_accuracy_under_label_noise(spark):
    model = train_language_model(
        documents(
            spark, list(generate_language_samples("noisy", 3000, mislabelled=0.3))
        )
    )
    rows = list(generate_language_samples("held out", 2000, mislabelled=0.3))
    predictions = collect_by_key(identify_languages(documents(spark, rows), model))
    accuracy = np.mean(
        [predictions[n].lang_pred == language for n, _, language in rows]
    )
    assert np.mean([row.score for row in predictions.values()]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_predictions_are_independent_of_partitioning(
    spark, language_model, toxicity_model
):
    docs = documents(
        spark, [row[:2] for row in generate_toxicity_samples("neighbours", 60)]
    )
    for predict, model in (identify_languages, language_model), (
        score_toxicity,
        toxicity_model,
    ):
        assert_same_rows(
            predict(docs.coalesce(1), model), predict(docs.repartition(7), model)
        )


def test_long_documents_are_not_truncated(spark, language_model, toxicity_model):
    rng = random.Random(0)
    text = (
        f"{generate_language_text('bb', 2000, rng)} "
        + f"{generate_language_text('aa', 20, rng)}. " * 5000
    )
    docs = documents(spark, [(1, text), (2, f"{text} snarfwit")])
    assert {
        row.lang_pred for row in identify_languages(docs, language_model).collect()
    } == {"aa"}
    scores = collect_by_key(score_toxicity(docs, toxicity_model))
    assert scores[1].score < 0.1 and scores[2].score > 0.9


def test_locates_toxic_sentences_from_document_level_labels(spark, toxicity_model):
    rows = list(generate_toxicity_samples("held out", 200))
    predictions = collect_by_key(
        score_toxicity(documents(spark, [row[:2] for row in rows]), toxicity_model)
    )
    for n, text, toxic_sentence in rows:
        assert (predictions[n].score >= 0.5) == (toxic_sentence is not None)
        assert [text[span.start : span.end] for span in predictions[n].sentences] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_generalizes_to_unseen_variants_without_flagging_a_single_variant(spark):
    suffixes = (a + b for a in ascii_lowercase for b in ascii_lowercase)

    def make_variants(count):
        return [f"zorglub{next(suffixes)}" for _ in range(count)]

    rng = random.Random(0)
    counts = [5] * 4 + [1] * 8 + [0] * 48
    texts = [
        ". ".join([generate_language_text("aa", 60, rng), *make_variants(count)])
        for count in counts
    ]
    labels = make_toxicity_labels(
        spark, [(n, int(count > 1)) for n, count in enumerate(counts)]
    )
    model = train_toxicity_model(documents(spark, list(enumerate(texts))), labels)

    unseen_texts = [
        ". ".join(make_variants(5)),
        " ".join(make_variants(3)),
        *make_variants(1),
        " ".join(make_variants(1) * 9),
    ]
    predictions = collect_by_key(
        score_toxicity(documents(spark, list(enumerate(unseen_texts))), model)
    )
    assert [predictions[n].score >= 0.5 for n in range(4)] == [True, True, False, False]


def test_sentence_scores_combine_by_noisy_or(spark, toxicity_model):
    docs = documents(spark, [(1, None), (2, "Grumblor! PLONKLE?")])
    predictions = collect_by_key(score_toxicity(docs, toxicity_model))
    p_first_clean, p_second_clean = (
        1 - sentence.score for sentence in predictions[2].sentences
    )
    assert 1 - predictions[2].score == pytest.approx(
        (1 - predictions[1].score) * p_first_clean * p_second_clean, rel=1e-4
    )


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = make_edge_case_rows() * 2 + [(None, "12 ³ 😀 _")]
    docs = with_conflicting_columns(documents(spark, rows))
    languages = identify_languages(docs, train_language_model(docs)).collect()
    assert {row.doc_id for row in languages if row.lang_pred == "und"} == {
        0,
        1,
        2,
        None,
    }
    assert {row.lang_pred for row in languages} <= {"en", "fr", "de", "und"}

    labels = make_toxicity_labels(
        spark, [(0, 1), (1, 0), (3, None), (4, 0), (7, 1), (None, 1), (99, 1)] * 2
    )
    scores = score_toxicity(docs, train_toxicity_model(docs, labels)).collect()
    assert len(languages) == len(scores) == len(rows)
    assert all(0 <= row.score <= 1 for row in languages + scores)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "text")])
    empty_language_model = train_language_model(empty_df)
    empty_toxicity_model = train_toxicity_model(
        empty_df, make_toxicity_labels(spark, [])
    )
    assert identify_languages(empty_df, empty_language_model).count() == 0
    assert score_toxicity(empty_df, empty_toxicity_model).count() == 0
    assert_same_rows(
        identify_languages(single_doc_df, empty_language_model), [(1, "und", 0.0)]
    )
    assert score_toxicity(single_doc_df, empty_toxicity_model).first().score < 0.5


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimits(7, 1000), 7), (SampleLimits(50, 45), 11)]
)
def test_sample_respects_row_and_size_limits(spark, bound, size):
    texts = documents(spark, [(n, f"t{n % 100:03}") for n in range(300)]).select("text")
    sample = bound.draw(texts).collect()
    assert len({row.text for row in sample}) == len(sample) == size
    assert_same_rows(bound.draw(texts.repartition(3)), sample)
