"""Tests for language identification on synthetic languages, and for its FTRL optimizer."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import language_id
from ledgerspark.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from tests.helpers import evaluate_expression
from tests.llm import corpora

SYLLABLES = {
    "aa": "ta ka ri no mu",
    "bb": "sch ein ung ta er",
    "cc": "ción ía ri que é",
}


def generate_sentence(rng: random.Random, language: str, num_words: int = 12) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    languages = ["aa"] * 200 + ["bb"] * 60 + ["cc"] * 40
    texts = [
        *(generate_sentence(rng, language) for language in languages),
        None,
        "123",
        "unlabelled",
    ]
    docs = corpora.documents(
        spark, dict(enumerate(texts)), lang=[*languages, "dd", "dd", None]
    )
    return language_id.train(
        corpora.make_dirty_documents(docs),
        language_id.TrainingConfig(sample_per_language=80),
    )


def test_identifies_unseen_texts_of_any_length_and_case(spark, model):
    rng = random.Random(6)
    languages = list(SYLLABLES) * 40
    texts = [generate_sentence(rng, language).upper() for language in languages]
    texts.append(
        f"{generate_sentence(rng, 'aa', 50)} {generate_sentence(rng, 'cc', 100_000)}"
    )
    predictions = evaluate_expression(
        spark, lambda text: language_id.identify_language(text, model), texts
    )
    assert [row["language"] for row in predictions] == [*languages, "cc"]
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_text_without_letters_is_undetermined(spark, model):
    predictions = evaluate_expression(
        spark,
        lambda text: language_id.identify_language(text, model),
        [None, "", "12 ?🙂"],
    )
    assert predictions == [{"language": "und", "score": 0}] * 3
    assert model.languages == list(SYLLABLES)


@pytest.mark.parametrize(
    ("texts", "expected"), [({}, ("und", 0)), ({1: "only"}, ("aa", 1))]
)
def test_trains_on_empty_or_single_document_corpus(spark, texts, expected):
    trained_model = language_id.train(
        corpora.documents(spark, texts, lang=["aa"] * len(texts))
    )
    (prediction,) = evaluate_expression(
        spark, lambda text: language_id.identify_language(text, trained_model), ["word"]
    )
    assert tuple(prediction.values()) == expected


def test_ngrams_are_counted_within_each_text():
    texts = ["Abab É", "", "abab"]
    counts = language_id.ngram_counts(pa.array(texts))
    for text, start, stop in zip(texts, counts.offsets, counts.offsets[1:]):
        padded = f" {text.lower()} "
        ngrams = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts.values[start:stop]) == sorted(ngrams.values())


def test_elastic_net_gives_uninformative_feature_zero_weight():
    examples = SparseRows(np.array([0, 2, 4]), np.array([0, 2, 1, 2]), np.ones(4))
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 2, 4))
    optimizer.update(state, examples, np.array([0, 1]))
    assert optimizer.weights(state) == pytest.approx(
        np.array([[0.2, -0.2, 0, 0], [-0.2, 0.2, 0, 0]])
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(7)
    logits = rng.normal(size=(20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
