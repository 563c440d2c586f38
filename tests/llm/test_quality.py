"""Tests for text counts and quantile sketches against exact results, and adaptive thresholds."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import quality, sketches
from tests.helpers import get_executed_plan, values
from tests.llm import corpora
from tests.llm.corpora import WORD_PATTERN, documents, generate_text


def reference_quality_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(lines),
        len(words) < 10 or 100 * num_repeated_words > 20 * len(words),
    )


def test_counts_match_reference_and_use_no_python_udfs(spark):
    rng = random.Random(8)
    fragments = ["a ", "a ", "b ", "A\n", "🙂#\t", "\n", "\r\n", "<\xa0> ", "\x0b"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)
    ]
    boundary_text = f"1 2 3 4 5 {generate_text(rng, 40)} 1 2 3 4 5"
    texts = dict(
        enumerate(
            [
                *random_texts,
                *corpora.EDGE_CASE_TEXTS,
                boundary_text,
                generate_text(rng, 50_000) * 2,
            ]
        )
    )
    nulls = [None] * len(texts)
    counts_df = quality.compute_text_counts(
        documents(spark, texts, lang=nulls, source=nulls)
    )
    assert values(counts_df.drop("lang", "source")) == [
        (n, *reference_quality_counts(t)) for n, t in texts.items()
    ]
    assert "Python" not in get_executed_plan(counts_df)


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    numbers_df = spark.range(10_000).selectExpr(
        "'all' AS name", "id % 7 AS batch", "id * id / 50 AS x"
    )
    merged_df = sketches.merge(
        sketches.build_sketches(numbers_df, ["name", "batch"], "x"), ["name"]
    )
    assert values(merged_df) == values(
        sketches.build_sketches(numbers_df, ["name"], "x")
    )
    ((_, count, *quantiles),) = values(
        sketches.estimate_quantiles(merged_df, ["name"], {"a": 0, "b": 0.5, "c": 1})
    )
    assert count == 10_000
    assert quantiles == pytest.approx(
        [0, 4999**2 / 50, 9999**2 / 50], rel=sketches.RELATIVE_ACCURACY
    )


def test_outlier_thresholds_adapt_to_each_group(spark):
    rng = random.Random(9)

    def generate_code():
        return generate_text(rng, 60).replace(" ", "$ ")

    def generate_long_words():
        return " ".join(3 * word for word in corpora.words(rng, 60))

    baseline = [
        (generate_text(rng, 60), "en", source, []) for source in ["news", None] * 150
    ]
    baseline += [(generate_code(), "en", "code", []) for _ in range(60)]
    baseline += [(generate_long_words(), "de", "news", []) for _ in range(60)]
    cases = [
        (generate_code(), "en", "news", ["symbols"]),
        (generate_code(), "en", None, ["symbols"]),
        (generate_code(), "en", "tiny source", ["symbols"]),
        (generate_code(), None, None, ["symbols"]),
        (generate_long_words(), "en", "news", ["word_length"]),
        (generate_long_words(), "de", "tiny source", []),
        (generate_text(rng, 60), "de", "news", ["word_length"]),
        (generate_text(rng, 60) + " & co", "en", "news", []),
        (
            "\n".join(generate_text(rng, 9) + "\nMenu\nHome" for _ in range(9)),
            "en",
            "news",
            ["duplicate_lines"],
        ),
    ]
    texts, languages, sources, failures = zip(
        *baseline, *cases, (None, "xx", "news", [])
    )
    docs = corpora.make_dirty_documents(
        documents(spark, dict(enumerate(texts)), lang=languages, source=sources)
    )
    expected = [
        (n, bool(texts[n]) and not failed, failed) for n, failed in enumerate(failures)
    ]
    assert (
        values(quality.evaluate_quality(docs), "doc_id", "kept", "failed") == expected
    )

    filtered_df = quality.drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df.where(F.col("kept") == "extra"), "doc_id") == [
        (n,) for n, passed, _ in expected if passed
    ]
