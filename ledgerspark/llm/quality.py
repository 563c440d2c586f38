"""Quality filters with adaptive thresholds per language and source, run entirely in the JVM.

Typical values vary: German has longer words than English, and source code has more symbols than
prose. Each metric therefore gets a quantile sketch per language and source, and a document is
rejected if it falls far outside its group's interquartile range (IQR). Unlike a fixed percentile
cutoff, this rejects nothing from a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import sketches
from ledgerspark.llm.corpus import WORD_PATTERN, let, deduplicate_by_id, without
from ledgerspark.llm.execution import LookupTable, materialize
from ledgerspark.operators.frames import lookup_join

REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityMetric:
    """A ratio of two counts with an upper threshold and, if ``two_sided``, a lower threshold.

    ``least_spread`` is a floor on the IQR. Without it, a group in which most documents have no
    symbols would reject every document that has one.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


@dataclass(frozen=True)
class QualityRules:
    """Outlier rules with thresholds ``reach`` times the IQR beyond the quartiles (Tukey's fences).

    A source with fewer than ``least_documents`` in a language falls back to the language-level
    quartiles. A language below that minimum falls back to the corpus-level quartiles.
    """

    measures: Sequence[QualityMetric] = (
        QualityMetric(
            "word_length", "word_chars", "n_words", least_spread=0.75, two_sided=True
        ),
        QualityMetric("symbols", "n_symbols", "n_words", least_spread=0.04),
        QualityMetric("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.12),
    )
    reach: float = 3.0
    least_documents: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``compute_text_counts`` output with the ``failed`` metrics and a ``kept`` flag.

    ``docs`` must also have ``lang`` and ``source``, where null is treated as a regular value.
    Documents that fail the base rules are rejected and excluded from the threshold computation.
    Thresholds are inclusive.
    """
    counts = materialize(compute_text_counts(deduplicate_by_id(docs)))
    thresholds = compute_thresholds(build_metric_sketches(counts, rules), rules)
    bounds_by_metric = F.map_from_entries(
        F.collect_list(F.struct("measure", F.struct("low", "high")))
    )
    group_key = _null_safe_key("lang", "source")
    threshold_lookup = LookupTable(
        thresholds.groupBy(group_key.alias("group")).agg(
            bounds_by_metric.alias("limits")
        ),
        "group",
        F.octet_length("group") + 128 * len(rules.measures),
    )
    joined = threshold_lookup.join_to(counts.withColumn("group", group_key), "left")

    def name_if_failed(metric: QualityMetric) -> Column:
        bounds = F.col("limits")[metric.name]
        return F.when(~metric.value.between(bounds["low"], bounds["high"]), metric.name)

    failed_metrics = F.array_compact(F.array(*map(name_if_failed, rules.measures)))
    passed = ~F.col("base_failed") & (F.size(failed_metrics) == 0)
    return joined.select(
        *counts.columns, passed.alias("kept"), failed_metrics.alias("failed")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``."""
    docs = deduplicate_by_id(docs)
    return without(docs, evaluate_quality(docs, rules).where("NOT kept"))


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules (all 0 for a null text) and evaluate the base rules.

    Words are split on ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts
    lines equal to an earlier one. ``n_repeat_words`` counts words covered by a repeated 5-gram.
    ``base_failed`` flags texts that are too short or too repetitive, regardless of language.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    word_stats = let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )
    line_stats = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        lambda lines: F.struct(
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        ),
    )
    key_cols = ["doc_id", "lang", "source"]
    symbol_count = F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols")
    nested_counts = docs.select(
        *key_cols, symbol_count, word_stats.alias("words"), line_stats.alias("lines")
    )
    count_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
    ]
    counts = nested_counts.select(*key_cols, "n_symbols", "words.*", "lines.*").select(
        *key_cols, *(F.col(name).cast("long") for name in count_cols)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_metric_sketches(
    counts: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per ``lang``, ``source`` and ``measure``. Batch outputs can be unioned."""
    metric_values = (
        F.struct(F.lit(m.name).alias("measure"), m.value.alias("value"))
        for m in rules.measures
    )
    metrics = counts.where("NOT base_failed").select(
        "lang", "source", F.inline(F.array(*metric_values))
    )
    return sketches.build_sketches(metrics, ["lang", "source", "measure"], "value")


def compute_thresholds(
    source_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``low`` and ``high`` thresholds per language, source and metric from the sketches."""
    source_sketches = materialize(source_sketches)

    def estimate_quartiles(output_col: str, *group_cols: str) -> DataFrame:
        key_cols = [*group_cols, "measure"]
        estimates = sketches.estimate_quantiles(
            sketches.merge(source_sketches, key_cols),
            key_cols,
            {"q1": 0.25, "q3": 0.75},
        )
        has_enough_docs = F.col("n") >= (rules.least_documents if group_cols else 0)
        return estimates.select(
            *key_cols, F.when(has_enough_docs, F.struct("q1", "q3")).alias(output_col)
        )

    level_quartiles = estimate_quartiles("of_source", "lang", "source")
    for output_col, group_cols in (("of_language", ["lang"]), ("of_corpus", [])):
        join_key = _null_safe_key(*group_cols, "measure")
        fallback = estimate_quartiles(output_col, *group_cols).select(
            join_key.alias("key"), output_col
        )
        level_quartiles = lookup_join(
            level_quartiles.withColumn("key", join_key), fallback, ["key"]
        )

    quartiles = F.coalesce("of_source", "of_language", "of_corpus")
    min_iqrs = F.create_map(
        *(F.lit(x) for m in rules.measures for x in (m.name, m.least_spread))
    )
    margin = rules.reach * F.greatest(
        quartiles["q3"] - quartiles["q1"], min_iqrs[F.col("measure")]
    )
    is_two_sided = F.col("measure").isin(
        [m.name for m in rules.measures if m.two_sided]
    )
    lower_bound = F.when(is_two_sided, quartiles["q1"] - margin).otherwise(0.0)
    return level_quartiles.select(
        "lang",
        "source",
        "measure",
        lower_bound.alias("low"),
        (quartiles["q3"] + margin).alias("high"),
    )


def _null_safe_key(*columns: str) -> Column:
    return F.to_json(F.struct(*columns))


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["phrase"].isin(
                *(F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        span_lengths = F.transform(
            repeat_starts,
            lambda pos, index: F.least(
                F.get(repeat_starts, index + 1) - pos, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, pos: F.struct(ngram.alias("phrase"), pos.alias("start")),
        )
        repeat_starts = let(F.sort_array(indexed_ngrams), find_repeat_starts)
        has_repeats = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(has_repeats, let(repeat_starts, count_covered_words)).otherwise(0)

    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams, count_from_ngrams)
    ).otherwise(0)
