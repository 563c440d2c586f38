"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample, using FTRL on several shards whose states are averaged after each epoch. A holdout split of
the sample is then used to calibrate the probabilities by temperature scaling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    RaggedArray,
    differs_from_previous,
    runs,
    slice_by_text_size,
)
from ledgerspark.llm.execution import (
    hash_bucket,
    column,
    materialize,
    use_small_batches,
)
from ledgerspark.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

# The odd number nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_CALIBRATION_FOLDS = 5
_BATCH_DOCUMENTS = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``sample_per_language`` caps the documents sampled for each language."""

    sample_per_language: int = 2000
    shards: int = 4
    epochs: int = 3
    optimizer: Ftrl = Ftrl()


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one ``weights`` row per language. Its size is independent of the corpus."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the logits, with one row per text and one column per language."""
        chunk_logits = [
            tf_idf(texts[chunk], self.idf).times(self.weights)
            for chunk in slice_by_text_size(texts)
        ]
        return np.concatenate([np.empty((0, len(self.languages))), *chunk_logits])


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams of each text in a slice, after lowercasing and space padding."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    code_points = RaggedArray.of_code_points(
        pc.binary_join_element_wise(" ", lowercased, " ", "")
    )
    row_prefixes = np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS
    prefixes = np.repeat(row_prefixes, code_points.lengths)
    keys = []
    hashes = np.zeros_like(code_points.values)
    for shift in range(min(MAX_NGRAM_LENGTH, len(prefixes))):
        num_ngrams = len(prefixes) - shift
        hashes = (
            hashes[:num_ngrams] + code_points.values[shift:] + 1
        ) * _HASH_MULTIPLIER
        packed_keys = prefixes[:num_ngrams] | hashes >> (32 - FEATURE_BITS)
        keys.append(packed_keys[prefixes[:num_ngrams] == prefixes[shift:]])
    keys = np.sort(np.concatenate(keys))
    starts, counts = runs(differs_from_previous(keys))
    keys = keys[starts]
    offsets = np.append(np.searchsorted(keys, row_prefixes), len(keys))
    return SparseRows(offsets, (keys % NUM_FEATURES).astype(np.intp), counts)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return each text's L2-normalized TF-IDF vector, using sublinear term frequency."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.features)
    norms = np.sqrt(np.add.reduceat(values**2, counts.offsets[:-1]))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def train(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate texts are sampled together and assigned to the same training or holdout split.
    """
    use_small_batches(labelled_docs.sparkSession)
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    )
    examples = valid_docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    lang_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    idf = _compute_idf(examples, sum(lang_counts.values()))
    state = np.zeros((2, len(lang_counts), NUM_FEATURES), np.float32)
    if not lang_counts:
        return LanguageModel([], idf, state[0])

    sample = materialize(
        _sample_per_label(examples, lang_counts, config.sample_per_language)
    )
    for epoch in range(config.epochs):
        state = _train_epoch(sample.where("NOT held_back"), state, idf, config, epoch)
    model = LanguageModel(list(lang_counts), idf, config.optimizer.weights(state))
    return replace(
        model, temperature=_calibrate_temperature(model, sample.where("held_back"))
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the whole text's most likely ``language`` and its probability, ``score``.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined

    @F.arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probs = softmax(model.logits(texts) / model.temperature)
        fields = pa.array(model.languages).take(probs.argmax(axis=1)), probs.max(axis=1)
        return pa.StructArray.from_arrays(fields, ["language", "score"])

    text = F.make_valid_utf8(text)
    return F.when(_has_letter(text), predict_language(text)).otherwise(undetermined)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _compute_idf(examples: DataFrame, num_docs: int) -> np.ndarray:
    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES, np.int64)
        for texts in (batch["text"] for batch in batches):
            for chunk in slice_by_text_size(texts):
                np.add.at(counts, ngram_counts(texts[chunk]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_in_partition, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), NUM_FEATURES
    )
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_label(
    examples: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per ``label`` and flag every fifth as ``held_back``."""
    label = F.array_position(F.lit(list(lang_counts)), F.col("lang")) - 1
    # Downsample by hash first so that each language is small enough to rank in a single task.
    sample_rates = F.lit([1.25 * limit / count for count in lang_counts.values()])
    sampled = examples.where(hash_bucket("text", 2**40) < sample_rates[label] * 2**40)
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    )
    ranked = (
        sampled.select(label.alias("label"), "text").distinct().withColumn("rank", rank)
    )
    is_holdout = (F.col("rank") % _CALIBRATION_FOLDS == 0).alias("held_back")
    return ranked.where(F.col("rank") <= limit).select("label", "text", is_holdout)


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    idf: np.ndarray,
    config: TrainingConfig,
    epoch: int,
) -> np.ndarray:
    """Train each shard for one epoch from ``state`` and return ``state`` plus the mean delta."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        local_state = state.copy()
        texts = column(shard, "text")
        labels = shard["label"].to_numpy()
        for start in range(0, len(shard), _BATCH_DOCUMENTS):
            batch = slice(start, start + _BATCH_DOCUMENTS)
            config.optimizer.update(
                local_state, tf_idf(texts[batch], idf), labels[batch]
            )
        delta = (local_state - state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    shuffled = examples.withColumn("draw", F.xxhash64("text", "label", F.lit(epoch)))
    shards = shuffled.withColumn("shard", hash_bucket("draw", config.shards)).groupBy(
        "shard"
    )
    deltas = shards.applyInArrow(train_shard, "cell long, change float")
    totals = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    new_state = state.copy()
    new_state.flat[totals["cell"].to_numpy()] += (
        totals["change"].to_numpy() / config.shards
    )
    return new_state


def _calibrate_temperature(model: LanguageModel, holdout: DataFrame) -> float:
    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(model.logits(texts).tolist(), pa.list_(pa.float64()))

    scored = holdout.select("label", compute_logits("text").alias("logits")).toArrow()
    logits = np.array(scored["logits"].to_pylist())
    return fit_temperature(logits, scored["label"].to_numpy())
