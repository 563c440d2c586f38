"""End-to-end tests for the jobs and pipeline on sample data, injected defects and empty tables."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerspark.llm import queries
from ledgerspark.session import checkpoint, run_in_parallel
from tests.helpers import rows, values
from tests.llm import corpora
from tests.llm.corpora import mutate_text, generate_text

JOBS = [
    queries.near_duplicate_components,
    queries.repeated_passages,
    queries.unique_lines,
    queries.document_languages,
    queries.document_quality,
    queries.document_shards,
    queries.packed_sequences,
    queries.sentence_pieces,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(sample) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }


def run_all_jobs(spark, data_dir: str) -> dict:
    return dict(
        zip(
            JOBS,
            run_in_parallel(
                spark, (lambda j=j: rows(j(spark, data_dir)) for j in JOBS)
            ),
        )
    )


@pytest.fixture(scope="module")
def results(spark, sample) -> dict:
    return run_all_jobs(spark, sample)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.near_duplicate_components, queries.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["near duplicates", "nearest embeddings"],
)
def test_job_matches_reference_sql(results, sample, job, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = conn.sql(statement).fetchall()
    assert sorted(tuple(row.values()) for row in results[job]) == sorted(expected)


def test_repeated_passages(results, docs):
    masks = corpora.mark_repeated_bytes(
        {n: doc["text"] for n, doc in docs.items()}, 100
    )
    assert len(results[queries.repeated_passages]) == len(docs)
    for doc_id, *actual in map(dict.values, results[queries.repeated_passages]):
        mask = masks[doc_id]
        deduped_bytes = bytes(
            byte
            for byte, is_duplicate in zip(docs[doc_id]["text"].encode(), mask)
            if not is_duplicate
        )
        num_spans = (b"\0" + mask).count(b"\0\1")
        assert actual == [
            len(mask),
            sum(mask),
            num_spans,
            hashlib.sha256(deduped_bytes).hexdigest(),
        ]


def test_held_out_language_predictions_are_accurate_and_calibrated(results, docs):
    held_out = [row for row in results[queries.document_languages] if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        n for n in docs if zlib.crc32(b"%d" % n) % 5 == 0
    }
    accuracy = mean(row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out)
    assert accuracy > 0.97
    assert mean(row["score"] for row in held_out) == pytest.approx(accuracy, abs=0.04)


def test_adaptive_quality_rules_match_labels(results, sample):
    labels = {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    base_passed_rows = (
        row for row in results[queries.document_quality] if not row["base_failed"]
    )
    labelled_rows = [row for row in base_passed_rows if row["doc_id"] in labels]
    assert (
        mean(row["kept"] == labels[row["doc_id"]]["quality"] for row in labelled_rows)
        > 0.98
    )


def test_shards_are_balanced_and_slots_are_contiguous(results, docs):
    manifest = results[queries.document_shards]
    sizes = Counter(row["shard"] for row in manifest)
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assignments = sorted((row["shard"], row["slot"]) for row in manifest)
    assert assignments == [
        (shard, slot) for shard in range(16) for slot in range(sizes[shard])
    ]
    contents = {n: doc["text"].encode() for n, doc in docs.items()}
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in manifest} == {
        n: (len(data) + 1, zlib.crc32(data)) for n, data in contents.items()
    }


def test_all_documents_are_packed_and_tokenization_round_trips(results, docs):
    chunks = results[queries.packed_sequences]
    assert {row["doc_id"] for row in chunks} == docs.keys()
    assert sum(row["length"] for row in chunks) > 0.96 * 2048 * len(
        {r["sequence_id"] for r in chunks}
    )
    assert [row["round_trip"] for row in results[queries.sentence_pieces]] == [
        True
    ] * len(docs)


def test_empty_tables_give_empty_results(spark, sample, tmp_path):
    for name in ("documents.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}").empty_table(), tmp_path / name
        )
    assert list(run_all_jobs(spark, str(tmp_path)).values()) == [[]] * len(JOBS)


def test_each_stage_removes_injected_defects_and_preserves_clean_documents(spark):
    rng = random.Random(14)
    texts = {
        n: f"{generate_text(rng, 70)}\n{generate_text(rng, 70)}" for n in range(20)
    }
    unique_line, prefix, suffix = (generate_text(rng, 80).upper() for _ in range(3))
    rewrapped = "\n".join(
        " ".join(texts[2].split()[i : i + 20]) for i in range(0, 140, 20)
    )
    texts |= {
        20: None,
        21: generate_text(rng, 80).replace(" ", "### "),
        22: texts[0],
        23: f"{unique_line}\n{mutate_text(rng, texts[1].splitlines()[0], 1)}",
        24: mutate_text(rng, rewrapped, 1),
        25: prefix + texts[3][:350] + suffix,
    }
    docs = corpora.documents(spark, texts, lang=["xx"] * 26, source=[None] * 26)
    docs = corpora.make_dirty_documents(
        docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    expected_changes = [
        {21: None},
        {22: None, 23: unique_line},
        {24: None},
        {25: prefix + suffix},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        texts = {n: text for n, text in (texts | changes).items() if text}
        input_dtypes = docs.dtypes
        docs = checkpoint(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        assert values(docs, "doc_id", "text", "n_chars") == [
            (n, t, len(t)) for n, t in texts.items()
        ]
