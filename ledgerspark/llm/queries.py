"""Ready-to-run jobs that apply each operator to a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import language_id, unigram
from ledgerspark.llm.corpus import deduplicate_by_id, select_texts
from ledgerspark.llm.jaccard_join import jaccard_components
from ledgerspark.llm.line_dedup import drop_duplicate_lines
from ledgerspark.llm.packing import pack_documents
from ledgerspark.llm.quality import evaluate_quality
from ledgerspark.llm.sharding import assign_shards
from ledgerspark.llm.substring_dedup import remove_duplicate_bytes
from ledgerspark.llm.tokenizing import resolve_tokenizer_path
from ledgerspark.llm.top_k import quantize, top_inner_products

BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""

NEAREST_EMBEDDINGS_SQL = """
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM quantized q JOIN quantized v ON q.vec_id <> v.vec_id AND len(q.vector) = len(v.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(read_table(spark, folder), width=4, threshold=0.85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's duplicate spans of 100+ bytes and hash the remaining bytes."""
    span_lengths = F.transform("spans", lambda span: span["stop"] - span["start"])
    return remove_duplicate_bytes(read_table(spark, folder), window=100).select(
        "doc_id",
        "n_bytes",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicate lines from each document's text."""
    return drop_duplicate_lines(read_table(spark, folder).select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with about 20% of documents ``held_out`` from training."""
    docs = deduplicate_by_id(read_table(spark, folder).select("doc_id", "text", "lang"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    prediction = language_id.identify_language(
        "text", language_id.train(docs.where(~held_out))
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored_df.selectExpr(
        "doc_id", "held_out", "found.language AS lang_pred", "found.score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and quality results for its language and source."""
    quality_df = evaluate_quality(read_table(spark, folder))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_measures = F.array_join("failed", ",").alias("failed_measures")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_measures
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of 16 shards whose document counts differ by at most one."""
    docs = deduplicate_by_id(read_table(spark, folder).select("doc_id", "text"))
    size_bytes = F.octet_length("text").cast("long") + 1
    manifest = select_texts(docs).select(
        "doc_id", size_bytes.alias("size"), F.crc32("text").alias("text_crc32")
    )
    return manifest.join(assign_shards(docs, shards=16), "doc_id").select(
        *manifest.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document chunk in packed 2,048-token sequences."""
    return build_training_pieces(read_table(spark, folder), tokenizers).drop("ids")


def build_training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 BPE tokens, with a checksum per chunk."""
    tokenizer_path = resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizers)
    packed_df = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT, capacity=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    pieces = unigram.read_pieces(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizers)
    )
    model = unigram.UnigramModel(pieces)
    docs = deduplicate_by_id(read_table(spark, folder).select("doc_id", "text"))
    return docs.withColumn("piece_ids", unigram.encode("text", model)).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        unigram.decode("piece_ids", model)
        .eqNullSafe(F.col("text"))
        .alias("round_trip"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64 steps."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)
