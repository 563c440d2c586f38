"""Synthetic corpora and single-process reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "\x00",
    "Ünï ünï\xa0日本語 🙂\r\n",
    "a" * 3000,
    "ab " * 900,
]
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "key",
    "count",
    "edits",
    "kept",
    "shard",
    "_row",
    "_key_hash",
    "a.b",
]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijkléß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced."""
    tokens = text.split(" ")
    for replacement in words(rng, num_edits):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None], **columns: list
) -> DataFrame:
    table = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
    }
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(table)).repartition(3)


def make_dirty_documents(docs: DataFrame) -> DataFrame:
    """Add conflicting columns, duplicate rows, and null-text and null-id copies to be ignored."""
    null_text_df = docs.withColumn("text", F.lit(None).cast("string"))
    null_id_df = docs.withColumn("doc_id", F.lit(None).cast("long"))
    combined_df = docs.union(docs).union(null_text_df).union(null_id_df)
    return combined_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def assign_random_ids(
    texts: Iterable[str | None], rng: random.Random
) -> dict[int, str | None]:
    """Key the texts by random ids, including negative ids and ids wider than 32 bits."""
    texts = list(texts)
    return dict(
        zip((n * 2**31 for n in rng.sample(range(-50, 5000), len(texts))), texts)
    )


def find_jaccard_pairs(sets: Mapping[Hashable, set], threshold: str) -> list[tuple]:
    min_similarity = Fraction(threshold)
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= min_similarity * len(sets[a] | sets[b])
    ]


def build_component_lookup(edges: Iterable[tuple]) -> Callable:
    """Return a function mapping each node to the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def get_word_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(1, len(tokens) - width + 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def mark_repeated_bytes(
    texts: Mapping[int, str | None], window: int
) -> dict[int, bytearray]:
    """Return a mask per text, with 1 for every byte covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        masks[doc_id] = mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
    return masks
