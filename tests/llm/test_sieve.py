"""Tests for duplicate key detection against exact key counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from ledgerspark.llm.arrays import GOLDEN_RATIO_64
from ledgerspark.llm.sieve import BUCKET_RECORDS, KEY_ID_DTYPE, find_duplicate_keys
from tests.helpers import values
from tests.llm.corpora import documents


def test_finds_duplicates_with_hot_keys_and_sort_key_collisions(spark):
    def parse_keys(batch):
        key_lists = [list(map(int, text.split())) for text in batch["text"].to_pylist()]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, key_lists)))
        return np.array([key for keys in key_lists for key in keys], np.int64), doc_ids

    # Build keys whose hashes differ only in the bits the sort overwrites with positions.
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    colliding_keys = (np.arange(200, dtype=np.uint64) * inverse).view(np.int64).tolist()
    rng = random.Random(6)
    keys_by_doc = {
        n: {-7, rng.choice(colliding_keys), rng.randrange(600)} if n % 9 else set()
        for n in range(400)
    }
    texts = {doc_id: " ".join(map(str, keys)) for doc_id, keys in keys_by_doc.items()}
    counts = Counter(key for keys in keys_by_doc.values() for key in keys)

    duplicates_df = find_duplicate_keys(
        documents(spark, texts), parse_keys, KEY_ID_DTYPE, 300 * BUCKET_RECORDS
    )
    assert values(duplicates_df) == sorted(
        (key, doc_id)
        for doc_id, keys in keys_by_doc.items()
        for key in keys
        if counts[key] > 1
    )
