"""Exact Jaccard self-join of documents on word shingles, implemented as a metric-space join.

Documents are partitioned into Voronoi regions around pivots. Those near a boundary are replicated
using windows derived from the triangle inequality, and regions are split recursively until they
can be joined exactly (see ``voronoi``).

Pivots cannot separate unrelated documents, which are all at distance 1 from each other. The initial
regions therefore come from two lossless filters:

1. A document cannot have a match if too many of its shingles are unique to it.
2. If shingles are hashed into more buckets than two matching documents can differ in, at least one
   bucket is identical in both. Documents that share such a bucket start in the same region.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slice_by_text_size,
)
from ledgerspark.llm.corpus import deduplicate_by_id, select_texts, without
from ledgerspark.llm.execution import (
    LookupTable,
    column,
    materialize,
    materialize_with_total,
    total,
)
from ledgerspark.llm.overlap import as_fraction
from ledgerspark.llm.regions import (
    MAX_REGION_WEIGHT,
    compare_regions,
    explode_regions,
    members_by_region,
    assign_regions,
)
from ledgerspark.llm.shingles import word_shingle_sets
from ledgerspark.llm.sieve import KEY_ID_DTYPE, find_duplicate_keys
from ledgerspark.llm.union_find import UnionFind, connected_components
from ledgerspark.llm.voronoi import join_region, split_regions, unpack_sets
from ledgerspark.operators.frames import lookup_join

_BYTES_PER_WORD = 5


def jaccard_components(
    df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_weight: int = MAX_REGION_WEIGHT,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``n_links`` (the number of other documents it matches directly).

    ASCII letters are lowercased. A text shorter than ``width`` words forms a single shingle. Null
    or blank text has no shingles and matches nothing. Identical sets are deduplicated before the
    join, and pairs are counted within each task rather than materialized as rows. Shingles are
    compared by their 64-bit hashes. ``max_weight`` limits the number of shingles per task and does
    not affect the result.
    """
    similarity = as_fraction(threshold)
    sets_df = materialize(
        _build_shingle_sets(select_texts(deduplicate_by_id(df)), width, similarity)
    )
    distinct_df, num_shingles = materialize_with_total(
        sets_df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
        ),
        F.length("shingles") / 8,
    )
    matches_df = materialize(
        _similarity_join(
            distinct_df.drop("digest"), int(num_shingles), similarity, max_weight
        )
    )
    link_counts_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
    edges_df = matches_df.where("id != root").select(
        F.col("id").alias("a"), F.col("root").alias("b")
    )
    components_df = (
        distinct_df.drop("shingles")
        .join(link_counts_df, "id", "left")
        .join(connected_components(edges_df).toDF("id", "component"), "id", "left")
    )
    singletons_df = sets_df.where("digest IS NULL").withColumns(
        {"component_id": F.col("doc_id"), "n_links": F.lit(0).cast("long")}
    )
    joined_df = lookup_join(sets_df, components_df, ["digest"], "inner").withColumns(
        {
            "component_id": F.nvl("component", "id"),
            "n_links": F.zeroifnull("links") + F.col("copies") - 1,
        }
    )
    output_cols = ["doc_id", "n_shingles", "component_id", "n_links"]
    return singletons_df.select(output_cols).unionByName(joined_df.select(output_cols))


def drop_near_duplicates(
    df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each component (see ``jaccard_components``)."""
    df = deduplicate_by_id(df)
    return without(
        df, jaccard_components(df, width, threshold).where("doc_id != component_id")
    )


def _build_shingle_sets(
    texts_df: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Compute ``n_shingles`` per document, plus ``shingles`` and ``digest`` for join candidates.

    Matching documents share at least a ``similarity`` fraction of each one's shingles. To rule a
    document out, it is enough to probe a fixed range covering somewhat more than ``1 - similarity``
    of the hash space. Documents remain candidates if the probe is inconclusive.
    """
    probe_fraction = min(1, (1 - similarity) * Fraction(3, 2) + Fraction(1, 40))
    max_hash = np.uint64(probe_fraction * (2**64 - 1) // 1)

    def extract_probe_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sets = word_shingle_sets(batch["text"], width)
        probed = sets.where(sets.values <= max_hash)
        return probed.values.view(np.int64), batch["doc_id"].to_numpy()[probed.owners]

    def build_candidate_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[span] for b in batches for span in slice_by_text_size(b["text"])
        ):
            sets = word_shingle_sets(batch["text"], width)
            unshared = (
                sets.where(sets.values <= max_hash).lengths - batch["shared"].to_numpy()
            )
            sizes = sets.lengths
            can_match = (
                sizes - unshared
            ) * similarity.denominator >= sizes * similarity.numerator
            candidate_sets = sets.where(np.repeat(can_match, sizes)).to_binaries()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "shingles": candidate_sets,
                }
            )

    expected_keys = (
        total(texts_df, F.octet_length("text")) / _BYTES_PER_WORD * probe_fraction
    )
    shared_df = find_duplicate_keys(
        texts_df, extract_probe_keys, KEY_ID_DTYPE, expected_keys
    )
    shared_counts = LookupTable(
        shared_df.groupBy("id").count().toDF("doc_id", "shared"), "doc_id", 40
    )
    sets_df = (
        shared_counts.join_to(texts_df, "left")
        .fillna({"shared": 0})
        .mapInArrow(
            build_candidate_sets, "doc_id long, n_shingles long, shingles binary"
        )
    )
    return sets_df.withColumn(
        "digest", F.when(F.length("shingles") > 0, F.unhex(F.md5("shingles")))
    )


def _similarity_join(
    sets_df: DataFrame, num_shingles: int, similarity: Fraction, max_weight: int
) -> DataFrame:
    """Return each distinct set's link count and local component root, per region."""
    signature_fn = partial(part_signatures, similarity=similarity)
    signatures_df = find_duplicate_keys(
        sets_df.select("id", F.col("shingles").alias("text")),
        signature_fn,
        KEY_ID_DTYPE,
        expected=num_shingles * (2 / similarity - 2),
    )
    regions = LookupTable(
        assign_regions(materialize(signatures_df)), "id", 64 + 8 * F.size("regions")
    )
    members_df = explode_regions(
        regions.join_to(sets_df, "inner"), F.length("shingles") / 8
    )
    members_df, cores_df = split_regions(members_df, similarity, max_weight)
    compare_fn = partial(_link_regions, similarity=similarity)
    links_df = compare_regions(members_df, compare_fn, "id long, root long, links long")
    return links_df.unionByName(_link_cores(cores_df.select("region", "id", "copies")))


def _link_cores(df: DataFrame) -> DataFrame:
    """Return link counts and roots for cores, which are cliques where all members match."""
    totals_df = df.groupBy("region").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    return lookup_join(df, totals_df, ["region"]).selectExpr(
        "id", "root", "size - copies AS links"
    )


def part_signatures(
    batch: pa.RecordBatch, similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Split each set into buckets and hash them so that similar sets share a signature.

    A set of n shingles differs from a match in at most ``n / similarity - n`` shingles, and so in
    at most that many buckets. With buckets in one global order, largest first, a prefix one longer
    than that bound contains the first bucket common to both sets. The bucket count depends on the
    smaller set's size class, so each set also emits signatures for the lower size classes that its
    matches may fall into.
    """
    sets = unpack_sets(batch["text"])
    sizes = np.array([len(shingles) for shingles in sets])
    numerator, denominator = similarity.as_integer_ratio()
    min_class = np.frexp(-(-sizes * numerator // denominator))[1]
    max_class = np.frexp(sizes)[1]
    entry_to_set = np.repeat(np.arange(len(sets)), max_class - min_class + 1)
    size_classes = concat_ranges(min_class, max_class - min_class + 1)

    bucket_counts = (
        3 * 2**size_classes * (denominator - numerator) // (2 * numerator) + 1
    )
    shingles = np.concatenate([sets[set_index] for set_index in entry_to_set])
    shingle_to_entry = np.repeat(np.arange(len(entry_to_set)), sizes[entry_to_set])
    bucket_ids = lengths_to_offsets(bucket_counts)[shingle_to_entry]
    bucket_ids += (shingles >> 32).view(np.int64) * bucket_counts[
        shingle_to_entry
    ] >> 32
    local_indices = concat_ranges(0, bucket_counts)
    seeds = local_indices * 64 + np.repeat(size_classes, bucket_counts)
    hashes = mix64(seeds.view(np.uint64) * GOLDEN_RATIO_64)
    np.add.at(hashes, bucket_ids, shingles)

    bucket_to_entry = np.repeat(np.arange(len(entry_to_set)), bucket_counts)
    order = np.lexsort(
        [-np.bincount(bucket_ids, minlength=len(hashes)), bucket_to_entry]
    )
    max_differences = sizes[entry_to_set] * (denominator - numerator) // numerator
    prefix_buckets = order[local_indices <= max_differences[bucket_to_entry]]
    ids = batch["id"].to_numpy()[entry_to_set[bucket_to_entry[prefix_buckets]]]
    return mix64(hashes[prefix_buckets]).view(np.int64), ids


def _link_regions(table: pa.Table, similarity: Fraction) -> pa.Table:
    ids = table["id"].to_numpy()
    copies = table["copies"].to_numpy()
    union_find = UnionFind(len(ids))
    links = np.zeros(len(ids), np.int64)
    for members in members_by_region(table, unpack_sets(column(table, "shingles"))):
        for left, right in join_region(members, similarity):
            union_find.union(left, right)
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
    return pa.table({"id": ids, "root": ids[union_find.roots], "links": links}).filter(
        links > 0
    )
