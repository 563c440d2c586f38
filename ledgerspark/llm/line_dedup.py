"""Fuzzy deduplication of lines across a corpus.

MinHash LSH over character shingles generates candidate pairs, which are then verified exactly.
Union-find groups the matches into connected components, and the first line of each is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.arrays import (
    GOLDEN_RATIO_64,
    differs_from_previous,
    mix64,
    slice_by_text_size,
)
from ledgerspark.llm.corpus import (
    WHITESPACE,
    apply_text_edits,
    let,
    deduplicate_by_id,
    select_texts,
)
from ledgerspark.llm.execution import (
    LookupTable,
    column,
    materialize,
    materialize_with_total,
)
from ledgerspark.llm.overlap import (
    as_fraction,
    jaccard_distances,
    find_similar_pairs,
    similarity_mask,
)
from ledgerspark.llm.regions import (
    MAX_REGION_WEIGHT,
    with_pivot_measure,
    split_by_region_size,
    compare_regions,
    explode_regions,
    members_by_region,
    assign_regions,
    tile_dense_regions,
)
from ledgerspark.llm.shingles import character_shingles, distinct
from ledgerspark.llm.sieve import KEY_ID_DTYPE, find_duplicate_keys
from ledgerspark.llm.union_find import UnionFind, connected_components
from ledgerspark.operators.frames import lookup_join

_EDGE_SCHEMA = "a long, b long"


@dataclass(frozen=True)
class LineMatcher:
    """Finds near-duplicate lines using MinHash LSH and exact verification.

    Lines match if their sets of ``width``-character shingles meet the Jaccard ``threshold``. The
    default bands give 99.8% recall at the threshold and 99.99% at a similarity of 0.85.
    """

    width: int = 7
    threshold: float = 0.8
    bands: int = 16
    band_rows: int = 5

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines of this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def band_keys(self, lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each band of each line's signature, along with the line's ``id``.

        Consecutive rows with the same id are exact duplicates and are hashed only once.
        """
        lines = lines.filter(differs_from_previous(lines["id"].to_numpy()))
        shingles, offsets = character_shingles(lines["text"], self.width, np.uint32)
        shingles ^= shingles >> 15
        seeds = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        multipliers = (mix64(seeds) | 1).astype(np.uint32)
        signatures = np.empty((len(multipliers), len(lines)), np.uint32)
        # An odd multiplier permutes the hashes. Multiplying in place keeps them in the CPU cache.
        for multiplier, min_hashes in zip(multipliers, signatures):
            shingles *= multiplier
            np.minimum.reduceat(shingles, offsets[:-1], out=min_hashes)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in signatures.reshape(self.band_rows, self.bands, -1):
            keys = mix64(keys * GOLDEN_RATIO_64 + row)
        return keys.ravel().view(np.int64), np.tile(lines["id"].to_numpy(), self.bands)

    def shingle_sets(self, lines: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each line."""
        chunks = (
            character_shingles(lines[chunk], self.width)
            for chunk in slice_by_text_size(lines)
        )
        return [shingles for chunk in chunks for shingles in distinct(chunk).split()]

    def reach_central_pivot(self, lines: pa.Array, pivots: pa.Array) -> pa.Array:
        """Return whether each line matches any pivot in the medoid pivot's connected component."""
        pivot_sets = self.shingle_sets(pivots)
        threshold = as_fraction(self.threshold)
        components = UnionFind(len(pivot_sets))
        components.union(
            *np.nonzero(similarity_mask(pivot_sets, pivot_sets, threshold))
        )
        medoid_root = components.roots[
            jaccard_distances(pivot_sets, pivot_sets).sum(axis=1).argmin()
        ]
        core_pivots = [
            pivot
            for pivot, root in zip(pivot_sets, components.roots)
            if root == medoid_root
        ]
        return pa.array(
            similarity_mask(core_pivots, self.shingle_sets(lines), threshold).any(
                axis=0
            )
        )

    def verified_links(self, regions: pa.Table) -> pa.Table:
        """Return the edges of a spanning forest over the verified matches in each region."""
        sets = self.shingle_sets(column(regions, "text"))
        ids = regions["id"].to_numpy()
        components = UnionFind(len(ids))
        threshold = as_fraction(self.threshold)
        for members in members_by_region(regions, sets):
            for left, right in find_similar_pairs(members, threshold):
                components.union(left, right)
        return pa.table({"a": ids, "b": ids[components.roots]}).filter(
            ids != ids[components.roots]
        )


def duplicate_lines(
    docs: DataFrame,
    matcher: LineMatcher = LineMatcher(),
    region_weight: int = MAX_REGION_WEIGHT,
) -> DataFrame:
    """Return each duplicate line (``doc_id``, ``line_no``) with its canonical line.

    The canonical line (``kept_doc_id``, ``kept_line_no``) is the first in its component, ordered by
    document and position. Lines are split on ``\\n``, numbered from 0 and trimmed before
    comparison. Exact duplicates are detected by a 64-bit hash. Blank lines are never duplicates,
    and a line shorter than a shingle matches only its exact duplicates. A null text has no lines.
    ``region_weight`` limits the characters per task and does not affect the result.
    """
    lines = _explode_lines(select_texts(deduplicate_by_id(docs)))
    locations, num_lines = materialize_with_total(lines.drop("text"))
    edges = _find_similar_lines(
        lines.select("id", "text"), num_lines, matcher, region_weight
    )
    roots = LookupTable(connected_components(edges).toDF("id", "root"), "id", 40)
    location = F.struct("doc_id", "line_no").alias("place")
    clustered = roots.join_to(locations, "left").select(
        F.nvl("root", "id").alias("id"), location
    )
    duplicate_clusters = (
        clustered.groupBy("id")
        .agg(F.min("place").alias("kept"), F.count("*").alias("lines"))
        .where("lines > 1")
    )
    return (
        lookup_join(clustered, duplicate_clusters, ["id"], "inner")
        .where("place != kept")
        .select("place.*", "kept.*")
        .toDF("doc_id", "line_no", "kept_doc_id", "kept_line_no")
    )


def drop_duplicate_lines(
    docs: DataFrame, matcher: LineMatcher = LineMatcher()
) -> DataFrame:
    """Remove the lines found by ``duplicate_lines`` from each document.

    A document whose lines are all removed is kept with an empty text. A null text stays null.
    """
    docs = deduplicate_by_id(docs)
    duplicates_by_doc = duplicate_lines(docs, matcher).groupBy("doc_id")
    return apply_text_edits(
        docs,
        duplicates_by_doc.agg(F.collect_list("line_no").alias("edits")),
        _remove_lines,
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    lines = texts.select("doc_id", F.posexplode_outer(trimmed).alias("line_no", "text"))
    return lines.where(F.col("text") != "").withColumn("id", F.xxhash64("text"))


def _find_similar_lines(
    lines: DataFrame, num_lines: int, matcher: LineMatcher, region_weight: int
) -> DataFrame:
    """Return edges between the ids of distinct lines that are near-duplicates."""
    lines = lines.withColumn("text", F.make_valid_utf8("text"))
    collisions = find_duplicate_keys(
        lines, matcher.band_keys, KEY_ID_DTYPE, num_lines * matcher.bands
    )
    regions = LookupTable(assign_regions(materialize(collisions)), "id", 32)
    candidates = regions.join_to(lines, "left_semi").distinct()
    members = explode_regions(
        materialize(candidates.join(regions.rows, "id")), F.length("text")
    )
    members, oversized = split_by_region_size(members, region_weight)
    if oversized is None:
        return compare_regions(members, matcher.verified_links, _EDGE_SCHEMA)

    # Core lines are already connected through a pivot, so they need no pairwise comparison.
    flagged = with_pivot_measure(
        oversized, "text", matcher.reach_central_pivot, "in_core", "boolean"
    )
    core_lines = flagged.where("in_core").select("region", F.col("id").alias("a"))
    star_edges = lookup_join(
        core_lines, core_lines.groupBy("region").agg(F.min("a").alias("b")), ["region"]
    )
    members = members.unionByName(tile_dense_regions(flagged, region_weight))
    return compare_regions(members, matcher.verified_links, _EDGE_SCHEMA).union(
        star_edges.select("a", "b")
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        line_numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining)
