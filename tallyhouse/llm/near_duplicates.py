"""Near-duplicate document clustering using BagMinHash LSH and exact weighted Jaccard verification.

1. Identical texts are deduplicated into one node, so exact duplicates add no cost to later steps.
2. Nodes whose signatures match in a band share an LSH bucket.
3. Each node is verified against the pivot (most central node) of each of its buckets. This links a near-duplicate
   group of any size with a few comparisons per member, without enumerating all pairs in a bucket.
4. A bucket whose non-pivot members still span multiple clusters may contain more matches. Its members go through an
   exact prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), which pairs
   only texts from different clusters that share one of their rarest shingles. Texts that only have a passage or a
   template in common are filtered out here, so bucket sizes do not need a cap.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    byte_lengths,
    pack_lists,
    iter_chunk_slices,
    splitmix64,
)
from tallyhouse.llm.bag_minhash import (
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from tallyhouse.llm.columns import (
    to_python_safe_text,
    get_unused_column_names,
    text_digest,
)
from tallyhouse.llm.sieve import bloom_filter_condition
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookup import lookup
from tallyhouse.storage.scratch import materialize, materialized

_TEXT_BYTES_PER_CHUNK = 2**19
# Prevents floating-point error from filtering out a pair exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their word shingles is at least ``threshold``. LSH misses
    a pair that differs in every band, which happens with probability ``(1 - similarity ** band_width) ** bands``.
    With the defaults, that is 6 in 100,000 at the threshold and under 1 in a million at 0.85 or above.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_width) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts at least 1"
            )


def find_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's minimum id (``class_id``) and row count (``class_size``).

    A cluster is a connected component of matching texts. Full texts are compared, ignoring case and whitespace
    type. A text shorter than a shingle matches only texts with the same words, and null, empty and blank texts
    form one cluster. Rows with null or duplicate ids are clustered by text like any other row; a cluster with only
    null ids has a null ``class_id``. The threshold is inclusive. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    hashed_docs, nodes = _cluster_documents(documents, similarity)
    clusters = nodes.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    labels = lookup(nodes.select("digest", "root"), clusters, "root", "inner")
    return lookup(hashed_docs.select("doc_id", "digest"), labels, "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`find_duplicate_clusters`.

    The row with the lowest ``doc_id`` is kept, with nulls last. Ties on both id and text are broken arbitrarily.
    Most rows in singleton clusters pass through without a shuffle.
    """
    hashed_docs, nodes = _cluster_documents(documents, similarity)
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    clusters = materialize(
        nodes.groupBy("root").agg(
            canonical.alias("first"), F.sum("copies").alias("size")
        )
    )
    duplicate_digests = lookup(
        nodes, clusters.filter("size > 1"), "root", "left_semi"
    ).select("digest")
    with materialized(
        lookup(hashed_docs, duplicate_digests, "digest", "left_semi").select("doc_id")
    ) as duplicate_ids:
        maybe_duplicate = bloom_filter_condition(duplicate_ids)

    (key_col,) = get_unused_column_names(documents, "address")
    canonical_keys = (
        clusters.select("first.*")
        .filter(maybe_duplicate)
        .select(_row_key(F.col("digest")).alias(key_col))
    )
    canonical_docs = _fetch_documents(
        documents.filter(maybe_duplicate), materialize(canonical_keys), key_col
    ).drop(key_col)
    return documents.filter(~maybe_duplicate).union(canonical_docs)


def band_keys(
    text: Column | str, similarity: SimilarityConfig = SimilarityConfig()
) -> Column:
    """Return an array of 64-bit LSH bucket keys, one per band of the text's signature."""
    bands = similarity.bands
    num_hashes = similarity.bands * similarity.band_width

    def hash_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Short texts need as many sample points as long ones, so add a fixed cost per row.
            for chunk in iter_chunk_slices(
                byte_lengths(texts) + 8 * num_hashes, _TEXT_BYTES_PER_CHUNK
            ):
                signatures = compute_signatures(
                    build_shingle_bags(texts[chunk], similarity.shingle_words),
                    num_hashes,
                    similarity.seed,
                )
                keys = np.arange(bands, dtype=np.uint64)
                for offset in range(similarity.band_width):
                    keys = (
                        splitmix64(keys)
                        ^ signatures[:, offset :: similarity.band_width]
                    )
                yield pack_lists(
                    np.arange(len(keys) + 1) * bands,
                    splitmix64(keys).view(np.int64).ravel(),
                )

    return F.arrow_udf(hash_bands, "array<long>")(to_python_safe_text(text))


def shingle_similarity(
    left: Column | str, right: Column | str, shingle_words: int = 5
) -> Column:
    """Compute the exact weighted Jaccard similarity of two texts."""

    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        scores = np.empty(len(left_texts))
        for chunk in iter_chunk_slices(
            byte_lengths(left_texts) + byte_lengths(right_texts), _TEXT_BYTES_PER_CHUNK
        ):
            scores[chunk] = weighted_jaccard(
                *(
                    build_shingle_bags(texts[chunk], shingle_words)
                    for texts in (left_texts, right_texts)
                )
            )
        return pa.array(scores)

    return F.arrow_udf(compute_jaccard, "double")(
        to_python_safe_text(left), to_python_safe_text(right)
    )


def _row_key(digest: Column) -> Column:
    """Build a row's join key. The id avoids skew from duplicate texts, and the struct makes the join null-safe."""
    return F.struct("doc_id", digest.alias("digest"))


def _fetch_documents(
    documents: DataFrame, row_keys: DataFrame, address: str
) -> DataFrame:
    """Return one document per key in the ``address`` column. The join and deduplication share a shuffle."""
    keyed_docs = documents.withColumn(address, _row_key(text_digest("text")))
    return keyed_docs.join(row_keys, address).dropDuplicates([address])


def _cluster_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: ``doc_id`` and ``digest`` per row, and minimum id, row count and cluster per digest."""
    documents = documents.select("doc_id", "text")
    bucket_keys = band_keys("text", similarity)
    hashed_docs = materialize(
        documents.select(
            "doc_id", text_digest("text").alias("digest"), bucket_keys.alias("buckets")
        )
    )
    unique_docs = hashed_docs.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )

    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        nodes = materialize_temp(
            unique_docs.withColumn("node", F.monotonically_increasing_id())
        )
        colliding_nodes = materialize_temp(_find_colliding_nodes(nodes))
        pivot_pairs = materialize_temp(_assign_bucket_pivots(colliding_nodes))
        candidate_nodes = materialize_temp(
            nodes.select("node", "doc_id", "digest").join(
                colliding_nodes, "node", "left_semi"
            )
        )
        row_keys = candidate_nodes.select(
            "node", _row_key(F.col("digest")).alias("address")
        )
        prefiltered_docs = documents.filter(
            bloom_filter_condition(candidate_nodes.select("doc_id"))
        )
        texts = materialize_temp(
            _fetch_documents(prefiltered_docs, row_keys, "address").select(
                "node", "text"
            )
        )

        roots = materialize_temp(
            find_connected_components(
                materialize_temp(
                    _verified(pivot_pairs.select("node", "pivot"), texts, similarity)
                )
            )
        )
        cross_cluster_candidates = materialize_temp(
            _find_cross_cluster_candidates(pivot_pairs, roots)
        )
        if not cross_cluster_candidates.isEmpty():
            pairs = _find_prefix_filter_pairs(
                texts.join(cross_cluster_candidates, "node"), similarity
            )
            edges = materialize_temp(_verified(pairs, texts, similarity))
            if not edges.isEmpty():
                roots = find_connected_components(roots.union(edges))
        return hashed_docs, materialize(_with_roots(nodes.drop("buckets"), roots))


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared ``buckets`` and total bucket size as ``centrality``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    collisions_by_node = lookup(members, shared_buckets, "bucket", "inner").groupBy(
        "node"
    )
    return collisions_by_node.agg(
        F.collect_list("bucket").alias("buckets"), F.sum("members").alias("centrality")
    )


def _assign_bucket_pivots(colliding_nodes: DataFrame) -> DataFrame:
    """Select the most central node of each ``bucket`` as its ``pivot`` and pair it with every other ``node`` in it."""
    members = colliding_nodes.select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("pivot")
    )
    return lookup(members.drop("centrality"), pivots, "bucket", "inner").filter(
        F.col("node") != F.col("pivot")
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs whose exact text similarity meets the threshold."""
    pairs = pairs.toDF("one", "other").distinct()
    for side in ("one", "other"):
        pairs = lookup(pairs, texts.toDF(side, f"{side}_text"), side, "inner")
    score = shingle_similarity("one_text", "other_text", similarity.shingle_words)
    return pairs.filter(score >= similarity.threshold).select("one", "other")


def _find_cross_cluster_candidates(
    pivot_pairs: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``node`` and ``root`` for non-pivot nodes sharing a bucket with a non-pivot node of another cluster."""
    members = _with_roots(pivot_pairs.select("node", "bucket"), roots)
    multi_cluster_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup(members, multi_cluster_buckets, "bucket", "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_prefix_filter_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-cluster node pairs that can meet the threshold t, with few false positives.

    Each text's shingle occurrences are ordered rarest first. Texts of sizes a and b need an overlap of
    t (a + b) / (1 + t), so both must have at least that many remaining, counting from their first shared occurrence.
    """
    t = similarity.threshold

    def can_meet_threshold(
        remaining: Column, size: Column, other_size: Column
    ) -> Column:
        return remaining * (1 + t) + _TOLERANCE >= t * (size + other_size)

    schema = "token long, holders array<struct<node: long, root: long, size: long>>"
    texts = texts.withColumn("text", to_python_safe_text("text"))
    with materialized(
        texts.mapInArrow(
            partial(_build_postings, shingle_words=similarity.shingle_words), schema
        )
    ) as postings:
        # A token that appears in only one cluster cannot produce a cross-cluster pair.
        token_stats = postings.groupBy("token").agg(
            F.sum(F.size("holders")).alias("frequency"),
            F.min(F.array_min("holders.size")).alias("least_size"),
            (
                F.min(F.array_min("holders.root")) < F.max(F.array_max("holders.root"))
            ).alias("contested"),
        )
        shared_postings = lookup(
            postings, token_stats.filter("contested"), "token", "inner"
        )
        shared_postings = shared_postings.select(
            "token", "frequency", "least_size", F.inline("holders")
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("frequency"), "token"
        )
        shared_postings = shared_postings.withColumn(
            "remaining", F.row_number().over(frequency_window)
        )
        min_other_size = F.greatest("least_size", t * F.col("size"))
        prefixes = shared_postings.filter(
            can_meet_threshold(F.col("remaining"), F.col("size"), min_other_size)
        )
        prefixes = materialize(
            prefixes.select("token", "node", "root", "size", "remaining")
        )

    # Exclude each token's largest cluster from the probe side to avoid joining its members to each other.
    cluster_counts = prefixes.groupBy("token", "root").count()
    largest_clusters = cluster_counts.groupBy("token").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    probe_side = lookup(prefixes, largest_clusters, ["token", "root"], "left_anti")
    index_side = prefixes.toDF(
        "token", "other", "other_root", "other_size", "other_remaining"
    )
    is_candidate = can_meet_threshold(
        F.least("remaining", "other_remaining"), F.col("size"), F.col("other_size")
    )
    candidate_pairs = lookup(
        probe_side,
        index_side,
        "token",
        "inner",
        where=(F.col("root") != F.col("other_root")) & is_candidate,
    )
    return candidate_pairs.select(F.least("node", "other"), F.greatest("node", "other"))


def _build_postings(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield an inverted index per chunk, mapping each shingle occurrence ("token") to the nodes that contain it."""
    for batch in batches:
        for chunk in iter_chunk_slices(
            byte_lengths(batch["text"]), _TEXT_BYTES_PER_CHUNK
        ):
            bags = build_shingle_bags(batch["text"][chunk], shingle_words)
            tokens = bags.occurrences().view(np.int64)
            sizes = bags.sizes()
            order = np.argsort(tokens)
            nodes = (
                batch[chunk]
                .select(["node", "root"])
                .append_column("size", pa.array(sizes))
                .to_struct_array()
            )
            postings = nodes.take(np.repeat(np.arange(len(sizes)), sizes)[order])
            unique_tokens, offsets = np.unique(tokens[order], return_index=True)
            yield pa.record_batch(
                {
                    "token": unique_tokens,
                    "holders": pack_lists(np.append(offsets, len(order)), postings),
                }
            )
