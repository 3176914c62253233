"""Near-duplicate detection using min-max hash LSH, verified by exact Jaccard similarity.

Documents with identical shingle sets collapse into one graph node. Nodes that share an LSH bucket
are candidates, but a bucket is never expanded into all of its pairs:

1. Compare each member with the bucket's most central node, which resolves a cluster of copies.
2. Re-bucket the members of buckets that still span several components by their rarest shingles
   (prefix filtering; Xiao et al., 2008). This loses no edges, but separates texts that only share
   boilerplate or a common source.
3. Compare the remaining members across components, in growing rounds, until all pairs are resolved.

This accounts for every edge within a bucket at near-linear cost. To handle skew, each join key
(bucket, shingle, shingle set or component) is counted before the join, and hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from adloom.functions.sql import aliased_columns
from adloom.llm.batches import Batches, split_batches, sizes_to_offsets
from adloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    checkpoint_to_scratch,
    get_distinct_texts,
    keyed,
    select_one_row_per_key,
)
from adloom.llm.min_max_hash import (
    SimilarityConfig,
    compute_band_buckets,
    compute_shingle_sets,
)
from adloom.operators.graph import connected_components
from adloom.operators.rows import with_columns
from adloom.operators.skew import HotKeys, hot_keys_by_size, join_salted

_DIGEST = ["digest_low", "digest_high"]
_FIRST_ROUND_PIVOTS = 32
# Bucket membership tables are narrow and often short, so coalesce them to avoid small files.
_MEMBERS_PER_TASK = 20_000


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are near duplicates of each other, directly or transitively.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the cluster's smallest
    id, null only if all its ids are null) and `kept` (whether `doc_id` equals that id, so also true
    for duplicates of the kept row). A text that is null or has no words has no shingles and forms
    its own cluster. Shingles are compared by their 64-bit hashes.
    """
    return _with_representatives(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `find_near_duplicates` cluster."""
    representatives = _with_representatives(docs, similarity).where("leader = self")
    return select_one_row_per_key(docs, representatives.select(*DOC_KEY))


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's identity as `self` and its cluster's representative as `leader`."""
    schema = (
        f"{DOC_KEY_SCHEMA}, doc_id long, n_shingles long, digest_low long, digest_high long, "
        "buckets array<long>"
    )
    signatures = keyed(docs).mapInArrow(
        partial(_compute_signatures, similarity), schema
    )
    signatures = with_columns(
        checkpoint_to_scratch(signatures, "signatures"),
        self="struct(doc_id IS NULL AS no_id, doc_id, key_hash)",
    )
    nodes = checkpoint_to_scratch(_deduplicate_shingle_sets(signatures), "nodes")
    components = _find_components(docs, nodes, similarity)
    labelled_nodes = checkpoint_to_scratch(
        _with_component(nodes.drop("buckets"), components), "nodes"
    )
    representatives = labelled_nodes.groupBy("component").agg(
        *aliased_columns(leader="min(first)", n_nodes="count(*)")
    )
    representatives = checkpoint_to_scratch(representatives, "leaders")
    assigned_nodes = join_salted(
        labelled_nodes,
        representatives,
        hot_keys_by_size("component", representatives, "n_nodes"),
    )
    rows = signatures.drop("buckets")
    hot_digests = hot_keys_by_size("digest_low", labelled_nodes, "n_rows")
    representative_by_digest = assigned_nodes.select(*_DIGEST, "leader")
    assigned_rows = join_salted(
        rows.where("n_shingles > 0"), representative_by_digest, hot_digests, _DIGEST
    )
    return assigned_rows.unionByName(
        with_columns(rows.where("n_shingles = 0"), leader="self")
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its `first` row and `n_rows`."""
    grouped = signatures.where("n_shingles > 0").groupBy(*_DIGEST, "n_shingles")
    distinct_sets = grouped.agg(
        *aliased_columns(
            first="min(self)", n_rows="count(*)", buckets="any_value(buckets)"
        )
    )
    return with_columns(distinct_sets, node="monotonically_increasing_id()")


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of every `node` that has a verified edge."""
    percent = similarity.min_percent
    members, hot = _bucket_by_bands(nodes)
    sets = checkpoint_to_scratch(
        _recompute_shingle_sets(docs, nodes.join(members, "node", "semi"), similarity),
        "sets",
    )
    store = partial(_checkpoint_buckets, members.count() // _MEMBERS_PER_TASK + 1)
    find_unresolved = partial(_find_unresolved_members, percent=percent, store=store)

    centre_aggs = aliased_columns(
        b="max_by(node, (centrality, node))", n_members="count(*)"
    )
    centres = store(members.groupBy("bucket").agg(*centre_aggs))
    with_centre = join_salted(
        members.drop("centrality"), centres.drop("n_members"), hot
    )
    non_centres = store(with_centre.where("node <> b"))
    pairs = non_centres.selectExpr("node AS a", "b")
    hubs = hot_keys_by_size("b", centres, "n_members")
    components = connected_components(_confirmed(pairs, hubs, sets, percent))

    members = find_unresolved(
        with_columns(non_centres, n_shared="n_shingles"), hot, components
    )
    if not members.isEmpty():
        members, hot = _bucket_by_rare_shingles(members, sets)
        members = find_unresolved(members, hot, components)
    n_pivots = _FIRST_ROUND_PIVOTS
    while not members.isEmpty():
        is_pivot = (
            f"component <> largest AND pmod(xxhash64(node), n_outside) < {n_pivots}"
        )
        pivots = members.where(is_pivot)
        pairs = _generate_candidate_pairs(pivots, members, hot, percent)
        hubs = hot_keys_by_size("node", pivots, "n_members")
        new_edges = checkpoint_to_scratch(
            _confirmed(pairs, hubs, sets, percent), "links"
        )
        if not new_edges.isEmpty():
            edges = components.selectExpr("node AS a", "component AS b").unionByName(
                new_edges
            )
            components = connected_components(edges)
        members = find_unresolved(members.where(f"NOT ({is_pivot})"), hot, components)
        n_pivots *= 8
    return components


def _checkpoint_buckets(n_tasks: int, rows: DataFrame) -> DataFrame:
    return checkpoint_to_scratch(rows.coalesce(n_tasks), "buckets")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each `node`'s `component`. An isolated node is its own component."""
    return with_columns(
        rows.join(components, "node", "left"), component="nvl(component, node)"
    )


def _drop_singleton_buckets(members: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return the members of non-singleton buckets, with the bucket `count`, and the hot buckets."""
    bucket_sizes = checkpoint_to_scratch(
        members.groupBy("bucket").count().where("count > 1"), "bucket-sizes"
    )
    hot = hot_keys_by_size("bucket", bucket_sizes, "count")
    return join_salted(members, bucket_sizes, hot), hot


def _bucket_by_bands(nodes: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Bucket nodes by LSH band, dropping singletons. `centrality` sums a node's bucket sizes."""
    members, hot = _drop_singleton_buckets(
        nodes.selectExpr("node", "n_shingles", "explode(buckets) AS bucket")
    )
    with_centrality = with_columns(
        members, centrality="sum(count) OVER (PARTITION BY node)"
    )
    return checkpoint_to_scratch(with_centrality.drop("count"), "buckets"), hot


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute `shingles` for these nodes. Storing all sets would take more space than the texts."""
    node_keys = nodes.selectExpr(
        "node", "coalesce(first.doc_id, 0) AS key_id", "first.key_hash"
    )
    node_texts = (
        get_distinct_texts(docs).join(node_keys, DOC_KEY).select("node", "text")
    )
    return node_texts.mapInArrow(
        partial(_compute_shingles, similarity), "node long, shingles array<long>"
    )


def _confirmed(
    pairs: DataFrame, hubs: HotKeys, sets: DataFrame, percent: int
) -> DataFrame:
    """Return distinct pairs (`a`, `b`) that meet the Jaccard threshold. `hubs` are the hot nodes."""
    pairs = pairs.distinct()
    for side in ("a", "b"):
        side_shingles = sets.selectExpr(f"node AS {side}", f"shingles AS of_{side}")
        pairs = join_salted(pairs, side_shingles, hubs.under(side))
    overlap = "bigint(size(array_intersect(of_a, of_b)))"
    return pairs.where(
        _meets_jaccard_threshold(overlap, "size(of_a) + size(of_b)", percent)
    ).select("a", "b")


def _meets_jaccard_threshold(overlap: str, total_size: str, percent: int) -> str:
    """Build the SQL predicate for the Jaccard threshold from two sets' overlap and summed sizes."""
    return f"{100 + percent}L * {overlap} >= {percent}L * ({total_size})"


def _find_unresolved_members(
    members: DataFrame,
    hot: HotKeys,
    components: DataFrame,
    percent: int,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the members that could still match a node of another component in their bucket.

    `n_shared` is an upper bound on the overlap that the bucket has to detect for a member. Adds the
    member's `component` and the bucket's `largest` component, `n_members` and `n_outside` (the
    number of members outside the largest component).
    """
    members = members.select("bucket", "node", "n_shingles", "n_shared")
    candidates = members.where(
        _meets_jaccard_threshold("n_shared", "n_shingles + n_shared", percent)
    )
    labelled_members = store(_with_component(candidates, components))
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        *aliased_columns(
            n="count(*)", size="min(n_shingles)", n_own="min(n_shingles - n_shared)"
        )
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        *aliased_columns(
            largest="max_by(component, (n, component))", n_outside="sum(n) - max(n)"
        ),
        *aliased_columns(
            n_members="sum(n)", least_size="min(size)", least_own="min(n_own)"
        ),
    )
    unresolved = join_salted(
        labelled_members, store(bucket_stats.where("n_outside > 0")), hot
    )
    min_total_size = "n_shingles + greatest(least_size, n_shared + least_own)"
    return store(
        unresolved.where(_meets_jaccard_threshold("n_shared", min_total_size, percent))
    )


def _bucket_by_rare_shingles(
    members: DataFrame, sets: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Re-bucket the nodes by shingle for prefix filtering, dropping singleton buckets.

    Two sets collide in the bucket of their rarest common shingle, so their overlap is limited to
    the shingles that are at least as frequent. `n_shared` counts those shingles.
    """
    member_sets = sets.join(members.select("node").distinct(), "node")
    postings = member_sets.selectExpr(
        "node", "size(shingles) AS n_shingles", "explode(shingles) AS bucket"
    )
    shared_postings, hot = _drop_singleton_buckets(postings)
    frequency_rank = "row_number() OVER (PARTITION BY node ORDER BY count DESC, bucket)"
    return with_columns(shared_postings, n_shared=frequency_rank), hot


def _generate_candidate_pairs(
    pivots: DataFrame, members: DataFrame, hot: HotKeys, percent: int
) -> DataFrame:
    """Pair each pivot with its possible matches from other components in the same bucket."""
    joined = join_salted(
        members, pivots.selectExpr("bucket", "struct(*) AS pivot"), hot
    )
    max_overlap = "least(n_shared, pivot.n_shared)"
    total_size = "n_shingles + pivot.n_shingles"
    candidates = joined.where(
        f"component <> pivot.component AND {_meets_jaccard_threshold(max_overlap, total_size, percent)}"
    )
    return candidates.select(
        *aliased_columns(a="least(node, pivot.node)", b="greatest(node, pivot.node)")
    )


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), np.int64)
        buckets = compute_band_buckets(
            [shingles for shingles in sets if len(shingles)], similarity
        )
        bucket_offsets = sizes_to_offsets((sizes > 0) * similarity.n_bands)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
                "n_shingles": sizes,
                "digest_low": digests[0::2],
                "digest_high": digests[1::2],
                "buckets": pa.ListArray.from_arrays(bucket_offsets, buckets.ravel()),
            }
        )


def _compute_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        shingles = pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})
