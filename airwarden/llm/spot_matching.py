"""Exact clustering of documents by SpotSigs similarity, using only DataFrame operations.

The inverted index is partitioned by signature set size and uses prefix filtering: each set is
indexed under just enough of its rarest signatures that any two similar sets share a posting list.
Candidate pairs are pruned by length and positional filters, then verified by Jaccard similarity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    struct,
    unhex,
)

from airwarden.llm.copies import with_component, with_canonical_id
from airwarden.llm.corpus import select_texts
from airwarden.llm.spot_signatures import (
    ROUNDING_TOLERANCE,
    SpotSignatureExtractor,
    fingerprint,
    length_class,
    pruned_jaccard,
)
from airwarden.operators.components import link_to_lowest
from airwarden.operators.joins import fits_broadcast, lookup_join
from airwarden.sources.storage import scratch_folder, snapshot, written_table

_POSTING_LIST_KEY = ["signature", "length_class"]


def cluster_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    extractor: SpotSignatureExtractor = SpotSignatureExtractor(),
) -> DataFrame:
    """Return `doc_id` and `component_id`, the smallest id in the document's connected component.

    Documents are linked if the Jaccard similarity of their signatures is at least `threshold`.
    Identical sets are deduplicated first, so null and empty texts form one group. Rows are
    deduplicated by id, and rows with a null id are dropped.

    Every set in a posting list is first compared with the list's leader, its most representative
    set. Only sets that remain in different groups are then compared with each other, which avoids
    generating all pairs of a large group of near duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be over 0 and at most 1")
    signatures = extractor.signatures(col("text")).alias("signatures")
    with scratch_folder(documents.sparkSession, "signatures") as folder:
        all_sets = written_table(
            select_texts(documents).select("doc_id", signatures), folder
        )
        hashed = all_sets.select(
            "doc_id", unhex(fingerprint(col("signatures"))).alias("print")
        )
        id_map = snapshot(
            with_canonical_id(snapshot(hashed), "print", "doc_id").drop("print")
        )
        duplicate_ids = id_map.filter(col("doc_id") != col("original")).select("doc_id")
        deduplicated = lookup_join(all_sets, duplicate_ids, ["doc_id"], "left_anti")
        sets = snapshot(_prune_unmatchable_sets(deduplicated, threshold))

    postings = snapshot(_build_inverted_index(sets, threshold))
    roots = link_to_lowest(
        snapshot(
            _filter_similar_pairs(
                _find_leader_pairs(postings, threshold), sets, threshold
            )
        )
    )
    new_edges = _filter_similar_pairs(
        _find_cross_group_pairs(postings, roots, threshold), sets, threshold
    )
    roots = link_to_lowest(snapshot(roots.union(new_edges)))
    return with_component(id_map, "original", roots).drop("original")


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum number of signatures a set must share with any similar set."""
    return ceil(size * threshold - ROUNDING_TOLERANCE)


def _explode_signatures(sets: DataFrame) -> DataFrame:
    size = F.size("signatures").alias("size")
    return sets.select("doc_id", size, "signatures").select(
        "doc_id", "size", explode("signatures").alias("signature")
    )


def _prune_unmatchable_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Drop sets with too many unshared signatures to reach `threshold` with any other set."""
    by_signature = _explode_signatures(sets).groupBy("signature")
    doc_freqs = by_signature.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n"))
    unshared = (
        doc_freqs.filter(col("n") == 1).groupBy("doc_id").agg(count("*").alias("n_own"))
    )
    size = F.size("signatures")
    n_unshared = coalesce("n_own", lit(0))
    with_counts = lookup_join(sets, snapshot(unshared), ["doc_id"], "left")
    return with_counts.filter(size - n_unshared >= _min_overlap(size, threshold)).drop(
        "n_own"
    )


def _build_inverted_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set in its own length class, and replicate it to the next with `guest` = 1.

    `rest` is the suffix length: the number of signatures from the indexed one onwards, ordered by
    ascending frequency.
    """
    occurrences = _explode_signatures(sets)
    shared_counts = snapshot(
        occurrences.groupBy("signature").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_first("count"), "signature"
    )
    size = col("size")
    return (
        lookup_join(occurrences, shared_counts, ["signature"], "left")
        .withColumn("rest", size + 1 - row_number().over(frequency_window))
        .filter(
            (col("rest") >= _min_overlap(size, threshold)) & col("count").isNotNull()
        )
        .withColumn("guest", explode(array(lit(0), lit(1))))
        .select(
            "signature",
            (length_class(size, threshold) + col("guest")).alias("length_class"),
            struct("doc_id", "size", "rest", "guest").alias("entry"),
        )
    )


def _filter_candidate_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs whose Jaccard upper bound is at least `threshold`.

    The bound assumes that each pair was joined on its first shared signature.
    """
    max_overlap = least("entry.rest", "other.rest")
    min_union = col("entry.size") + col("other.size") - max_overlap
    ids = col("entry.doc_id"), col("other.doc_id")
    return (
        candidates.filter((ids[0] != ids[1]) & (max_overlap / min_union >= threshold))
        .select(greatest(*ids).alias("node"), least(*ids).alias("root"))
        .distinct()
    )


def _find_leader_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Pair each posting with its list's leader: the entry with the fewest rarer signatures."""
    sort_key = struct(col("entry.size") - col("entry.rest"), "entry.doc_id")
    posting_lists = postings.groupBy(*_POSTING_LIST_KEY).agg(
        min_by("entry", sort_key).alias("other"), count("*").alias("n")
    )
    leaders = snapshot(posting_lists.filter(col("n") > 1).drop("n"))
    return _filter_candidate_pairs(
        lookup_join(postings, leaders, _POSTING_LIST_KEY), threshold
    )


def _with_group(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `group` struct to each posting that sorts by component size, then by component id."""
    labelled = with_component(
        postings.withColumn("doc_id", col("entry.doc_id")), "doc_id", roots
    )
    member_counts = roots.groupBy(col("root").alias("component_id")).count()
    group = struct(coalesce("count", lit(0)).alias("followers"), "component_id")
    with_counts = lookup_join(labelled, member_counts, ["component_id"], "left")
    return with_counts.select(*postings.columns, group.alias("group"))


def _find_cross_group_pairs(
    postings: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate pairs that share a posting list but belong to different groups.

    Postings are joined first to the groups in their list, then to those groups' members. The
    larger of two groups goes on the left, which is the side that the joins split.
    """
    left = snapshot(_with_group(postings, roots))
    right = left.withColumnsRenamed({"group": "rival", "entry": "other"})
    groups = right.groupBy(*_POSTING_LIST_KEY, "rival").agg(
        F.max("other.rest").alias("most_rest"), F.min("other.size").alias("least_size")
    )
    max_overlap = least("entry.rest", "most_rest")
    min_union = col("entry.size") + col("least_size") - max_overlap
    may_match = (col("group") > col("rival")) & (
        max_overlap >= threshold * min_union - ROUNDING_TOLERANCE
    )
    # `groups` has no more rows than `right`, so one broadcast size check covers both joins.
    can_broadcast = fits_broadcast(right)
    matched = lookup_join(
        left, groups, _POSTING_LIST_KEY, condition=may_match, small=can_broadcast
    )
    candidates = lookup_join(
        matched, right, [*_POSTING_LIST_KEY, "rival"], small=can_broadcast
    )
    return _filter_candidate_pairs(
        candidates.filter(col("entry.guest") + col("other.guest") < 2), threshold
    )


def _filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep pairs with Jaccard similarity >= `threshold`. Leaders are hot keys in both joins."""
    node_sets = sets.toDF("node", "ours")
    root_sets = sets.toDF("root", "theirs")
    similarity = pruned_jaccard(col("ours"), col("theirs"), threshold)
    can_broadcast = fits_broadcast(sets)
    with_node_sets = lookup_join(
        snapshot(pairs), node_sets, ["node"], small=can_broadcast
    )
    with_both_sets = lookup_join(
        with_node_sets, root_sets, ["root"], small=can_broadcast
    )
    return with_both_sets.filter(similarity >= threshold).select("node", "root")
