"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Exact duplicates are collapsed into one shingle set, keyed by the digest of their text.
2. `ChosenPathSearch` finds candidate pairs from MinHash signatures; each connected component is a candidate cluster.
3. Exact similarities are computed only within candidate clusters; see `jaccard_tiles`.

Words are case-sensitive and delimited by ASCII whitespace. A text with fewer than `width` words is a single shingle,
so null, empty and blank texts all match each other. Long texts are not truncated. `doc_id` is only a label: rows with
a null or duplicate id are processed like any other. Empty input yields an empty result.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasewatch.llm.blocks import map_texts, to_utf8_bytes
from phrasewatch.llm.chosen_path import ChosenPathSearch
from phrasewatch.llm.columns import (
    pack_columns,
    doc_sort_key,
    unpack_columns,
    sanitize_text,
)
from phrasewatch.llm.jaccard_tiles import (
    TiledComparator,
    block_fraction,
    hash_salt,
    with_group_aggregates,
)
from phrasewatch.llm.shingles import minhash_signature, shingle_hashes
from phrasewatch.operators.components import connected_components
from phrasewatch.operators.joins import join_lookup
from phrasewatch.operators.ordering import top_per_group
from phrasewatch.session import materialize

_LARGE_CLUSTER_BLOCKS = 4


class _CandidateClusters(NamedTuple):
    """The members of all candidate clusters, their comparator, and the members of large clusters (None if absent)."""

    members: DataFrame
    comparison: TiledComparator
    large: DataFrame | None


def cluster_near_duplicates(
    docs: DataFrame, *, width: int = 5, search: ChosenPathSearch = ChosenPathSearch()
) -> DataFrame:
    """Return one row per input row with `doc_id`, `class_id` and `n_links`. Other columns are ignored.

    A row is linked to every other row, including exact duplicates, whose similarity meets the threshold of `search`.
    A class is a connected component of rows, identified by its smallest `doc_id`, or null if all its ids are null.
    Counting links requires comparing every pair of distinct texts in a candidate cluster.
    """
    sets = _build_shingle_sets(docs, width)
    candidates = _find_candidates(docs, sets, width, search)
    classes = (
        _with_representatives(sets, candidates.comparison.summarize(candidates.members))
        .withColumn("n_links", F.zeroifnull("linked_rows") + F.col("copies") - 1)
        .withColumn("salt", F.explode("salts"))
    )
    salted_docs = docs.select(
        "doc_id", _text_digest().alias("text_key"), hash_salt("doc_id").alias("salt")
    )
    class_id = F.col("leader.doc_id").alias("class_id")
    return salted_docs.join(classes, ["text_key", "salt"]).select(
        "doc_id", class_id, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, search: ChosenPathSearch = ChosenPathSearch()
) -> DataFrame:
    """Keep exactly one row per class, with all its columns: the row with the smallest `doc_id`, nulls last.

    Ties are broken by the text digest, then by the remaining columns. The classes match those of
    `cluster_near_duplicates`, but links are not counted, so comparisons are skipped between texts in a large cluster
    that are already known to be connected.
    """
    sets = _build_shingle_sets(docs, width)
    edges = _find_spanning_edges(*_find_candidates(docs, sets, width, search))
    representatives = (
        _with_representatives(sets, edges)
        .filter(F.col("document") == F.col("leader"))
        .select("document")
    )
    packed_df = pack_columns(docs, document=_document_key())
    tie_breaker = F.to_json(F.col("row").withField("text", F.lit("")))
    return unpack_columns(
        top_per_group(packed_df, ["document"], [tie_breaker], 1).join(
            representatives, "document", "left_semi"
        )
    )


def find_similar_pairs(
    docs: DataFrame, *, width: int = 5, search: ChosenPathSearch = ChosenPathSearch()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as `doc_id`, the larger `other_id`, and `jaccard`.

    Each text is identified by the smallest id among its exact duplicates. Unlike the output of
    `cluster_near_duplicates`, the result can have more rows than the corpus.
    """
    candidates = _find_candidates(docs, _build_shingle_sets(docs, width), width, search)
    pairs = candidates.comparison.pairs(candidates.members)
    sorted_ids = F.array_sort(F.array("doc_id", "other_id"))
    return pairs.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(sanitize_text(F.col("text")), 256)), 1, 16)


def _document_key() -> Column:
    return doc_sort_key(F.col("doc_id"), _text_digest())


def _distinct_texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        _document_key().alias("document"), to_utf8_bytes(F.col("text")).alias("text")
    )
    return texts.dropDuplicates(["document"])


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct text with `set_id`, its first `document`, `copies`, `salts`, `size` and `sample`."""
    if width < 1:
        raise ValueError("width must be at least 1")

    def compute_size_and_signature(text: bytes) -> tuple[int, bytes]:
        hashes = shingle_hashes(text, width)
        return len(hashes), minhash_signature(hashes)

    shingles = map_texts(
        F.col("text"),
        compute_size_and_signature,
        "struct<size: bigint, sample: binary>",
    )
    return materialize(
        docs.select(
            "doc_id", _text_digest().alias("text_key"), shingles.alias("shingles")
        )
        .groupBy("text_key")
        .agg(
            doc_sort_key(F.min("doc_id"), F.col("text_key")).alias("document"),
            F.count("*").alias("copies"),
            F.collect_set(hash_salt("doc_id")).alias("salts"),
            F.first("shingles").alias("shingles"),
        )
        .select(F.monotonically_increasing_id().alias("set_id"), "*", "shingles.*")
        .drop("shingles")
    )


def _find_candidates(
    docs: DataFrame, sets: DataFrame, width: int, search: ChosenPathSearch
) -> _CandidateClusters:
    """Find the sets that have at least one candidate match and assign each to a `cluster`.

    Texts that share only a long template can form a large cluster with no similar pairs. They are pruned before the
    pairwise comparison.
    """
    roots = connected_components(
        search.candidate_edges(sets.select("set_id", "sample"))
    )
    members = roots.union(roots.select("root").distinct().select("root", "root")).toDF(
        "set_id", "cluster"
    )
    members = materialize(
        members.hint("merge").join(
            sets.select("set_id", "document", "copies", "size"), "set_id"
        )
    )
    comparator = TiledComparator(_distinct_texts(docs), width, search.threshold)
    if (large_members := _filter_large_clusters(members)) is None:
        return _CandidateClusters(members, comparator, None)
    comparator = replace(
        comparator,
        texts=materialize(comparator.texts.join(members, "document", "left_semi")),
    )
    members = materialize(
        members.join(comparator.loners(large_members), "set_id", "left_anti")
    )
    return _CandidateClusters(members, comparator, _filter_large_clusters(members))


def _filter_large_clusters(members: DataFrame) -> DataFrame | None:
    cluster_sizes = members.groupBy("cluster").agg(
        F.ceil(F.sum(block_fraction())).alias("cluster_blocks")
    )
    large_clusters = cluster_sizes.filter(
        F.col("cluster_blocks") > _LARGE_CLUSTER_BLOCKS
    )
    return (
        None
        if large_clusters.isEmpty()
        else join_lookup(members, large_clusters, ["cluster"])
    )


def _find_spanning_edges(
    members: DataFrame, comparator: TiledComparator, large_members: DataFrame | None
) -> DataFrame:
    """Return enough edges to connect every class.

    Each large cluster is first compared with a one-block sample of itself, which identifies most of its largest class
    (the core). Only texts outside the core then need to be compared with all the others.
    """
    if large_members is None:
        return comparator.summarize(members)
    edges = comparator.summarize(
        large_members, is_probe=F.pmod(F.hash("set_id"), "cluster_blocks") == 0
    )
    classes = materialize(
        with_group_aggregates(
            _with_component_roots(large_members, edges),
            "root",
            F.count("*").alias("class_size"),
        )
    )
    with_core = with_group_aggregates(
        classes, "cluster", F.max(F.struct("class_size", "root")).alias("core")
    )
    core_members = with_core.filter(F.col("root") == F.col("core.root")).select(
        "set_id", "root"
    )
    labeled_members = materialize(members.join(core_members, "set_id", "left"))
    return edges.union(
        comparator.summarize(labeled_members, is_probe=F.col("root").isNull())
    )


def _with_component_roots(sets: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(
        edges.withColumnRenamed("set_id", "node")
    ).withColumnRenamed("node", "set_id")
    return sets.join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )


def _with_representatives(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each set's `linked_rows` and its class representative, `leader`: the smallest `document` key in the class."""
    link_counts = edges.groupBy("set_id").agg(F.sum("linked_rows").alias("linked_rows"))
    with_roots = materialize(
        _with_component_roots(
            sets.drop("sample", "size").join(link_counts, "set_id", "left"), edges
        )
    )
    return with_group_aggregates(with_roots, "root", F.min("document").alias("leader"))
