"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Deduplicate documents that have the same shingle set.
2. Compute a MinHash label per tree for each set, and sort the labels into prefix tries.
3. Shorten the required prefix until the forest reaches its target recall. Sets under the same
   trie node at that depth are candidates.
4. Prune sets under hot nodes if too many of their shingles are unique to them. Boilerplate
   produces many false-positive candidates, and this bound filters them without losing any link.
5. Group candidates into blocks of bounded size, and compare blocks that share a node exactly.
   A large cluster of near-duplicates is thus split into many balanced tasks, and its pairs are
   never materialized as rows.

Exact duplicates cost nothing beyond their own rows. Counting links requires verifying each one, so
m distinct, mutually similar sets cost m * m / 2 cells of matrix products. Deduplication needs only
the classes: it first connects such a cluster in linear time, then skips the pairs within it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from rillway.llm.corpus import DOCUMENT_KEY_TYPE, keyed_rows, keyed_texts
from rillway.llm.identical_rows import partition_salt
from rillway.llm.minhash import (
    MULTIPLE_OWNERS,
    SYMBOL_BITS,
    LSHForest,
    jaccard_matrix,
    find_unique_owners,
)
from rillway.llm.tasks import Columns, flat_map, map_slices
from rillway.operators.components import connected_components
from rillway.operators.skew import salted_join
from rillway.session import materialize, get_shuffle_partitions
from rillway.sources.scratch import Materializer, scratch

BLOCK_SHINGLES = 250_000

# Fixed per-set overhead added to the shingle count, so that blocks of tiny sets are bounded too.
_SET_WEIGHT = 500
_NO_HOT_GROUP = -1
# For nodes with at most this many sets, comparing them is cheaper than pruning.
_SMALL_NODE_SETS = 8


def similarity_classes(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each document.

    Two documents are linked if their Jaccard similarity is at least the forest's threshold.
    ``n_links`` counts the other rows a document is linked to, including exact duplicates. A class
    is a connected component of the link graph, identified by its minimum ``doc_id``. Words are
    split on ASCII whitespace and compared as 64-bit hashes, without normalization.

    Texts are never truncated. A text shorter than a shingle is linked only to its duplicates, and
    null, empty and blank texts are duplicates of each other. Repeated rows count as duplicates and
    are all returned. A null or non-unique ``doc_id`` is processed like any other, but cannot
    identify a class uniquely. Other columns are ignored, and empty input returns no rows.
    """
    with scratch(documents.sparkSession, "jaccard-join") as store:
        join = _ForestJoin(documents, forest, block_shingles, store)
        classified = join.classified(
            join.links(join.blocks, _candidate_block_pairs(join.blocks))
        )
        columns = ("document.doc_id", "class_id", "class_size", "n_links")
        return materialize(classified.select(*columns), "similarity-classes")


def drop_near_duplicates(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each of the ``similarity_classes``, unchanged.

    Null ids sort first, and only one of several identical rows is kept.
    """
    with scratch(documents.sparkSession, "jaccard-join") as store:
        join = _ForestJoin(documents, forest, block_shingles, store)
        classified = join.classified(join.spanning_links())
        leaders = materialize(
            classified.filter("document = leader").select("document"), "leaders"
        )
    deduplicated = (
        keyed_rows(documents)
        .dropDuplicates(["document"])
        .join(leaders, "document", "left_semi")
    )
    return deduplicated.select("row.*")


def similar_pairs(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the links between distinct shingle sets: ``doc_id``, ``other_id`` and ``similarity``.

    Exact duplicates are represented by their minimum id. Each link appears once, with the smaller
    id first. Matching follows the rules of ``similarity_classes``, but unlike that function, the
    output grows quadratically with the size of a near-duplicate cluster.
    """
    with scratch(documents.sparkSession, "jaccard-join") as store:
        join = _ForestJoin(documents, forest, block_shingles, store)
        tiles = join.tiles(join.blocks, _candidate_block_pairs(join.blocks))
        list_links = partial(_list_links, forest=forest, depth=join.depth)
        pairs = flat_map(
            tiles, list_links, "one long, other long, similarity double"
        ).selectExpr(
            "least(one, other) AS doc_id",
            "greatest(one, other) AS other_id",
            "similarity",
        )
        return materialize(pairs, "similar-pairs")


class _ForestJoin:
    """Materialized tables for one join: document signatures, distinct sets and candidate blocks."""

    def __init__(
        self,
        documents: DataFrame,
        forest: LSHForest,
        block_shingles: int,
        store: Materializer,
    ):
        self._forest = forest
        self._block_shingles = block_shingles
        self._store = store
        texts = keyed_texts(documents)
        self._signed = store(_signed(texts, forest))
        self._sets = store(_distinct_sets(self._signed))
        self.depth = forest.depth_for(
            dict(self._sets.groupBy("probe_prefix").count().collect())
        )
        candidates = store(self._sets.join(self._homes(), "set_id"))
        candidate_texts = texts.dropDuplicates(["document"]).join(
            candidates.hint("merge"), "document"
        )
        self._texts = store(candidate_texts.select("set_id", "text"))
        self._candidates = self._without_hopeless(candidates)
        self.blocks = self._in_blocks(
            self._candidates.withColumn("crowd", lit(_NO_HOT_GROUP))
        )

    def tiles(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Batch block pairs into tiles, returning one row of ``members`` per tile.

        A tile holds one ``host`` block and paired (guest) blocks totalling about one block in size.
        """
        window = Window.partitionBy("host", "lane").orderBy(
            desc("weight"), desc("block")
        )
        batch_index = floor(
            (F.sum("weight").over(window) - col("weight")) / self._block_shingles
        )
        tile_blocks = (
            block_pairs.withColumn("tile", xxhash64("host", "lane", batch_index))
            .selectExpr(
                "tile", "stack(2, host, true, block, false) AS (block, is_host)"
            )
            .groupBy("tile", "block")
            .agg(
                F.max("is_host").alias("is_host"), (~F.min("is_host")).alias("is_guest")
            )
        )
        member_columns = (
            "set_id",
            "document.doc_id",
            "copies",
            "labels",
            "is_host",
            "is_guest",
            "text",
        )
        return (
            salted_join(self._store(tile_blocks), blocks, ["block"], "left")
            .join(self._texts, "set_id")
            .repartition(get_shuffle_partitions(blocks.sparkSession), "tile")
            .groupBy("tile")
            .agg(collect_list(struct(*member_columns)).alias("members"))
            .select("members")
        )

    def links(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Return each linked set's component root and linked document count within each tile."""
        summarize = partial(_summarize_links, forest=self._forest, depth=self.depth)
        schema = "set_id long, root long, partners long"
        return self._store(flat_map(self.tiles(blocks, block_pairs), summarize, schema))

    def spanning_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as the full link graph.

        When a ``home`` group spans several blocks, they are first compared with just one of them.
        Each large component found this way becomes a hot group (``crowd``), which gets its own
        blocks and only needs to be compared with sets outside it.
        """
        split_blocks = self.blocks.filter("parts > 1")
        if split_blocks.isEmpty():
            return self.links(self.blocks, _candidate_block_pairs(self.blocks))
        guest_blocks = split_blocks.select(
            "home", "block", col("block").alias("lane"), "weight"
        ).distinct()
        host_blocks = split_blocks.groupBy("home").agg(F.min("block").alias("host"))
        components = _find_component_roots(
            self.links(split_blocks, guest_blocks.join(host_blocks, "home"))
        )
        is_hot_group = col("count") * _SET_WEIGHT * 8 >= self._block_shingles
        hot_groups = components.groupBy("root").count().filter(is_hot_group)
        hot_sets = self._store(
            salted_join(components, hot_groups, ["root"], "left_semi")
        )
        group_updates = {
            "crowd": coalesce("root", lit(_NO_HOT_GROUP)),
            "home": coalesce("root", "home"),
        }
        regrouped = self._candidates.join(hot_sets, "set_id", "left").withColumns(
            group_updates
        )
        blocks = self._in_blocks(regrouped)
        return self.links(blocks, _candidate_block_pairs(blocks)).unionByName(
            hot_sets, allowMissingColumns=True
        )

    def classified(self, links: DataFrame) -> DataFrame:
        """Return each document with its class, class representative (``leader``) and link count."""
        neighbour_counts = links.groupBy("set_id").agg(
            F.sum("partners").alias("partners")
        )
        sets_with_roots = self._store(
            self._sets.select("set_id", "set_hash", "document", "least_id", "copies")
            .join(_find_component_roots(links), "set_id", "left")
            .join(neighbour_counts, "set_id", "left")
            .withColumn("root", coalesce("root", "set_id"))
            .withColumn("n_links", expr("copies - 1 + coalesce(partners, 0)"))
        )
        classes = sets_with_roots.groupBy("root").agg(
            F.min("document").alias("leader"),
            F.min("least_id").alias("class_id"),
            F.sum("copies").alias("class_size"),
        )
        set_classes = salted_join(
            sets_with_roots.select("root", "set_hash", "n_links"),
            classes,
            ["root"],
            "left",
        )
        members = self._signed.select("document", "set_hash", partition_salt())
        return salted_join(members, set_classes, ["set_hash"], "left").drop("origin")

    def _homes(self) -> DataFrame:
        """Return the sets that have candidates, with their ``nodes`` and blocking key ``home``.

        The key is the minimum set id under any of those nodes. Similar sets usually share it, so
        most candidate pairs fall within one block.
        """
        leaves = self._store(_shared_leaves(self._sets, self.depth))
        nodes = leaves.groupBy("node").agg(
            F.min("set_id").alias("home"), count("*").alias("n")
        )
        return (
            salted_join(leaves, nodes, ["node"], "left")
            .filter("n > 1")
            .groupBy("set_id")
            .agg(
                F.min("home").alias("home"),
                collect_list("node").alias("nodes"),
                (F.max("n") > _SMALL_NODE_SETS).alias("is_busy"),
            )
        )

    def _without_hopeless(self, candidates: DataFrame) -> DataFrame:
        """Prune sets under hot nodes that share too few shingles to reach the threshold.

        Shingles are counted over all sets that such a set could be compared with. Those unique to
        it are in none of its intersections but all of its unions, which bounds its similarity.
        """
        hot_candidates = candidates.filter("is_busy")
        if hot_candidates.isEmpty():
            return candidates
        node = explode("nodes").alias("node")
        leaves = candidates.select("set_id", node)
        candidate_nodes = hot_candidates.select(node).distinct()
        neighbour_ids = (
            salted_join(leaves, candidate_nodes, ["node"], "left_semi")
            .select("set_id")
            .distinct()
        )
        texts = self._texts.join(neighbour_ids, "set_id", "left_semi")
        unique_counts = (
            map_slices(
                texts,
                partial(_find_shingle_owners, forest=self._forest),
                "shingle long, set_id long",
            )
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), count("*").alias("slices"))
            .filter(f"slices = 1 AND set_id != {MULTIPLE_OWNERS}")
            .groupBy("set_id")
            .agg(count("*").alias("own"))
        )
        max_similarity = expr("(shingles - own) / shingles")
        below_threshold = hot_candidates.join(unique_counts, "set_id").filter(
            max_similarity < self._forest.threshold
        )
        return self._store(
            candidates.join(below_threshold.select("set_id"), "set_id", "left_anti")
        )

    def _in_blocks(self, candidates: DataFrame) -> DataFrame:
        """Split each ``home`` group into ``parts``; add each set's ``block`` and block weight."""
        group_keys = ["home", "crowd"]
        total_weight = F.sum(col("shingles") + _SET_WEIGHT)
        num_parts = ceil(total_weight / self._block_shingles)
        sizes = candidates.groupBy(group_keys).agg(
            num_parts.alias("parts"), (total_weight / num_parts).alias("weight")
        )
        block_id = xxhash64(*group_keys, pmod(xxhash64("set_id"), "parts"))
        return self._store(
            salted_join(candidates, sizes, group_keys, "left").withColumn(
                "block", block_id
            )
        )


def _signed(texts: DataFrame, forest: LSHForest) -> DataFrame:
    def compute_signature(document: dict, text: bytes) -> Iterator[tuple]:
        shingles = forest.shingles(text)
        yield document, xxh3_128_digest(shingles), len(shingles), *forest.sign(shingles)

    columns = "set_hash binary, shingles long, labels array<long>, probe_prefix int"
    return flat_map(
        texts, compute_signature, f"document {DOCUMENT_KEY_TYPE}, {columns}"
    )


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per shingle set. ``set_id`` is stable only once the result is materialized."""
    sets = signatures.groupBy("set_hash").agg(
        F.min("document").alias("document"),
        F.min("document.doc_id").alias("least_id"),
        count("*").alias("copies"),
        *(
            any_value(name).alias(name)
            for name in ("shingles", "labels", "probe_prefix")
        ),
    )
    return sets.withColumn("set_id", monotonically_increasing_id())


def _shared_leaves(sets: DataFrame, depth: int) -> DataFrame:
    """Sort the labels into tries, and keep the leaves that may share their ``node`` at ``depth``.

    Range partitioning spreads even a single hot node over many tasks. Leaves at batch boundaries
    are always kept, because their neighbours may be in another batch.
    """

    def prune(leaves: pa.RecordBatch) -> Columns:
        prefixes = _label_prefixes(leaves["label"].to_numpy(), depth)
        matches_neighbour = np.concatenate(
            [[True], prefixes[1:] == prefixes[:-1], [True]]
        )
        keep_indices = np.flatnonzero(matches_neighbour[1:] | matches_neighbour[:-1])
        return (
            leaves["tree"].take(keep_indices),
            prefixes[keep_indices],
            leaves["set_id"].take(keep_indices),
        )

    sort_keys = ("tree", "label", "set_id")
    tries = (
        sets.select(posexplode("labels").alias("tree", "label"), "set_id")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    pruned = map_slices(tries, prune, "tree int, prefix long, set_id long")
    return pruned.select(xxhash64("tree", "prefix").alias("node"), "set_id")


def _find_shingle_owners(texts: pa.RecordBatch, forest: LSHForest) -> Columns:
    sets = [forest.shingles(text) for text in texts["text"].to_pylist()]
    return find_unique_owners(sets, texts["set_id"].to_numpy())


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the pairs of blocks that share a node, excluding pairs within the same hot group.

    The larger block is the ``host``, so it is shuffled once for many smaller blocks. A block that
    is not in a hot group is also paired with itself.
    """
    node_blocks = blocks.select(
        explode("nodes").alias("node"), "crowd", "block", "weight"
    ).distinct()
    return (
        node_blocks.toDF("node", "host_crowd", "host", "host_weight")
        .join(node_blocks.select("node", "crowd").distinct(), "node")
        .filter(f"crowd != host_crowd OR crowd = {_NO_HOT_GROUP}")
        .join(node_blocks, ["node", "crowd"])
        .filter("host_weight > weight OR (host_weight = weight AND host >= block)")
        .select("host", lit(0).alias("lane"), "block", "weight")
        .distinct()
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links, "set_id", "root").withColumnRenamed(
        "node", "set_id"
    )


def _label_prefixes(labels: np.ndarray, depth: int) -> np.ndarray:
    return labels >> (64 - SYMBOL_BITS * depth)


def _find_verified_links(
    members: list[dict], forest: LSHForest, depth: int
) -> tuple[np.ndarray, ...]:
    """Return each verified link in a tile once, as two ``members`` indices and a similarity."""
    is_host = _field_array(members, "is_host")
    labels = _field_array(members, "labels")
    host_indices = np.flatnonzero(is_host)
    guest_indices = np.flatnonzero(_field_array(members, "is_guest"))
    # Consider only LSH candidate pairs, so that the result does not depend on block assignment.
    is_candidate = np.zeros((len(host_indices), len(guest_indices)), bool)
    for prefixes in _label_prefixes(labels, depth).T:
        is_candidate |= prefixes[host_indices, None] == prefixes[guest_indices]
    is_candidate &= ~is_host[guest_indices] | (host_indices[:, None] < guest_indices)

    sets = [forest.shingles(member["text"]) for member in members]
    similarities = jaccard_matrix(sets, host_indices, guest_indices)
    rows, columns = np.nonzero(is_candidate & (similarities >= forest.threshold))
    return host_indices[rows], guest_indices[columns], similarities[rows, columns]


def _list_links(members: list[dict], forest: LSHForest, depth: int) -> Iterator[tuple]:
    for left, right, similarity in zip(*_find_verified_links(members, forest, depth)):
        yield members[left]["doc_id"], members[right]["doc_id"], similarity


def _summarize_links(
    members: list[dict], forest: LSHForest, depth: int
) -> Iterator[tuple]:
    """Return each linked set with its tile-local root (minimum id) and linked document count."""
    left, right, _ = _find_verified_links(members, forest, depth)
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    set_ids = _field_array(members, "set_id")
    neighbour_counts = np.bincount(
        sources, _field_array(members, "copies")[targets], len(members)
    )
    roots = set_ids.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, sources, roots[targets])
    linked = np.flatnonzero(neighbour_counts)
    return zip(
        set_ids[linked], roots[linked], neighbour_counts[linked].astype(np.int64)
    )


def _field_array(members: list[dict], name: str) -> np.ndarray:
    return np.array([member[name] for member in members])
