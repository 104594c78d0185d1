"""MinHash near-deduplication using a multi-index Hamming join, verified on full shingle sets.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never paired.
2. Nodes that share an index key are grouped under a hub, one of the smallest of them. All nodes
   under one hub form its neighbourhood, and any two close signatures share a neighbourhood.
3. Each node is first compared with its nearest hub. This connects a cluster of near-duplicates of
   any size with one comparison per member.
4. Neighbourhoods that still span several components are compared in tiles of bounded size, only
   across components. A pass over signatures finds the members with a candidate match, and a pass
   over just their texts verifies the links. Tasks emit only component merges, never the pairs.
5. If such a neighbourhood is large, as with pages built from one template, the shingles unique to
   each member are counted first. Two members that both have too many of those are never compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hourcast.llm import arrays, minhash, tasks
from hourcast.llm.components import connected_components
from hourcast.workspace import Scratch, written

_KEYS_PER_TASK = 1 << 22
_NODES_PER_KEY = 512
_TILE_COLUMNS = "hub", "low_block", "high_block"
_BLOCK_SIZE = 2048
_HOT_KEY_THRESHOLD = 256
_BLOCKS_PER_GROUP = 4
_GROUPS_PER_TASK = 8
# When sizing a block, this many shingles of text count as one signature.
_SHINGLES_PER_POSITION = 256
_SHINGLES_PER_RANGE = 1 << 20
_MULTIPLE_OWNERS = -1

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold for linking two documents, and the index used to find candidates."""

    shingle_words: int = 5
    min_percent: int = 75
    index: minhash.MultiIndex = minhash.MultiIndex()

    def __post_init__(self) -> None:
        if self.index.miss_chance(self.min_percent / 100) > 0.01:
            raise ValueError(
                "this index would miss over 1% of such links; use shorter chunks"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return minhash.build_shingle_sets(texts, self.shingle_words)

    def sketch(self, texts: pa.Array) -> dict:
        shingles, bounds = self.shingles(texts)
        return dict(
            n_shingles=np.diff(bounds),
            set_high=arrays.row_sums(shingles, bounds).view(np.int64),
            set_low=arrays.row_sums(arrays.mix64(shingles), bounds).view(np.int64),
            signature=self.index.signatures(shingles, bounds),
        )

    def keys(self, signature: str) -> Column:
        @arrow_udf("array<long>")
        def index_keys(signatures: pa.Array) -> pa.Array:
            keys = self.index.keys(self.index.matrix(signatures))
            return arrays.to_list_column(
                keys.ravel(), keys.shape[1] * np.arange(len(keys) + 1)
            )

        return index_keys(signature)

    def distance(self, first: str, second: str) -> Column:
        @arrow_udf("int")
        def distance(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                self.index.distances(self.index.matrix(left), self.index.matrix(right))
            )

        return distance(first, second)

    def holds(self, first: str, second: str) -> Column:
        @arrow_udf("boolean")
        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            results = []
            for left_block in arrays.iter_text_blocks(left):
                right_block = right.slice(
                    left_block.offset - left.offset, len(left_block)
                )
                results.append(
                    self.is_met(
                        *minhash.intersection_and_union_sizes(
                            left_block, right_block, self.shingle_words
                        )
                    )
                )
            return pa.array(np.concatenate(results))

        return is_similar(first, second)

    def is_met(self, intersection: Sizes, union: Sizes) -> Sizes:
        return 100 * intersection >= self.min_percent * union

    def sizes_allow(self, size: Sizes, other: Sizes) -> Sizes:
        """Check whether two sets are close enough in size to reach the similarity threshold."""
        return self.is_met(size, other) & self.is_met(other, size)


class _Tile:
    """A pair of blocks from one neighbourhood, or a single block compared with itself."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        self.rows, self.similarity = rows, similarity
        self.roots = rows["root"].to_numpy().copy()

    @classmethod
    def all_in(cls, rows: pa.Table, similarity: SimilarityConfig) -> Iterator[_Tile]:
        rows = rows.sort_by(
            [(name, "ascending") for name in (*_TILE_COLUMNS, "block", "n_shingles")]
        )
        for start, end in pairwise(
            arrays.run_bounds(*(rows[name].to_numpy() for name in _TILE_COLUMNS))
        ):
            yield cls(rows.slice(start, end - start), similarity)

    def _close_partners(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the later rows that are within ``max_distance`` and have another root.

        At least one row of each pair must have ``leads`` set.
        """
        index = self.similarity.index
        signatures = index.matrix(self.rows["signature"])
        sizes = self.rows["n_shingles"].to_numpy()
        block_ids = self.rows["block"].to_numpy()
        low_rows, high_rows = (
            np.flatnonzero(block_ids == self.rows[name][0].as_py())
            for name in _TILE_COLUMNS[1:]
        )
        is_leader = self.rows["leads"].to_numpy()
        for row in low_rows:
            candidates = (
                high_rows if is_leader[row] else high_rows[is_leader[high_rows]]
            )
            candidates = candidates[
                (candidates > row) & (self.roots[candidates] != self.roots[row])
            ]
            candidates = candidates[
                self.similarity.sizes_allow(sizes[row], sizes[candidates])
            ]
            if len(candidates):
                distances = index.distances(signatures[row], signatures[candidates])
                if distances.min() <= index.max_distance:
                    yield row, candidates[distances <= index.max_distance]

    def undecided(self) -> dict[str, np.ndarray]:
        """Return the members that have at least one candidate match to verify."""
        has_candidate = np.zeros(len(self.rows), bool)
        for row, candidates in self._close_partners():
            has_candidate[row] = has_candidate[candidates] = True
        columns = "hub", "node", "root", "leads", "n_shingles"
        return {name: self.rows[name].to_numpy()[has_candidate] for name in columns}

    def merges(self) -> dict[str, np.ndarray]:
        """Verify candidates and map each merged root, once, to the smallest root it is connected to.

        Rows that are already in the same component are not compared again.
        """
        texts = self.rows["text"].combine_chunks()
        shingle_sets = [
            self.similarity.shingles(block) for block in arrays.iter_text_blocks(texts)
        ]
        vocabulary, shingle_ids = np.unique(
            np.concatenate([hashes for hashes, _ in shingle_sets]), return_inverse=True
        )
        sizes = self.rows["n_shingles"].to_numpy()
        starts = arrays.lengths_to_bounds(sizes)
        last_seen_row = np.full(len(vocabulary), -1)
        for row, candidates in self._close_partners():
            last_seen_row[shingle_ids[starts[row] : starts[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[
                        arrays.concat_ranges(starts[candidates], sizes[candidates])
                    ]
                ]
                == row
            )
            n_shared = arrays.row_sums(
                is_shared, arrays.lengths_to_bounds(sizes[candidates])
            )
            matches = candidates[
                self.similarity.is_met(
                    n_shared, sizes[row] + sizes[candidates] - n_shared
                )
            ]
            merged_roots = self.roots[np.append(matches, row)]
            self.roots[np.isin(self.roots, merged_roots)] = merged_roots.min()
        old_roots, first_rows = np.unique(
            self.rows["root"].to_numpy(), return_index=True
        )
        new_roots = self.roots[first_rows]
        return {
            "root": old_roots[old_roots != new_roots],
            "other": new_roots[old_roots != new_roots],
        }


def _alias_for_pair_side(df: DataFrame, side: str) -> DataFrame:
    """Rename ``node`` to ``side`` and prefix the other columns, for joining to one side of a pair."""
    return df.toDF(
        *(side if name == "node" else f"{side}_{name}" for name in df.columns)
    )


def _broadcast_if_small(stored: DataFrame, row_bytes: int = 32) -> DataFrame:
    return tasks.broadcast_if_small(stored, stored.count(), row_bytes)


def _join_on_hub(
    rows: DataFrame, stored: DataFrame, row_bytes: int = 32, how: str = "inner"
) -> DataFrame:
    """Join on the potentially skewed ``hub`` key, by broadcast if possible and otherwise with salting."""
    if tasks.fits_in_broadcast(rows.sparkSession, stored.count(), row_bytes):
        return rows.join(broadcast(stored), "hub", how)
    return tasks.salted_join(rows, stored, "hub", "node", how)


def _find_shingle_owners(
    shingles: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and each one's only node, or ``_MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(shingles)
    run_starts = arrays.run_bounds(shingles[order])[:-1]
    min_node, max_node = (
        ufunc.reduceat(nodes[order], run_starts) for ufunc in (np.minimum, np.maximum)
    )
    return shingles[order[run_starts]], np.where(
        min_node == max_node, min_node, _MULTIPLE_OWNERS
    )


def _count_unique_shingles(
    texts: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Count the shingles unique to each ``node`` as ``n_own``, omitting nodes that have none.

    Each batch is pre-aggregated on the map side into one packed array per shingle hash range, so a
    template's shingles are shuffled once per batch rather than once per page.
    """
    n_ranges = tasks.num_chunks(n_shingles, _SHINGLES_PER_RANGE)
    shuffle_schema = tasks.OutputSchema("range int, shingles binary, nodes binary")
    count_schema = tasks.OutputSchema("node long, n_own long")

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets, bounds = zip(
                *map(similarity.shingles, arrays.iter_text_blocks(batch["text"]))
            )
            nodes = np.repeat(
                batch["node"].to_numpy(), np.concatenate(list(map(np.diff, bounds)))
            )
            shingles, nodes = _find_shingle_owners(np.concatenate(shingle_sets), nodes)
            range_ids = (shingles >> 32) * np.uint64(n_ranges) >> 32
            range_bounds = arrays.run_bounds(range_ids)
            yield shuffle_schema.batch(
                range=range_ids[range_bounds[:-1]],
                shingles=arrays.to_binary_column(shingles, range_bounds),
                nodes=arrays.to_binary_column(nodes, range_bounds),
            )

    def count_in_range(group: pa.Table) -> pa.Table:
        occurrences = (
            arrays.flat_bytes(group[name])[0].view("<i8")
            for name in ("shingles", "nodes")
        )
        nodes = _find_shingle_owners(*occurrences)[1]
        nodes, n_unique = np.unique(
            nodes[nodes != _MULTIPLE_OWNERS], return_counts=True
        )
        return count_schema.table([count_schema.batch(node=nodes, n_own=n_unique)])

    return (
        texts.mapInArrow(pack_by_range, shuffle_schema.fields)
        .repartition(
            tasks.num_shuffle_partitions(
                texts.sparkSession, n_ranges // _GROUPS_PER_TASK
            ),
            "range",
        )
        .groupBy("range")
        .applyInArrow(count_in_range, count_schema.fields)
        .groupBy("node")
        .agg(F.sum("n_own").alias("n_own"))
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even if ids are null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


class _ComponentFinder:
    """Finds the connected components of a materialized table of nodes.

    After indexing, every step processes only the nodes that share a key. Intermediate tables are
    counted, and broadcast in joins when small enough.
    """

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        block_size: int,
        scratch: Scratch,
    ):
        self.spark = docs.sparkSession
        self.similarity = similarity
        self.block_size = block_size
        self.scratch = scratch
        self.members = scratch.keep(self._neighbourhoods(nodes))
        candidates = scratch.keep(
            nodes.join(_broadcast_if_small(self.members.select("node")), "node", "semi")
        )
        sketches = candidates.select("node", "n_shingles", "signature")
        self.sketch_bytes = 32 + 2 * similarity.index.length
        self.sketches = _broadcast_if_small(sketches, self.sketch_bytes)
        candidate_keys = _broadcast_if_small(
            candidates.select("node", "identity"), row_bytes=48
        )
        texts = docs.select(_document_key(), "text").join(candidate_keys, "identity")
        self.texts = scratch.keep(texts.select("node", "text"))

    def _neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        """Pair every ``hub`` with itself and with each ``node`` that shares an index key with it."""

        def explode_keys(rows: DataFrame) -> DataFrame:
            return rows.select(
                "node", explode(self.similarity.keys("signature")).alias("key")
            )

        hot_keys = self.scratch.keep(
            explode_keys(nodes.where(tasks.is_sampled("node")))
            .groupBy("key")
            .agg(
                tasks.estimate_num_splits(count("*"), _NODES_PER_KEY).alias("salts"),
                F.min("node").alias("scouted_hub"),
            )
            .where(col("salts") > 1)
        )
        n_keys = nodes.count() * self.similarity.index.n_keys
        n_partitions = tasks.num_shuffle_partitions(
            self.spark, n_keys // _KEYS_PER_TASK
        )
        return (
            tasks.filter_duplicate_key_candidates(
                explode_keys(nodes), "node", hot_keys, n_partitions
            )
            .select(coalesce("scouted_hub", "first_member").alias("hub"), "node")
            .distinct()
        )

    def _nearest_hubs(self) -> DataFrame:
        """Pair each node with its nearest hub, if that hub is within ``max_distance``."""
        non_hub_members = self.members.where(col("node") != col("hub"))
        pairs = (
            _join_on_hub(
                non_hub_members,
                _alias_for_pair_side(self.sketches, "hub"),
                self.sketch_bytes,
            )
            .join(self.sketches, "node")
            .where(
                self.similarity.sizes_allow(col("n_shingles"), col("hub_n_shingles"))
            )
        )
        distance = self.similarity.distance("signature", "hub_signature").alias(
            "distance"
        )
        return (
            pairs.select("node", struct(distance, "hub").alias("nearest"))
            .groupBy("node")
            .agg(F.min("nearest").alias("nearest"))
            .where(col("nearest.distance") <= self.similarity.index.max_distance)
            .select("node", "nearest.hub")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized pairs to those whose exact Jaccard similarity meets the threshold."""
        n_pairs = pairs.count()

        def get_texts(side: str) -> DataFrame:
            texts = _alias_for_pair_side(self.texts, side)
            if tasks.fits_in_broadcast(self.spark, n_pairs, 32):
                return texts.join(broadcast(pairs.select(side)), side, "semi")
            return texts

        with_hub_text = tasks.salted_join(
            pairs, get_texts("hub"), "hub", "node", "inner"
        )
        with_both_texts = with_hub_text.join(get_texts("node"), "node")
        return with_both_texts.where(
            self.similarity.holds("hub_text", "node_text")
        ).select("node", "hub")

    def _in_tiles(
        self,
        members: DataFrame,
        node_data: DataFrame,
        compare: Callable[[_Tile], dict],
        fields: str,
    ) -> DataFrame:
        """Run ``compare`` on pairs of blocks of each neighbourhood that has a leader (``leads`` set).

        Leaders fill the first blocks, and only pairs that include a leader block are formed. Each
        member occupies ``places`` slots in a block and is joined with its row of ``node_data``. It is
        replicated for every block it is paired with, so blocks are as large as task memory allows.
        """

        def count_blocks(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, col("places")).otherwise(0)) / self.block_size
            )

        is_leader = col("leads")
        fits_one_block = F.sum("places") <= self.block_size
        block_counts = members.groupBy("hub").agg(
            count_blocks(is_leader).alias("outer"),
            when(fits_one_block, 0).otherwise(count_blocks(~is_leader)).alias("inner"),
            F.sum("places").alias("size"),
        )
        n_outer = col("outer")
        n_inner = col("inner")
        node_hash = xxhash64("node")
        block_counts = self.scratch.keep(block_counts.where(n_outer > 0))
        (total_slots,) = block_counts.agg(F.sum(2 * n_outer * col("size"))).first()
        slots_per_task = self.block_size * _BLOCKS_PER_GROUP * _GROUPS_PER_TASK
        n_partitions = tasks.num_shuffle_partitions(
            self.spark, (total_slots or 0) // slots_per_task
        )

        in_outer_block = is_leader | (n_inner == 0)
        block = when(in_outer_block, pmod(node_hash, n_outer)).otherwise(
            n_outer + pmod(node_hash, n_inner)
        )
        paired_blocks = sequence(
            lit(0), when(in_outer_block, n_outer + n_inner).otherwise(n_outer) - 1
        )
        schema = tasks.OutputSchema(fields)
        similarity = self.similarity

        def compare_tiles(rows: pa.Table) -> pa.Table:
            results = [compare(tile) for tile in _Tile.all_in(rows, similarity)]
            columns = {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
            return schema.table([schema.batch(**columns)])

        return (
            _join_on_hub(members, block_counts)
            .join(node_data, "node")
            .withColumns({"block": block, "met": explode(paired_blocks)})
            .withColumn("low_block", least("block", "met"))
            .withColumn("high_block", greatest("block", "met"))
            .withColumn(
                "group",
                pmod(xxhash64(*_TILE_COLUMNS), lit(_GROUPS_PER_TASK * n_partitions)),
            )
            .repartition(n_partitions, "group")
            .groupBy("group")
            .applyInArrow(compare_tiles, schema.fields)
        )

    def _loners(self, nodes: DataFrame) -> DataFrame:
        """Flag outliers as ``is_loner``: nodes with too many shingles that no other given node has.

        A node is an outlier if it would miss the threshold even against a same-sized node that
        shares all of its other shingles. It follows that no two outliers can meet the threshold.
        """
        node_ids = _broadcast_if_small(nodes)
        texts, sketches = (
            df.join(node_ids, "node", "semi") for df in (self.texts, self.sketches)
        )
        (n_shingles,) = sketches.agg(F.sum("n_shingles")).first()
        counts = _count_unique_shingles(texts, self.similarity, n_shingles).join(
            self.sketches, "node"
        )
        size = col("n_shingles")
        n_unique = col("n_own")
        outliers = counts.where(
            ~self.similarity.is_met(size - n_unique, size + n_unique)
        )
        return self.scratch.keep(outliers.select("node", lit(True).alias("is_loner")))

    def _with_fewest_leading(self, members: DataFrame) -> DataFrame:
        """Reassign ``leads`` in large neighbourhoods to reduce the number of comparisons.

        Every missing link has an endpoint outside the hub's component, and one that is not an
        outlier. Either set can therefore serve as the leaders, and the smaller one is chosen.
        """
        materialize = self.scratch.keep
        leader_counts = members.where("leads").groupBy("hub").count()
        hot_hubs = materialize(
            leader_counts.where(col("count") > min(_HOT_KEY_THRESHOLD, self.block_size))
        )
        if not hot_hubs.count():
            return members
        hot_members = materialize(_join_on_hub(members, hot_hubs))
        outliers = _broadcast_if_small(self._loners(hot_members.select("node")))
        by_hub = hot_members.join(outliers, "node", "left").groupBy("hub")
        strategies = materialize(
            by_hub.agg(expr("count_if(is_loner IS NULL) < max(count) AS by_loners"))
        )
        with_strategy = _join_on_hub(members, strategies, how="left").join(
            outliers, "node", "left"
        )
        is_leader = expr("if(by_loners, is_loner IS NULL, leads)")
        return materialize(
            with_strategy.withColumn("leads", is_leader).select(members.columns)
        )

    def components(self) -> DataFrame:
        """Return each linked ``node`` with the ``root`` of its connected component."""
        materialize = self.scratch.keep
        roots = connected_components(
            self._confirmed(materialize(self._nearest_hubs())), self.scratch
        )
        members = materialize(
            _join_on_hub(self.members, _alias_for_pair_side(roots, "hub"), how="left")
            .join(_broadcast_if_small(roots), "node", "left")
            .withColumn("root", coalesce("root", "node"))
            .withColumn("leads", col("root") != coalesce("hub_root", "hub"))
            .select("hub", "node", "root", "leads", lit(1).alias("places"))
        )
        members = self._with_fewest_leading(members)
        fields = "hub long, node long, root long, leads boolean, n_shingles long"
        candidates = materialize(
            self._in_tiles(members, self.sketches, _Tile.undecided, fields).distinct()
        )
        if not candidates.count():
            return roots
        n_slots = ceil(col("n_shingles") / _SHINGLES_PER_POSITION)
        members = candidates.withColumn("places", n_slots).drop("n_shingles")
        texts = self.texts.join(
            _broadcast_if_small(candidates.select("node")), "node", "semi"
        )
        node_data = texts.join(self.sketches, "node")
        merges = self._in_tiles(
            members, node_data, _Tile.merges, "root long, other long"
        )
        return connected_components(roots.union(merges.distinct()), self.scratch)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    fields = "n_shingles long, set_high long, set_low long, signature binary"
    set_hash_columns = ["set_high", "set_low"]
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(
            tasks.with_text_metrics(
                docs.select(_document_key(), "text"), similarity.sketch, fields
            )
            .drop("text")
            .withColumn("node", monotonically_increasing_id())
        )
        representative = F.min(
            struct("node", "identity", "n_shingles", "signature")
        ).alias("first")
        nodes = scratch.keep(
            sketches.where(col("n_shingles") > 0)
            .groupBy(set_hash_columns)
            .agg(representative, F.min("identity.doc_id").alias("first_id"))
            .select(*set_hash_columns, "first_id", "first.*")
        )
        roots = _ComponentFinder(
            docs, nodes, similarity, block_size, scratch
        ).components()

        with_roots = nodes.join(_broadcast_if_small(roots), "node", "left")
        with_roots = with_roots.withColumn("root", coalesce("root", "node"))
        linked_nodes = with_roots.join(
            _broadcast_if_small(roots.select("root")), "root", "semi"
        )
        labels = linked_nodes.groupBy("root").agg(F.min("first_id").alias("linked_id"))
        with_labels = with_roots.join(
            tasks.broadcast_if_small(labels, roots.count()), "root", "left"
        )
        with_labels = with_labels.select(
            *set_hash_columns, "root", "linked_id", "first_id"
        )
        component_id = coalesce("linked_id", "first_id", "identity.doc_id")
        return written(
            sketches.join(with_labels, set_hash_columns, "left").select(
                "identity",
                coalesce("root", "node").alias("root"),
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("identity.doc_id")).alias("kept"),
            )
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Text is split into words on ASCII whitespace, with A to Z lowercased. Documents are linked if
    the Jaccard similarity of their shingle sets meets the threshold; ``component_id`` is the
    smallest ``doc_id`` in the connected component, and that document is kept. There are no false
    positives. MinHash is probabilistic, so a link at exactly 75% is missed about twice in 100,000
    times, and one at 80% less than once in 100 million.

    A text that is null or has no words is never linked. Duplicate rows get identical results. A
    null id never labels a component, so such a row is kept only if all ids in its component are
    null. Other columns are ignored, and empty input gives empty output. A very long text is
    shingled in full and takes up more of a block. ``block_size`` bounds task memory and never
    changes the result.
    """
    assignments = _assign_components(docs, similarity, block_size)
    return assignments.select("identity.doc_id", "n_shingles", "component_id", "kept")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each ``find_near_duplicates`` component."""
    assignments = _assign_components(docs, similarity, _BLOCK_SIZE)
    representatives = (
        assignments.where("kept")
        .groupBy("root")
        .agg(F.min("identity").alias("identity"))
    )
    rows = docs.select(_document_key(), struct("*").alias("row"))
    # Flat join keys let the join and the deduplication share a single shuffle of the texts.
    join_keys = {
        "id_hash": xxhash64("identity.doc_id"),
        "text_hash": col("identity.text_hash"),
    }
    rows, representatives = (
        df.withColumns(join_keys).drop("identity") for df in (rows, representatives)
    )
    return (
        rows.join(representatives, list(join_keys))
        .dropDuplicates(list(join_keys))
        .select("row.*")
    )
