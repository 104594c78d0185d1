"""Balanced sharding that co-locates linked documents, using balanced label propagation.

Implements the method of Ugander and Backstrom with built-in functions only. Linked documents are
first distributed evenly. In each iteration they propose a move to the shard that holds most of
their neighbours, and a quota per shard pair limits how many moves are accepted. Unlinked documents
then fill the remaining capacity. Only per-shard counts are collected to the driver.

Potentially skewed keys, such as a heavily duplicated text, a high-degree document or a whole
shard, are always salted for joins and row numbering.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    crc32,
    desc,
    every,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    max_by,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from hourcast.llm import tasks
from hourcast.workspace import Scratch, written

_MIN_SALTS = 256
_ROWS_PER_SALT = 1 << 20
_DEFAULT_PASSES = 12
# Converged once this many consecutive iterations each move at most this fraction of the nodes.
_QUIET_PASSES, _QUIET_SHARE = 2, 0.01
_UNLINKED = -1


def _salt(id_col: str, n_rows: int, min_salts: int = _MIN_SALTS) -> Column:
    """Return a salt that limits any key of an ``n_rows`` table to about a million rows per bucket."""
    n_salts = max(min_salts, tasks.num_chunks(n_rows, _ROWS_PER_SALT))
    return pmod(xxhash64(id_col), lit(n_salts)).cast("int")


def _add_salted_row_number(
    df: DataFrame, n_rows: int, keys: Sequence[str] = (), order_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 0-based row number per key: the salt bucket's offset plus the index in it."""
    bucket_cols = [*keys, *order_by, "salt"]
    salted = df.withColumn("salt", _salt("doc_id", n_rows))
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy(*bucket_cols)) - col(
        "count"
    )
    offsets = (
        salted.groupBy(bucket_cols).count().select(*bucket_cols, offset.alias("place"))
    )
    local_index = (
        row_number().over(Window.partitionBy(bucket_cols).orderBy("doc_id")) - 1
    )
    return (
        salted.join(offsets, bucket_cols)
        .withColumn("place", col("place") + local_index)
        .drop("salt")
    )


def _interval_index(value: Column, starts: Sequence[int], offset: int = 0) -> Column:
    """Binary search the ascending ``starts`` for the index of the last one that is <= ``value``."""
    if len(starts) == 1:
        return lit(offset)
    mid = len(starts) // 2
    upper = _interval_index(value, starts[mid:], offset + mid)
    return when(
        value < starts[mid], _interval_index(value, starts[:mid], offset)
    ).otherwise(upper)


class _LabelPropagation:
    """Iteratively assigns linked documents to shards. ``docs`` must be materialized, with unique ids."""

    def __init__(
        self, docs: DataFrame, links: DataFrame, n_shards: int, scratch: Scratch
    ):
        self._docs = docs
        self._scratch = scratch
        self._n_rows = docs.count()
        base_size, remainder = divmod(self._n_rows, n_shards)
        self._capacity = [base_size + (shard < remainder) for shard in range(n_shards)]

        both_directions = "stack(2, a, b, b, a) AS (doc_id, neighbour)"
        edges = (
            links.toDF("a", "b").where("a != b").selectExpr(both_directions).distinct()
        )
        self._arcs = scratch.keep(
            edges.withColumn("salt", _salt("doc_id", self._n_rows))
        )
        by_neighbour = self._arcs.groupBy(col("neighbour").alias("doc_id"))
        linked = by_neighbour.agg(collect_set("salt").alias("salts")).join(
            docs, "doc_id"
        )
        round_robin = (col("place") % n_shards).cast("int")
        self._store(
            _add_salted_row_number(linked, self._n_rows).withColumn(
                "shard", round_robin
            ),
            lit(False),
        )

    def _store(self, assignments: DataFrame, has_moved: Column) -> float:
        """Materialize the assignments, update free capacity and return the fraction of nodes moved."""
        columns = ["doc_id", "salts", "shard", has_moved.alias("has_moved")]
        self._placed = self._scratch.keep(assignments.select(columns))
        counts = (
            self._placed.groupBy("shard")
            .agg(F.count("*"), count_if("has_moved"))
            .collect()
        )
        loads = {shard: load for shard, load, _ in counts}
        self._room = [
            size - loads.get(shard, 0) for shard, size in enumerate(self._capacity)
        ]
        return sum(n_moved for *_, n_moved in counts) / max(sum(loads.values()), 1)

    def _told_to_neighbours(
        self, nodes: DataFrame, *columns: Column | str
    ) -> DataFrame:
        """Return one row per neighbour of each node, as ``doc_id``, with the node's ``columns``."""
        join_keys = [col("doc_id").alias("neighbour"), explode("salts").alias("salt")]
        return self._arcs.join(
            nodes.select(*join_keys, *columns), ["neighbour", "salt"]
        )

    def _room_in(self, shard_col: str) -> Column:
        return get(tasks.large_literal(self._room, "array<long>"), shard_col)

    def _wishes(self, seed: int) -> DataFrame:
        """Propose moves for the nodes that would ``gain`` neighbours in a ``target`` shard.

        ``claim`` is the move's priority. ``is_last`` marks nodes whose id is greater than all their
        neighbours' ids. No two such nodes are adjacent.
        """
        votes = self._told_to_neighbours(self._placed, col("shard").alias("target"))
        vote_counts = votes.groupBy("doc_id", "target").agg(
            F.count("*").alias("count"), F.max("neighbour").alias("neighbour")
        )
        has_capacity = self._room_in("target") > 0
        tiebreaker = xxhash64("doc_id", "target", lit(seed))
        current_votes = F.max(
            when(col("target") == col("shard"), col("count")).otherwise(0)
        )
        by_node = vote_counts.join(self._placed, "doc_id").groupBy(
            "doc_id", "salts", "shard"
        )
        best_moves = by_node.agg(
            max_by("target", struct("count", has_capacity, tiebreaker)).alias("target"),
            (F.max("count") - current_votes).alias("gain"),
            F.sum("count").alias("degree"),
            every(col("neighbour") < col("doc_id")).alias("is_last"),
        )
        priority = struct(has_capacity, "gain", -col("degree"), tiebreaker, "doc_id")
        return best_moves.where("gain > 0").withColumn("claim", priority)

    def _sure_gains(self, proposals: DataFrame) -> DataFrame:
        """Keep the proposals whose gain stays positive even if higher-priority neighbours also move.

        Such a neighbour reduces the gain by one if it leaves the target shard, and by one if it
        enters the source shard. The adjusted gains are additive, so every iteration with a move
        reduces the edge cut.
        """
        shard_changes = expr("stack(2, shard, true, target, false) AS (at, is_leaving)")
        messages = self._told_to_neighbours(proposals, "shard", "target", "claim")
        sender_salt = _salt("neighbour", self._n_rows).alias("salt")
        neighbour_moves = messages.select(
            "doc_id", sender_salt, col("claim").alias("rival"), shard_changes
        )
        joined = neighbour_moves.join(
            proposals.withColumn("salt", explode("salts")), ["doc_id", "salt"]
        )
        conflicts = joined.where("rival > claim AND at = if(is_leaving, target, shard)")
        move_cols = ["doc_id", "shard", "target"]
        gain_terms = proposals.select(*move_cols, "gain").union(
            conflicts.select(*move_cols, lit(-1))
        )
        return (
            gain_terms.groupBy(move_cols)
            .agg(F.sum("gain").alias("gain"))
            .where("gain > 0")
        )

    def _quotas(self, moves: DataFrame) -> DataFrame:
        """Compute each shard pair's quota: an even swap, plus extra moves up to the target's capacity."""
        demand = moves.groupBy("shard", "target").agg(
            F.count("*").alias("asking"), avg("gain").alias("worth")
        )
        pair_window = Window.partitionBy(
            least("shard", "target"), greatest("shard", "target")
        )
        n_swaps = F.sum("asking").over(pair_window) - F.max("asking").over(pair_window)
        surplus = col("asking") - col("traded")
        target_window = Window.partitionBy("target").orderBy(desc("worth"), "shard")
        free_capacity = self._room_in("target") - (
            F.sum(surplus).over(target_window) - surplus
        )
        quota = col("traded") + greatest(least(surplus, free_capacity), lit(0))
        return demand.withColumn("traded", n_swaps).select(
            "shard", "target", quota.alias("quota")
        )

    def _admitted(self, moves: DataFrame) -> DataFrame:
        """Return the moves within the quotas, preferring larger gains. Skips ranking if all fit."""
        incoming_counts = moves.groupBy("target").count().collect()
        if all(count <= self._room[target] for target, count in incoming_counts):
            return moves
        pair_cols = ["shard", "target"]
        tiered = moves.withColumn("tier", -floor(log2("gain")))
        ranked = _add_salted_row_number(tiered, self._n_rows, pair_cols, ["tier"])
        return ranked.join(self._quotas(moves), pair_cols).where("place < quota")

    def improve(self, max_iterations: int) -> None:
        """Run label propagation until it converges or reaches ``max_iterations``.

        If at least half of the initial proposals come from ``is_last`` nodes, as in star graphs,
        only those nodes move in the first iteration.
        """
        stable_iterations = 0
        for iteration in range(max_iterations):
            with Scratch(self._scratch.spark) as scratch:
                proposals = scratch.keep(self._wishes(iteration))
                n_proposals, n_local_maxima = proposals.agg(
                    F.count("*"), count_if("is_last")
                ).first()
                if not n_proposals:
                    return
                if not iteration and 2 * n_local_maxima >= n_proposals:
                    moves = proposals.where("is_last")
                else:
                    moves = scratch.keep(self._sure_gains(proposals))
                accepted = self._admitted(moves).select("doc_id", "target")
                updated = self._placed.join(accepted, "doc_id", "left")
                updated = updated.withColumn("shard", coalesce("target", "shard"))
                stable_iterations = (
                    0
                    if self._store(updated, isnotnull("target")) > _QUIET_SHARE
                    else stable_iterations + 1
                )
            if stable_iterations == _QUIET_PASSES:
                return

    def filled(self) -> DataFrame:
        """Add ``shard`` and ``slot`` to all documents. Linked documents take the first slots."""
        joined = self._docs.join(
            self._placed.select("doc_id", "shard"), "doc_id", "left"
        )
        numbered = _add_salted_row_number(
            joined.fillna(_UNLINKED, "shard"), self._n_rows, ["shard"]
        )
        ends = list(accumulate(self._room))
        row_index = col("place")
        offsets = [size - end for size, end in zip(self._capacity, ends)]
        fill_shard = when(
            col("shard") == _UNLINKED, _interval_index(row_index, [0, *ends[:-1]])
        )
        offset = coalesce(
            get(tasks.large_literal(offsets, "array<long>"), "filling"), lit(0)
        )
        assignment_cols = {
            "shard": coalesce("filling", "shard"),
            "slot": row_index + offset,
        }
        assigned = numbered.withColumn("filling", fill_shard).withColumns(
            assignment_cols
        )
        return assigned.select(*self._docs.columns, *assignment_cols)


def _placed(
    docs: DataFrame, links: DataFrame, n_shards: int, max_iterations: int
) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        propagation = _LabelPropagation(docs, links, n_shards, scratch)
        propagation.improve(max_iterations)
        return written(propagation.filled())


def _validate_shard_count(n_shards: int) -> None:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    max_iterations: int = _DEFAULT_PASSES,
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a ``slot`` within it, both 0-based and contiguous.

    Shard sizes differ by at most one document, regardless of the links. ``links`` has two id
    columns. Each iteration reduces the number of cross-shard links, until two consecutive
    iterations move at most 1% of the linked documents. This is a local optimum, not a minimum cut.

    Rows are deduplicated by id, and all null ids count as one document. Other columns, including
    the text, are not read. Links are undirected and deduplicated. Self-links and links to null or
    unknown ids are ignored. Ties are broken by id hashes, so the result is independent of row
    order and cluster configuration. Empty input produces empty output.
    """
    _validate_shard_count(n_shards)
    return _placed(
        written(docs.select("doc_id").distinct()), links, n_shards, max_iterations
    )


def build_group_links(docs: DataFrame, key: str, n_shards: int) -> DataFrame:
    """Link each ``doc_id`` to a ``hub``, the minimum id among rows with the same non-null key.

    A group larger than a shard has to be split anyway. It is linked as the fewest equal-sized star
    graphs that each fit in a shard, so that it ends up in a few shards instead of filling one and
    scattering across all the others.
    """
    _validate_shard_count(n_shards)
    n_rows = docs.count()
    keyed = docs.select("doc_id", col(key).alias("key")).dropna()
    salted = keyed.withColumn(
        "salt", _salt("doc_id", n_rows, max(_MIN_SALTS, 8 * n_shards))
    )
    buckets = salted.groupBy("key", "salt").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("n")
    )

    key_window = Window.partitionBy("key")
    size = F.sum("n").over(key_window)
    offset = F.sum("n").over(key_window.orderBy("salt")) - col("n")
    n_stars = ceil(size / tasks.num_chunks(n_rows, n_shards))
    buckets = buckets.withColumns(
        {"star": floor(offset / size * n_stars), "size": size}
    )
    star_window = Window.partitionBy("key", "star")
    hubs = buckets.where("size > 1").withColumn("hub", F.min("hub").over(star_window))
    return (
        salted.join(hubs, ["key", "salt"])
        .select("doc_id", "hub")
        .where("doc_id != hub")
    )


def build_shard_manifest(
    docs: DataFrame, n_shards: int, header_bytes: int = 8
) -> DataFrame:
    """Build a shard manifest that co-locates identical texts.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``. ``size`` is the text's
    UTF-8 byte length plus the per-record ``header_bytes``. Texts of any length are read once,
    compared by SHA-256 and never shuffled. Null text is treated as empty. Rows with the same id,
    or a null id, are deduplicated by keeping the smallest digest. Other columns are ignored, and
    empty input produces empty output.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = struct(
        unhex(sha2(text_bytes, 256)).alias("digest"),
        (length(text_bytes).cast("long") + header_bytes).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    by_id = docs.select("doc_id", metadata.alias("first")).groupBy("doc_id")
    deduplicated = written(
        by_id.agg(F.min("first").alias("first")).select("doc_id", "first.*")
    )
    links = build_group_links(deduplicated, "digest", n_shards)
    return _placed(deduplicated.drop("digest"), links, n_shards, _DEFAULT_PASSES)
