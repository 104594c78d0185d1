"""Write training files from a shard assignment, and report on the quality of the assignment.

Both use only built-in functions. A shard may be far too large for one task, so no step loads a
whole shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    min_by,
    raise_error,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from hourcast.llm import tasks
from hourcast.workspace import replace_folder

_PLACEMENT_COLUMNS = ("shard", "block", "slot")


def write_shards(
    docs: DataFrame, placement: DataFrame, path: str, block_rows: int = 50_000
) -> DataFrame:
    """Write the documents as Parquet partitioned by ``shard=S/block=B``, and read them back.

    ``placement`` maps each ``doc_id`` to a ``shard`` and ``slot``. Each block is one file of
    ``block_rows`` consecutive slots in order, so a reader can resume at any slot. Existing data at
    ``path`` stays readable until the write completes, and is then kept under ``_replaced``.

    Texts are written unchanged, including null, empty and very long ones. So are all other columns,
    except that ``shard``, ``block`` and ``slot`` are replaced. Rows with duplicate or null ids are
    deduplicated to the one with the smallest text digest, matching the manifest; ties are broken by
    a hash of the other columns. A document without a placement raises an error, and a slot without
    a document stays unused. Empty input gives empty output.
    """
    if block_rows < 1:
        raise ValueError("a block must hold at least one document")
    spark = docs.sparkSession
    payload_df = docs.drop(*_PLACEMENT_COLUMNS)
    digest = sha2(coalesce("row.text", lit("")).cast("binary"), 256)
    precedence = struct(digest, xxhash64(to_json(col("row").dropFields("text"))))
    # Unlike a join, a union allows map-side aggregation of skewed ids before the shuffle.
    merged_df = (
        payload_df.select("doc_id", struct("*").alias("row"))
        .withColumn("precedence", precedence)
        .unionByName(
            placement.select("doc_id", "shard", "slot"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            min_by("row", "precedence").alias("row"),
            *[F.max(name).alias(name) for name in ("shard", "slot")],
        )
        .where("row IS NOT NULL")
    )
    missing_shard_error = raise_error(
        format_string("document %s has no shard", "doc_id")
    )
    block = expr(f"slot div {block_rows} AS block")
    output_df = merged_df.select(
        "row.*", "slot", coalesce("shard", missing_shard_error).alias("shard"), block
    )
    n_partitions = tasks.num_shuffle_partitions(
        spark, tasks.num_chunks(placement.count(), block_rows)
    )
    sorted_df = output_df.repartition(
        n_partitions, "shard", "block"
    ).sortWithinPartitions(*_PLACEMENT_COLUMNS)
    replace_folder(spark, path, sorted_df.write.partitionBy("shard", "block").parquet)
    return spark.read.schema(output_df.schema).parquet(path)


def build_shard_report(placement: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``inner_links`` and ``cut_links`` for each non-empty ``shard``.

    ``links`` has two id columns. Links are undirected and deduplicated, but a cut link is counted
    in both of its shards. Self-loops and links to null or unassigned ids are ignored, as are other
    columns of ``placement``. An empty placement gives no rows.
    """
    doc_shards = placement.select("doc_id", "shard")
    symmetrize_expr = "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    edges = links.toDF("a", "b").where("a != b").selectExpr(symmetrize_expr).distinct()
    neighbour_shards = doc_shards.toDF("neighbour", "target")
    edges_with_target = tasks.salted_join(
        edges, neighbour_shards, "neighbour", "doc_id", "inner"
    )
    edge_counts = (
        edges_with_target.groupBy("doc_id", "target").count().join(doc_shards, "doc_id")
    )
    link_counts = edge_counts.groupBy("shard").agg(
        expr("sum(if(target = shard, count, 0)) div 2 AS inner_links"),
        expr("sum(if(target = shard, 0, count)) AS cut_links"),
    )
    shard_sizes = doc_shards.groupBy("shard").agg(count("*").alias("n_docs"))
    return shard_sizes.join(link_counts, "shard", "left").fillna(
        0, ["inner_links", "cut_links"]
    )
