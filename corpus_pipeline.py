"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the output of the previous stage, and the data directory. Its output is
checkpointed as Parquet under ``spark.checkpoint.dir`` until the next stage's output is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hourcast.llm import language_id, quality
from hourcast.llm.near_duplicates import remove_near_duplicates
from hourcast.llm.queries import pack_documents, read_documents, read_table
from hourcast.llm.repeats import remove_repeats
from hourcast.llm.tasks import limit_arrow_batch_size
from hourcast.workspace import Scratch, written


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half their letters in one language learned from ``lang``.

    Null texts and texts without letters are dropped. If no row has a ``lang``, nothing else is
    dropped. Very long texts are scored in full, and duplicate rows are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_profiles(docs)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are anomalous or fail the base rules, including null and empty texts.

    With fewer than ten documents labelled as good, only the base rules apply. Very long texts are
    scored in full and not penalised for their length. Duplicate rows are all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    labels = read_table(spark, sf_dir, "labels")
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(quality.with_rule_statistics(docs), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows are collapsed into one. Texts without words never match other documents and are
    kept. Very long texts are compared in full.
    """
    limit_arrow_batch_size(spark)
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100 bytes or more that occurred earlier, and recompute ``n_chars``.

    Documents that lose all their text are dropped. Null texts are kept as empty strings. Very long
    texts are searched in full, across several shards. Duplicate rows are treated as one document
    and all receive the same result.
    """
    limit_arrow_batch_size(spark)
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicate rows, into 4,096-token sequences.

    A null or empty text yields only an end token, and a very long text is split into chunks.
    """
    limit_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed chunks.

    Extra columns pass through every stage except the last. Empty input produces empty output.
    """

    def run_stages(
        n_stages: int, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not n_stages:
            return read_documents(spark, sf_dir)
        _, stage = STAGES[n_stages - 1]
        with Scratch(spark) as scratch:
            return materialize(
                stage(spark, run_stages(n_stages - 1, scratch.keep), sf_dir)
            )

    return run_stages(len(STAGES), written)
