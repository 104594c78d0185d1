"""Queries that run each corpus operator on a full table of a data directory with default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from hourcast.llm import language_id, lm_scoring, nearest, packing, quality, tasks
from hourcast.llm.byte_bpe import ByteBpe, encode_texts, read_ranks
from hourcast.llm.near_duplicates import find_near_duplicates
from hourcast.llm.repeats import find_repeats
from hourcast.llm.sharding import build_shard_manifest
from hourcast.llm.tokenizer import resolve_tokenizer_path
from hourcast.llm.url_rules import apply_url_rules
from hourcast.operators.skew import leaves_cores_idle
from hourcast.workspace import create_small_dataframe, written

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and prepare it for text processing.

    Limits the Arrow batch size for texts, and repartitions a single small file to use all cores.
    """
    tasks.limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    if leaves_cores_idle(docs):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def _is_held_out(folds: int) -> Column:
    """Flag one of ``folds`` folds as held out, by CRC32 of ``doc_id``. Null ids are not held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return fold.eqNullSafe(2).alias("held_out")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 100+ earlier bytes, with a digest of the rest."""
    tasks.limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, min_length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    vocabulary_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        docs, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as the packing search can find."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the documents."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", _is_held_out(4), "text", "lang"
    )
    model = language_id.fit_language_profiles(docs.where(~col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability with a model trained on 6/7 of the documents."""
    docs = read_documents(spark, data_dir).select("doc_id", _is_held_out(7), "text")
    model = lm_scoring.fit_ngram_model(docs.where(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and 75% overlap."""
    return find_near_duplicates(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding."""
    vectors = written(
        nearest.quantize_embeddings(
            read_table(spark, data_dir, "embeddings"), scale=256
        )
    )
    return nearest.top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    bpe = ByteBpe(read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)))
    encoded_df = encode_texts(read_documents(spark, data_dir), bpe)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    stats_df = written(quality.with_rule_statistics(docs).drop("text"))
    model = quality.fit_quality_model(stats_df, read_table(spark, data_dir, "labels"))
    return quality.apply_quality_model(stats_df, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts.

    ``law`` is always ``rows``: shard row counts differ by at most one. Changing the shard count
    requires a new assignment, so ``grown_shard`` is always null.
    """
    return build_shard_manifest(
        read_table(spark, data_dir, "documents"), n_shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
