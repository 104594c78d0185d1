"""Language-model scoring with an n-gram model stored in a log-frequency Bloom filter.

Each text is tokenized into words, with ASCII letters lowercased, followed by one end token. N-grams
are identified by 64-bit fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hourcast.llm import arrays, count_filter, tasks
from hourcast.workspace import written

_END_TOKEN_HASH = arrays.GOLDEN_RATIO_64
_ROW_BYTES = 8
_KEYS_PER_FLUSH = 1 << 21
_PARCEL_BYTES = 4 << 20
_BUCKETS_PER_TASK = 16
_LOG_SCALE = 2.0**35
_METRICS_SCHEMA = "n_tokens long, n_frequent long, frequent_logs double, rare array<long>, score double"

# Maps an array of sorted, distinct keys to their levels (quantized counts) in the filter.
LevelLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as Bloom filter segments, each with its exact unigram counts."""

    segments: DataFrame
    n_segments: int
    order: int
    train_tokens: int
    distinct_tokens: int
    filter_bytes: int

    @property
    def vocabulary(self) -> DataFrame:
        return self.segments.select(
            inline(arrays_zip("tokens", "counts")).alias("token", "count")
        )

    @property
    def add_one_total(self) -> int:
        return self.train_tokens + self.distinct_tokens + 1


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams ending at each token.

    Returns the hashes, with one row per n-gram order, and each text's token bounds.
    """
    words, bounds = arrays.hash_words(texts)
    tokens = np.insert(words, bounds[1:], _END_TOKEN_HASH)
    bounds = bounds + np.arange(len(bounds))
    ngrams = [tokens]
    for start_marker in range(1, order):
        history = np.roll(ngrams[-1], 1)
        history[bounds[:-1]] = start_marker
        ngrams.append(arrays.mix64(arrays.mix64(history) + tokens))
    return np.stack(ngrams), bounds


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_idx = np.argsort(keys)
    keys = keys[sort_idx]
    bounds = arrays.run_bounds(keys)
    return keys[bounds[:-1]], arrays.row_sums(counts[sort_idx], bounds)


def fit_ngram_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = 12,
    segment_text_bytes: int = 4 << 20,
) -> NgramModel:
    """Count all n-grams up to ``order`` over the full texts and store the counts in the filter.

    Nothing is pruned, so the model grows with the corpus, by one segment per ``segment_text_bytes``
    of text. Tasks pre-aggregate counts before the shuffle so that frequent n-grams do not become
    hot keys. At 12 bits per entry, the false positive rate is about 1%.

    Null texts are treated as empty and duplicate rows are counted each time. Empty input gives a
    model with an empty vocabulary.
    """
    spark = docs.sparkSession
    n_segments = tasks.num_chunks(
        tasks.total_text_bytes(docs, _ROW_BYTES), segment_text_bytes
    )
    counts_schema = tasks.OutputSchema(
        "segment int, single boolean, keys binary, counts binary"
    )
    segment_schema = tasks.OutputSchema(
        "segment int, bits binary, tokens array<long>, counts array<long>"
    )

    def flush_counts(buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for length, ngrams in enumerate(np.concatenate(buffer, axis=1), start=1):
            keys, counts = np.unique(ngrams, return_counts=True)
            segment_ids = count_filter.segment_index(keys, n_segments)
            bounds = arrays.run_bounds(segment_ids)
            if length > 1:
                keys = count_filter.low_32_bits(keys)
            yield counts_schema.batch(
                segment=segment_ids[bounds[:-1]],
                single=np.full(len(bounds) - 1, length == 1),
                keys=arrays.to_binary_column(keys, bounds),
                counts=arrays.to_binary_column(counts.astype(np.uint32), bounds),
            )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            for block in arrays.iter_text_blocks(batch["text"]):
                buffer.append(_hash_ngrams(block, order)[0])
                if sum(ngrams.size for ngrams in buffer) >= _KEYS_PER_FLUSH:
                    yield from flush_counts(buffer)
                    buffer = []
        if buffer:
            yield from flush_counts(buffer)

    def merge_counts(rows: pa.Table, key_dtype: type) -> tuple[np.ndarray, np.ndarray]:
        keys = arrays.flat_bytes(rows["keys"])[0].view(key_dtype)
        counts = arrays.flat_bytes(rows["counts"])[0].view(np.uint32)
        return _sum_by_key(keys, counts.astype(np.int64))

    def build_segment_table(rows: pa.Table) -> pa.Table:
        is_unigram = rows["single"].to_numpy()
        tokens, counts = merge_counts(rows.filter(is_unigram), np.uint64)
        entries = map(
            np.append,
            merge_counts(rows.filter(~is_unigram), np.uint32),
            (tokens, counts),
        )
        bits = count_filter.build_segment(*entries, bits_per_entry)
        segment_batch = segment_schema.batch(
            segment=[rows["segment"][0]],
            bits=[bits.tobytes()],
            tokens=[tokens.view(np.int64)],
            counts=[counts],
        )
        return segment_schema.table([segment_batch])

    segments_df = written(
        docs.select("text")
        .mapInArrow(count_ngrams, counts_schema.fields)
        .repartition(tasks.num_shuffle_partitions(spark, n_segments // 16), "segment")
        .groupBy("segment")
        .applyInArrow(build_segment_table, segment_schema.fields)
    )
    sizes = segments_df.agg(
        F.sum(
            aggregate("counts", lit(0).cast("long"), lambda total, count: total + count)
        ),
        F.sum(F.size("counts")),
        F.sum(octet_length("bits")),
    ).first()
    return NgramModel(segments_df, n_segments, order, *(size or 0 for size in sizes))


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation that gives more weight to frequent histories.

    The relative frequency after a history seen ``c`` times has weight
    ``trust * c / (c + half_trust_count)``. The remaining weight goes to the next shorter history,
    and finally to the add-one unigram estimate.
    """

    trust: float = 0.6
    half_trust_count: float = 100.0

    def log_probabilities(
        self, levels: np.ndarray, bounds: np.ndarray, total: int
    ) -> np.ndarray:
        """Return each text's log10 probability, given the filter levels by order and token."""
        ngram_levels = levels[0]
        probability = (count_filter.expected_counts(ngram_levels) + 1) / total
        for raw_levels in levels[1:]:
            history_levels = np.roll(ngram_levels, 1)
            # Every text has one start and one end, so reuse the end token's level for the start.
            history_levels[bounds[:-1]] = levels[0, bounds[1:] - 1]
            # An n-gram cannot be more frequent than its prefix or suffix, so capping its level
            # corrects many false positives.
            ngram_levels = np.minimum(
                raw_levels, np.minimum(ngram_levels, history_levels)
            )
            history_counts = count_filter.expected_counts(history_levels)
            residual = (
                count_filter.expected_counts(ngram_levels)
                - history_counts * probability
            )
            probability += (
                self.trust * residual / (history_counts + self.half_trust_count)
            )
        return arrays.row_sums(np.log10(np.minimum(probability, 1)), bounds)


def _collect_filter(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated filter segments and their bounds, collected one partition at a time."""
    sizes = np.zeros(model.n_segments, np.int64)
    for segment_id, n_bytes in model.segments.select(
        "segment", octet_length("bits")
    ).collect():
        sizes[segment_id] = n_bytes // 8
    bounds = arrays.lengths_to_bounds(sizes)
    filter_words = np.empty(bounds[-1], np.uint64)
    for segment_id, bits in model.segments.select("segment", "bits").toLocalIterator(
        True
    ):
        filter_words[bounds[segment_id] : bounds[segment_id + 1]] = np.frombuffer(
            bits, np.uint64
        )
    return filter_words, bounds


def _collect_frequent_tokens(
    model: NgramModel, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the tokens with a training frequency of at least ``1 / limit``.

    Returns at most ``limit`` tokens, sorted by hash, and their counts.
    """
    frequent = model.vocabulary.where(
        col("count") >= tasks.num_chunks(model.train_tokens, limit)
    )
    frequent = frequent.toArrow()
    return _sum_by_key(
        frequent["token"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
    )


def _score_with_shuffle(
    rows: DataFrame,
    model: NgramModel,
    compute_metrics: Callable[[pa.Array, LevelLookup], dict],
) -> DataFrame:
    """Return the metric columns and ``carried`` when the filter is too large to broadcast.

    Texts are hashed into buckets (the ``parcel`` column). Each bucket sends each segment one packed
    array of the distinct keys belonging to that segment, and receives one byte per key. Even the
    most frequent word is therefore looked up only once per bucket.
    """
    order, n_segments = model.order, model.n_segments
    n_buckets = tasks.num_chunks(
        tasks.total_text_bytes(rows, _ROW_BYTES), _PARCEL_BYTES
    )
    n_partitions = tasks.num_shuffle_partitions(
        rows.sparkSession, max(n_buckets, n_segments) // _BUCKETS_PER_TASK
    )
    lookup_schema = tasks.OutputSchema("segment int, parcel int, content binary")
    result_schema = tasks.OutputSchema(
        StructType.fromDDL(_METRICS_SCHEMA).add(rows.schema["carried"])
    )

    def group_by_bucket() -> GroupedData:
        """Group texts by bucket. The request and scoring stages share this single shuffle."""
        bucket_id = pmod(
            xxhash64("text", col("carried").cast("string")), lit(n_buckets)
        )
        bucketed_df = rows.withColumn("parcel", bucket_id.cast("int")).repartition(
            n_partitions, "parcel"
        )
        return bucketed_df.toDF(*bucketed_df.columns).groupBy("parcel")

    def extract_blocks_and_keys(bucket: pa.Table) -> tuple[list[pa.Array], np.ndarray]:
        blocks = list(arrays.iter_text_blocks(bucket["text"].combine_chunks()))
        keys = np.sort(
            np.concatenate([_hash_ngrams(block, order)[0].ravel() for block in blocks])
        )
        return blocks, keys[arrays.run_bounds(keys)[:-1]]

    def build_requests(bucket: pa.Table) -> pa.Table:
        keys = extract_blocks_and_keys(bucket)[1]
        segment_ids = count_filter.segment_index(keys, n_segments)
        bounds = arrays.run_bounds(segment_ids)
        requests = lookup_schema.batch(
            segment=segment_ids[bounds[:-1]],
            parcel=pa.repeat(bucket["parcel"][0], len(bounds) - 1),
            content=arrays.to_binary_column(count_filter.low_32_bits(keys), bounds),
        )
        return lookup_schema.table([requests])

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Look up the level of each requested key.

        The row with a segment's bits has a null ``parcel``, so it sorts just before its requests.
        """
        segment_cache = {}
        for batch in batches:
            for start, end in pairwise(arrays.run_bounds(batch["segment"].to_numpy())):
                requests = batch[start:end]
                segment_id = batch["segment"][start].as_py()
                if not requests["parcel"][0].is_valid:
                    segment_cache = {segment_id: requests["content"][0].as_py()}
                    requests = requests[1:]
                filter_words = np.frombuffer(
                    segment_cache.get(segment_id, b""), np.uint64
                )
                keys, bounds = arrays.flat_bytes(requests["content"])
                keys = keys.view(np.uint32).astype(np.uint64)
                levels = count_filter.lookup_levels(
                    filter_words, np.array([0, len(filter_words)]), keys
                )
                content = arrays.to_binary_column(levels, bounds // 4)
                yield lookup_schema.batch(
                    segment=requests["segment"],
                    parcel=requests["parcel"],
                    content=content,
                )

    def score_bucket(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        blocks, keys = extract_blocks_and_keys(bucket)
        levels = arrays.flat_bytes(responses.sort_by("segment")["content"])[0].view(
            np.int8
        )
        passthrough = bucket["carried"].combine_chunks()
        scored_batches = []
        for block in blocks:
            metrics = compute_metrics(
                block, lambda query_keys: levels[np.searchsorted(keys, query_keys)]
            )
            scored_batches.append(
                result_schema.batch(carried=passthrough[: len(block)], **metrics)
            )
            passthrough = passthrough[len(block) :]
        return result_schema.table(scored_batches)

    responses_df = (
        group_by_bucket()
        .applyInArrow(build_requests, lookup_schema.fields)
        .union(model.segments.select("segment", lit(None).cast("int"), "bits"))
        .repartition(n_partitions, "segment")
        .sortWithinPartitions("segment", "parcel")
        .mapInArrow(process_requests, lookup_schema.fields)
        .repartition(n_partitions, "parcel")
    )
    return (
        group_by_bucket()
        .cogroup(responses_df.groupBy("parcel"))
        .applyInArrow(score_bucket, result_schema.fields)
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = 256 << 20,
    max_broadcast_tokens: int = 1 << 22,
) -> DataFrame:
    """Compute each full text's log10 probability under the model and under an exact baseline.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (add-one unigrams from
    exact counts) and ``score`` (interpolated n-grams from the filter), overwriting existing columns
    of the same name. ``text`` is dropped; ``doc_id`` and all other columns are passed through.

    The filter is broadcast if it fits in ``max_broadcast_bytes`` and is otherwise queried through a
    shuffle. Similarly, exact counts are broadcast for frequent tokens and joined for the rest.
    Neither limit affects the results. Null texts are treated as empty and contain only the end
    token. Each input row, including duplicates, produces one output row, and empty input gives
    empty output. Long texts are not truncated, so memory use is proportional to text length.
    """
    sc = docs.sparkSession.sparkContext
    order, total = model.order, model.add_one_total
    frequent_tokens_bc = sc.broadcast(
        _collect_frequent_tokens(model, max_broadcast_tokens)
    )

    def compute_metrics(texts: pa.Array, lookup: LevelLookup) -> dict:
        ngrams, bounds = _hash_ngrams(texts, order)
        unique_by_order = [np.unique(keys, return_inverse=True) for keys in ngrams]
        tokens, token_inverse = unique_by_order[0]
        counts = arrays.lookup_sorted(tokens, *frequent_tokens_bc.value)[token_inverse]
        rare_idx = np.flatnonzero(counts == 0)
        levels = np.stack([lookup(keys)[inverse] for keys, inverse in unique_by_order])
        return dict(
            n_tokens=np.diff(bounds),
            n_frequent=arrays.row_sums(counts > 0, bounds),
            frequent_logs=arrays.row_sums(np.log10(counts + 1), bounds),
            rare=arrays.to_list_column(
                ngrams[0, rare_idx].view(np.int64), np.searchsorted(rare_idx, bounds)
            ),
            score=smoothing.log_probabilities(levels, bounds, total),
        )

    output_cols = "n_tokens", "n_known", "base_score", "score"
    input_df = docs.drop(*output_cols).select(
        "text", struct("*").dropFields("text").alias("carried")
    )
    if model.filter_bytes <= max_broadcast_bytes:
        filter_bc = sc.broadcast(_collect_filter(model))
        metrics_fn = partial(
            compute_metrics,
            lookup=lambda keys: count_filter.lookup_levels(*filter_bc.value, keys),
        )
        metrics_df = tasks.with_text_metrics(
            input_df, metrics_fn, _METRICS_SCHEMA
        ).drop("text")
    else:
        metrics_df = _score_with_shuffle(input_df, model, compute_metrics)
    indexed_df = written(metrics_df.withColumn("row", monotonically_increasing_id()))

    # Use fixed-point integers so that the sum does not depend on aggregation order.
    scaled_log_count = (log10(col("count") + 1) * _LOG_SCALE + 0.5).cast("long")
    rare_stats_df = (
        indexed_df.select("row", explode("rare").alias("token"))
        .join(model.vocabulary, "token")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(scaled_log_count).alias("rare_logs"))
    )
    log_count_sum = col("frequent_logs") + coalesce("rare_logs", lit(0)) / _LOG_SCALE
    return indexed_df.join(rare_stats_df, "row", "left").select(
        "carried.*",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_count_sum - col("n_tokens") * math.log10(total)).alias("base_score"),
        "score",
    )
