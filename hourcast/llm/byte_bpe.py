"""Byte-level BPE encoding and decoding, with all merging done by Spark's higher-order functions."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    crc32,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from hourcast.llm import arrays, tasks
from hourcast.llm.word_split import character_classes, split_words
from hourcast.workspace import Scratch

# During merging, each part of a word is packed into one long: the low 32 bits hold its start
# position, and the high 32 bits hold the rank of merging it with the next part.
_RANK_UNIT = 1 << 32
_NO_MERGE = 2**31 - 1
_FEW_PARTS = 32
_UNCUT_BYTES = 64
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_TASK = 1 << 15


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line has a base64 token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def _part_start(part: Column) -> Column:
    return part.bitwiseAND(_RANK_UNIT - 1).cast("int")


def _drop_merged_parts(parts: Column, best_pair: Column) -> Column:
    """Drop the second part of every pair with the rank of ``best_pair``, the leftmost such pair.

    In a run of identical parts the pairs overlap, so only alternate pairs merge. The first run is
    merged in one step; later runs merge their first pair now and the rest in subsequent steps. For
    short words, where steps are cheap, only the first pair is merged in this step.
    """
    threshold = best_pair.bitwiseOR(_RANK_UNIT - 1)
    second_idx = array_position(parts, best_pair).cast("int")

    def has_best_rank(idx: Column) -> Column:
        return coalesce(get(parts, idx) <= threshold, lit(False))

    def filter_parts(first_idx: Column, run_end: Column) -> Column:
        def should_keep(part: Column, idx: Column) -> Column:
            is_odd_in_first_run = (_part_start(part) <= run_end) & (
                (idx - first_idx) % 2 == 1
            )
            return ~has_best_rank(idx - 1) | (
                has_best_rank(idx - 2) & ~is_odd_in_first_run
            )

        return F.filter(parts, should_keep)

    def merge_from(first_idx: Column) -> Column:
        after_run = get(
            F.filter(parts, lambda part, idx: (idx > first_idx) & (part > threshold)), 0
        )
        run_end = when(has_best_rank(first_idx + 1), _part_start(after_run)).otherwise(
            0
        )
        return tasks.named(run_end, lambda end: filter_parts(first_idx, end))

    merged_once = array_remove(parts, get(parts, second_idx))
    return when(size(parts) <= _FEW_PARTS, merged_once).otherwise(
        tasks.named(second_idx - 1, merge_from)
    )


class ByteBpe:
    """Column expressions for a trained vocabulary, with its ranks embedded as plan literals."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        # Spark map lookups are linear scans, so split the rank map into small hash buckets.
        self._n_maps = 1 << (len(ranks).bit_length() - 2)
        rank_maps = [{} for _ in range(self._n_maps)]
        tokens = [None] * (max(ranks.values()) + 1)
        mergeable_pairs = bytearray(1 << 16)
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            for first, second in pairwise(token):
                mergeable_pairs[first << 8 | second] = 1
            rank_maps[zlib.crc32(token) % self._n_maps][token.hex().upper()] = rank
            tokens[rank] = base64.b64encode(token).decode()
        self._rank_maps = tasks.large_literal(rank_maps, "array<map<string, int>>")
        self._pieces = tasks.large_literal(tokens, "array<binary>")
        self._joinable = lit(mergeable_pairs)

    def word_ids(self, word: Column) -> Column:
        """Encode a non-empty binary word as token ids. A word in the vocabulary maps to one id."""

        def encode_word(rank_maps: Column) -> Column:
            segment_ids = transform(
                self._stretches(word), lambda segment: self._folded(segment, rank_maps)
            )
            word_rank = self._rank(word, rank_maps)
            return when(word_rank.isNull(), flatten(segment_ids)).otherwise(
                array(word_rank)
            )

        return tasks.named(self._rank_maps, encode_word)

    def _rank(self, token: Column, rank_maps: Column) -> Column:
        bucket = get(rank_maps, crc32(token).bitwiseAND(self._n_maps - 1).cast("int"))
        return try_element_at(bucket, F.hex(token))

    def _stretches(self, word: Column) -> Column:
        """Split a long word between any two bytes that are never adjacent in a vocabulary token.

        No merge can cross such a boundary, so segments are encoded independently, which keeps each
        merge step cheap.
        """
        n_bytes = octet_length(word)

        def is_boundary(pos: Column) -> Column:
            pair = conv(F.hex(substring(word, pos - 1, 2)), 16, 10).cast("int")
            return (
                (pos == 1)
                | (pos > n_bytes)
                | (substring(self._joinable, pair + 1, 1) == b"\0")
            )

        def split_at(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 1, size(boundaries) - 1),
                lambda start, idx: substring(
                    word, start, get(boundaries, idx + 1) - start
                ),
            )

        segments = tasks.named(
            F.filter(sequence(lit(1), n_bytes + 1), is_boundary), split_at
        )
        return when(n_bytes <= _UNCUT_BYTES, array(word)).otherwise(segments)

    def _folded(self, word: Column, rank_maps: Column) -> Column:
        """Encode a word by starting from single bytes and repeatedly merging lowest-ranked pairs."""
        n_bytes = octet_length(word)

        def lookup_rank(start: Column, end: Column) -> Column:
            return self._rank(substring(word, start, end - start), rank_maps)

        def pack_part(start: Column, pair_end: Column) -> Column:
            return (
                coalesce(lookup_rank(start, pair_end), lit(_NO_MERGE)) * _RANK_UNIT
                + start
            )

        def update_ranks(parts: Column, best_pair: Column) -> Column:
            def refresh_part(part: Column, idx: Column) -> Column:
                is_stale = least(part, get(parts, idx + 1)) <= best_pair.bitwiseOR(
                    _RANK_UNIT - 1
                )
                updated = pack_part(_part_start(part), _part_start(get(parts, idx + 2)))
                return when(is_stale, updated).otherwise(part)

            return transform(parts, refresh_part)

        def merge_step(parts: Column, _: Column) -> Column:
            def apply_merge(best_pair: Column) -> Column:
                remaining = _drop_merged_parts(parts, best_pair)
                reranked = tasks.named(
                    remaining,
                    lambda remaining_parts: update_ranks(remaining_parts, best_pair),
                )
                return when(best_pair < _NO_MERGE * _RANK_UNIT, reranked).otherwise(
                    parts
                )

            return tasks.named(array_min(parts), apply_merge)

        def run_merge_batch(parts: Column, exponent: Column) -> Column:
            """Run steps in skippable batches of doubling size, as ``aggregate`` cannot exit early."""
            n_steps = least(F.pow(2, exponent).cast("int"), size(parts) - 2)
            merged = aggregate(array_repeat(lit(0), n_steps), parts, merge_step)
            return when(array_min(parts) < _NO_MERGE * _RANK_UNIT, merged).otherwise(
                parts
            )

        def to_token_ids(parts: Column) -> Column:
            return transform(
                F.slice(parts, 1, size(parts) - 1),
                lambda part, idx: lookup_rank(
                    _part_start(part), _part_start(get(parts, idx + 1))
                ),
            )

        # A sentinel part, which never merges, marks the end of the word.
        starts = sequence(lit(1), n_bytes + 1)
        parts = transform(
            starts, lambda start: pack_part(start, when(start < n_bytes, start + 2))
        )
        exponents = sequence(lit(5), greatest(ceil(log2(n_bytes)), lit(5)))
        return aggregate(exponents, parts, run_merge_batch, to_token_ids)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids into one binary value, skipping null and unknown ids."""
        tokens = self._pieces.cast("array<string>")
        return tasks.concat_binary(
            transform(ids, lambda token_id: get(tokens, token_id))
        )


def _fingerprint_words(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    fingerprints = [np.empty(0, np.uint64)]
    for data, bounds in map(arrays.flat_bytes, arrays.iter_text_blocks(words)):
        fingerprints.append(arrays.hash_byte_ranges(data, bounds[:-1], bounds[1:]))
    return np.concatenate(fingerprints)


def _count_words(docs: DataFrame, char_classes: Broadcast) -> DataFrame:
    """Return each short ``word`` and its ``count``, pre-aggregating within each Arrow batch."""
    output_schema = tasks.OutputSchema("word binary, count long")

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = split_words(batch["text"], char_classes.value)
            distinct_words, counts = words.value_counts().flatten()
            is_short = pc.less_equal(
                pc.binary_length(distinct_words), _MAX_CACHED_WORD_BYTES
            )
            yield output_schema.batch(word=distinct_words, count=counts).filter(
                is_short
            )

    partial_counts = docs.select(tasks.sanitized_text().alias("text")).mapInArrow(
        count_batches, output_schema.fields
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_word_cache(
    word_counts: DataFrame, bpe: ByteBpe, limit: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Encode up to ``limit`` of the most frequent words. Return sorted fingerprints, words and ids."""
    with Scratch(word_counts.sparkSession) as scratch:
        repeated_words = scratch.keep(word_counts.where(col("count") > 1))
        # Log-scale frequency buckets about 4% wide keep the histogram small for any corpus.
        bucket_col = floor(16 * log2("count"))
        n_cached, min_bucket = 0, float("inf")
        for bucket, n_words in sorted(
            repeated_words.groupBy(bucket_col).count().collect(), reverse=True
        ):
            if n_cached + n_words > limit:
                break
            n_cached, min_bucket = n_cached + n_words, bucket
        frequent_words = repeated_words.where(bucket_col >= min_bucket).select("word")
        frequent_words = frequent_words.repartition(
            tasks.num_chunks(n_cached, _WORDS_PER_TASK)
        )
        encoded = frequent_words.select(
            "word", bpe.word_ids(col("word")).alias("ids")
        ).toArrow()
    fingerprints = _fingerprint_words(encoded["word"])
    encoded = encoded.take(np.argsort(fingerprints))
    return (
        np.sort(fingerprints),
        encoded["word"].combine_chunks(),
        encoded["ids"].combine_chunks(),
    )


def _find_cache_indices(
    words: pa.Array, fingerprints: np.ndarray, cached_words: pa.Array
) -> pa.Array:
    """Return each word's cache index, or null. Fingerprint matches are verified byte for byte."""
    if not len(cached_words):
        return pa.nulls(len(words), pa.int64())
    words = words.dictionary_encode()
    candidates = np.searchsorted(
        fingerprints, _fingerprint_words(words.dictionary)
    ).clip(max=len(cached_words) - 1)
    return pc.if_else(
        pc.equal(cached_words.take(candidates), words.dictionary), candidates, None
    ).take(words.indices)


def _lookup_cached_words(
    words: pa.Array,
    bounds: np.ndarray,
    fingerprints: np.ndarray,
    cached_words: pa.Array,
    cached_ids: pa.Array,
) -> pa.Array:
    """Return each text's distinct uncached words, their occurrences, and the id runs between them."""
    cache_indices = _find_cache_indices(words, fingerprints, cached_words)
    ids = cached_ids.take(cache_indices)
    miss_indices = pc.indices_nonzero(cache_indices.is_null()).to_numpy().view(np.int64)
    miss_bounds = np.searchsorted(miss_indices, bounds)

    uncached = words.take(miss_indices).dictionary_encode()
    row_indices = arrays.element_row_indices(miss_bounds)
    distinct_keys, inverse = np.unique(
        row_indices << 32 | uncached.indices.to_numpy(), return_inverse=True
    )
    distinct_bounds = np.searchsorted(distinct_keys >> 32, np.arange(len(bounds)))
    run_bounds = ids.offsets.to_numpy()[np.insert(miss_indices, miss_bounds, bounds)]
    runs = arrays.to_list_column(ids.values, run_bounds)
    columns = dict(
        unlisted=arrays.to_list_column(
            uncached.dictionary.take(distinct_keys % 2**32), distinct_bounds
        ),
        uses=arrays.to_list_column(
            (inverse - distinct_bounds[row_indices]).astype(np.int32), miss_bounds
        ),
        runs=arrays.to_list_column(runs, miss_bounds + np.arange(len(bounds))),
    )
    return pa.record_batch(columns).to_struct_array()


def encode_texts(
    docs: DataFrame, bpe: ByteBpe, max_cached_words: int = 1 << 20
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full ``text``, without special tokens.

    Merges are applied to distinct words, as matched by ``word_split.SPLIT_PATTERN``. Up to
    ``max_cached_words`` of the corpus's most frequent words of at most 32 bytes are encoded once and
    broadcast; any other word is encoded once per text that contains it. No text is shuffled, and
    the cache size never affects the result.

    Among equally ranked pairs, the leftmost merges first. A null text is treated as empty and has
    no ids. Every input row, including duplicates, yields one output row, and an existing ``ids``
    column is replaced. Empty input gives empty output. Very long texts and words are encoded
    without truncation, using memory proportional to their size.
    """
    sc = docs.sparkSession.sparkContext
    char_classes = sc.broadcast(character_classes())
    word_cache = sc.broadcast(
        _build_word_cache(_count_words(docs, char_classes), bpe, max_cached_words)
    )

    @arrow_udf("unlisted array<binary>, uses array<int>, runs array<array<int>>")
    def lookup_words(texts: pa.Array) -> pa.Array:
        return _lookup_cached_words(
            *split_words(texts, char_classes.value), *word_cache.value
        )

    def interleave_ids(lookup: Column, uncached_ids: Column) -> Column:
        def append_next_word(run: Column, word_idx: Column) -> Column:
            return coalesce(concat(run, get(uncached_ids, word_idx)), run)

        return flatten(zip_with(lookup.runs, lookup.uses, append_next_word))

    temp_name = tasks.temp_column_name()
    lookup = col(temp_name)
    uncached_ids = transform(lookup.unlisted, lambda word: bpe.word_ids(word))
    ids = tasks.named(uncached_ids, lambda word_ids: interleave_ids(lookup, word_ids))
    docs_with_lookup = docs.withColumn(
        temp_name, explode(array(lookup_words(tasks.sanitized_text())))
    )
    return tasks.with_struct_fields(docs_with_lookup, struct(ids.alias("ids"))).drop(
        temp_name
    )
