"""Suffix-array deduplication: remove every passage that occurs earlier in the corpus.

A window is the ``min_length``-byte substring at a given position. Documents are hash-partitioned
into bundles, and each bundle's bytes are split into overlapping shards.

1. Each shard deduplicates its windows locally using its suffix array and LCP array. Only first
   occurrences continue, so a shard emits a passage once regardless of how often it repeats.
2. Identical windows have the same anchor (minimizer): the minimum hash of their short substrings.
   Each shard slices its suffix array by anchor and shuffles the slices whose anchor also occurs in
   another shard.
3. The sorted slices of an anchor go to one task and are merged by binary search on their bytes.
   Slices of hot keys (passages found in many shards) are first salted and partially deduplicated
   across several tasks.

Hashes are used only for partitioning. Window equality is always checked by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from hourcast.llm import arrays, suffix_array, tasks
from hourcast.workspace import written

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"
_SHARDS_PER_BUNDLE = 4
_BUNDLES_PER_TASK = 16
_ROW_BYTES = 64
_SLICES_PER_STEP = 2048
_PART_BITS = 21
_MAX_DOC_ID = 2**63 - 1
# Anchors have this many more bits than a corpus offset, so one in 1,024 collides by chance.
_SPARE_ANCHOR_BITS = 10


class _Bundle:
    """The distinct documents of a bundle, concatenated in corpus order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc", "ascending"), ("tie", "ascending")])
        self.number = rows["bundle"][0].as_py()
        doc_ids = self.rows["doc"].to_numpy()
        self.copies = arrays.run_bounds(doc_ids, self.rows["tie"].to_numpy())
        self.docs = doc_ids[self.copies[:-1]]
        self.data, self.bounds = arrays.flat_bytes(
            self.rows["text"].take(self.copies[:-1])
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def off_characters(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Align each position to the nearest UTF-8 character boundary in ``direction``."""
        for _ in range(3):
            is_continuation = self.data.take(positions, mode="clip") & 0xC0 == 0x80
            positions = positions + direction * (
                is_continuation & ~np.isin(positions, self.bounds)
            )
        return positions

    def shards(
        self, length: int, shard_bytes: int, anchor_bits: int
    ) -> Iterator[_Shard]:
        for start in range(0, len(self.data) - length + 1, shard_bytes):
            data = self.data[start : start + shard_bytes + length - 1]
            yield _Shard(
                data,
                (self.bounds - start).clip(0, len(data)),
                start,
                length,
                anchor_bits,
            )


class _Shard:
    """A bundle's byte range from ``start``, split into segments of windows that share an anchor."""

    def __init__(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        start: int,
        length: int,
        anchor_bits: int,
    ):
        self.data = data
        self.start = start
        self.length = length
        window_counts = np.maximum(np.diff(bounds) - length + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, np.diff(bounds) - window_counts]
        ).ravel()
        self.is_window = np.repeat(
            np.tile([True, False], len(window_counts)), run_lengths
        )

        self.gram = max(8, length // 32 * 8)
        uint64_view = arrays.sliding_uint64(data)
        self.hashes = np.ones(len(data) - self.gram + 1, np.uint64)
        for offset in range(0, self.gram, 8):
            self.hashes += uint64_view[offset : offset + len(self.hashes)]
            self.hashes *= arrays.GOLDEN_RATIO_64
        min_hashes = self.hashes
        width = 1
        target_width = length - self.gram + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
            width = width + step
        segment_bounds = arrays.run_bounds(
            min_hashes, self.is_window[: len(min_hashes)]
        )
        is_valid = self.is_window[segment_bounds[:-1]]
        self.firsts = segment_bounds[:-1][is_valid]
        self.ends = segment_bounds[1:][is_valid]
        self.anchors = (min_hashes[self.firsts] >> 64 - anchor_bits).view(np.int64)

    def prints(self, windows: np.ndarray) -> np.ndarray:
        """Return a fingerprint of the full contents of each window."""
        fingerprints = self.hashes[windows + self.length - self.gram]
        for offset in range(0, self.length - self.gram, self.gram):
            fingerprints = (
                fingerprints * arrays.GOLDEN_RATIO_64 + self.hashes[windows + offset]
            )
        return (arrays.mix64(fingerprints) >> 1).view(np.int64)

    def first_windows(self) -> np.ndarray:
        """Return the first position of each distinct window, in suffix order."""
        suffixes = suffix_array.sort_suffixes(self.data, self.length)
        repeats = np.flatnonzero(
            suffix_array.compute_lcp_array(self.data, suffixes) >= self.length
        )
        positions = suffixes.order
        sentinel = len(self.data)
        positions[np.flatnonzero(~self.is_window.take(positions))] = sentinel
        group_starts = arrays.run_bounds(repeats - np.arange(len(repeats)))[:-1]
        heads = repeats[group_starts] - 1
        positions[heads] = np.minimum(
            positions[heads], np.minimum.reduceat(positions[repeats], group_starts)
        )
        positions[repeats] = sentinel
        return positions[positions < sentinel]


class _RepeatSearch:
    """The job's Arrow UDFs, each of which processes one bundle or one stream of slices."""

    def __init__(
        self, length: int, shard_bytes: int, corpus_bytes: int, row_type: StructType
    ):
        self.length = length
        self.sharding = (
            length,
            shard_bytes,
            min(corpus_bytes.bit_length() + _SPARE_ANCHOR_BITS, 64),
        )
        self.anchor_rows = tasks.OutputSchema("key long, bundle int")
        self.context_rows = tasks.OutputSchema("key long, context long")
        self.span_rows = tasks.OutputSchema("bundle int, start long, size int")
        self.slice_rows = tasks.OutputSchema(
            "bundle int, start long, size int, "
            "key long, salt int, doc long, bytes binary, suffixes binary"
        )
        self.result_rows = tasks.OutputSchema(
            StructType.fromDDL(_RESULT_SCHEMA).add("row", row_type)
        )

    def anchors(self, rows: pa.Table) -> pa.Table:
        """Return the distinct anchors of each shard."""
        bundle, batches = _Bundle(rows), []
        for shard in bundle.shards(*self.sharding):
            keys = np.sort(shard.anchors)
            keys = keys[arrays.run_bounds(keys)[:-1]]
            batches.append(
                self.anchor_rows.batch(
                    key=keys, bundle=np.full(len(keys), bundle.number)
                )
            )
        return self.anchor_rows.table(batches)

    def contexts(self, rows: pa.Table) -> pa.Table:
        """Return every anchor occurrence with a hash of its surrounding text."""
        batches = []
        for shard in _Bundle(rows).shards(*self.sharding):
            context_hashes = shard.prints(shard.firsts) ^ (
                shard.prints(shard.ends - 1) >> 1
            )
            batches.append(
                self.context_rows.batch(key=shard.anchors, context=context_hashes)
            )
        return self.context_rows.table(batches)

    def index(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return each shard's local duplicate spans (with null bytes) and its slices to merge."""
        bundle, shared_anchors, batches = (
            _Bundle(rows),
            shared_anchors.sort_by("key"),
            [],
        )
        keys, *split_counts = (
            shared_anchors[name].to_numpy() for name in ("key", "parts", "salts")
        )
        for shard in bundle.shards(*self.sharding):
            first_positions = shard.first_windows()
            n_parts, n_salts = (
                arrays.lookup_sorted(shard.anchors, keys, counts)
                for counts in split_counts
            )
            salt = np.where(n_salts > 1, 1 + bundle.number % np.maximum(n_salts, 1), 0)
            slices = self._slices(shard, first_positions, n_parts, salt)
            for columns in self._repeats(shard, first_positions), slices:
                doc_ids = bundle.docs[bundle.document_at(columns["start"])]
                bundle_ids = np.full(len(doc_ids), bundle.number)
                batches.append(
                    self.slice_rows.batch(bundle=bundle_ids, doc=doc_ids, **columns)
                )
        return self.slice_rows.table(batches)

    def _repeats(self, shard: _Shard, first_positions: np.ndarray) -> dict:
        is_repeated = shard.is_window.copy()
        is_repeated[first_positions] = False
        edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        return _spans_as_empty_slices(
            shard.start + edges[::2], edges[1::2] - edges[::2] + self.length - 1
        )

    def _slices(
        self,
        shard: _Shard,
        first_positions: np.ndarray,
        n_parts: np.ndarray,
        salt: np.ndarray,
    ) -> dict:
        """Split the suffix array into slices of overlapping windows that share an anchor.

        An anchor with many distinct windows is partitioned across several keys by content hash.
        """
        shared_segments = np.flatnonzero(n_parts)
        counts = (shard.ends - shard.firsts)[shared_segments]
        segment_at = np.full(len(shard.data), -1, np.int32)
        segment_at[arrays.concat_ranges(shard.firsts[shared_segments], counts)] = (
            np.repeat(shared_segments, counts)
        )
        windows = first_positions.take(
            np.flatnonzero(segment_at.take(first_positions) >= 0)
        )
        segment = segment_at.take(windows).astype(np.int64)
        part = np.zeros(len(windows), np.int64)
        to_split = np.flatnonzero(n_parts[segment] > 1)
        part[to_split] = shard.prints(windows[to_split]) % n_parts[
            segment[to_split]
        ].clip(max=1 << _PART_BITS)
        chunk_start = windows - (windows - shard.firsts[segment]) % min(
            self.length, 256
        )
        order = suffix_array.stable_argsort(chunk_start << _PART_BITS | part)
        windows = windows[order]
        bounds = arrays.run_bounds(chunk_start[order], part[order])
        heads = order[bounds[:-1]]
        starts = np.minimum.reduceat(windows, bounds[:-1])
        sizes = np.maximum.reduceat(windows, bounds[:-1]) - starts + self.length
        offsets = (windows - np.repeat(starts, np.diff(bounds))).astype(np.uint8)
        slice_bytes = shard.data[arrays.concat_ranges(starts, sizes)]
        return dict(
            start=shard.start + starts,
            size=sizes,
            key=shard.anchors[segment[heads]] + part[heads],
            salt=salt[segment[heads]],
            bytes=arrays.to_binary_column(slice_bytes, arrays.lengths_to_bounds(sizes)),
            suffixes=arrays.to_binary_column(offsets, bounds),
        )

    def thin(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge unsalted slices; deduplicate salted slices per batch, forwarding the earliest."""
        deduplicated = []

        def iter_unsalted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_salted = batch["salt"].to_numpy() > 0
                salted = batch.filter(is_salted)
                is_duplicate = _is_duplicate_slice(salted)
                deduplicated.append(salted.filter(~is_duplicate))
                yield self._as_slices(salted.filter(is_duplicate))
                yield batch.filter(~is_salted)

        for spans in self.merge(iter_unsalted()):
            yield from [self._as_slices(spans), *deduplicated]
            deduplicated.clear()

    def _as_slices(self, spans: pa.RecordBatch) -> pa.RecordBatch:
        columns = _spans_as_empty_slices(spans["start"], spans["size"])
        return self.slice_rows.batch(
            bundle=spans["bundle"], doc=columns["key"], **columns
        )

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the spans to remove, given slices sorted by key and then corpus order.

        Only the distinct windows of the current key are kept in memory between steps.
        """
        span_columns = self.span_rows.arrow.names
        current_key = None
        seen = np.empty((0, self.length), np.uint8)
        for batch in batches:
            yield batch.filter(batch["bytes"].is_null()).select(span_columns)
            batch = batch.filter(batch["bytes"].is_valid())
            for offset in range(0, len(batch), _SLICES_PER_STEP):
                slices = batch.slice(offset, _SLICES_PER_STEP)
                is_duplicate = _is_duplicate_slice(slices)
                yield slices.filter(is_duplicate).select(span_columns)
                if slices["key"][0] != current_key:
                    seen = seen[:0]
                spans, seen = self._merge_step(slices.filter(~is_duplicate), seen)
                current_key = slices["key"][-1]
                yield spans

    def _merge_step(
        self, slices: pa.RecordBatch, seen: np.ndarray
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        """Merge slices, given the windows already ``seen`` for their first key.

        Returns the duplicate spans and the distinct windows of the last key.
        """
        key_bounds = arrays.run_bounds(slices["key"].to_numpy())
        group = arrays.element_row_indices(key_bounds)
        run = np.arange(len(slices)) - key_bounds[group] + (group == 0)
        needs_merge = (
            (np.diff(key_bounds)[group] > 1) | (group == 0) | (group == group[-1])
        )
        slices, group, run = (
            slices.filter(needs_merge),
            group[needs_merge],
            run[needs_merge],
        )

        data, data_bounds = arrays.flat_bytes(slices["bytes"])
        offsets, bounds = arrays.flat_bytes(slices["suffixes"])
        slice_indices = arrays.element_row_indices(bounds)
        offsets = offsets.astype(np.int64)
        windows = sliding_window_view(data, self.length)[
            data_bounds[slice_indices] + offsets
        ]
        windows = np.concatenate([seen, windows])
        group, run = (
            np.pad(values[slice_indices], (len(seen), 0)) for values in (group, run)
        )
        first_indices = suffix_array.merge_sorted_runs(windows, group, run)

        is_first = np.zeros(len(windows), bool)
        is_first[first_indices] = True
        is_first = is_first[len(seen) :]
        first_duplicate = np.minimum.reduceat(
            np.where(is_first, 256, offsets), bounds[:-1]
        )
        last_duplicate = np.maximum.reduceat(
            np.where(is_first, -1, offsets), bounds[:-1]
        )
        spans = self.span_rows.batch(
            bundle=slices["bundle"],
            start=slices["start"].to_numpy() + first_duplicate,
            size=last_duplicate - first_duplicate + self.length,
        )
        return (
            spans.filter(last_duplicate >= 0),
            windows[first_indices[group[first_indices] == group[-1]]],
        )

    def cut(self, rows: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
        """Merge each document's overlapping or adjacent spans and remove them from its text."""
        bundle = _Bundle(rows)
        spans = spans.sort_by("start")
        starts = spans["start"].to_numpy()
        ends = np.maximum.accumulate(starts + spans["size"].to_numpy())
        if whole_characters:
            starts = bundle.off_characters(starts, -1)
            ends = bundle.off_characters(ends, 1)
        island_ids = np.cumsum(starts > np.roll(ends, 1))
        merged_bounds = arrays.run_bounds(island_ids, bundle.document_at(starts))
        starts = starts[merged_bounds[:-1]]
        ends = ends[merged_bounds[1:] - 1]

        sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(bundle.data)
        )
        kept_bytes = bundle.data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        bounds = np.searchsorted(starts, bundle.bounds)
        doc_starts = bundle.bounds[arrays.element_row_indices(bounds)]
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        n_bytes = np.diff(bundle.bounds)
        n_removed = arrays.row_sums(ends - starts, bounds)
        columns = dict(
            n_bytes=n_bytes,
            n_removed=n_removed,
            removed=arrays.to_list_column(removed, bounds),
            kept_bytes=arrays.to_binary_column(
                kept_bytes, arrays.lengths_to_bounds(n_bytes - n_removed)
            ),
        )
        doc_indices = arrays.element_row_indices(bundle.copies)
        columns = {name: values.take(doc_indices) for name, values in columns.items()}
        passthrough = bundle.rows["row"].combine_chunks()
        return self.result_rows.table(
            [self.result_rows.batch(row=passthrough, **columns)]
        )


def _spans_as_empty_slices(
    starts: np.ndarray | pa.Array, sizes: np.ndarray | pa.Array
) -> dict:
    """Encode spans already marked for removal as slices with null bytes."""
    null_columns = dict.fromkeys(["key", "bytes", "suffixes"], pa.nulls(len(starts)))
    return dict(
        start=starts, size=sizes, salt=np.zeros(len(starts), np.int32), **null_columns
    )


def _is_duplicate_slice(slices: pa.RecordBatch) -> np.ndarray:
    """Flag exact copies of an earlier slice. They need no search, as all their windows repeat."""
    byte_codes, suffix_codes = (
        slices[name].dictionary_encode().indices.to_numpy()
        for name in ("bytes", "suffixes")
    )
    is_duplicate = np.ones(len(slices), bool)
    is_duplicate[
        np.unique(byte_codes * len(slices) + suffix_codes, return_index=True)[1]
    ] = False
    return is_duplicate


def find_repeats(
    docs: DataFrame,
    min_length: int = 100,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 18,
    slices_per_key: int = 4096,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Matches never cross documents and are evaluated on the original input, so the first occurrence
    is always kept. With ``whole_characters``, partially covered characters are removed entirely.

    Returns one row per input row with all columns except ``text``, plus ``n_bytes``, ``n_removed``,
    ``removed`` (the maximal spans, as half-open UTF-8 offsets) and ``kept_bytes``, which replace
    input columns with the same names. A null text is treated as empty, and a long text spans
    several shards. Null ids sort last. Different texts with the same id are ordered by hash; rows
    with the same id and text count as one document and all get its result. Empty input gives empty
    output.

    ``shard_bytes`` and ``slices_per_key`` limit per-task memory and never affect the result.
    """
    if (
        min_length < 8
        or not 0 < shard_bytes <= suffix_array.MAX_SHARD_BYTES - min_length
    ):
        raise ValueError(
            "min_length must be 8 or more, and a shard with its overlap under 2 MiB"
        )
    spark = docs.sparkSession
    result_columns = StructType.fromDDL(_RESULT_SCHEMA).names
    corpus_bytes = tasks.total_text_bytes(docs, _ROW_BYTES)
    n_bundles = tasks.num_chunks(corpus_bytes, shard_bytes * _SHARDS_PER_BUNDLE)
    n_partitions = tasks.num_shuffle_partitions(spark, n_bundles // _BUNDLES_PER_TASK)

    # Bundle ids are monotonic in the tie-breaking hash, so the merge can sort by them instead.
    hash_fraction = shiftrightunsigned("tie", 12) / 2.0**52
    bundled_df = (
        docs.drop(*result_columns)
        .select(
            coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
            xxhash64("doc_id", "text").alias("tie"),
            col("text").cast("binary"),
            struct("*").dropFields("text").alias("row"),
        )
        .withColumn("bundle", floor(hash_fraction * n_bundles).cast("int"))
    )
    search = _RepeatSearch(
        min_length, shard_bytes, corpus_bytes, bundled_df.schema["row"].dataType
    )

    def group_by_bundle():
        """Group the texts by bundle. All three passes over them reuse this single shuffle."""
        return (
            bundled_df.repartition(n_partitions, "bundle")
            .toDF(*bundled_df.columns)
            .groupBy("bundle")
        )

    hot_keys = written(
        bundled_df.where(tasks.is_sampled("bundle"))
        .groupBy("bundle")
        .applyInArrow(lambda rows: search.contexts(rows), search.context_rows.fields)
        .groupBy("key")
        .agg(
            tasks.estimate_num_splits(count("*"), slices_per_key).alias("salts"),
            tasks.estimate_num_splits(count_distinct("context"), slices_per_key).alias(
                "parts"
            ),
        )
        .where(col("salts") > 1)
    )
    anchors = group_by_bundle().applyInArrow(
        lambda rows: search.anchors(rows), search.anchor_rows.fields
    )
    shared_anchors = tasks.filter_duplicate_key_candidates(
        anchors, "bundle", hot_keys, n_partitions
    ).selectExpr(
        "bundle",
        "key",
        "nvl(parts, 1) AS parts",
        "int(nvl(salts DIV parts, 1)) AS salts",
    )

    def shuffle_by_key(slices: DataFrame, *salt_columns: str) -> DataFrame:
        """Repartition and sort by key. Pre-sorting lets identical slices compress in the shuffle."""
        partition_key = coalesce("key", xxhash64("bundle", "start"))
        repartitioned_df = slices.sortWithinPartitions("key").repartition(
            n_partitions, partition_key, *salt_columns
        )
        return repartitioned_df.sortWithinPartitions("key", "doc", "bundle", "start")

    slices = (
        group_by_bundle()
        .cogroup(shared_anchors.repartition(n_partitions, "bundle").groupBy("bundle"))
        .applyInArrow(
            lambda rows, keys: search.index(rows, keys), search.slice_rows.fields
        )
    )
    if hot_keys.where("salts DIV parts > 1").count():
        slices = shuffle_by_key(slices, "salt").mapInArrow(
            search.thin, search.slice_rows.fields
        )
    spans = shuffle_by_key(slices).mapInArrow(search.merge, search.span_rows.fields)
    return (
        group_by_bundle()
        .cogroup(spans.repartition(n_partitions, "bundle").groupBy("bundle"))
        .applyInArrow(
            lambda rows, bundle_spans: search.cut(rows, bundle_spans, whole_characters),
            search.result_rows.fields,
        )
        .select("row.*", *result_columns)
    )


def remove_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Return the documents with the passages found by ``find_repeats`` removed from ``text``.

    Partially covered characters are removed entirely, and documents that lose all their text are
    dropped. A null text is returned as an empty string.
    """
    other_columns = struct("*").dropFields("text").alias("others")
    repeats_df = find_repeats(
        docs.select("doc_id", "text", other_columns), min_length, whole_characters=True
    )
    remaining_df = repeats_df.where(
        (col("n_removed") == 0) | (col("n_removed") < col("n_bytes"))
    )
    return remaining_df.select(
        "others.*", col("kept_bytes").cast("string").alias("text")
    ).select(*(f"`{name}`" for name in docs.columns))
