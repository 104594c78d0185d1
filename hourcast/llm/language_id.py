"""Language identification with span-level labels for mixed-language text.

Each word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding with a language-switch penalty then converts the scores into spans.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from hourcast.llm import arrays, tasks, viterbi

UNDETERMINED = "und"

# Unicode blocks of widely used scripts. All other letters share a single catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x41, 0x36F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFB00, 0xFB06)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_LETTER_FLAG = 0x80

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
_SMOOTHING_WEIGHT = 0.05
_MIN_SCRIPT_FRACTION = 0.02
_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -(1 << 24)


def _build_character_table() -> np.ndarray:
    """Build a lookup table from code point to script ID and letter flag.

    Script IDs start at 1, and 0 marks a non-word character. A script's combining marks count as
    word characters but not as letters.
    """
    categories = "".join(
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    categories = np.frombuffer(categories.encode(), np.uint8)
    is_letter = categories == ord("L")
    scripts = is_letter * np.uint8(_N_SCRIPTS - 1)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return scripts * (is_letter | (categories == ord("M"))) | is_letter * np.uint8(
        _LETTER_FLAG
    )


class _CodePointBlock:
    """A block of texts stored as lowercase code points, with a space after each text."""

    def __init__(self, texts: pa.Array, char_table: np.ndarray):
        texts = pc.utf8_lower(texts).to_pylist()
        self.bounds = arrays.lengths_to_bounds([len(text) + 1 for text in texts])
        self.codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
        classes = char_table.take(self.codes)
        self.scripts = classes & (_LETTER_FLAG - 1)
        self.is_letter = classes >= _LETTER_FLAG

    def features(self) -> Iterator[np.ndarray]:
        """Yield, for each n-gram length, the hashed n-gram ending at each position.

        N-grams end inside a word or just after it, and never extend before the start of the word.
        All other positions get feature 0.
        """
        in_word = self.scripts > 0
        codes = self.codes * in_word
        hashes = np.zeros_like(codes)
        for _ in range(_MAX_NGRAM_LENGTH):
            hashes[1:] = (hashes[:-1] ^ (hashes[:-1] >> 15)) * in_word[:-1]
            hashes[0] = 0
            codes = codes * _HASH_MULTIPLIER
            hashes += codes
            hashes *= _HASH_MULTIPLIER
            yield (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram log odds and script usage, ordered by descending training letter count."""

    languages: list[str]
    log_odds: np.ndarray
    uses_script: np.ndarray
    characters: np.ndarray


def fit_language_profiles(
    docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Fit profiles from script and character n-gram counts over the full ``text`` of labelled rows.

    Rows with a null ``lang`` are ignored. Tasks pre-aggregate into fixed-size count arrays, which
    are merged in two stages so that a dominant language does not become a hot key. The model uses
    0.5 MB per language. Languages whose texts contain no letters are dropped. Raises ``ValueError``
    if ``lang`` has more than ``max_languages`` distinct values.
    """
    char_table = _build_character_table()
    char_table_bc = docs.sparkSession.sparkContext.broadcast(char_table)
    schema = tasks.OutputSchema("lang string, cells array<int>, counts array<long>")

    def init_totals() -> dict[str, np.ndarray]:
        return defaultdict(lambda: np.zeros(_N_FEATURES + _N_SCRIPTS, np.int64))

    def to_sparse_batches(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in totals.items():
            indices = np.flatnonzero(counts)
            yield schema.batch(lang=[lang], cells=[indices], counts=[counts[indices]])

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = init_totals()
        for batch in batches:
            for lang in batch["lang"].unique():
                ngram_counts, script_counts = np.split(
                    totals[lang.as_py()], [_N_FEATURES]
                )
                for block in arrays.iter_text_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    chars = _CodePointBlock(block, char_table_bc.value)
                    script_counts += np.bincount(
                        chars.scripts * chars.is_letter, minlength=_N_SCRIPTS
                    )
                    for features in chars.features():
                        ngram_counts += np.bincount(features, minlength=_N_FEATURES)
        return to_sparse_batches(totals)

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        totals = init_totals()
        for batch in batches:
            for lang, indices, counts in zip(*batch.columns):
                totals[lang.as_py()][
                    indices.values.to_numpy()
                ] += counts.values.to_numpy()
        return totals

    counts_df = (
        docs.where(col("lang").isNotNull())
        .select("lang", tasks.sanitized_text().alias("text"))
        .mapInArrow(count_features, schema.fields)
        .repartition("lang", pmod(xxhash64("counts"), lit(256)))
        .mapInArrow(
            lambda batches: to_sparse_batches(merge_counts(batches)), schema.fields
        )
        .repartition("lang")
        .mapInArrow(
            lambda batches: to_sparse_batches(merge_counts(batches)), schema.fields
        )
    )
    totals = merge_counts(
        counts_df.orderBy("lang").limit(max_languages + 1).toArrow().to_batches()
    )
    if len(totals) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} values of lang")
    return _build_profiles(totals, char_table)


def _build_profiles(
    totals: dict[str, np.ndarray], char_table: np.ndarray
) -> LanguageProfiles:
    """Compute log odds against the cross-language mean, smoothing each language towards that mean."""
    letter_counts = {
        lang: counts[_N_FEATURES + 1 :].sum() for lang, counts in totals.items()
    }
    languages = sorted(
        filter(letter_counts.get, letter_counts),
        key=lambda lang: (-letter_counts[lang], lang),
    )
    counts = np.array([totals[lang] for lang in languages], float)
    ngram_counts, script_counts = np.split(
        counts.reshape(-1, _N_FEATURES + _N_SCRIPTS), [_N_FEATURES], axis=1
    )
    ngram_counts[:, 0] = script_counts[:, 0] = 0
    ngram_totals = np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    mean_freqs = (ngram_counts / ngram_totals).sum(axis=0) / max(1, len(languages))
    epsilon = 0.5 / ngram_totals.min(initial=np.finfo(np.float32).max)
    smoothed = (
        1 - _SMOOTHING_WEIGHT
    ) * ngram_counts / ngram_totals + _SMOOTHING_WEIGHT * mean_freqs
    log_odds = np.log((smoothed + epsilon) / (mean_freqs + epsilon)).astype(np.float32)
    uses_script = script_counts >= _MIN_SCRIPT_FRACTION * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageProfiles(languages, log_odds, uses_script, char_table)


def _score_words(
    chars: _CodePointBlock, starts: np.ndarray, model: LanguageProfiles
) -> np.ndarray:
    """Return integer scores by language and word. Words in unknown scripts score 0 throughout."""
    is_candidate = model.uses_script[:, chars.scripts[starts]]
    scores = np.zeros(is_candidate.shape, np.float32)
    features = list(chars.features())
    for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
        char_scores = sum(model.log_odds[lang_idx].take(ngrams) for ngrams in features)
        scores[lang_idx] = np.add.reduceat(char_scores, starts)
    scores = np.rint(scores * (_UNITS_PER_NAT / _MAX_NGRAM_LENGTH))
    scores = scores.clip(_EXCLUDED_SCORE // 2, -_EXCLUDED_SCORE // 2).astype(np.int32)
    return np.where(is_candidate, scores, _EXCLUDED_SCORE) * is_candidate.any(axis=0)


def _identify_block(texts: pa.Array, model: LanguageProfiles, penalty: int) -> dict:
    chars = _CodePointBlock(texts, model.characters)
    script_bounds = arrays.run_bounds(chars.scripts)
    is_word = (chars.scripts[script_bounds[:-1]] > 0) & bool(model.languages)
    starts = script_bounds[:-1][is_word]
    ends = script_bounds[1:][is_word]
    word_bounds = np.searchsorted(starts, chars.bounds)
    first_words, labels = viterbi.decode_spans(
        _score_words(chars, starts, model), word_bounds, penalty
    )

    span_bounds = np.searchsorted(first_words, word_bounds)
    row_idx = arrays.element_row_indices(span_bounds)
    last_words = np.append(first_words, len(starts))[1:] - 1
    is_known_letter = chars.is_letter & model.uses_script.any(axis=0).take(
        chars.scripts
    )
    letters_by_lang = np.zeros((len(texts), len(model.languages) + 1))
    letters_by_span = arrays.row_sums(
        is_known_letter, np.append(starts[first_words], len(is_known_letter))
    )
    np.add.at(letters_by_lang, (row_idx, labels), letters_by_span)

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    n_letters = arrays.row_sums(chars.is_letter, chars.bounds)
    spans = pa.StructArray.from_arrays(
        [
            starts[first_words] - chars.bounds[row_idx],
            ends[last_words] - chars.bounds[row_idx],
            lang_codes.take(labels),
        ],
        ["start", "end", "lang"],
    )
    return dict(
        lang_pred=lang_codes.take(
            np.where(n_letters > 0, letters_by_lang.argmax(axis=1), len(lang_codes) - 1)
        ),
        score=letters_by_lang.max(axis=1) / np.maximum(n_letters, 1),
        spans=arrays.to_list_column(spans, span_bounds),
    )


def identify_languages(
    docs: DataFrame, model: LanguageProfiles, switch_penalty: float = 16.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, computed only from each row's full ``text``.

    ``spans`` lists the single-language spans as half-open character offsets; each language switch
    costs ``switch_penalty`` nats. ``lang_pred`` is the language with the most letters, with ties
    going to the language with more training data, and ``score`` is its fraction of all letters.
    Letters in a script that no language uses are not attributed to any language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Each input row, including duplicates, produces one output row, and the new columns
    overwrite existing columns of the same name. Long texts are not truncated, so memory use is one
    score per word and language. Empty input gives empty output. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    penalty = min(round(switch_penalty * _UNITS_PER_NAT), -_EXCLUDED_SCORE // 8)
    return tasks.with_text_metrics(
        docs,
        lambda texts: _identify_block(
            texts, LanguageProfiles(**model_bc.value), penalty
        ),
        "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>",
        tasks.sanitized_text(),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where one known language accounts for at least ``min_score`` of the letters.

    Rows are returned unchanged. If the model has no languages, only texts without letters are
    dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(docs.select("text", struct("*").alias("row")), model)
    return scored_df.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")
