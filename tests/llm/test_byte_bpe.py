import random
import string

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from hourcast.llm.byte_bpe import ByteBpe, encode_texts, read_ranks
from hourcast.llm.tokenizer import resolve_tokenizer_path
from hourcast.llm.word_split import SPLIT_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    get_executed_plan,
    generate_text,
)


def texts():
    rng = random.Random(0)
    char_runs = [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("ab", "ACGT", "0001", "=- \n")
    ]
    char_runs.append("".join(rng.choices(string.ascii_lowercase, k=200_000)))
    unicode_texts = [
        "".join(chr(rng.randrange(0x3000)) for _ in range(200)) for _ in range(20)
    ]
    synthetic_texts = [
        generate_text(seed, 300, language)
        for language in SYLLABLES
        for seed in range(3)
    ]
    unicode_texts.append("a\U00031350's \U0001e4d0'll 1\U0001e4f0.")
    return [
        *EDGE_CASE_TEXTS,
        *char_runs,
        *unicode_texts,
        *synthetic_texts,
        synthetic_texts[0],
        "a" * 300_001,
        generate_text(9, 20_000),
    ]


@pytest.mark.parametrize(
    "vocabulary, listed",
    [("byte_bpe_50k.tiktoken", 100), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary, listed):
    ranks = read_ranks(resolve_tokenizer_path(vocabulary))
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    bpe = ByteBpe(ranks)
    docs_df = documents(spark, [(None, text) for text in texts()], "ids", "word")
    encoded_df = encode_texts(docs_df, bpe, listed).withColumn(
        "decoded", bpe.decode(col("ids"))
    )
    for text, row in zip(texts(), encoded_df.collect(), strict=True):
        assert row.ids == reference.encode_ordinary(text or "")
        assert (row.decoded, row.word) == ((text or "").encode(), "word")
    assert "+- Exchange" not in get_executed_plan(encoded_df)


def test_empty_input_unknown_ids_and_incomplete_vocabulary(spark):
    bpe = ByteBpe({bytes([value]): value for value in range(256)})
    assert encode_texts(documents(spark, []), bpe).collect() == []
    ids = lit([255, None, 999, -1, 0])
    assert spark.range(1).select(bpe.decode(ids)).first()[0] == b"\xff\0"
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


def test_vocabulary_word_is_single_token_even_if_unreachable_by_merges(spark):
    ranks = {bytes([value]): value for value in range(256)} | {b"abc": 256}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = "abc.abcd." + "abcd" * 20
    (row,) = encode_texts(documents(spark, [(1, text)]), ByteBpe(ranks)).collect()
    assert row.ids == reference.encode_ordinary(text) == [256, *text.encode()[3:]]
