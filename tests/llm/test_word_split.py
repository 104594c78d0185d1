import random
import sys
from itertools import pairwise, product

import pyarrow as pa
import regex
import tiktoken

from hourcast.llm.byte_bpe import read_ranks
from hourcast.llm.tokenizer import resolve_tokenizer_path
from hourcast.llm.word_split import SPLIT_PATTERN, character_classes, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS


def split(texts):
    words, bounds = split_words(pa.array(texts, pa.string()), character_classes())
    words = [word.decode() for word in words.to_pylist()]
    return [words[start:end] for start, end in pairwise(bounds)]


def test_split_matches_regex_findall():
    rng = random.Random(0)
    fragments = [*"' \n\tstrevmldS1.é٣\xa0 \x85\x1c\0😀漢", "'re", "'ll", "  "]
    short_texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("' \nsl1.", repeat=size)
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)
    ]
    texts = [*EDGE_CASE_TEXTS, *short_texts, *random_texts]
    assert split(texts) == [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


def test_split_matches_tiktoken_across_unicode_range():
    ranks = read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    reference_encoding, presplit_encoding = (
        tiktoken.Encoding("", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for pattern in (SPLIT_PATTERN, r"[^\x00]+")
    )
    code_points = [*range(1, 0xD800), *range(0xE000, sys.maxunicode + 1)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert presplit_encoding.encode_ordinary(
        "\0".join(*split([text]))
    ) == reference_encoding.encode_ordinary(text)


def test_handles_empty_and_null_input():
    assert split([]) == []
    assert split([None, ""]) == [[], []]
