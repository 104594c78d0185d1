"""Small test corpora and helpers. All languages and texts are synthetic."""

import random
import re
import shutil
import string

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from hourcast.llm.tokenizer import resolve_tokenizer_path
from hourcast.workspace import create_small_dataframe

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra", "nu", "she", "o", "yi"],
    "bb": ["str", "eng", "lich", "pf", "au", "ung", "be", "ö"],
    "cc": ["да", "ко", "ни", "ст", "вы", "ё", "пра", "ж"],
}

# Tokenizer edge cases: null or empty text, unusual whitespace, control and multi-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "one two three four",
    "12 34 !! ??",
    "\x00\x00 \x00 nul\x00inside",
    "no\u00a0break\u2003space\u2028line\x1c\x85next",
    "Ünï ÇÖDÉ 漢字かな 😀👩‍👩‍👧 İ ǅ ΟΔΟΣ",
    "It's they'RE we'll 'tis don't",
    "J\u030c j\u030c A\u030a e\u0301 \u0301 a<\u0338",
    "a <|endoftext|> b<|ENDOFTEXT|>",
    "line\nline\n\n \nline\r\nline",
    "trailing   blanks  \n ",
]


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    parts = []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0])
    return "".join(parts).strip().capitalize()


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    rng, parts = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(parts)), n_edits):
        parts[index] = f"edit{seed}x{index}"
    return " ".join(parts)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return words((text or "").translate(lowercase_table))


def documents(spark, rows, *extra_columns):
    """Create a ``doc_id``/``text`` DataFrame, with extra dummy columns to test name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_small_dataframe(
        spark, [(*row, *extra_columns) for row in rows], schema
    )


def write_edge_case_corpus(sample_dir, output_dir):
    """Write the sample documents plus edge cases. Return texts by ID, with nulls as ``""``."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    edge_cases = [
        {"doc_id": n, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS * 5, start=10**6)
    ]
    docs = pa.concat_tables([sample, pa.Table.from_pylist(edge_cases, sample.schema)])
    pq.write_table(docs, output_dir / "documents.parquet")
    shutil.copy(f"{sample_dir}/labels.parquet", output_dir)
    return {row["doc_id"]: row["text"] or "" for row in docs.to_pylist()}


def word_ids(texts, encode_special_tokens=False):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = encode_special_tokens
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
