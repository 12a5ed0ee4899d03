"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from graphtally.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "It's  they'll 'S  ''s 1234 a1b2, (end).\nNext\n\nline \n tail  ",
    "naïve café Straße İstanbul ΟΔΟΣ é ≮ a≠ Привет, мир",
    "no break     wide　 \u0085 x \x1c\x1f \x0b\x0c\x00 y",
    "漢字かな交じり文 🙂🙃 👩‍👩‍👧 𝒜𝒷",
    "<|endoftext|> inside<|startoftext|>text",
    "a" * 3000,
    "ab " * 1500,
]


def generate_prose(
    rng: random.Random, words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", list(rows)).repartition(3)


def make_edge_case_rows(long_words: int = 150_000) -> list[tuple]:
    """Return edge-case texts, a very long text, extreme ids, a null id, a duplicate row and an id with two texts."""
    rows = [(10 * i - 30, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2**63 - 1, generate_prose(random.Random(0), long_words)),
        (-(2**63), "first of all"),
    ]
    return rows + [
        (None, "no id"),
        (7, "said twice"),
        (7, "said twice"),
        (8, "one text"),
        (8, "other text"),
    ]


def get_texts_by_id(rows) -> dict[int, str]:
    """Deduplicate rows by non-null id, keeping the lexicographically greatest text, in ascending id order."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        {name: F.lit("clash") for name in ("count", "_place", "_salt", "a.b", *names)}
    )


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
