"""Edge-case documents and helpers for the corpus tests. All texts are synthetic."""

import random

from pyspark.sql import DataFrame

from tillwise.execution import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshr", k=5)) for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "two\nWORDS ",
    "ÉCOLE école İ K ß Σ 日本語 😀 é a b c\x1cd \x00",
    "It's <|endoftext|>  <|startoftext|>\n\n<s> we'll   see ",
    "a b c d e a b c d e f\nsame line\n \nsame line\nsame line\r\n",
    "cc by cc by; CC-BY, the MIT\nLicense, submit license, apache licenses, écc by",
    "x" * 30_000,
    "ha " * 10_000,
    generate_text(0, 30_000),
    generate_text(0, 30_000),
]
# Fragments that the tokenizer tests combine into edge-case texts.
TEXT_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", " ", " ", "　", "\x85", "\x1c", "\x00"),
    *(
        "a",
        "aaaa",
        "the",
        " The",
        "'s",
        "'",
        "'ll",
        ".",
        "!!",
        " ~",
        "1",
        "23",
        "_",
        "<",
        "|",
    ),
    *("é", "é", "Σ", "İ", "日本", "😀", "▁", "<s>", "<|endoftext|>", "<|startoftext|>"),
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)
    ]


def make_documents_df(spark, texts) -> DataFrame:
    return create_local_df(spark, enumerate(texts), DOCUMENT_SCHEMA)


def make_dirty_documents_df(spark, text: str, *conflicting_columns: str) -> DataFrame:
    """Build a DataFrame with ``text`` under a duplicate id and a null id, plus an all-null row.

    Extra columns, including ``conflicting_columns``, are added to expose name collisions.
    """
    extra_columns = [*conflicting_columns, "fields", "key", "count", "`odd.name`"]
    ddl = ", ".join([DOCUMENT_SCHEMA, *(f"{name} string" for name in extra_columns)])
    rows = [(doc_id, text, *["own"] * len(extra_columns)) for doc_id in (7, 7, None)]
    return create_local_df(spark, [*rows, [None] * (len(extra_columns) + 2)], ddl)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "InArrow", "InPandas", "ExistingRDD")
    )
