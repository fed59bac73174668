"""Training corpus preparation for the tokenizers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    translate,
)

from tillwise.execution import spread
from tillwise.frames import with_column_evaluated_once
from tillwise.functions.text import tokenizer_words
from tillwise.sources.catalog_files import TEXT_COLUMNS


def extract_corpus_lines(products: DataFrame) -> DataFrame:
    """Return one ``line`` per non-null title or category, replacing line breaks with spaces."""
    lines = products.select(explode(array(*TEXT_COLUMNS)).alias("line"))
    return lines.where(isnotnull("line")).select(
        translate("line", "\r\n", "  ").alias("line")
    )


def count_corpus_words(products: DataFrame) -> DataFrame:
    """Count each WordPiece word's ``occurrences`` and the ``products`` that contain it."""
    texts = spread(products.select(concat_ws(" ", *TEXT_COLUMNS).alias("text")))
    words = with_column_evaluated_once(texts, "words", tokenizer_words(col("text")))
    # Deduplicating words within each row avoids a second shuffle for the product count.
    word_lists = words.selectExpr(
        "stack(2, words, false, array_distinct(words), true) AS (list, once)"
    )
    return (
        word_lists.select(explode("list").alias("word"), "once")
        .groupBy("word")
        .agg(
            count_if(~col("once")).alias("occurrences"),
            count_if("once").alias("products"),
        )
    )
