"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    size,
    sort_array,
)

from tillwise.llm import sentence_pieces
from tillwise.llm.columns import text_or_empty
from tillwise.llm.hamming_search import find_nearest_codes, sign_codes
from tillwise.llm.license_signatures import COMMON_FAMILIES, SIGNATURES
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.minhash import MinHash
from tillwise.llm.near_duplicates import duplicate_groups
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality_classifier import CompressionClassifier
from tillwise.llm.quality_rules import Cascade
from tillwise.llm.token_counts import with_token_counts
from tillwise.llm.vocabularies import SavedTokenizer, vocabulary_path
from tillwise.sources.tables import read_table

TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.3
END_OF_DOCUMENT_ID = 2
EMBEDDING_BITS = 64


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and BPE tokens in each document and flag those over the token limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = with_token_counts(docs, vocabulary_path("byte_bpe_50k.json")).drop("text")
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model_path = vocabulary_path("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = sentence_pieces.decode(
        sentence_pieces.encode(docs, model_path), model_path, output="decoded"
    )
    return decoded.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == text_or_empty("text")).alias("round_trips"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and its results for the base rules and for all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    report = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    return (
        Cascade.plan(docs)
        .judge(docs, report)
        .selectExpr("doc_id", *report, base_failed, "kept")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold over three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return duplicate_groups(read_table(spark, data_dir, "documents"), minhash)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_quality_classifier(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses and locate its mentions of the four common license families."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    common_rule_ids = [SIGNATURES.index(signature) for signature in COMMON_FAMILIES]

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn(
        "base", F.filter("detections", lambda x: x.rule.isin(common_rule_ids))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").cast("bigint").alias("first_word"),
        array_max("base.first_word").cast("bigint").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "licenses")).alias("labels"),
        "score",
    )


def nearest_binary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 10 nearest neighbors of every 50th embedding by sign-bit Hamming distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        "vec_id", sign_codes("embedding", EMBEDDING_BITS).alias("code")
    )
    return find_nearest_codes(codes.where("vec_id % 50 = 0"), codes, EMBEDDING_BITS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("token_ids")


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit a quality classifier, excluding the labels of the 20% holdout set."""
    return CompressionClassifier.fit(docs, labels.where(~_is_held_out()))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 4,096 word-BPE tokens; add ``ids_crc32`` per chunk."""
    tokenizer = SavedTokenizer(vocabulary_path("word_bpe_49k.json"))
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT_ID).select(
        *(
            "doc_id",
            "start",
            "length",
            crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "context", "step_id", "token_ids"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
