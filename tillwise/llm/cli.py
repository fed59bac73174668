"""CLI for the corpus operators. Each job writes a new ``--output`` folder and never overwrites."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.llm import sentence_pieces
from tillwise.llm.hamming_search import find_nearest_codes, sign_codes
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.minhash import MinHash
from tillwise.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from tillwise.llm.packing import (
    CONTEXT_LENGTHS,
    TOKENS_PER_STEP,
    assemble_windows,
    pack_documents,
)
from tillwise.llm.quality_classifier import CompressionClassifier
from tillwise.llm.quality_rules import Cascade
from tillwise.llm.revisits import resolve_revisits
from tillwise.llm.token_counts import with_token_counts
from tillwise.llm.url_filters import apply_url_filters
from tillwise.llm.vocabularies import SavedTokenizer
from tillwise.llm.warc import read_warc
from tillwise.session import build_session
from tillwise.sources import files

# A job returns the DataFrame to write, or None if it has saved a model instead.
Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

OPTIONS = {
    "--input": dict(
        required=True, help="a Parquet table, or for revisits a folder of WARC files"
    ),
    "--output": dict(required=True, help="a folder that does not exist yet"),
    "--text": dict(default="text", help="the column of texts"),
    "--key": dict(default="doc_id", help="the column of ids"),
    "--tokenizer": dict(
        required=True, help="a tokenizer.json or SentencePiece model file"
    ),
    "--labels": dict(required=True, help="a table of keys with a quality of 0 or 1"),
    "--model": dict(required=True, help="the output of fit-quality"),
    "--min-score": dict(type=float, default=0.0, help="drop documents that score less"),
    "--drop": dict(
        action="store_true", help="write the kept documents instead of all verdicts"
    ),
    "--shingle-words": dict(type=int, default=MinHash.shingle_words),
    "--threshold": dict(
        type=float, default=MinHash.threshold, help="the least Jaccard similarity"
    ),
    "--end-id": dict(type=int, required=True, help="the id that follows each document"),
    "--pad-id": dict(type=int, default=0),
    "--contexts": dict(
        type=int, nargs="+", default=CONTEXT_LENGTHS, help="the window lengths"
    ),
    "--step-tokens": dict(type=int, default=TOKENS_PER_STEP),
    "--entries": dict(required=True, help="a table of dated list entries"),
    "--plain": dict(action="store_true", help="the files are not compressed"),
    "--queries": dict(required=True, help="a table with the columns of the input"),
    "--vector": dict(default="embedding", help="the column whose signs are the bits"),
    "--bits": dict(type=int, required=True, help="the length of the vectors"),
    "--top-k": dict(type=int, default=10),
}
JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        JOBS[name] = job, ("--input", "--output", *options)
        return job

    return decorator


@register_job("count-tokens", "--tokenizer", "--text")
def _count_tokens(spark, args):
    """Add each document's byte count and BPE token count."""
    return with_token_counts(spark.read.parquet(args.input), args.tokenizer, args.text)


@register_job("encode", "--tokenizer", "--text")
def _encode(spark, args):
    """Replace the text column with SentencePiece token IDs."""
    docs_df = spark.read.parquet(args.input)
    return sentence_pieces.encode(docs_df, args.tokenizer, args.text).drop(args.text)


@register_job("decode", "--tokenizer", "--text")
def _decode(spark, args):
    """Decode the token IDs written by the encode job back to text."""
    encoded_df = spark.read.parquet(args.input)
    return sentence_pieces.decode(encoded_df, args.tokenizer, output=args.text).drop(
        "token_ids"
    )


@register_job("fit-quality", "--labels", "--key", "--text")
def _fit_quality(spark, args):
    """Fit the compression classifier to labelled documents and save it."""
    docs_df = spark.read.parquet(args.input)
    labels_df = spark.read.parquet(args.labels)
    CompressionClassifier.fit(docs_df, labels_df, key=args.key, text=args.text).save(
        spark, args.output
    )


@register_job("score-quality", "--model", "--min-score", "--text")
def _score_quality(spark, args):
    """Score documents with a saved classifier and drop those below the minimum score."""
    classifier = CompressionClassifier.load(spark, args.model)
    scored_df = classifier.score(spark.read.parquet(args.input), args.text)
    return scored_df.where(col("score") >= args.min_score)


@register_job("rules", "--drop", "--text")
def _apply_quality_rules(spark, args):
    """Evaluate each document against the quality rules."""
    docs_df = spark.read.parquet(args.input)
    cascade = Cascade.plan(docs_df, text=args.text)
    return (cascade.filter if args.drop else cascade.judge)(docs_df, text=args.text)


@register_job("licenses", "--text")
def _detect_licenses(spark, args):
    """Add the licences detected in each document and their positions."""
    return scan_licenses(spark.read.parquet(args.input), text=args.text)


@register_job(
    "duplicates", "--drop", "--shingle-words", "--threshold", "--key", "--text"
)
def _group_duplicates(spark, args):
    """Group near-duplicate documents; deduplication keeps the lowest ID in each group."""
    operator = drop_near_duplicates if args.drop else duplicate_groups
    minhash = MinHash(args.shingle_words, args.threshold)
    return operator(spark.read.parquet(args.input), minhash, args.key, args.text)


@register_job(
    "pack",
    "--tokenizer",
    "--end-id",
    "--pad-id",
    "--contexts",
    "--step-tokens",
    "--key",
    "--text",
)
def _pack(spark, args):
    """Pack the documents into padded training windows."""
    docs_df = spark.read.parquet(args.input)
    tokenizer = SavedTokenizer(args.tokenizer)
    chunks_df = pack_documents(
        docs_df,
        tokenizer,
        args.end_id,
        args.contexts,
        args.step_tokens,
        args.key,
        args.text,
    )
    return assemble_windows(chunks_df, args.pad_id)


@register_job("urls", "--entries")
def _filter_urls(spark, args):
    """Check captures (page_id, url, fetched_at) against the URL filters active at fetch time."""
    return apply_url_filters(
        spark.read.parquet(args.input), spark.read.parquet(args.entries)
    )


@register_job("revisits", "--plain")
def _resolve_revisits(spark, args):
    """Resolve each not-modified WARC revisit record to its original response."""
    return resolve_revisits(read_warc(spark, args.input, gzipped=not args.plain))


@register_job("nearest", "--queries", "--bits", "--top-k", "--key", "--vector")
def _find_nearest(spark, args):
    """Find each query's nearest neighbours by the Hamming distance of their sign bits."""
    code = sign_codes(args.vector, args.bits).alias("code")
    queries_df = spark.read.parquet(args.queries).select(args.key, code)
    corpus_df = spark.read.parquet(args.input).select(args.key, code)
    return find_nearest_codes(queries_df, corpus_df, args.bits, args.top_k, args.key)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillwise.llm", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs (default: as spark-submit decides)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if (result_df := args.run(spark, args)) is not None:
        result_df.write.parquet(args.output)
