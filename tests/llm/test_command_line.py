"""End-to-end tests of the CLI jobs. All texts, URLs and records are synthetic."""

from itertools import count

import pytest

from tests.llm.test_url_filters import CAPTURE_SCHEMA, day, make_entries_df
from tests.support import assert_same_rows, collect_rows
from tillwise.execution import create_local_df
from tillwise.llm.cli import main
from tillwise.llm.vocabularies import vocabulary_path

SAMPLE_TEXT = (
    "The kettle on the shelf is offered under the MIT license to anyone who asks."
)
DOCUMENTS = [(1, SAMPLE_TEXT), (2, SAMPLE_TEXT), (3, "Too short")]


@pytest.fixture
def folders(tmp_path):
    return (str(tmp_path / f"table-{i}") for i in count())


@pytest.fixture
def stored(spark, folders):
    def write_table(rows, schema):
        create_local_df(spark, rows, schema).write.parquet(path := next(folders))
        return path

    return write_table


@pytest.fixture
def run(folders):
    def run_job(name, input_path, *options):
        main(
            [
                name,
                "--input",
                input_path,
                "--output",
                output_path := next(folders),
                *map(str, options),
            ]
        )
        return output_path

    return run_job


@pytest.fixture
def docs(stored):
    return stored(DOCUMENTS, "doc_id bigint, text string")


def test_chained_jobs_produce_training_windows(spark, run, docs):
    filtered_path = run("duplicates", run("rules", docs, "--drop"), "--drop")
    assert collect_rows(spark.read.parquet(filtered_path)) == DOCUMENTS[:1]
    tokenizer_args = "--tokenizer", vocabulary_path("byte_bpe_50k.json")
    num_tokens = (
        spark.read.parquet(run("count-tokens", filtered_path, *tokenizer_args))
        .first()
        .n_tokens
    )
    [window] = spark.read.parquet(
        run("pack", filtered_path, *tokenizer_args, "--end-id", 2)
    ).collect()
    assert window.lengths == [num_tokens + 1] and len(window.token_ids) == 4 * 512


def test_encode_decode_round_trip(spark, run, stored):
    options = "--tokenizer", vocabulary_path("piece_bpe_32k.model"), "--text", "body"
    encoded_path = run(
        "encode", stored(DOCUMENTS, "number bigint, body string"), *options
    )
    assert_same_rows(
        spark.read.parquet(run("decode", encoded_path, *options)), DOCUMENTS
    )


def test_saved_classifier_filters_new_documents(spark, run, stored, docs):
    labels_path = stored([(1, 1), (3, 0)], "doc_id bigint, quality int")
    options = (
        "--model",
        run("fit-quality", docs, "--labels", labels_path),
        "--min-score",
        0.3,
    )
    scored_path = run(
        "score-quality", stored([["Tea"], [None]], "text string"), *options
    )
    assert_same_rows(spark.read.parquet(scored_path), [("Tea", 0.5)])


def test_licenses_job_lists_detected_licenses(spark, run, docs):
    licenses_df = spark.read.parquet(run("licenses", docs))["doc_id", "licenses"]
    assert_same_rows(licenses_df, [(1, ["mit"]), (2, ["mit"]), (3, [])])


def test_urls_job_applies_blocklist_as_of_capture_time(spark, run, stored, folders):
    entries_df = make_entries_df(
        spark, [("spam", "domain", "a.example", "block", 5, None)]
    )
    entries_df.write.parquet(entries_path := next(folders))
    captures_path = stored(
        [(n, "http://a.example/", day(n)) for n in (4, 5)], CAPTURE_SCHEMA
    )
    result_df = spark.read.parquet(
        run("urls", captures_path, "--entries", entries_path)
    )
    assert_same_rows(result_df["page_id", "blocked"], [(4, False), (5, True)])


def test_revisits_job_resolves_original_payload(spark, run, tmp_path):
    def make_warc_record(day_of_month, status, payload):
        block = f'HTTP/1.1 {status} X\r\nETag: "a"\r\n\r\n{payload}'
        return (
            f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {day_of_month}\r\n"
            f"WARC-Target-URI: http://a.example/\r\nWARC-Date: 2024-01-0{day_of_month}T00:00:00Z\r\n"
            f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        ).encode()

    (warc_path := tmp_path / "crawl.warc").write_bytes(
        make_warc_record(1, 200, "tea") + make_warc_record(2, 304, "")
    )
    resolved_df = spark.read.parquet(run("revisits", str(warc_path), "--plain"))
    assert collect_rows(resolved_df["outcome", "payload"]) == [("resolved", b"tea")]


def test_nearest_job_finds_nearest_code(spark, run, stored):
    rows = [(n, [1.0] * n + [-1.0] * (64 - n)) for n in (0, 2, 9)]
    table_path, queries_path = (
        stored(x, "doc_id bigint, embedding array<double>") for x in (rows, rows[:1])
    )
    result_path = run(
        "nearest", table_path, "--queries", queries_path, "--bits", 64, "--top-k", 1
    )
    assert collect_rows(spark.read.parquet(result_path)) == [(0, 1, 2, 2)]


def test_does_not_overwrite_existing_output(spark, docs):
    with pytest.raises(SystemExit):
        main(["rules", "--input", docs, "--output", docs])
    assert_same_rows(spark.read.parquet(docs), DOCUMENTS)
