"""Test file readers and writers. All malformed and adversarial text is synthetic."""

import random

import pytest

from tests.support import INVOICE_HEADER, assert_same_rows, make_deliveries_df
from tillwise.execution import create_local_df
from tillwise.operators.text.corpus import extract_corpus_lines
from tillwise.plans.catalog import export_indexed
from tillwise.sources import delimited
from tillwise.sources.catalog_files import scan_catalog_files
from tillwise.sources.invoice_files import (
    get_accepted_lines,
    get_malformed_records,
    scan_invoice_files,
)
from tillwise.sources.versions import (
    CorruptVersionError,
    VersionNotFoundError,
    VersionedFolder,
)

PRODUCT_SCHEMA = "product_id bigint, title string, category1 string, category2 string"


@pytest.fixture(scope="module")
def hostile_products():
    rng = random.Random(1)
    fragments = [
        *'",\\\r\n\t #a운🙂\x00\x85',
        "\r\n",
        "NA",
        "\N{BOM}",
        "\N{LINE SEPARATOR}",
    ]
    texts = [
        ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(900)
    ]
    return [
        (0, "\N{BOM}first", None, "x" * 50_000),
        *((n, *row) for n, row in enumerate(texts, 1)),
    ]


def test_malformed_invoice_records_keep_file_name_and_raw_text(spark):
    errors_by_record = {
        'A,1,"open,1,,1,1': "unclosed_quote",
        "A,1": "field_count",
        "A,1,,one,,1,1": "bad_number",
    }
    records = scan_invoice_files(
        make_deliveries_df(
            spark, "\n".join([INVOICE_HEADER, *errors_by_record, "A,1,,1,,1,1"])
        )
    )
    quarantined = get_malformed_records(records).select("file_name", "raw", "error")
    assert_same_rows(
        quarantined, [("file-1.csv", *item) for item in errors_by_record.items()]
    )
    assert_same_rows(get_accepted_lines(records), [("A", 1, None, 1, None, 1.0, 1)])


def test_long_fields_and_ids_are_not_truncated(spark):
    description = 'a "b", ' * 20_000
    record = 'A,1,"{}",1,,1,123456789012345678.9'.format(description.replace('"', '""'))
    line = get_accepted_lines(
        scan_invoice_files(make_deliveries_df(spark, f"h\n{record}"))
    ).first()
    assert (line["description"], line["customer_id"]) == (
        description,
        123456789012345678,
    )


def test_schema_is_inferred_when_not_provided(spark):
    text = (
        "Quantity,UnitPrice,Country\n2,1.5,한국\nQuantity,UnitPrice,Country\nNA,3,7\n"
    )
    files = make_deliveries_df(spark, text, encoding="utf-8")
    lines = get_accepted_lines(scan_invoice_files(files, schema=None, encoding="utf8"))
    assert lines.dtypes == [
        ("quantity", "bigint"),
        ("unit_price", "double"),
        ("Country", "string"),
    ]
    assert_same_rows(lines, [(2, 1.5, "한국"), (None, 3.0, "7")])
    with pytest.raises(ValueError, match="unsupported encoding"):
        scan_invoice_files(files, encoding="klingon")


def test_malformed_catalog_records_report_error_code(spark):
    records = 'title,product_id,category1,category2\n"a\nb",1,c,d\na,x,c,d\na,2\n"a,3,c,d\na,4,c,d'
    scanned = scan_catalog_files(
        make_deliveries_df(spark, records, "product_id,title\n5,a")
    )
    errors = [None, "bad_product_id", "field_count", "unclosed_quote"]
    expected = [(1, record_no, error) for record_no, error in enumerate(errors, 1)]
    assert_same_rows(
        scanned.select("file_id", "record_no", "error"),
        [*expected, (2, 1, "missing_column")],
    )


def test_csv_export_round_trips_arbitrary_text(spark, tmp_path, hostile_products):
    exported = export_indexed(
        create_local_df(spark, hostile_products, PRODUCT_SCHEMA), str(tmp_path / "out")
    )
    assert_same_rows(
        exported,
        [(n, n, *(text or None for text in row)) for n, *row in hostile_products],
    )


def test_corpus_writes_one_line_per_text_value(spark, tmp_path, hostile_products):
    path = str(tmp_path / "corpus")
    delimited.write_lines(
        extract_corpus_lines(create_local_df(spark, hostile_products, PRODUCT_SCHEMA)),
        path,
    )
    texts = [text for row in hostile_products for text in row[1:] if text is not None]
    expected = [(text.replace("\r", " ").replace("\n", " "),) for text in texts]
    assert_same_rows(delimited.read_lines(spark, path), expected)


def test_csv_columns_are_selected_by_name(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes("a.b,name,n\n1,café,N/A\n".encode("latin1"))
    path = str(tmp_path / "in.csv")
    df = delimited.read_csv(spark, path, "n int, name string", encoding="latin1")
    assert_same_rows(df, [(None, "café")])
    with pytest.raises(ValueError, match="missing column.*price"):
        delimited.read_csv(spark, path, "price double", encoding="latin1")


def test_write_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            delimited.write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_version_commits_are_atomic_and_idempotent(spark, tmp_path):
    def make_df(*pairs):
        return create_local_df(spark, pairs, "key int, value string")

    store = VersionedFolder(spark, str(tmp_path))
    store.draft().write("rows", make_df((9, "never committed")))
    with pytest.raises(VersionNotFoundError):
        store.table("rows")

    store.commit({"rows": make_df((1, "old"), (2, "kept"))})
    store.commit({"rows": make_df((1, "newer"), (3, "added"))})
    store.commit({"rows": make_df((1, "newest"))}, {"note": "last"})
    store.commit({"rows": make_df((3, "repeated"))}, version=1)
    assert_same_rows(
        store.upserted("rows", "key"), [(1, "newest"), (2, "kept"), (3, "added")]
    )
    assert_same_rows(
        store.upserted("rows", "key", among=make_df((2, ""))), [(2, "kept")]
    )
    assert store.appended("rows").count() == 5 and store.settings() == {"note": "last"}

    max(tmp_path.glob("manifests/*.json")).write_text("{")
    with pytest.raises(CorruptVersionError):
        VersionedFolder(spark, str(tmp_path)).settings()


def test_compaction_preserves_rows_and_limits_directories_scanned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwise.sources.versions.COMPACT_AFTER", 2)
    store = VersionedFolder(spark, str(tmp_path))
    expected = {}
    for version in range(6):
        batch = {version % 2: version, 10 + version: None}
        expected |= batch
        store.commit(
            {"rows": create_local_df(spark, batch.items(), "key int, value int")}
        )
        store.compact("rows", "key")
    current_df = VersionedFolder(spark, str(tmp_path)).upserted("rows", "key")
    assert_same_rows(current_df, expected.items())
    assert len({path.rpartition("/")[0] for path in current_df.inputFiles()}) == 2
    assert_same_rows(store.table("rows", 1), [(1, 1), (11, None)])
