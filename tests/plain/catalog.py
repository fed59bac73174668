"""Reference parser for the crawled catalogue files, using Python's ``csv`` module."""

import csv
import io
import re

COLUMNS = ("product_id", "title", "category1", "category2")


def _parse_csv_records(text):
    try:
        yield from filter(None, csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error:
        return


def parse_crawled_products(files):
    listings = []
    for file in files:
        header, *records = list(
            _parse_csv_records(file["content"].removeprefix("\N{BOM}"))
        ) or [[]]
        for record in records:
            if len(record) != len(header) or not set(COLUMNS) <= set(header):
                continue
            fields = [record[header.index(name)] for name in COLUMNS]
            product_id, *text_fields = (
                None if f in ("", "NA", "N/A", "NaN", "NULL", "null") else f
                for f in fields
            )
            if re.fullmatch("[0-9]{1,18}", product_id or ""):
                listings.append((int(product_id), *text_fields, file["file_id"]))
    listings.sort(key=lambda row: (row[4], [text or "" for text in row[1:4]]))
    latest_by_id = {row[0]: row for row in listings}
    return [dict(zip((*COLUMNS, "file_id"), row)) for row in latest_by_id.values()]
