"""Edge-case rows appended to the sample tables. All data is synthetic, including malformed files."""

from datetime import datetime

from tests.support import INVOICE_HEADER

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 12, 15, 12)

_INVOICE_CSV = (
    f"\r\n{INVOICE_HEADER}\r\n"
    'X1,1,"mug, 7"" café",2,3/7/24 9:05,2.50,1.0\r\n'
    'X1,1,"mug, 7"" café",2,3/7/24 9:05,2.5,1\r\n'
    "\r\n"
    f"{INVOICE_HEADER}\r\n"
    'X20,2,"never closed,1,3/7/24 9:05,1,20\r\n'
    "X21,2,too few,1\r\n"
    "X22,2,too many,1,3/7/24 9:05,1,20,extra\r\n"
    "X23,2,words,three,3/7/24 9:05,1,20\r\n"
    "X24,2,exponent,1,3/7/24 9:05,1e3,20\r\n"
    "X25,1234567890123456789,long code,1,3/7/24 9:05,1,20\r\n"
    '"NA",N/A,"",4,null,0.001,20\r\n'
    "X26,3, padded ,1,2/30/24 9:05,1,20\r\n"
    "X27,3,late,1,1/2/23 8:00,4,1\r\n"
    "X28,3,future,1,1/1/25 0:01,4,21"
).encode("latin1")

_CATALOG_CSV = (
    "\N{BOM}link,category2,title,product_id,category1\r\n"
    'x,Mugs,"two\r\nlines, ""quoted""",900,Home\r\n'
    "\r\n"
    "x,NA,back\\slash ,901,Home\r\n"
    "x,Mugs,NULL,901,Home\r\n"
    "x,Mugs,no id,,Home\r\n"
    "x,Mugs,negative id,-5,Home\r\n"
    "x,Mugs,short,902\r\n"
    'x,Mugs,"never closed,903,Home\r\n'
    "x,Mugs,swallowed,904,Home\r\n"
)


def _make_product_row(
    product_id, title, category1="Lomal", category2="Goskun", category3="mugs"
):
    return (product_id, title, category1, category2, category3, None, None, None)


def _make_change_row(change_id, minute, product_id, title):
    row = _make_product_row(product_id, title) if title else (product_id, *[None] * 7)
    return (change_id, NOON.replace(minute=minute), title is None, *row)


EDGE_CASE_ROWS = {
    "invoice_lines": [
        ("X1", 1, 'mug, 7" café', 2, "3/7/24 9:05", 2.5, 1),
        ("X1", 1, 'mug, 7" café', 2, "3/7/24 9:05", 2.5, 1),
        ("X1", 1, 'mug, 7" café', 2, "03/07/24 09:05", 2.5, 1),
        ("X1", 30, "same basket", 1, "3/7/24 9:05", 1.0, 1),
        ("X2", 31, "at the cut-off", 1, "1/1/25 0:00", 1.0, 1),
        ("X3", 32, "in the test period", 1, "10/1/24 0:00", 1.0, 1),
        ("X4", 2, "only undated", 1, None, 3.0, 2),
        (None, 2, "only unnumbered", 1, "7/1/24 0:00", 3.0, 3),
        ("X5", None, "last century", 10, "1/2/69 8:05", 100.0, 4),
        ("X6", 2, "only future", 1, "1/2/68 8:05", 1.0, 5),
        ("C7", 2, "only returns", -1, "5/5/24 5:05", 1.0, 6),
        ("X8", 2, "no such day", 1, "2/29/23 9:05", 1.0, 7),
        ("X9", 2, "no such hour", 1, "2/28/23 24:00", 1.0, 7),
        ("X10", 2, "trailing line end", 1, "2/28/23 9:05\n", 1.0, 7),
        ("X11", 2, "not a number", 1, "5/5/24 5:05", NAN, 8),
        ("X11", 2, "not a number", 1, "5/5/24 5:05", NAN, 8),
        ("X12", 2, "endless", 1, "5/5/24 5:05", INF, 8),
        (None,) * 7,
        (None,) * 7,
    ],
    "invoice_files": [
        (1, "till.csv", NOON, _INVOICE_CSV),
        (2, "again.csv", datetime(2023, 1, 1), _INVOICE_CSV),
        (3, "empty.csv", NOON, b""),
        (4, "header.csv", NOON, INVOICE_HEADER.encode()),
    ],
    "products": [
        _make_product_row(1, None, None, None, None),
        _make_product_row(2, "", "", ""),
        _make_product_row(3, "?! ## [UNK] <unk>", category3=None),
        _make_product_row(4, None),
        _make_product_row(5, "\N{BOM}tab\there\r\nline\rend  two blanks ", "Lomal "),
        _make_product_row(6, 'back\\slash "quoted", NA\\', "NA", "null"),
        _make_product_row(7, "a" * 101 + " " + "a" * 100),
        _make_product_row(
            8, "café cafe\N{COMBINING ACUTE ACCENT} ｆｕｌｌ 漢字 운동화 🙂"
        ),
        _make_product_row(9, "grey " * 300 + "green navy black"),
        _make_product_row(
            10, "zero\N{ZERO WIDTH SPACE}width no\N{NO-BREAK SPACE}break nul\x00 \x85"
        ),
        *(
            _make_product_row(product_id, "same old mug grey")
            for product_id in range(30, 45)
        ),
        _make_product_row(45, "SAME OLD MUG GREY", category3=None),
    ],
    "product_files": [
        (1, "crawl.csv", NOON, _CATALOG_CSV),
        (2, "empty.csv", NOON, ""),
        (3, "no-title.csv", NOON, "product_id,category1,category2\n905,Home,Mugs\n"),
        (
            4,
            "newer.csv",
            NOON,
            'product_id,title,category1,category2\n906,7" frame,Home,\n0906,,,',
        ),
    ],
    "product_changes": [
        _make_change_row(1, 30, 30, "edited last"),
        _make_change_row(2, 10, 30, None),
        _make_change_row(3, 10, 31, "edited"),
        _make_change_row(4, 10, 31, None),
        _make_change_row(5, 10, 32, None),
        _make_change_row(8_000_000_000, 5, 32, "an older edit, delivered late"),
        _make_change_row(6, 10, 50, "same old mug green"),
        _make_change_row(6, 10, 50, "same old mug green"),
        _make_change_row(7, 10, 51, None),
        (9, NOON, False, 52, *[None] * 7),
    ],
    "lookup_requests": [
        (1, NOON, 1),
        (2, NOON, 30),
        (2, NOON, 30),
        (3, NOON, None),
        (4, NOON, -7),
    ],
    "customer_points": [
        (1, 0.0, 0.0, 0.0, False),
        (2, -0.0, 0.0, 0.0, True),
        (3, NAN, 0.5, 0.5, False),
        (4, 0.5, None, 0.5, True),
        (5, 0.5, 0.5, INF, False),
        (6, 1.0, 1.0, 0.0, True),
        *(
            (customer_id, 0.75, 0.125, 0.3, customer_id % 4 == 0)
            for customer_id in range(10, 22)
        ),
    ],
    "segment_requests": [
        (1, NOON, "train", "crm\n", None, 2),
        (2, NOON, "score", "x" * 65, None, None),
        (3, NOON, "delete", "crm", None, 2),
    ],
    "embeddings": [
        (-1, [0.0] * 64, 0),
        (-2, [0.0] * 64, -1),
        (-3, None, 1),
        (-4, [1.0] * 63, 1),
        (-5, [1.0] * 63 + [NAN], 1),
        (-6, [1.0] * 63 + [None], 1),
        (-7, [1.0] * 64, None),
        *((-i, [0.5] * 64, 77) for i in range(10, 24)),
    ],
    "saved_centres": [],
    "wordpiece_vocab": [],
    "bpe_vocab": [],
    "bpe_merges": [],
}
