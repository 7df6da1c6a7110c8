"""Small input tables sampled from a few edge-case values, with many ties, duplicates and nulls.

All data here is synthetic, including the deliberately malformed CSV, JSON and HTML.
"""

import csv
import io
import json
import random
import unicodedata
from datetime import datetime, timedelta

from shelfmart.schemas import LISTING

_NAMES = [None, "", "  ", "An", " An ", "\tAn", "AN", "Đỗ Ân", "Do An", "0"]
_NAMES += [
    unicodedata.normalize("NFD", "Đỗ Ân"),
    "An, Bình",
    "Bình,An,, An",
    ",",
    'A "B"\r\nC',
]
_PRICES = [
    None,
    0,
    -5,
    50,
    1000,
    40_000,
    50_000,
    80_000,
    100_000,
    100_000,
    12_000_000.25,
]
_URLS = [
    None,
    "",
    "https://s.example/",
    "https://s.example/.html",
    "x",
    "https://s.example/a#b/c",
]
_URLS += [
    f"https://s.example/b{n}.html{query}"
    for n in range(7)
    for query in ("", "?src=a/b")
]

CHOICES = {
    "title": [
        None,
        "",
        " ",
        "Toán 1",
        "TOÁN 1",
        "100% a_b\\c",
        '#"Gió", mưa\n📚',
        "\ufffd",
    ]
    + ["Gió\r"],
    "author": _NAMES,
    "publisher": _NAMES,
    "supplier": _NAMES,
    "category_1": [None, "", " ", "Sách", "Sách", "Sách ", "Giáo Khoa"],
    "category_2": [None, "", " ", "Văn", "VĂN", "Không phân loại", "0.0"],
    "category_3": [None, "", "Lá", "Văn"],
    "original_price": _PRICES,
    "discount_price": _PRICES,
    "discount_percent": [None, 0, -20, 20, 100, 125],
    "rating": [None, 0, -1, 1.99, 2, 4.1, 4.1, 5, 10],
    "rating_count": [None, 0, 7],
    "sold_count": [None, "", "0", "1,5k+"],
    "sold_count_numeric": [None, -1, 0, 1, 5, 5, 999, 1000, 30_000_000_000],
    "publish_year": [None, 0, 2024],
    "language": [None, "", "Tiếng Việt"],
    "page_count": [None, 0, 0, 144, -1],
    "weight": [None, 0, 0.25, 250],
    "dimensions": [None, "", "24 x 17 x 1.2 cm"],
    "url": _URLS,
    "url_img": [None, "", "a.jpg"],
    # The second and third values are nonexistent and ambiguous local times under US DST rules.
    "time_collect": [
        None,
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2023-12-31 23:59:59",
    ]
    + [
        f"2024-{month:02d}-01 0{hour}:00:00"
        for month in (1, 2, 5, 6, 12)
        for hour in (0, 5)
    ],
}
_BAD_CELLS = [
    "",
    "N/A",
    "nan",
    "4,5",
    "144.0",
    "2.5",
    "-0.005",
    "1e3",
    " 7",
    "+7",
    "9" * 20,
]
_BAD_CELLS += [
    "2024-02-30 10:00:00",
    "2024-01-05",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
]

_PRODUCT_BLOCKS = [
    "<h1>Toán &amp; Văn <b>1</b></h1>",
    "<H1></H1>",
    "<h1>\n<span>Mới</span> đề 12</h1>",
    "<script>var a = '<h1>x</h1> 99 đ';</script><!-- <b>98 đ</b> -->",
    "<b>75 đ</b>",
    '<p><span class="price" id="product-price-1">52.500&nbsp;đ</span>',
    '<span class="a price" id=old-price-1>70.000 ₫</span><span class=discount-percent>-25%</span>',
    '<div class="price-box"><span class="price">00 đ</span></div><i data-price="32900"></i>',
    '<ol class="breadcrumb"><li><a>A</a><li><a><span>B</span></a><li><a>C</a><li><a></a></ol>',
    "<table><tr><th>Tác giả<td><div>An</div> B<tr><th>Trọng lượng</th><td>270 gr</table>",
    "<table><tr><th>Số trang</th></tr><tr><th>Năm XB</th><td><div></div>2024</td></tr></table>",
    "<div class=product-view-sa-supplier><span>NHÀ XUẤT BẢN</span><span>Một</span></div>",
    "<div class=product-view-sa-supplier>Nhà cung cấp: <a href=/k>Kho</a></div>",
    '<div class="product-image"><img class="p-img" src="placeholder.png" data-src=a.jpg></div>',
    '<div>4,5<span>/5</span></div><div class="product-view-qty-num">ĐÃ BÁN 1,5K+</div>',
    '<div class="product-view-qty-num"><span>Đã bán</span> 5.8k</div>',
]
_HREFS = [f"b{n}.html" for n in range(9)] + [
    "/b1.html?src=a/b",
    " ",
    "/FlashSale/1",
    "../b2.html",
]


def _generate_listing(rng: random.Random) -> dict:
    return {name: rng.choice(choices) for name, choices in CHOICES.items()}


def _generate_dirty_listing(rng: random.Random) -> dict:
    typed_columns = [name for name, dtype in LISTING.items() if dtype != "string"]
    return _generate_listing(rng) | {
        name: rng.choice(_BAD_CELLS) for name in rng.sample(typed_columns, 3)
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(_generate_dirty_listing(rng).values())
        line = buffer.getvalue().removesuffix("\r\n")
        return rng.choice([line] * 8 + ["", line[:20], line + ",x", '"' + line])

    header = ",".join(LISTING)
    first_lines = [
        header,
        "\ufeff" + header,
        header + " ",
        header[6:],
        generate_line(),
        header,
    ]
    lines = [
        {
            "file_id": file_id,
            "line_no": line_no,
            "line_text": first_line if line_no == 1 else generate_line(),
        }
        for file_id, first_line in enumerate(first_lines)
        for line_no in range(1, 40)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines, 1)]


def _generate_json_files(rng: random.Random) -> list[dict]:
    def generate_json() -> str:
        objects = [
            dict(
                rng.sample(list(_generate_dirty_listing(rng).items()), 18),
                description={"url": 1.5},
            )
            for _ in range(20)
        ]
        elements = [*objects[:5], None, 7, "text", [], {}, *objects[5:]]
        return json.dumps(
            elements, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    texts = [
        None,
        "",
        "[]",
        '{"url": "x"}',
        generate_json()[:-9],
        generate_json() + "]",
        *[generate_json() for _ in range(4)],
    ]
    rng.shuffle(texts)
    metadata = {"saved_at": "2025-01-01 00:00:00"}
    return [
        {"snapshot_id": 50 - n, "json_text": text, **metadata}
        for n, text in enumerate(texts)
    ]


def _generate_pages(rng: random.Random) -> dict[str, list[dict]]:
    def generate_timestamp() -> datetime:
        return datetime(2024, 3, 10) + timedelta(minutes=30 * rng.randrange(10))

    def generate_list_html() -> str | None:
        items = [
            f'<li><div class="a item-inner"><a href="{href}">x</a></div>'
            for href in _HREFS
        ]
        items_html = "".join(
            rng.choices([*items, "<div class=item-inner></div>"], k=rng.randrange(7))
        )
        return rng.choice([None, *[f"<ul>{items_html}</ul>"] * 8])

    def generate_product_html() -> str | None:
        html = "\n".join(rng.sample(_PRODUCT_BLOCKS, rng.randrange(6, 14)))
        return rng.choice([None, "", *[html] * 12])

    list_url = "https://s.example/shelf.html?p=1"
    list_pages = [
        {"list_id": 10 * run + page, "run_id": run, "page_no": page, "url": list_url}
        | {"fetched_at": generate_timestamp(), "html": generate_list_html()}
        for run in range(1, 7)
        for page in range(1, 7)
    ]
    product_pages = [
        {
            "fetch_id": n,
            "run_id": rng.randrange(1, 8),
            "fetched_at": generate_timestamp(),
        }
        | {
            "url": f"https://s.example/b{rng.randrange(9)}.html",
            "html": generate_product_html(),
        }
        for n in range(1, 160)
    ]
    return {"list_pages": list_pages, "product_pages": product_pages}


def _generate_rows(
    rng: random.Random, count: int, id_column: str, **choices: list
) -> list[dict]:
    return [
        {id_column: n}
        | {name: rng.choice(options) for name, options in choices.items()}
        for n in rng.sample(range(1, 5 * count), count)
    ]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. Batch IDs do not follow `ingest_seq` order."""
    rng = random.Random(seed)
    timestamps = CHOICES["time_collect"][1:]
    attempts = _generate_rows(
        rng,
        80,
        "attempt_id",
        run_id=[1, 2, 3, 9],
        page_no=[None, 1, 12],
        url=_URLS[1:],
        attempted_at=timestamps,
        elapsed_ms=[None, 5, 2_000_000_000],
        outcome=[None, "inserted", "updated", "skipped", "failed", "failed", "failed"],
        error_message=[None, "", "timed out"],
    )
    catalog_choices = {
        **CHOICES,
        "url": _URLS[:12],
        "created_at": timestamps,
        "updated_at": timestamps,
    }
    run_defaults = {"launched_at": timestamps[0], "max_pages": 1, "books_per_page": 3}
    return {
        "staging_books": _generate_rows(
            rng, 900, "ingest_seq", batch_id=[1, 2, 3, 7], **CHOICES
        ),
        "catalog_books": _generate_rows(rng, 120, "id_book", **catalog_choices),
        "stored_authors": [
            {"author_id": 700, "author_name": "An"},
            {"author_id": 3, "author_name": "an"},
        ],
        "csv_lines": _generate_csv_lines(rng),
        "json_snapshots": _generate_json_files(rng),
        "crawl_runs": [{"run_id": run_id, **run_defaults} for run_id in range(1, 6)],
        "crawl_attempts": attempts + rng.choices(attempts, k=30),
        "holidays": [
            {"holiday_date": day, "holiday_name": name}
            for day, name in [
                ("2024-01-01", "B"),
                ("2024-01-01", "A"),
                ("2024-05-01", None),
            ]
            * 2
        ],
        "fill_pools": [
            {"field_name": field, "fill_value": value}
            for field in ("publisher", "category_2", "dimensions", "title")
            for value in ("Một", "Hai")
        ],
        "saved_searches": _generate_rows(
            rng,
            40,
            "search_id",
            keyword=[
                None,
                "",
                "an",
                "toán",
                "TOAN",
                "đỗ",
                "%",
                "a_b\\",
                "t_án",
                " ",
                '"',
                "_📚",
            ],
            category=[None, "", "", "sách", "giao"],
            min_price=[None, 0, -1, 50_000],
            max_price=[None, 999_999_999, 0, -1, 80_000],
            min_rating=[None, 0, 4.1],
        ),
        **_generate_pages(rng),
    }
