"""Tests for connected components and book edition matching, using synthetic books."""

import random
from collections import Counter

from pyspark.sql import functions as F

from shelfmart.functions.urls import has_slug, url_slug
from shelfmart.operators import graph
from shelfmart.operators.editions import match_backlist_offers, match_book_editions
from shelfmart.plans import catalog as catalog_queries
from shelfmart.sources.inputs import read_input
from tests.support import catalog, create_df, input_rows, records, values


def test_connected_components_converge_quickly_on_chains_and_hubs(
    spark, monkeypatch, many_partitions
):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    pairs = [(node, link) for link in range(299) for node in chain[link : link + 2]]
    pairs += [(node, -1) for node in range(1000, 1500)] + [
        (2000, -2),
        (2001, None),
        (2002, None),
    ]
    memberships = create_df(
        spark, {"a": "int", "b": "int"}, [dict(zip("ab", pair)) for pair in pairs]
    )

    iterations, are_stars = [], graph._are_stars
    monkeypatch.setattr(
        graph, "_are_stars", lambda edges: iterations.append(1) or are_stars(edges)
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1500)
    ]
    assert values(graph.group_linked_nodes(memberships, "a", "b")) == expected
    assert len(iterations) <= 12


WORKS = [
    [
        ("Chuyện Mùa Gió Bên Sông Vắng", "An", "plain"),
        (
            "CHUYỆN MÙA GIÓ BÊN SÔNG VẮNG (In Lần 2) (In Lần 3)",
            "Ban Biên Tập",
            "reprint",
        ),
        ('Chuyen mua gio ben song vang - "Bản Đẹp" 📚', "", "special"),
        ("Hộp Sách: Chuyện Mùa Gió Bên Sông Vắng + Bản Đồ + Sổ Tay", None, "boxed_set"),
        ("Chuyện Mùa Gió Bên Sông Vắng - Lời Tựa Mới", " Bình , AN", "special"),
    ],
    [
        ("Chuyện Mùa Gió Bên Sông Vắng - Quyển 2", "An", "plain"),
        ("Chuyện Mùa Gió Bên Sông Vắng (Tái Bản 2024) - Quyển 2", "Chi", "reprint"),
        ("Chuyện Mùa Gió Bên Sông Vắng - Quyển 2 | Trọn Bộ", "An", "boxed_set"),
    ],
    [("Chuyện Mùa Gió Bên Sông Vắng - Quyển 3, Tái Bản", "An", "reprint")],
    [("Toán 1", "Dũng", "plain"), ("Toán 1 (Bìa Cứng)", "Dũng", "special")],
    [("Toán 1 (Tái Bản)", "Em", "reprint")],
    [("Sổ Tay Người Làm Vườn Nhỏ", "Giang", "plain")],
    [("Sổ Tay Người Làm Vườn Nhỏ", "Hà", "plain")],
    [
        ("Những Ngày Mưa Ở Phố Cũ", "Khoa", "plain"),
        ("Những ngày mưa ở phố cũ!", "", "plain"),
    ],
    [("Toán 1", "Nhiều Tác Giả", "plain")],
    [("TOÁN 1", "Nhiều Tác Giả", "plain")],
    [("Harry Potter - Hòn Đá Phù Thủy", "Lan", "plain")],
    [("Harry Potter - Phòng Chứa Bí Mật", "Lan", "plain")],
    [("Thám Tử Nhí #1", "Minh", "plain"), ("Thám Tử Nhí (Vol. 1)", "Minh", "plain")],
    [("Thám Tử Nhí (Vol. 2)", "Minh", "plain")],
    [("Thám Tử Nhí - Tập II", "Oanh", "plain")],
    [("Thám Tử Nhí - Tập III", "Oanh", "plain")],
    [("Giáo Trình Kinh Tế Vi Mô", "Nam", "plain")],
    [("Giáo Trình Kinh Tế Vi Mô", "Phúc", "plain")],
    [("Giáo Trình Kinh Tế Vi Mô (Tái Bản)", "Quân", "reprint")],
    [(None, "An", "plain")],
    [("", "An", "plain")],
]


def test_groups_only_editions_of_same_work(spark):
    books, expected = [], []
    for work in WORKS:
        work_id = len(books) + 1
        for title, author, edition_kind in work:
            books.append(
                {"title": title, "author": author, "url": f"/{len(books)}.html"}
            )
            expected.append(
                (
                    len(books),
                    title,
                    edition_kind,
                    work_id,
                    work[0][0],
                    len(work),
                    [work_id],
                )
            )
    assert values(match_book_editions(catalog(spark, *books))) == expected


def test_boxed_set_references_all_works_without_merging_them(spark):
    titles = [
        "Combo: Bản Đồ + Mùa Gió + Phố Cũ - Quyển 2 (Tái Bản 2020)",
        "Phố Cũ #2",
        "Mùa Gió",
    ]
    books = catalog(spark, *[{"title": title, "url": ""} for title in titles])
    matched = values(match_book_editions(books), "id_book", "work_id", "named_works")
    assert matched == [(1, 1, [1, 2]), (2, 2, [2]), (3, 1, [1])]


def simulate_typing(rng: random.Random, words: list[str]) -> str:
    """Join the words into a title, sometimes introducing a random data entry error."""
    index = rng.randrange(len(words))
    noisy_variants = [
        [*words[:index], *words[index + 1 :]],
        ["Sách", *words],
        [*words[index:], "-", *words[:index]],
        [*words[:index], words[index] + words[index][-1], *words[index + 1 :]],
        [word.upper() for word in words],
    ]
    return " ".join(rng.choice([words] * 10 + noisy_variants))


def test_precision_and_recall_on_noisy_titles(spark):
    rng, books, true_labels = random.Random(7), [], []
    onsets = "b c đ g h kh l m ng ph s tr".split()
    rhymes = "à ân iêu ơm ục".split()
    syllables = [onset + rhyme for onset in onsets for rhyme in rhymes]
    edition_notes = [
        "",
        "",
        " (Tái Bản 2021)",
        " (In Lần 3)",
        " - Bìa Cứng",
        " [Bìa Mềm]",
        ' - "Bản Đẹp"',
    ]
    for series in range(150):
        words = rng.sample(syllables, 6)
        author = f"Người {series % 60}"
        # Distinct but similar works: volumes, grades, a sequel and the same title by another author.
        similar_works = [
            (words, [" - Quyển 1", ", tập 1", " (Vol. 1)"], author),
            (words, [" - Tập 2", " #2"], author),
            (words, [" - Lớp 2"], author),
            (words + rng.sample(syllables, 4), [""], author),
            (words, [""], f"Người Khác {series}"),
        ]
        series_works = [(words, [""], author), *rng.sample(similar_works, 2)]
        for work_index, (title_words, volumes, work_author) in enumerate(series_works):
            for _ in range(rng.randint(1, 4)):
                title = (
                    simulate_typing(rng, title_words)
                    + rng.choice(volumes)
                    + rng.choice(edition_notes)
                )
                with_translator = f"Dịch Giả {len(books)}, {work_author}"
                credit = rng.choice(
                    [work_author] * 6 + [work_author.upper(), with_translator, ""]
                )
                publisher = f"NXB {rng.randrange(10)}"
                books.append(
                    {
                        "title": title,
                        "author": credit,
                        "publisher": publisher,
                        "url": "",
                    }
                )
                true_labels.append((series, work_index))

    def count_pairs(labels) -> int:
        return sum(size * (size - 1) for size in Counter(labels).values())

    matched = values(match_book_editions(catalog(spark, *books)), "id_book", "work_id")
    predicted_labels = [work_id for _, work_id in matched]
    true_positives = count_pairs(zip(true_labels, predicted_labels))
    assert (
        true_positives / count_pairs(predicted_labels) >= 0.92
        and true_positives / count_pairs(true_labels) >= 0.85
    )


def test_offers_are_matched_with_catalog_works(spark):
    offers = [
        ("MÙA GIÓ [Bìa Mềm]", "An"),
        ("Mùa Gió - Tập 2", "An"),
        ("Mùa Gió", "Bình"),
    ]
    rows = [
        {"backlist_id": n, "title": t, "author": a} for n, (t, a) in enumerate(offers)
    ]
    matched = match_backlist_offers(
        catalog(spark, {}), create_df(spark, "backlist_books", rows)
    )
    assert values(matched, "backlist_id", "catalog_work_id") == [
        (0, 1),
        (1, None),
        (2, None),
    ]


def test_edition_note_alone_does_not_match_different_authors(spark):
    title = "Chuyện Mùa Gió Bên Sông Vắng"
    reprint = {
        "title": f"{title} (Tái Bản)",
        "author": "Chi",
        "publisher": "NXB Hai",
        "url": "",
    }
    books = catalog(spark, {"title": title}, reprint)
    assert values(match_book_editions(books), "work_id") == [1, 2]


def test_renamed_book_is_matched_by_url_slug(spark):
    books = catalog(
        spark, {"title": "Cũ", "url": "/a.html?x"}, {"title": "Mới", "url": "/a.html"}
    )
    assert values(match_book_editions(books), "work_id") == [1, 1]


def test_title_variants_are_matched_without_urls(spark, data_root):
    listings = read_input(spark, f"{data_root}/sf0.01", "staging_books")
    title_variants = (
        listings.filter((F.col("title") != "") & has_slug())
        .groupBy(url_slug().alias("page"), "title")
        .agg(
            F.min("ingest_seq").alias("id_book"),
            F.min_by("author", "ingest_seq").alias("author"),
        )
        .withColumns({"url": F.lit(""), "publisher": F.lit("")})
    )
    matched = match_book_editions(title_variants).join(title_variants, "id_book")
    counts_by_page = matched.groupBy("page").agg(
        F.count("*"), F.count_distinct("work_id")
    )
    work_counts = [
        work_count
        for _, title_count, work_count in values(counts_by_page)
        if title_count > 1
    ]
    assert len(work_counts) > 100 and work_counts.count(1) >= 0.98 * len(work_counts)
    # A book's URL can change, so allow some merges across pages but guard against over-merging.
    assert len(set(values(matched, "work_id"))) >= 0.85 * counts_by_page.count()


def test_every_book_is_in_exactly_one_work(spark, data_dir):
    matched = records(catalog_queries.match_book_editions(spark, data_dir))
    catalog_rows = input_rows(data_dir, "catalog_books")
    assert sorted(row["id_book"] for row in matched) == sorted(
        row["id_book"] for row in catalog_rows
    )
    for row in matched:
        edition_ids = [
            other["id_book"] for other in matched if other["work_id"] == row["work_id"]
        ]
        assert (row["work_id"], row["work_books"]) == (
            min(edition_ids),
            len(edition_ids),
        )
