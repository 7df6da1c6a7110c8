"""Entity resolution for editions, reprints and boxed sets of the same work.

Titles are normalized by removing recognised edition notes, then matched on their full token set,
volume and grade. Matching ignores case, accents, word order and repeated letters.
Books are linked through shared match keys, which avoids pairwise comparison.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import people
from shelfmart.functions.text import fold, coalesce_empty, slugify
from shelfmart.functions.urls import url_slug
from shelfmart.operators.graph import group_linked_nodes
from shelfmart.operators.keyed import join_skewed
from shelfmart.sources.scratch import materialize

# Boxed set, reprint and special edition markers in case- and accent-folded titles.
_BOXED_SET_PATTERN = r"hop sach|bo sach|tron bo|box ?set|combo"
_REPRINT_PATTERN = r"(?:in|tai ban) lan(?: thu)?|tai ban(?: nam)?"
_SPECIAL_EDITION_PATTERN = (
    r"bia (?:cung|mem)|(?:phien |an )?ban (?:dep|thu|moi|dac biet|gioi han)|(?:\d+% )?tranh mau"
    r"|ke lai theo loi [\w']+|loi (?:tua|gioi thieu) moi"
)
# An edition note starts the title or follows a delimiter, and is not directly followed by a word.
_EDITION_NOTE_PATTERN = rf"(?:^|(?<=[(<\[\"])|(?<=[-|,] ))(?:{_BOXED_SET_PATTERN}|{_REPRINT_PATTERN}|{_SPECIAL_EDITION_PATTERN})(?: \d++)?+(?! ?[a-z])"
_BOXED_SET_PREFIX_PATTERN = rf"^(?:{_BOXED_SET_PATTERN})\b"

# Volumes and school grades share a title but are different works.
_VOLUME_PATTERN = r"(?:\b(?:quyen|tap|phan|vol) ?\.? ?|#)(\d+|(?<= )(?:[ivx]+|[a-z](?:_[a-z])?)(?! ?[a-z]))"
_GRADE_PATTERN = r"\blop (\d+)"

# Slugs of generic author credits, such as "various authors" or "unknown".
_PLACEHOLDER_AUTHOR_SLUGS = [
    "",
    "nhieu-tac-gia",
    "nhom-soan-gia",
    "ban-bien-tap",
    "khong-xac-dinh",
]

# A title is rare if the probability of another containing all its tokens by chance is below this.
_TITLE_COLLISION_THRESHOLD = 0.001
# Added to the title count so that a small catalog doesn't make every token look common.
_TITLE_COUNT_SMOOTHING = 100
# Tolerate a missing or extra token if it contributes at most this share of a title's rarity.
_MINOR_WORD_THRESHOLD = 0.3


def _classify_edition(title: Column) -> Column:
    edition_notes = F.array_join(
        F.regexp_extract_all(title, F.lit(_EDITION_NOTE_PATTERN), 0), " "
    )
    return (
        F.when(
            title.rlike(_BOXED_SET_PREFIX_PATTERN)
            | edition_notes.rlike(_BOXED_SET_PATTERN),
            "boxed_set",
        )
        .when(edition_notes.rlike(_REPRINT_PATTERN), "reprint")
        .when(edition_notes != "", "special")
        .otherwise("plain")
    )


def _explode_work_titles(books: DataFrame) -> DataFrame:
    """Return one row per book, or per title in a boxed set, with a unique ID in `piece`."""
    normalized_title = F.trim(
        F.regexp_replace(fold(coalesce_empty("title")), r"(?U)\s+", " ")
    )
    # Collapse repeated letters, except in Roman numerals.
    collapsed_title = F.regexp_replace(
        normalized_title, r"(?<=quyen |tap |phan )([ivx]+\b)|([a-z])\2+", "$1$2"
    )
    title, work_title = F.col("folded"), F.col("name")
    base_title = F.regexp_replace(
        title, f"{_BOXED_SET_PREFIX_PATTERN}|{_EDITION_NOTE_PATTERN}", ""
    )
    work_titles = F.when(
        title.rlike(_BOXED_SET_PREFIX_PATTERN), F.split(base_title, r" \+ ")
    ).otherwise(F.array(base_title))
    volume_and_grade = [
        F.regexp_extract_all(work_title, F.lit(pattern))
        for pattern in (_VOLUME_PATTERN, _GRADE_PATTERN)
    ]
    tokens = F.regexp_extract_all(
        F.regexp_replace(work_title, f"{_VOLUME_PATTERN}|{_GRADE_PATTERN}", ""),
        F.lit(r"[\p{L}\p{N}]+"),
        0,
    )
    author_slugs = F.array_except(
        F.transform(people(coalesce_empty("author")), slugify),
        F.lit(_PLACEHOLDER_AUTHOR_SLUGS),
    )
    parsed_books = books.withColumn("folded", collapsed_title).select(
        "id_book",
        "title",
        _classify_edition(title).alias("edition_kind"),
        F.xxhash64(F.regexp_extract_all(title, F.lit(_EDITION_NOTE_PATTERN), 0)).alias(
            "edition"
        ),
        url_slug().alias("slug"),
        F.nullif(slugify("publisher"), F.lit("")).alias("publisher"),
        F.sort_array(author_slugs).alias("people"),
        work_titles.alias("names"),
    )
    return (
        parsed_books.select("*", F.posexplode("names").alias("piece_no", "name"))
        .withColumns(
            {
                "piece": F.monotonically_increasing_id(),
                "title": F.when(F.col("piece_no") == 0, F.col("title")),
                "page": F.expr("slug || '/' || piece_no || '/' || size(names)"),
                "words": F.sort_array(F.array_distinct(tokens)),
                "numbers": F.to_json(F.array(*volume_and_grade)),
            }
        )
        .withColumn(
            "stem",
            F.expr("aggregate(words, 0L, (stem, word) -> stem ^ xxhash64(word))"),
        )
        .drop("names", "name", "slug")
    )


def _build_title_signatures(work_titles: DataFrame) -> DataFrame:
    """Compute `is_rare` for each token set, and `slips`, its hashes with one minor token removed.

    `stem` is the XOR of the token hashes, so removing a token takes a single XOR.
    """
    token_sets = (
        work_titles.filter("size(words) > 0").select("stem", "words").distinct()
    )
    title_tokens = token_sets.select("stem", F.explode("words").alias("word"))
    smoothed_title_count = token_sets.select(
        F.count("*") + _TITLE_COUNT_SMOOTHING
    ).scalar()
    # Cast to decimal so that sums don't depend on row order.
    idf = F.log(smoothed_title_count / (F.col("count") + 1)).cast("decimal(9,6)")
    deletion_variants = F.expr(f"""transform(
        filter(words, one -> one.rarity <= {_MINOR_WORD_THRESHOLD} * rarity AND one.word NOT RLIKE '[0-9]'),
        one -> stem ^ xxhash64(one.word)
    )""")
    is_rare = F.col("rarity") >= F.log(smoothed_title_count) - math.log(
        _TITLE_COLLISION_THRESHOLD
    )
    return (
        join_skewed(title_tokens, title_tokens.groupBy("word").count(), "word")
        .withColumn("rarity", idf)
        .groupBy("stem")
        .agg(
            F.expr("sum(rarity) AS rarity"),
            F.expr("collect_list(struct(word, rarity)) AS words"),
        )
        .select("stem", is_rare.alias("is_rare"), deletion_variants.alias("slips"))
    )


def _link_by_author(work_titles: DataFrame) -> DataFrame:
    """Build match keys from author and title, tolerating one missing minor token in rare titles.

    The shorter title must match exactly one longer title; otherwise it could be a series name.
    """
    author_titles = work_titles.withColumn("person", F.explode("people"))
    join_keys = ["person", "numbers", "stem"]
    longer_titles = (
        author_titles.filter("is_rare")
        .selectExpr("person", "numbers", "stem AS longer", "explode(slips) AS stem")
        .groupBy(join_keys)
        .agg(F.expr("IF(min(longer) = max(longer), min(longer), NULL) AS longer"))
    )
    title_hashes = F.explode(F.array_compact(F.array("stem", "longer")))
    return (
        join_skewed(author_titles.select("piece", *join_keys), longer_titles, join_keys)
        .withColumn("stem", title_hashes)
        .select("piece", F.concat_ws("/", F.lit("by"), *join_keys).alias("link"))
    )


def _link_by_title(work_titles: DataFrame) -> DataFrame:
    """Build match keys for rare titles, skipping those with ambiguous authorship.

    A title's primary author credit (`owner`) is its only credit, or the only one with a plain
    edition or two distinct non-plain editions. Rows without an author match the primary credit's
    rows. Rows with a different credit must also share a publisher with them.
    """
    rare_titles = work_titles.filter("is_rare").selectExpr(
        "piece",
        "publisher",
        "concat_ws('/', 'title', numbers, stem) AS title_key",
        "IF(size(people) > 0, xxhash64(people), NULL) AS credit",
        "IF(edition_kind = 'plain', 0, edition) AS edition",
    )
    confirmed_credit_sql = "IF(bool_or(edition = 0) OR min(edition) < max(edition), credit, NULL) AS proven"
    primary_credits = (
        rare_titles.groupBy("title_key", "credit")
        .agg(F.expr(confirmed_credit_sql))
        .groupBy("title_key")
        .agg(
            F.expr("coalesce(min(proven), min(credit)) AS owner"),
            F.expr("coalesce(max(proven), max(credit)) AS rival"),
        )
        .filter("owner <=> rival")
    )
    match_keys_sql = (
        "array(IF(credit != owner, NULL, title_key), title_key || '/' || publisher)"
    )
    return join_skewed(rare_titles, primary_credits, "title_key", "inner").selectExpr(
        "piece", f"explode({match_keys_sql})"
    )


def _cluster_work_titles(books: DataFrame) -> DataFrame:
    """Assign each work title a cluster `root`; `is_shared` flags clusters with multiple books."""
    work_titles = materialize(_explode_work_titles(books))
    with_signatures = materialize(
        join_skewed(
            work_titles.drop("title", "words"),
            _build_title_signatures(work_titles),
            "stem",
            "inner",
        )
    )
    page_links = work_titles.selectExpr("piece", "'page/' || page AS link")
    links = materialize(
        page_links.union(_link_by_author(with_signatures)).union(
            _link_by_title(with_signatures)
        )
    )
    clustered_titles = work_titles.join(
        group_linked_nodes(links, "piece", "link"), "piece", "left"
    ).withColumn("root", F.coalesce("root", "piece"))
    clusters = clustered_titles.groupBy("root").agg(
        F.expr("min(id_book) != max(id_book) AS is_shared")
    )
    return join_skewed(clustered_titles, clusters, "root")


def match_book_editions(books: DataFrame) -> DataFrame:
    """Classify each book's edition and assign a `work_id` shared by all editions of the work.

    Books match on product page, or on title and a shared author. Without a shared author, the
    title must be rare in the catalog and have unambiguous authorship. A boxed set doesn't merge
    its works: it is assigned to the first one it shares with another book, and `named_works`
    lists all of its works that have a book assigned.
    """
    editions = materialize(
        _cluster_work_titles(books)
        .groupBy("id_book", "edition_kind")
        .agg(
            F.max("title").alias("title"),
            F.expr("min_by(root, struct(NOT is_shared, piece_no)) AS root"),
            F.collect_set("root").alias("roots"),
            F.expr("max(size(words)) = 0 AS has_no_words"),
        )
    )
    canonical_title_order = F.expr(
        "struct(has_no_words, edition_kind != 'plain', length(title), id_book)"
    )
    works = editions.groupBy("root").agg(
        F.min("id_book").alias("work_id"),
        F.min_by("title", canonical_title_order).alias("work_title"),
        F.count("*").alias("work_books"),
    )
    boxed_set_contents = editions.filter("size(roots) > 1").selectExpr(
        "id_book", "explode(roots) AS root"
    )
    boxed_set_work_ids = (
        join_skewed(boxed_set_contents, works, "root", "inner")
        .groupBy("id_book")
        .agg(F.sort_array(F.collect_list("work_id")).alias("named"))
    )
    return join_skewed(
        editions.join(boxed_set_work_ids, "id_book", "left"), works, "root"
    ).selectExpr(
        "id_book",
        "title",
        "edition_kind",
        "work_id",
        "work_title",
        "work_books",
        "coalesce(named, array(work_id)) AS named_works",
    )


def match_backlist_offers(catalog: DataFrame, backlist: DataFrame) -> DataFrame:
    """Match each backlist offer to a catalog work; `catalog_work_id` is null for new works."""
    match_cols = ("title", "author", "publisher")
    catalog_books = catalog.selectExpr(
        "struct(false is_offer, id_book id) AS id_book", *match_cols, "url"
    )
    offers = backlist.selectExpr(
        "struct(true is_offer, backlist_id id)", *match_cols, "NULL"
    )
    return (
        match_book_editions(catalog_books.union(offers))
        .filter("id_book.is_offer")
        .selectExpr(
            "id_book.id AS backlist_id",
            "title",
            "edition_kind",
            "IF(work_id.is_offer, NULL, work_id.id) AS catalog_work_id",
            "work_title",
            "work_books",
        )
    )
