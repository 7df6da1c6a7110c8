"""Predicts a book's second-level category from its title, author and publisher.

This is a weighted voting classifier. Each term (title unigram or bigram, author or publisher) votes
for its training categories with its squared share in each, so discriminative terms outweigh generic
ones. The model is a table of these votes. It grows with the vocabulary, so it stays distributed and
is joined to the books.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.text import is_blank, coalesce_empty, slugify
from shelfmart.models.holdout import TEST_FILTER, TRAIN_FILTER, with_train_test_split
from shelfmart.operators.keyed import join_skewed, top_n
from shelfmart.sources.scratch import materialize

# Fixed-point scale for weights and votes. Integer sums don't depend on row order.
_UNIT = 1_000_000
# Term count at which each of a book's terms weighs one unit. More terms mean less weight per term.
_USUAL_TERMS = 20
# Maximum number of terms and votes to broadcast. The rest go through a shuffle join.
_BROADCAST_TERMS = 20_000
_BROADCAST_VOTES = 300_000
# Target number of (book, category) groups that one task aggregates in memory.
_TALLIES_PER_TASK = 250_000
_MAX_TASKS = 20_000


def _with_terms(books: DataFrame) -> DataFrame:
    slugs = {
        name: slugify(coalesce_empty(name)) for name in ("title", "author", "publisher")
    }
    terms = F.expr("""
        array_distinct(concat(
            split(title, '-'),
            regexp_extract_all(title, '(?:^|-)(?=([^-]+-[^-]+))'),
            array('author:' || author, 'publisher:' || publisher)
        ))
    """)
    return books.withColumns(slugs).select(
        "id_book", "row_use", "category_2", terms.alias("terms")
    )


def _learn_term_votes(train: DataFrame) -> DataFrame:
    """Return one row per `term` with its `term_weight` and per-category strengths in `votes`."""
    weight = F.expr(f"{2 * _USUAL_TERMS * _UNIT} DIV ({_USUAL_TERMS} + size(terms))")
    category_weights = (
        train.withColumn("weight", weight)
        .withColumn("term", F.explode("terms"))
        .groupBy("term", "category_2")
        .agg(F.sum("weight").alias("weight"))
    )
    # Smooth with a pseudocount of one book so a term seen only once doesn't get full confidence.
    totals = category_weights.groupBy("term").agg(
        (F.sum("weight") + _UNIT).alias("term_weight")
    )
    share = F.col("weight") / F.col("term_weight")
    vote = F.struct(
        "category_2", (share * share * _UNIT).cast("bigint").alias("strength")
    )
    per_term = join_skewed(category_weights, totals, "term").groupBy(
        "term", "term_weight"
    )
    return per_term.agg(F.collect_list(vote).alias("votes"))


def _common_terms(model: DataFrame) -> DataFrame:
    """Filter the model to the most frequent terms that fit within the broadcast limits."""
    sizes = model.select("term", "term_weight", F.size("votes").alias("size"))
    broadcast_terms = (
        top_n(sizes, [F.desc("term_weight"), "term"], _BROADCAST_TERMS)
        .withColumn("votes_so_far", F.sum("size").over(Window.orderBy("rank_no")))
        .filter(F.col("votes_so_far") <= _BROADCAST_VOTES)
    )
    return model.join(F.broadcast(broadcast_terms), "term", "left_semi")


def _votes_by_book(
    books: DataFrame, model: DataFrame, num_partitions: int
) -> DataFrame:
    """Return one row per vote cast by each book's terms, partitioned by book.

    Common terms appear in many books and vote for nearly every category, so they produce most of
    the votes. They are broadcast-joined after the last shuffle to keep those votes out of it.
    """
    common = materialize(
        _common_terms(model).selectExpr("term", "votes AS common_votes")
    )
    rare = model.join(F.broadcast(common), "term", "left_anti").select("term", "votes")
    terms = books.select("id_book", F.explode("terms").alias("term"))
    # Left joins stop Spark from broadcasting the exploded terms, whose size it underestimates.
    return (
        terms.join(rare, "term", "left")
        .repartition(num_partitions, "id_book")
        .join(F.broadcast(common), "term", "left")
        .select("id_book", F.inline_outer(F.coalesce("votes", "common_votes")))
    )


def predict_missing_category(catalog: DataFrame) -> DataFrame:
    """Return each book's `predicted_category`, using the most frequent one if it has no votes."""
    books = materialize(
        _with_terms(with_train_test_split(catalog, ~is_blank("category_2")))
    )
    train = books.filter(TRAIN_FILTER)
    top_category = F.expr(
        "min_by(category_2, struct(-strength, category_2)) FILTER (WHERE strength IS NOT NULL)"
    )
    categories = train.groupBy("category_2").agg(F.count("*").alias("strength"))
    fallback_category = categories.select(top_category)
    max_groups = books.count() * categories.count()
    num_partitions = max(
        max_groups // _TALLIES_PER_TASK,
        books.sparkSession.sparkContext.defaultParallelism,
    )
    predictions = (
        _votes_by_book(
            books,
            materialize(_learn_term_votes(train)),
            min(num_partitions, _MAX_TASKS),
        )
        .groupBy("id_book", "category_2")
        .agg(F.sum("strength").alias("strength"))
        .groupBy("id_book")
        .agg(top_category.alias("elected"))
    )
    predicted = F.coalesce("elected", fallback_category.scalar())
    return books.join(predictions, "id_book", "left").select(
        "id_book", "row_use", "category_2", predicted.alias("predicted_category")
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test set's size and prediction accuracy."""
    return predictions.filter(TEST_FILTER).selectExpr(
        "count(*) AS test_rows", "avg(int(predicted_category = category_2)) AS accuracy"
    )
