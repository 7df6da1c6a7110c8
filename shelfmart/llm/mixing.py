"""Mix sources to target weights, truncating each source at its exact token budget.

Each source contributes as many full epochs as fit in its budget. To fill the remainder, documents
are selected in seeded hash order and the last one is truncated. The mix plan therefore has one row
per source, and applying it does not shuffle the texts unless there are very many sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.numbers import coalesce_zero
from shelfmart.llm.columns import (
    join_results,
    unique_column_name,
    sanitize_text,
    word_count,
)
from shelfmart.llm.prefix_sums import with_prefix_sums
from shelfmart.sources.scratch import materialize

# Weights keyed by source, or a sequence cycled over the sources in code point order, nulls last.
SourceWeights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "name string, weight double"
        )
        joined = sources.join(
            F.broadcast(weights_df), F.expr("source <=> name"), "left"
        )
        return joined.drop("name").fillna({"weight": 0.0})
    ranked = with_prefix_sums(sources, [], [F.asc_nulls_last("source")], rank=F.lit(1))
    weight_cycle = F.lit([float(weight) for weight in weights])
    return ranked.withColumn("weight", weight_cycle[F.col("rank") % len(weights)]).drop(
        "rank"
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's `target`: its weight times a shared scale factor, limited to its `cap`.

    Sources reach their caps in order of cap-to-weight ratio. Each source yields a candidate scale
    by assuming that only the preceding sources are capped. No candidate exceeds the true scale and
    one equals it, so the maximum is used.
    """
    capped = sources.withColumn(
        "cap",
        F.when(F.col("weight") > 0, F.col("source_size") * float(max_epochs)).otherwise(
            0.0
        ),
    )
    order_by = [F.try_divide("cap", "weight"), "source"]
    cumulative = with_prefix_sums(
        capped, [], order_by, caps_before="cap", weights_before="weight"
    )
    budget = cumulative.select(F.sum("source_size") * float(share)).scalar()
    total_weight = cumulative.select(F.sum("weight")).scalar()
    candidate = F.try_divide(
        budget - F.col("caps_before"), total_weight - F.col("weights_before")
    )
    scale = (
        cumulative.filter("weight > 0")
        .select(candidate.alias("level"))
        .agg(F.max("level"))
        .first()[0]
    )
    return capped.withColumn("target", F.least("cap", F.col("weight") * (scale or 0.0)))


def _seeded_hash(doc_id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def _plan_epochs(
    doc_groups: DataFrame, weights: SourceWeights, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's full `epochs`, and its partial epoch's cutoff hash and tokens there."""
    sizes = doc_groups.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = "CAST(floor(least(target + 0.5, cap)) AS bigint)"
    sources = _with_targets(
        materialize(_with_weights(sizes, weights)), share, max_epochs
    ).selectExpr(
        "source",
        "source_size",
        "target",
        f"{budget} div greatest(source_size, 1) AS epochs",
        f"{budget} % greatest(source_size, 1) AS rest",
    )
    cumulative = with_prefix_sums(doc_groups, ["source"], ["draw"], before="size")
    candidates = cumulative.withColumnRenamed("source", "of")
    is_cutoff = F.expr("`of` <=> source AND before <= rest AND rest < before + size")
    cutoffs = candidates.join(sources, is_cutoff).selectExpr(
        "`of`", "draw AS cut_draw", "(rest - before) div copies AS cut_tokens"
    )
    return sources.join(cutoffs, F.expr("`of` <=> source"), "left").drop("of", "rest")


def plan_mix(
    df: DataFrame,
    size: Column,
    weights: SourceWeights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add `source_size`, the source's `target`, and `taken`, the row's tokens across all epochs.

    Targets sum to `share` of the total size. Each is capped at `max_epochs` times its source's
    size, and any excess is redistributed by weight among sources still below their cap. A source
    contributes its target rounded to a whole token, or nothing if it has no weight. Null is treated
    as its own source, and a null `size` as 0. The mix is deterministic for a given `seed`.

    Duplicate rows are counted separately. Rows with the same id, including null, tie in the hash
    order and are selected together; at the cutoff they split the remaining tokens evenly, rounded
    down. Returns one row per input row, so empty input gives empty output. Existing columns with
    the three output names are overwritten; all others are preserved.
    """
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(*values, share, max_epochs) < 0:
        raise ValueError(
            "A mix needs weights, and no weight, share or epoch limit below 0."
        )
    tokens_col = unique_column_name(df, "tokens")
    sized_df = df.withColumn(tokens_col, coalesce_zero(size))
    doc_hash = _seeded_hash(doc_id, seed)
    doc_groups = sized_df.groupBy(
        F.col(source).alias("source"), doc_hash.alias("draw")
    ).agg(F.sum(tokens_col).alias("size"), F.count("*").alias("copies"))

    def build_output_columns(plan: Column) -> dict[str, Column]:
        partial_epoch_tokens = (
            F.when(doc_hash < plan["cut_draw"], F.col(tokens_col))
            .when(doc_hash == plan["cut_draw"], F.least(tokens_col, plan["cut_tokens"]))
            .otherwise(0)
        )
        sampled_tokens = plan["epochs"] * F.col(tokens_col) + partial_epoch_tokens
        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "taken": sampled_tokens,
        }

    plan = _plan_epochs(materialize(doc_groups), weights, share, max_epochs)
    return join_results(sized_df, F.col(source), plan, build_output_columns).drop(
        tokens_col
    )


def mix_documents(
    docs: DataFrame,
    weights: SourceWeights,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **options: float,
) -> DataFrame:
    """Build the mix by word count, emitting a document once per zero-based `epoch` that samples it.

    The document at each source's cutoff is truncated to the sampled words in its last epoch; no
    other text is truncated, regardless of length. Null texts and texts without words are dropped.
    An existing `epoch` column is overwritten; all others are preserved. See `plan_mix` for the
    remaining edge cases and for `options`.
    """
    sized_df = docs.select(
        F.struct("*").alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        word_count(text).alias("size"),
    )
    epochs = F.expr("explode(IF(taken > 0, sequence(0, (taken - 1) div size), NULL))")
    exploded = plan_mix(sized_df, F.col("size"), weights, **options).withColumn(
        "epoch", epochs
    )

    full_text = F.col("row")[text]
    word_limit = F.expr("taken - epoch * size")
    words = F.split(sanitize_text(full_text), r"(?<=\S)(?=\s)")
    truncated = F.array_join(F.slice(words, 1, word_limit.cast("int")), "")
    row = F.col("row").withField(
        text, F.when(word_limit < F.col("size"), truncated).otherwise(full_text)
    )
    return exploded.select(row.withField("epoch", F.col("epoch")).alias("row")).select(
        "row.*"
    )
