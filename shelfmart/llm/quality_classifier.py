"""Train a byte-level quality classifier on labelled documents and use it to score a corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.byte_network import ByteNetwork
from shelfmart.llm.columns import vectorized, sanitize_text
from shelfmart.llm.sampling import hash_sample
from shelfmart.sources.scratch import materialize


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated labelled texts in id hash order, up to `max_rows` and `max_bytes`.

    `docs` has columns `id` and `text`; `labels` has `id` and `label`. Selection shuffles only ids.
    """
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    eligible = mean_labels.join(docs.select("id"), "id", "left_semi")
    sampled = hash_sample(eligible, "id", max_rows, eligible.count())
    size = F.octet_length("text")
    texts = docs.join(F.broadcast(sampled), "id").filter(size <= max_bytes // 8)
    deduped = materialize(texts.groupBy("id", "label").agg(F.min("text").alias("text")))
    # The global window and the broadcast handle at most `max_rows` ids and sizes, and no text.
    running_bytes = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id"))
    cumulative = deduped.select("id", size.alias("size")).withColumn(
        "bytes", running_bytes
    )
    return deduped.join(
        F.broadcast(cumulative.filter(F.col("bytes") <= max_bytes)), "id", "left_semi"
    )


def _fit_network(sample: pa.Table, steps: int) -> ByteNetwork:
    return ByteNetwork().fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_bytes: int = 2**25,
    steps: int = 500,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> ByteNetwork:
    """Fit the network in `steps` mini-batches on a deterministic sample of the labelled documents.

    The sample is limited to `max_rows` texts and `max_bytes`. Texts over an eighth of `max_bytes`
    are excluded rather than truncated. Rows with a null id or a label other than 0 or 1 are
    ignored. Rows are deduplicated by id, using the mean label and the minimum text. If either class
    is missing, as with empty input, every text scores the smoothed positive rate. Other columns are
    ignored.
    """
    sample = training_sample(
        docs.select(F.col(doc_id).alias("id"), sanitize_text(text).alias("text")),
        labels.select(
            F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
        ),
        max_rows,
        max_bytes,
    )
    model = _fit_network(sample.toArrow().sort_by("id"), steps)
    # Arrow would otherwise hold on to the sample's memory for the rest of the application.
    pa.default_memory_pool().release_unused()
    return model


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 if `score >= threshold`.

    The score depends only on the full, untruncated text, so duplicates get identical results. Null
    text is scored as an empty string. Returns one row per input row, so empty input gives empty
    output. Existing columns with the two output names are overwritten; all others are preserved.
    """
    predict = vectorized(lambda texts: pa.array(model.predict(texts)), "double")
    scored = docs.withColumn("score", predict(sanitize_text(text)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
