"""Synthetic corpora and slow but simple reference implementations of the operators."""

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Synthetic texts covering unusual whitespace, scripts, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "One two",
    "a a a a",
    "12 345 !?",
    "x\n\nx\n \n \nx\r\nx",
    "  two  spaces   three \n",
    "no\u00a0break\u2003em \u0085 next\u3000 wide\x1c\x1f sep",
    "#*$%&|<> <s> </s> <unk> <0x41> a<|endoftext|> b",
    "it's they'll 'tis a.b, c.,d ▁marked▁ word",
    "日本語の文章です。 Tiếng Việt e\u0301 İSTANBUL ΣΟΦΟΣ 😀\U0001f9ff \ufffd \x00 end",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    """Generate `n_words` random words, separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def text_batches(fragments: list[str]) -> st.SearchStrategy[list[str]]:
    """Return a strategy for lists of texts built from `fragments` or arbitrary characters."""
    joined_fragments = st.lists(st.sampled_from(fragments), max_size=40).map("".join)
    return st.lists(joined_fragments | st.text(), min_size=1)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source[, lang]]) tuples."""
    records = [dict(zip(("doc_id", "text", "source", "lang"), row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS))


def sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def text_components(texts: dict[int, str | None], shingle_size: int) -> dict[int, int]:
    """Compute connected components at Jaccard similarity >= 0.8 by comparing all pairs."""
    shingles = {
        doc_id: shingles_of(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (left_id, right_id)
        for left_id, left in shingles.items()
        for right_id, right in shingles.items()
        if left_id < right_id
        and left
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    return connected_components(shingles, edges)
