"""Compressed binary storage for a corpus's token ids, sorted by document id.

A store is a directory with `blocks/*.tok` and `index`, a Parquet table with one row per block. Each
file is a sequence of blocks that contain whole documents and can be decoded independently:

    "TOK1", CRC-32 of the body (4 bytes), length of the body (8 bytes)
    body: document count (4 bytes), document table length (4 bytes), CRC-32 of the ids (4 bytes)
          document table, deflated: 8-byte document ids, 4-byte token counts, 1-byte null-id flags
          token ids, encoded by `range_coder`

All numbers are little-endian.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmart.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    row_weights,
    slice_by_weight,
)
from shelfmart.llm.byte_bpe import WordEncoder
from shelfmart.llm.columns import limit_arrow_batches, sanitize_text
from shelfmart.llm.files import create_file, new_file_name, read_range
from shelfmart.llm.prefix_sums import with_prefix_sums
from shelfmart.llm.range_coder import decode, encode
from shelfmart.session import get_shuffle_partitions
from shelfmart.sources.folders import Folder
from shelfmart.sources.scratch import materialize

_MAGIC = b"TOK1"
_FRAME = "<4sIQ"
_BODY = "<III"
_BLOCKS = (
    "file string, offset long, length long, first_id long, last_id long, n_tokens long"
)


def pack_block(doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray) -> bytes:
    """Serialize document ids, per-document token counts and token ids into one block."""
    doc_table = zlib.compress(
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        + token_counts.astype("<u4").tobytes()
        + doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
    )
    header = struct.pack(
        _BODY,
        len(token_counts),
        len(doc_table),
        zlib.crc32(ids.astype("<u4", copy=False)),
    )
    body = header + doc_table + encode(ids)
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body), len(body)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block written by `pack_block`, raising ValueError if either checksum fails."""
    body = block[struct.calcsize(_FRAME) :]
    table_start = struct.calcsize(_BODY)
    if struct.unpack_from(_FRAME, block) != (_MAGIC, zlib.crc32(body), len(body)):
        raise ValueError(
            "A block of tokens is damaged: its bytes don't match their checksum."
        )
    num_docs, table_size, checksum = struct.unpack_from(_BODY, body)
    doc_table = zlib.decompress(body[table_start : table_start + table_size])
    ids = decode(body[table_start + table_size :])
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            "A block of tokens is damaged: its ids don't match their checksum."
        )
    is_null = np.frombuffer(doc_table, bool, num_docs, 12 * num_docs)
    doc_ids = pa.array(np.frombuffer(doc_table, "<i8", num_docs), mask=is_null)
    return (
        doc_ids,
        np.frombuffer(doc_table, "<u4", num_docs, 8 * num_docs).astype(np.int64),
        ids,
    )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        weights = row_weights(batch["text"])
        for row_slice in slice_by_weight(weights, target_bytes // 8):
            buffer.append(batch[row_slice])
            buffered_bytes += weights[row_slice].sum()
            if buffered_bytes >= target_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_text_bytes: int = 3 * 2**20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text using a `tokenizers` file, append `end_id`, and write a new store.

    Documents are sorted by ascending id, nulls first; other columns are ignored. Rows with
    duplicate ids are all stored, ordered by text hash. A null or empty text is stored as just
    `end_id`. Each block covers about `block_text_bytes` of text; longer texts are never split.
    Empty input produces an empty index.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    blocks_uri = Folder(spark, f"{path}/blocks").uri()
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS))
    # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
    tokenizer_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_worker_encoder() -> WordEncoder:
        if "encoder" not in tokenizer_bc.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_bc.value["encoder"] = WordEncoder(
                tokenizer_bc.value["definition"]
            )
        return tokenizer_bc.value["encoder"]

    def write_file(tables: Iterator[pa.Table]) -> Iterator[dict]:
        file_name, offset = new_file_name(".tok"), 0
        with create_file(blocks_uri, file_name) as file:
            for table in tables:
                doc_ids, texts = (column.combine_chunks() for column in table.columns)
                ids, offsets = get_worker_encoder().encode(texts)
                ids = np.insert(ids, offsets[1:], end_id)
                length = file.write(pack_block(doc_ids, np.diff(offsets) + 1, ids))
                id_range = {
                    "first_id": doc_ids[0].as_py(),
                    "last_id": doc_ids[-1].as_py(),
                }
                yield dict(
                    id_range,
                    file=file_name,
                    offset=offset,
                    length=length,
                    n_tokens=len(ids),
                )
                offset += length

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _group_into_blocks(batches, block_text_bytes)
        for first_table in tables:
            yield pa.RecordBatch.from_pylist(
                list(write_file(chain([first_table], tables))), schema
            )

    normalized = docs.select(
        F.col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sort_keys = "id", F.xxhash64("text")
    sorted_docs = normalized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = materialize(sorted_docs.mapInArrow(write_partition, _BLOCKS))
    index = with_prefix_sums(blocks, [], ["file", "offset"], start="n_tokens")
    index.write.parquet(f"{path}/index")


def read_block_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each block's location, document id range, token count and `start` token offset."""
    return spark.read.schema(f"{_BLOCKS}, start long").parquet(f"{path}/index")


def read_tokens(blocks: DataFrame, path: str, packed: bool = False) -> DataFrame:
    """Decode the blocks referenced by the given index rows.

    Returns `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`: an array,
    or if `packed` is set, the little-endian uint32 bytes that training jobs memory-map.
    """
    spark = blocks.sparkSession
    blocks_uri = Folder(spark, f"{path}/blocks").uri()
    build_array = binary_array if packed else list_array
    schema_ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            data = read_range(
                blocks_uri, block["file"], block["offset"], block["length"]
            )
            doc_ids, token_counts, ids = unpack_block(data)
            offsets = lengths_to_offsets(token_counts)
            arrays = [
                doc_ids,
                block["start"] + offsets[:-1],
                token_counts,
                build_array(ids, offsets),
            ]
            yield pa.record_batch(arrays, schema.names).cast(schema)

    # Index rows are small but each requires decoding a block, so repartition to balance the work.
    return blocks.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_blocks, schema_ddl
    )
