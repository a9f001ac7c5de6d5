"""Read and write a corpus as bit-packed token files, in the format defined in ``packed_ids.py``.

The output directory contains the token files under ``ids/`` and a Parquet table ``index/`` with
each file's name, document id range, and global token offset. The index is written last, so its
presence means the output is complete.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, substring_index, xxhash64

from skysift.llm.arrays import Ragged, to_binary_array, run_start_mask, iter_text_chunks
from skysift.llm.corpus import (
    compact_partitions,
    drop_null_ids,
    scratch_tables,
    select_texts,
)
from skysift.llm.packed_ids import HEADER, PackedIds, bits_for, serialize_token_file
from skysift.llm.tokenizing import Encoder

# Maximum number of text chunks per token file, since a task builds each file in memory.
CHUNKS_PER_FILE = 2

_TOKENS_PER_BATCH = 2**20
_HEADER_SCHEMA = """file string, part int, number int, n_docs long, n_tokens long,
    first_doc_id long, last_doc_id long"""
_DOCUMENT_SCHEMA = (
    "file string, doc_id long, offset long, n_tokens long, token_ids binary"
)


def write_token_files(docs: DataFrame, encoder: Encoder, path: str) -> None:
    """Tokenize each full text and write the ids to a new directory in ascending ``doc_id`` order.

    Null or empty text is encoded as just the end token. Rows with a null ``doc_id`` cannot be
    ordered and are dropped. Rows with a duplicate ``doc_id`` are all written, ordered by text hash.
    Empty input produces a directory with an empty index.
    """
    sort_keys = ("doc_id", xxhash64("text"))
    files = (
        select_texts(drop_null_ids(docs))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_encode_files, encoder), "content binary")
    )
    # The text sink writes a value's bytes unchanged, and commits them safely on any file system.
    raw = files.select(col("content").cast("string"))
    raw.write.option("maxRecordsPerFile", 1).text(f"{path}/ids", compression="none")

    spark = docs.sparkSession
    with scratch_tables(spark, "token-headers") as store:
        header = substring("content", 1, HEADER.itemsize).alias("content")
        headers = (
            _read_binary_files(spark, path)
            .select("file", header)
            .mapInArrow(_read_headers, _HEADER_SCHEMA)
        )
        compact_partitions(_with_start_offsets(store(headers))).write.parquet(
            f"{path}/index"
        )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index (one row per file), used to locate a document or token for random access."""
    return spark.read.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, digest: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids`` for every document under ``path``.

    ``start`` is the document's global token offset. ``token_ids`` holds little-endian unsigned
    32-bit integers. If given, ``digest`` maps that column to a named column that replaces it before
    the index join, so callers that do not need the full token ids avoid shuffling them.
    """
    tokens = col("token_ids") if digest is None else digest(col("token_ids"))
    documents = _read_binary_files(spark, path).mapInArrow(
        _decode_files, _DOCUMENT_SCHEMA
    )
    documents = documents.select("file", "doc_id", "offset", "n_tokens", tokens)
    return documents.join(
        read_token_index(spark, path).select("file", "start"), "file"
    ).select(
        "doc_id", (col("start") + col("offset")).alias("start"), *documents.columns[3:]
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile").load(f"{path}/ids").filter(col("length") > 0)
    )
    return files.select(substring_index("path", "/", -1).alias("file"), "content")


def _with_start_offsets(headers: DataFrame) -> DataFrame:
    """Add each file's global token offset as ``start``.

    Uses a two-level prefix sum, so the single-task global window sees only one row per partition.
    """

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    part_totals = headers.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    part_offset = exclusive_prefix_sum(Window.orderBy("part"))
    offset_in_part = exclusive_prefix_sum(Window.partitionBy("part").orderBy("number"))
    return headers.join(
        part_totals.select("part", part_offset.alias("before_part")), "part"
    ).select(*headers.columns, (col("before_part") + offset_in_part).alias("start"))


def _encode_files(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    bits = bits_for(encoder.vocabulary_size)
    encoded = (
        (np.array(c["doc_id"]), encoder.encode(c["text"]))
        for c in iter_text_chunks(batches)
    )
    for file_index, chunks in enumerate(batched(encoded, CHUNKS_PER_FILE)):
        doc_ids, tokens = zip(*chunks)
        content = serialize_token_file(
            np.concatenate(doc_ids), Ragged.stack(tokens), bits, part, file_index
        )
        yield pa.record_batch({"content": [content]})


def _read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = np.frombuffer(b"".join(batch["content"].to_pylist()), HEADER)
        fields = HEADER.names[HEADER.names.index("part") :]
        yield pa.record_batch(
            {"file": batch["file"], **{name: headers[name] for name in fields}}
        )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file"], batch["content"]):
            file = PackedIds(content.as_buffer())
            boundaries = np.flatnonzero(
                run_start_mask(file.doc_offsets[:-1] // _TOKENS_PER_BATCH)
            )
            for first, stop in pairwise([*boundaries, len(file.doc_ids)]):
                offsets = file.doc_offsets[first : stop + 1]
                tokens = file.tokens(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "file": pa.repeat(file_name, stop - first),
                        "doc_id": file.doc_ids[first:stop],
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(tokens, offsets - offsets[0]),
                    }
                )
