"""Read and write a corpus as one entropy-coded stream of token ids, in ascending `doc_id` order.

A token directory contains two Parquet tables, so it can be stored anywhere Spark can write:

- `blocks`: one row per rANS block (see `rans`) of whole documents, with the block's `start` offset
  in the stream, its `doc_ids` and their `doc_lengths`;
- `frequencies`: the frequency table shared by all blocks. It is written last, so a partially
  written directory cannot be read.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.arrays import Ragged, counts_to_offsets
from reviewloom.llm.frames import (
    arrow_schema,
    corpus_size,
    split_batches,
    with_text_hash,
)
from reviewloom.llm.rans import EncodedBlock, RansCoder, normalize_frequencies
from reviewloom.llm.tokenizing import TextEncoder
from reviewloom.operators.tokens import read_tokenizer
from reviewloom.sources.filesystem import escape_glob, join_path
from reviewloom.sources.scratch import Scratch

FILE_TEXT_BYTES = 2**26
BLOCK_TEXT_BYTES = 2**22

_DOCUMENT_FIELDS = (
    "start long, doc_ids array<long>, doc_lengths array<long>, n_tokens long"
)
_STAGING_SCHEMA = (
    f"file int, {_DOCUMENT_FIELDS}, id_counts array<long>, id_bytes int, ids binary"
)
_BLOCK_SCHEMA = f"{_DOCUMENT_FIELDS}, states binary, cursors array<long>, checksums array<long>, stream binary"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_text_bytes: int = FILE_TEXT_BYTES,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each text in full, append `end_id`, and write to `path`, which must be new.

    Each file covers about `file_text_bytes` of text, and each block covers about `block_text_bytes`
    or a single longer document. A null or empty text is encoded as just `end_id`. Rows with the same
    `doc_id` are all written, ordered by text hash, and rows with a null `doc_id` come last.
    """
    n_files = max(math.ceil(sum(corpus_size(documents)) / file_text_bytes), 1)
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("text_hash")]
    texts = with_text_hash(documents)
    sorted_docs = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        sort_keys
    )
    with Scratch(documents.sparkSession) as scratch:
        staged = scratch.materialize(
            _tokenize(sorted_docs, tokenizer_file, end_id, block_text_bytes)
        )
        frequencies = normalize_frequencies(
            _sum_by_index(staged.select(F.posexplode("id_counts")))
        )
        file_offsets = counts_to_offsets(
            _sum_by_index(staged.select("file", "n_tokens"))
        )
        blocks = _encode_blocks(staged.drop("id_counts"), frequencies, file_offsets)
        blocks.write.parquet(join_path(path, "blocks"), compression="none")
    frequency_table = documents.sparkSession.createDataFrame(
        pa.table({"frequencies": [frequencies]})
    )
    frequency_table.coalesce(1).write.parquet(join_path(path, "frequencies"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset and `ids` (little-endian 32-bit integers).

    Blocks are decoded in parallel. A checksum mismatch in any block fails the job.
    """
    frequencies = _read_frequencies(spark, path)
    ddl = "doc_id long, start long, ids binary"
    schema = arrow_schema(ddl)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for row in _rows(batches):
            ids = Ragged.from_counts(
                coder.decode(_row_to_block(row)), row["doc_lengths"]
            )
            starts = row["start"] + ids.offsets[:-1]
            yield pa.record_batch(
                [row["doc_ids"], starts, [*map(bytes, ids)]], schema=schema
            )

    return _read_blocks(spark, path).mapInArrow(decode, ddl)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in `[start, stop)` as one row of `start` and `token_ids` per block.

    Only the segments that overlap the range are decoded, starting from their checkpoints.
    """
    frequencies = _read_frequencies(spark, path)
    ddl = "start long, token_ids array<int>"
    schema = arrow_schema(ddl)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for row in _rows(batches):
            slice_start = max(start, row["start"])
            ids = coder.decode(
                _row_to_block(row), slice_start - row["start"], stop - row["start"]
            )
            yield pa.record_batch(
                [[slice_start], [ids.astype(np.int32)]], schema=schema
            )

    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    return (
        _read_blocks(spark, path)
        .where(overlaps & F.lit(start < stop))
        .mapInArrow(decode, ddl)
    )


def _tokenize(
    sorted_docs: DataFrame, tokenizer_file: str, end_id: int, block_bytes: int
) -> DataFrame:
    """Tokenize into staging blocks, each with a file-relative `start` offset and per-id counts."""
    tokenizer_json = sorted_docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    schema = arrow_schema(_STAGING_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json.value)
        start = 0
        for batch in split_batches(batches, block_bytes):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            ids = ids.astype(np.min_scalar_type(ids.max()))
            block = {
                "file": batch["file"][0].as_py(),
                "start": start,
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_lengths": encoded.counts + 1,
                "n_tokens": len(ids),
                "id_counts": np.bincount(ids),
                "id_bytes": ids.itemsize,
                "ids": pa.compress(ids.tobytes(), "zstd", asbytes=True),
            }
            yield pa.RecordBatch.from_pylist([block], schema)
            start += len(ids)
            pa.default_memory_pool().release_unused()

    docs_with_file_id = sorted_docs.select(
        F.spark_partition_id().alias("file"), "doc_id", "text"
    )
    return docs_with_file_id.mapInArrow(tokenize, _STAGING_SCHEMA)


def _sum_by_index(pairs: DataFrame) -> np.ndarray:
    """Sum the second column into a dense array indexed by the first (a token id or file id)."""
    sums = (
        pairs.toDF("at", "n")
        .where("n > 0")
        .groupBy("at")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(sums["at"].to_numpy().max(initial=0) + 1, np.int64)
    totals[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _encode_blocks(
    staged: DataFrame, frequencies: np.ndarray, file_offsets: np.ndarray
) -> DataFrame:
    schema = arrow_schema(_BLOCK_SCHEMA)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for row in _rows(batches):
            raw_ids = pa.decompress(
                row["ids"], row["n_tokens"] * row["id_bytes"], "zstd"
            )
            block = coder.encode(np.frombuffer(raw_ids, f"u{row['id_bytes']}"))
            start = row["start"] + file_offsets[row["file"]]
            yield pa.RecordBatch.from_pylist(
                [{**row, **vars(block), "start": start}], schema
            )

    return staged.mapInArrow(encode, _BLOCK_SCHEMA)


def _read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    frequency_table = spark.read.parquet(escape_glob(join_path(path, "frequencies")))
    return np.array(frequency_table.first().frequencies)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(
        escape_glob(join_path(path, "blocks"))
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _row_to_block(row: dict) -> EncodedBlock:
    return EncodedBlock(
        **{field.name: row[field.name] for field in fields(EncodedBlock)}
    )
