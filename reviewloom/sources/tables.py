"""Named Parquet tables in a data directory, read with explicit schemas."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from reviewloom import schemas
from reviewloom.functions.literals import collection_literal
from reviewloom.sources.filesystem import escape_glob, join_path

TABLE_SCHEMAS = {
    "reviews": schemas.RAW_REVIEW,
    "product_meta": schemas.RAW_LISTING,
    "review_lines": schemas.RAW_LINE,
    "meta_lines": schemas.RAW_LINE,
    "stored_pairs": schemas.STORED_PAIR,
    "qa_templates": schemas.TEMPLATE,
    "tag_phrases": schemas.TAG_PHRASE,
    "conversations": schemas.CONVERSATION_TURN,
}

INPUT_PARTITIONS = "spark.reviewloom.inputPartitions"
"""Session config key for the `spread` partition count. Intended for small files; unset by default."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def replace_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` in `output_dir` with `df` and read it back."""
    path = join_path(output_dir, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, if the session sets `INPUT_PARTITIONS`.

    A few megabytes of compressed text fit in one input split but take seconds to process.
    """
    num_partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df if num_partitions is None else df.repartition(int(num_partitions))


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so it needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(collection_literal(records, ArrayType(schema)))
    )
    return df if records else df.limit(0)
