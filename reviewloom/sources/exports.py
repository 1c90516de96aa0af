"""JSONL exports: a human-readable preview, and product documents for downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom import schemas
from reviewloom.sources.filesystem import FileSystem, escape_glob, join_path
from reviewloom.sources.scratch import Scratch

PREVIEW_FILE = "sample_preview.jsonl"


def write_preview(sample: DataFrame, folder: str) -> str:
    """Write a small sample of stored pairs, in storage order, to a single preview file in `folder`.

    Null fields are included and non-ASCII text is not escaped. Returns the file path.
    """
    spark = sample.sparkSession
    fs = FileSystem(spark)
    target_path = join_path(folder, PREVIEW_FILE)
    sorted_sample = sample.repartition(1).sortWithinPartitions("file_name", "row_no")
    with Scratch(spark) as scratch:
        staging_dir = scratch.new_path("preview")
        writer = sorted_sample.select(*schemas.PAIR.names).write.option(
            "maxRecordsPerFile", 0
        )
        writer.json(staging_dir, compression="none", ignoreNullFields=False)
        (part_file,) = fs.glob(join_path(escape_glob(staging_dir), "part-*"))
        fs.copy(part_file, target_path)
    return target_path


def read_preview(spark: SparkSession, file: str) -> DataFrame:
    """Read pairs from a preview file."""
    return spark.read.schema(schemas.PAIR).json(escape_glob(file), mode="FAILFAST")


def write_product_documents(documents: DataFrame, output: str) -> str:
    """Write `quotes.build_product_documents` results as JSONL under `output`. Returns their directory."""
    products_dir = join_path(output, "products")
    documents.write.json(products_dir, mode="overwrite", ignoreNullFields=False)
    return products_dir


def read_product_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported product documents with their nested quotes."""
    return spark.read.schema(schemas.PRODUCT_DOCUMENT).json(
        escape_glob(folder), mode="FAILFAST"
    )
