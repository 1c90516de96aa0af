"""Test data builders. All reviews, listings and pairs are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom import schemas
from reviewloom.sources.tables import TABLE_SCHEMAS

FILLER = " ".join(["word"] * 20)


def make_review(prefix="Plain", product="P1", **columns):
    """Build a valid five-star review whose text starts with `prefix`."""
    defaults = {
        "parent_asin": product,
        "text": f"{prefix} {FILLER}",
        "rating": 5.0,
        "user_id": "U1",
        "timestamp": 1_700_000_000_000,
        "helpful_vote": 0,
        "verified_purchase": True,
    }
    return defaults | columns


def extract_prefix(text):
    """Return the `prefix` that `make_review` used to build the text."""
    return text.removesuffix(f" {FILLER}")


def make_reviews(product, ratings, prefix="Plain"):
    """Build one distinct review of a product for each rating."""
    return [
        make_review(f"{prefix} {i}", product, rating=rating)
        for i, rating in enumerate(ratings)
    ]


def make_listing(product="P1", **columns):
    """Build a valid, in-domain listing."""
    return {"parent_asin": product, "title": "Night Cream", "price": "12.50"} | columns


def pair(row_no=1, **columns):
    """Build a valid stored pair in the train split."""
    defaults = {
        "instruction": f"Is product {row_no} any good?",
        "input": "",
        "output": f"Product {row_no} pleases most of those who buy it.",
        "type": "specific_reasoned_qa",
        "product_id": f"P{row_no}",
        "folder": "train",
        "file_name": "a.parquet",
        "row_no": row_no,
    }
    return defaults | columns


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def raw_reviews(spark, rows):
    return make_df(spark, rows, schemas.RAW_REVIEW)


def raw_listings(spark, rows):
    return make_df(spark, rows, schemas.RAW_LISTING)


def stored_pairs(spark, rows):
    return make_df(spark, rows, schemas.STORED_PAIR)


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def write_data_folder(data_dir, tables):
    """Write every table in `TABLE_SCHEMAS` as Parquet. Those missing from `tables` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_jsonl(path: Path, lines):
    """Write a JSONL file, serializing dicts and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_text("".join(f"{text}\n" for text in texts), "utf-8")
    return str(path)
