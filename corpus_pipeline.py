"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Results
are materialized as Parquet, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm import jaccard_join, language_id, mixing, packing, substring_dedup
from reviewloom.llm.queries import SOURCE_WEIGHTS, read_documents
from reviewloom.sources.scratch import Scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only documents identified as one of the corpus's labelled languages."""
    return language_id.filter_by_language(docs, language_id.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ words seen in an earlier document, and drop documents this empties."""
    metadata = F.struct("*").withField("text", F.lit("")).alias("others")
    deduped_df = substring_dedup.remove_repeated_passages(
        docs.select("doc_id", "text", metadata), measure=False
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    row = F.col("others").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.where("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 1, 2, 3."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, keeping copies of a text in separate sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequence segments."""
    docs = read_documents(spark, sf_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        if previous_scratch is not None:
            previous_scratch.close()
        previous_scratch = scratch
    return docs
