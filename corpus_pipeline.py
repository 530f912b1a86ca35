"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Its result is written as Parquet to shared storage, from which the next stage reads.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starloom.llm import jobs
from starloom.llm.packing import assemble_sequences
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.substrings import deduplicate_substrings
from starloom.llm.tasks import stored
from starloom.llm.toxicity import drop_toxic
from starloom.session import build_session
from starloom.sources.files import HadoopFileSystem


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(
        docs, jobs.build_toxicity_model(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Blank texts form one group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_DIFFERING_BITS)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and recompute `n_chars`. Drop documents that lose every word."""
    deduplicated_df = deduplicate_substrings(docs, jobs.MIN_REPEAT_WORDS)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences, one row per piece. A null text yields only its end token."""
    return jobs.build_piece_manifest(jobs.pack_for_training(docs), "ids")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder of documents into padded training sequences, written as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the id that fills up a sequence"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    if HadoopFileSystem(spark, options.output).exists(options.output):
        parser.error(f"{options.output} already exists")
    pieces_df = run(spark, options.folder)
    assemble_sequences(pieces_df, options.pad_id, jobs.SEQUENCE_TOKENS).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
