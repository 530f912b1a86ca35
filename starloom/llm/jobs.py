"""Jobs that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from starloom.llm import urls
from starloom.llm.language_model import train_language_model
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.packing import pack_documents
from starloom.llm.piece_codec import PieceCodec
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.substrings import remove_repeats
from starloom.llm.token_counts import count_tokens
from starloom.llm.toxicity import ToxicityModel, train_toxicity
from starloom.operators.partitioning import repartition_small_scan

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
MIN_REPEAT_WORDS = 35
SEQUENCE_TOKENS, END_ID = 2048, 1
PACKING_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
# Hostname terms that indicate adult, advertising, gambling, drug and spam sites.
BLOCKED_HOST_TERMS = (
    "adult ads bet bets casino pills poker porn spam viagra xxx".split()
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning it across cores if it is too small to be split."""
    return repartition_small_scan(spark.read.parquet(f"{folder}/{name}.parquet"))


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a vocabulary file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    documents = read_table(spark, folder, "documents")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages; return per-document word counts and a hash of the remaining text."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"), MIN_REPEAT_WORDS)
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(
        read_table(spark, folder, "documents"), get_vocabulary_path(PIECE_MODEL)
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, for each id divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of three folds."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~_in_fold(1, of=3))
    return train_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    score = build_toxicity_model(spark, folder).score("text")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with a 10% holdout and score every document."""
    documents = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=10)
    scores = train_language_model(documents.filter(~held_out)).score(documents)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids, the decoded text's hash and whether it matches the input."""
    codec = PieceCodec(spark, get_vocabulary_path(PIECE_MODEL))
    encoded = read_table(spark, folder, "documents").select(
        "doc_id",
        sha2(coalesce("text", lit("")), 256).alias("text_sha256"),
        codec.encode("text").alias("ids"),
    )
    return encoded.withColumn("decoded_sha256", sha2(codec.decode("ids"), 256)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded_sha256",
        (col("decoded_sha256") == col("text_sha256")).alias("round_trip"),
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Tokenize `documents` and pack their pieces into sequences of the training length."""
    return pack_documents(
        documents, get_vocabulary_path(PACKING_VOCABULARY), END_ID, SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids."""
    return build_piece_manifest(
        pack_for_training(read_table(spark, folder, "documents"))
    )


def build_piece_manifest(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the position and checksum of each packed piece, followed by `extra_columns`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to a model trained on host-term labels."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    model = urls.train_url_model(urls.label_by_host_terms(pages, BLOCKED_HOST_TERMS))
    return urls.classify_urls(pages, URL_RULES, model)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, given `of` equal folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
