"""Predefined ``(spark, folder)`` queries that run the corpus operators with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lit, lower, lpad, sha2, size

from candlewick.llm.bpe import encode_documents
from candlewick.llm.embedding_dedup import group_similar_embeddings
from candlewick.llm.host_quality import evaluate_quality
from candlewick.llm.language_id import fit_language_model, identify_languages
from candlewick.llm.packing import pack_mixture
from candlewick.llm.passages import remove_repeated_passages
from candlewick.llm.sharding import assign_shards
from candlewick.llm.simhash import simhash_groups
from candlewick.llm.tokenizer import vocabulary_path
from candlewick.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
NUM_FOLDS = 5
NUM_SHARDS = 16
ENCODING_VOCABULARY = "word_bpe_49k.json"
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
WINDOW_TOKENS = 2048


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or similarity to rule-matched URLs."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding one in five out of training for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count and group at a cosine similarity of at least 0.95."""
    return group_similar_embeddings(read_corpus_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    return evaluate_quality(
        read_corpus_table(spark, folder, "documents"), carry=["doc_id"]
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    return encode_documents(
        docs, vocabulary_path(ENCODING_VOCABULARY), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the training windows and a checksum of its ids."""
    pieces = pack_for_training(read_corpus_table(spark, folder, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into windows that each match the source mixture of the whole corpus."""
    return pack_mixture(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID, WINDOW_TOKENS
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts."""
    sharded = assign_shards(
        read_corpus_table(spark, folder, "documents"), shards=NUM_SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning the text and those passages."""
    docs = read_corpus_table(spark, folder, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and its connected component at Hamming distance <= 3."""
    groups = simhash_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
