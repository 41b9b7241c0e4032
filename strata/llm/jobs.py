"""The text operators bound to the tables of a data folder: each job is called with a session and the folder.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names, or from the one given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.lexical_search import search_documents
from strata.llm.mixing import mix_sources
from strata.llm.near_duplicates import near_duplicates
from strata.llm.passages import remove_repeated_passages
from strata.llm.piece_encoding import count_pieces, piece_digests
from strata.llm.quality import judge_documents
from strata.llm.secret_scan import find_secrets, fit_secret_model, written_spans
from strata.llm.token_counts import count_tokens
from strata.llm.url_rules import judge_urls
from strata.llm.vector_search import nearest_vectors
from strata.llm.web_text import extract_main_text

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

# Target shares of long, medium and short documents; among languages English counts four times any other.
MIX_WEIGHTS = {("long",): 0.4, ("medium",): 0.4, ("short",): 0.2, ("*", "en"): 4.0}

# Sites by host, subdomains included, and start of the path.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def main_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored web page."""
    return extract_main_text(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return piece_digests(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file(PIECE_MODEL))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is fit for training."""
    return judge_documents(table(spark, folder, "documents").select("doc_id", "text", "lang"), keep_text=False).drop("lang")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they stand."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(documents, fit_secret_model(documents), keep_text=False)
    fixed = F.filter("secrets", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written_spans(fixed), 256).alias("base_sha256"), written_spans(F.col("secrets")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits the context limit."""
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file(BYTE_TOKENIZER), TOKEN_LIMIT, keep_text=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth stored vector."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by word trigrams."""
    return near_duplicates(table(spark, folder, "documents"), n=3, percent=90)


def mix_documents(documents: DataFrame, max_epochs: int = 4) -> DataFrame:
    """Documents mixed by length class, language and source to the target shares, as many tokens as there are in all.

    Tokens are those that the encoder makes of the texts."""
    length = F.length("text")
    kind = F.when(length >= 4000, "long").when(length >= 1000, "medium").otherwise("short")
    levels = {"domain": kind, "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(documents, levels, MIX_WEIGHTS, tokens=lambda df: count_pieces(df, tokenizer_file(PIECE_MODEL)), max_epochs=max_epochs)


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the training mix takes, in which epochs."""
    return mix_documents(table(spark, folder, "documents")).select("doc_id", "lang", "source", "epoch")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions and their sources."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored page may be used, by its address."""
    return judge_urls(table(spark, folder, "pages"), spark.createDataFrame(SITE_RULES, "host string, path string, verdict string"))
