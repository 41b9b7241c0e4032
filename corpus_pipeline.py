"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it left, and every stage but the last returns the columns of
`documents`. `run` stores each stage's result in the shared folder before the next one starts.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import stored
from strata.llm.jobs import PIECE_MODEL, mix_documents, tokenizer_file
from strata.llm.near_duplicates import near_duplicates
from strata.llm.piece_encoding import encode_pieces
from strata.llm.quality import judge_documents
from strata.llm.secret_scan import find_secrets, fit_secret_model, redact
from strata.sources.workspace import temporary_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return judge_documents(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if it is repeated, and all documents without an id."""
    groups = near_duplicates(docs.select("doc_id", "text")).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("leads"), (F.count("*") > 1).alias("repeated"))
    ids = stored(ids.where("repeated or not leads"), "copies")  # few beside all documents, most of which stay as they are
    single = docs.join(ids.select("doc_id"), "doc_id", "left_anti")
    # only rows with repeated ids are compared by their texts
    repeated = docs.join(ids.where("repeated and leads").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark and keep every document; n_chars follows the text."""
    found = find_secrets(docs.withColumn("__body", F.col("text")), fit_secret_model(docs), "__body", keep_text=False)
    masked = found.withColumn("text", redact(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Weigh domains, languages and sources; a document that the mix takes for several epochs comes as often."""
    return mix_documents(docs, max_epochs=2).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL)).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_to_targets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents that stay; what a stage stored goes once the next one has stored its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = ExitStack()
    for name, stage in STAGES[:-1]:
        with before:
            result = stage(spark, docs, sf_dir)
            latest = ExitStack()
            folder = latest.enter_context(temporary_dir(spark, name.replace(" ", "-")))
            result.write.parquet(folder)
        before, docs = latest, spark.read.schema(result.schema).parquet(folder)
    with before:
        name, stage = STAGES[-1]
        return stored(stage(spark, docs, sf_dir), name)
