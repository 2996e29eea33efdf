"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, as stored Parquet,
and returns those that go on, with the columns of ``documents``. The last one
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.decontamination import PhraseIndex
from marketlake.llm.packing import pack_documents
from marketlake.llm.quality import KEEP_FROM, fit_quality, score_quality
from marketlake.llm.secrets import redact, scan_texts
from marketlake.llm.simhash import keep_one_per_group
from marketlake.llm.tokens import default_tokenizer
from marketlake.runtime import new_run_folder
from marketlake.sources.raw import read_raw


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Key and text beside the whole row, so columns that an operator adds never clash with those of the table."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    network = fit_quality(docs, read_raw(spark, sf_dir, "labels"))
    return score_quality(_whole_rows(docs), network).where(F.col("score") >= KEEP_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    index = PhraseIndex(docs, read_raw(spark, sf_dir, "benchmark"), new_run_folder(spark, "phrase_index"))
    return index.phrase_matches(_whole_rows(docs)).where(F.size("hits") == 0).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and their length brought up to date."""
    scanned = scan_texts(_whole_rows(docs), f"{new_run_folder(spark, 'secret_ledger')}/ledger")
    text = redact(F.col("text"), F.col("spans"))
    changed = {"text": text, "n_chars": F.when(F.size("spans") > 0, F.length(text)).otherwise(F.col("row.n_chars"))}
    return scanned.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents as pieces of sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing what each of them keeps."""
    docs = read_raw(spark, sf_dir, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
