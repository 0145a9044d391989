"""Training corpus pipeline: from raw documents to encoded ones.

Toxic documents and those in no known language go, one document of each group
of near-duplicates stays, the sources are mixed to their weights, and the
result is encoded.  Each stage takes the stored documents that the stage
before kept.

Documents hold at least ``doc_id``, ``text`` and ``source``; other columns are
carried along untouched, whatever their names.  A NULL text counts as empty in
every stage.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import language_id, mixing, sentencepiece_bpe, simhash, toxicity
from demandcast.llm.text import table
from demandcast.storage import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels, does not find toxic.

    Empty texts stay, and so does each copy of a row delivered twice.
    """
    model = toxicity.fit_on_labels(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, model, F.col("text"))["predicted"] == 0)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that some language's model does not reject; those without a letter go, empty ones included.

    The models are learnt from the documents' own ``lang``, where it is not NULL.
    """
    models = language_id.fit_on_documents(docs)
    return docs.where(~language_id.identify(spark, models, F.col("text"))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates.

    Of a row delivered twice one stays; all texts without a word are one group.
    """
    return simhash.keep_one_per_group(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; documents without a word are left out.

    A NULL source is a source of its own.
    """
    return mixing.repeat_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of each document, repeated ones included."""
    return docs.select("doc_id", sentencepiece_bpe.encoded(spark, F.col("text")).alias("e")).select("doc_id", "e.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, each written before the next one reads it."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
