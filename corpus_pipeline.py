"""From raw documents to tokens: filter, de-duplicate, redact, mix and encode a corpus.

Each stage reads what the one before wrote. All but the last keep the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import bpe, mixing, near_copies, personal_data, site_quality
from tallyframe.llm.shared_arrays import new_folder
from tallyframe.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    model = site_quality.train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return site_quality.assess(docs, model).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_copies.without_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card and phone numbers by their kind."""
    return personal_data.redact(docs, personal_data.learn(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, or leave out, documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; each encoding is decoded again and compared."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the last one's result.

    Every stage but the last is written to the shared checkpoint folder, so a
    lost executor costs no more than the stage at hand.
    """
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return STAGES[-1][1](spark, docs, sf_dir)
