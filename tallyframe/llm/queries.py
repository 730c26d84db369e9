"""Jobs over the corpus tables, each a function of the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import (
    archives, bpe, filter_audit, language_model, mixing, near_copies, page_text, personal_data, posting_lists, quality_rules, site_quality,
    toxicity,
)
from tallyframe.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.judge(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of half as much again as the corpus takes from each document."""
    return mixing.mix(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, max_epochs=2).drop("source")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's BPE encoding and its decoding."""
    return bpe.digest_documents(_table(spark, tables_dir, "documents"), bpe.read_vocabulary())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest measures it."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(documents, _table(spark, tables_dir, "labels").where(~held_out))
    return (toxicity.score(documents, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document, as counts and spans."""
    documents = _table(spark, tables_dir, "documents")
    found = personal_data.find(documents, personal_data.learn(documents))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a model of six sevenths of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = language_model.train(documents.where(~held_out))
    return (language_model.score(documents, model)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score", "perplexity"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, tables_dir, "pages")
    return page_text.extract(pages, page_text.learn_weights(pages))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the class of its copies and near copies, at similarity 0.8."""
    return near_copies.classes(_table(spark, tables_dir, "documents"), threshold=0.8)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is of good quality, from its text and its source."""
    documents = _table(spark, tables_dir, "documents")
    model = site_quality.train(documents, _table(spark, tables_dir, "labels"))
    return site_quality.assess(documents, model).select("doc_id", "text_score", "site_score", "score", "kept")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth."""
    return posting_lists.nearest(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five cleaning filters removes from each source, in every order of them."""
    return filter_audit.audit_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads, and list the records found in them."""
    stored = archives.deduplicate(archives.write_archives(_table(spark, tables_dir, "pages")))
    return archives.read_headers(stored).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest",
                                                F.col("type").alias("record_type"), "refers_to")
