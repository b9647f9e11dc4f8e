"""Corpus pipeline: language filtering, near-duplicate and substring dedup, mixing, tokenization.

Each stage takes a session, the previous stage's output, and the data directory. Its result is
materialized as Parquet, so losing an executor recomputes at most part of one stage.
Every stage accepts an empty table, and the first stage drops any extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, nullif

from growthledger.llm.bpe import encode_and_decode, load_ranks
from growthledger.llm.corpus import read_corpus, text_or_empty
from growthledger.llm.language import (
    UNDETERMINED,
    fit_language_identifier,
    identify_languages,
)
from growthledger.llm.mixing import assign_cyclic_weights, mix_documents
from growthledger.llm.near_duplicates import drop_near_duplicates
from growthledger.llm.passages import remove_repeated_passages
from growthledger.llm.shuffles import materialize_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language; drop rejected texts and texts with no letters.

    The model is trained on rows with a ``lang`` label. If there are none, ``lang`` stays null.
    """
    accepted_df = identify_languages(docs, fit_language_identifier(docs)).filter(
        ~col("rejected")
    )
    return _to_document_schema(
        accepted_df.withColumn("lang", nullif("lang_pred", lit(UNDETERMINED)))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return _to_document_schema(drop_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that become empty."""
    deduped_df = remove_repeated_passages(docs)
    return _to_document_schema(
        deduped_df.filter((col("removed_words") == 0) | (col("text") != ""))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget, using cyclic weights 3, 1, 2, ...

    Upsampled copies keep the original document id.
    """
    return _to_document_schema(mix_documents(docs, assign_cyclic_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with packed token ids and a round-trip flag, treating null as empty."""
    round_trip = (col("decoded") == text_or_empty().cast("binary")).alias("round_trip")
    return encode_and_decode(docs, load_ranks()).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trip
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(stage, spark, docs, sf_dir)
    return docs


def _to_document_schema(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id", "text", "lang", "source", length("text").cast("long").alias("n_chars")
    )
