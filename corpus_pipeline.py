"""A training corpus from raw documents: filter, deduplicate, redact, mix and encode.

``STAGES`` lists the steps in order.  Each takes what the one before kept, stored as Parquet in the
cluster's shared folder, and all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armorica.llm import abuse_grammar, chunked_bpe, hyperminhash, poisson_mixture, secret_network
from armorica.session import cut_lineage, read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the clause grammar, learned from ``labels``, finds more likely clean than toxic."""
    model = abuse_grammar.learn(docs, read_table(spark, data_dir, "labels"))
    return abuse_grammar.with_toxicity(docs, model, "__toxicity").filter("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are the same to 80 percent."""
    return hyperminhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text."""
    clean = secret_network.redact(docs, secret_network.learn(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated or left out by their source's target weight, in random order."""
    return poisson_mixture.mix_sources(docs, copy="__copy").drop("__copy")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, by the vocabulary that ``TOKENIZER_DIR`` holds."""
    return chunked_bpe.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixture", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), "corpus")
    return docs
