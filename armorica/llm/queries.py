"""Jobs over the text tables of a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armorica.llm import (
    abuse_grammar,
    attention_model,
    chat_examples,
    chunked_bpe,
    host_reputation,
    hilbert_neighbours,
    hyperminhash,
    merkle_manifest,
    poisson_mixture,
    secret_network,
    spot_signatures,
    turn_repair,
)
from armorica.llm import warc_derivatives as warc_derivatives_of
from armorica.session import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are the same to 85 percent."""
    return hyperminhash.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents, chosen by id, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = abuse_grammar.learn(docs, labels.filter(~held_out))
    return abuse_grammar.with_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = chunked_bpe.with_token_ids(docs, ranks).select("doc_id", "token_ids")
    return chunked_bpe.with_decoded(encoded, ranks).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of each known form, and where all of them lie."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_network.with_secrets(docs, secret_network.learn(docs)).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s.kind != "network")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", *((F.size("secrets") - F.size(F.array_remove("secrets.kind", kind))).cast("long").alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as a training mixture in which small sources count more than by their size."""
    return poisson_mixture.mix_sources(read_table(spark, data_dir, "documents"))


def warc_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and conversion records of every page."""
    pages = read_table(spark, data_dir, "pages")
    return warc_derivatives_of.derive(warc_derivatives_of.responses(pages, captured="2025-01-01T00:00:00Z"))


URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rules and by its host's reputation."""
    return host_reputation.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half is another document's."""
    docs = spot_signatures.with_next_text(read_table(spark, data_dir, "documents"))
    length, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    docs = docs.withColumn("edited", edited)
    for text, column in (("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next_text", "next_fingerprint")):
        docs = spot_signatures.with_fingerprint(docs, text, column)
    alike = F.arrow_udf(spot_signatures.likeness, "double")
    return docs.select("doc_id", length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       "fingerprint", "edited_fingerprint", alike("fingerprint", "edited_fingerprint").alias("near_edited"),
                       alike("fingerprint", "next_fingerprint").alias("near_next"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector, among all vectors."""
    return hilbert_neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh of the documents, chosen by id, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return attention_model.score_texts(read_table(spark, data_dir, "documents"), held_out, ranks)


def example_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation say and teach, read back from their texts."""
    examples = chat_examples.reply_examples(conversations)
    lessons = F.array_sort(F.collect_list(F.struct("n_turns", chat_examples.learned_text().alias("learned"))))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("text"), F.array_join(lessons.learned, "").alias("learned"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = whole.withColumn("turns", chat_examples.turns_of(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def repair_digests(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest edits, and a digest of what they make of it.

    ``ids`` lists the conversations to report on, of which some may have lost all their rows.
    """
    listed = lambda value, between="": F.expr(f"listagg({value}, '{between}') within group (order by step)")
    faults = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    cost = (F.when(F.col("edit") == "D", turn_repair.DELETE).when(F.col("edit") == "I", turn_repair.INSERT)
            .when(F.col("edit") == "R", turn_repair.RELABEL).otherwise(0))
    cost += F.coalesce((F.col("fault") == "truncated") & (F.col("edit") != "D"), F.lit(False)).cast("int")
    edits = turn_repair.repair(conversations).unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    found = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).alias("gaps"),
        faults("blank"), faults("duplicate"), faults("truncated"),
        F.coalesce(listed("rpad(substring(old_role, 1, 1), 1, '?')"), F.lit("")).alias("roles"),
        F.sum(cost).cast("long").alias("cost"), F.coalesce(listed("edit"), F.lit("")).alias("audit"),
        F.sha2(F.coalesce(listed("if(edit = 'D', null, role || ':' || text)", "\n"), F.lit("")), 256).alias("repaired_sha256"))
    pairs = F.greatest(F.length("roles") - 1, F.lit(0))
    illegal = (pairs - F.regexp_count("roles", F.lit("(?=su|ua|au)"))).cast("long").alias("illegal")
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", illegal, "cost", "audit", "repaired_sha256")


def manifest_checks(documents: DataFrame, found: dict[str, Column]) -> DataFrame:
    """Each document's place in the Merkle tree of all, and whether what was found of it still belongs there.

    ``found`` holds the columns that may have changed since the tree was built.
    """
    columns = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    leaves = documents.select("doc_id", "lang", merkle_manifest.row_digest(*columns.values()).alias("leaf"),
                              merkle_manifest.row_digest(*(columns | found).values()).alias("found"))
    proven = merkle_manifest.with_proofs(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle_manifest.folded(F.col("found"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
