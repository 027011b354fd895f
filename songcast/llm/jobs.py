"""Corpus jobs over the tables of a folder, each taking (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songcast.llm import (
    bpe_tree,
    chunk_dedup,
    fill_in_middle,
    importance,
    language_id,
    license_scan,
    line_templates,
    packing,
    perplexity,
    simhash,
    suffix_dedup,
    threshold_search,
    toxicity,
)
from songcast.llm.common import documents


def rank_file() -> str:
    """The 50k byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1,024 tokens, each with a checksum of its ids."""
    pieces = packing.pack(documents(spark, tables_dir), rank_file(), length=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    coded = bpe_tree.decode(bpe_tree.encode(documents(spark, tables_dir), rank_file()), rank_file())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, at most two differing bits."""
    found = simhash.near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def texts_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template an earlier document holds."""
    return line_templates.drop_recurring_lines(documents(spark, tables_dir)).select("doc_id", "text")


def texts_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return chunk_dedup.drop_repeated_passages(documents(spark, tables_dir)).select("doc_id", "text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics, perplexity and verdict of every document."""
    return perplexity.assess(documents(spark, tables_dir))


def _fold(parts: int) -> Column:
    """The part of a fixed split that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents."""
    docs = documents(spark, tables_dir)
    network = language_id.fit(*language_id.language_sample(docs, _fold(4) != 2))
    return language_id.identify(docs, network).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, _fold(3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products, in steps of 1/1024, of every hundredth vector with all others."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")
    )
    return threshold_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def texts_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return suffix_dedup.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle text, cut between lines, with
    digests of the text and of the document rebuilt from it."""
    moved = fill_in_middle.transform(documents(spark, tables_dir), unit="line", seed=7, percent=100, spm_percent=50)
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the 5 % drawn by it."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return importance.resample(documents(spark, tables_dir), target, percent=5, least_words=20, seed=42)


# Phrases counted wherever they stand.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def named_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names, with the places of the most common phrases."""
    phrases = [
        license_scan.Rule(label, phrase.split()[0], phrase, always=True) for phrase, label in LICENSE_PHRASES.items()
    ]
    found = license_scan.scan(documents(spark, tables_dir), phrases + license_scan.standard_rules())
    base = F.filter("detections", lambda d: d["always"])

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    confidence = F.transform("detections", lambda d: d["confidence"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first"])).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(confidence), F.lit(0.0)).alias("score"),
    )
