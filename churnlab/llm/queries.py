"""The corpus jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from churnlab.llm import (
    byte_bpe, centroid_clustering, exact_dedup, line_dedup, packing, personal_data, quality_classifier, repetition_rules,
    shingle_join, source_mixing, toxicity, whitening,
)
from churnlab.llm.common import materialize, read_documents, read_embeddings, read_labels


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of lines that appeared before."""
    docs = read_documents(spark, tables_dir)
    return line_dedup.remove_repeated_lines(docs.select("doc_id", "text"))


def exact_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all that have its text."""
    return exact_dedup.exact_duplicates(read_documents(spark, tables_dir))


def byte_token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that
    they decode to.  The folder of vocabularies defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rank_file = byte_bpe.read_rank_file(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_texts(read_documents(spark, tables_dir), rank_file, and_decode=True).select(
        "doc_id", "n_tokens",
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of the documents' pieces in training sequences of 4096 tokens.
    The folder of vocabularies defaults to ``TOKENIZER_DIR``."""
    tokenizer = packing.read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.token_pieces(docs, tokenizer)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return pack_documents(read_documents(spark, tables_dir))


def repetition_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions in every document, and whether it
    passes the rules on them."""
    return repetition_rules.repetition_verdicts(read_documents(spark, tables_dir))

#: A document counts as having a label from this probability on.
LABEL_THRESHOLD = 0.3


def _fold(n: int) -> Column:
    """A document's fold: the checksum of its identifier as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def _toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel | None:
    """The model fitted on labelled documents; one fold of four (remainder 2) is
    held out."""
    labels = read_labels(spark, tables_dir).filter(_fold(4) != 2).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return toxicity.fit_toxicity(toxicity.training_sample(docs, labels))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, and its toxic passages."""
    docs = read_documents(spark, tables_dir)
    return toxicity.score_toxicity(docs, _toxicity_model(spark, docs, tables_dir)).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= LABEL_THRESHOLD).cast("int").alias("predicted"), "passages")


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without those that are toxic."""
    return toxicity.drop_toxic(docs, _toxicity_model(spark, docs, tables_dir), LABEL_THRESHOLD)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being of good quality.  One fold of five
    (remainder 0) is held out of the fit."""
    held_out = _fold(5) == 0
    statistics = materialize(quality_classifier.text_statistics(read_documents(spark, tables_dir)))
    labels = read_labels(spark, tables_dir).filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    rules = quality_classifier.fit_rules(materialize(statistics.join(labels, "doc_id")))
    return statistics.select("doc_id", held_out.alias("held_out"), rules.probability().alias("score")).withColumn(
        "predicted", (F.col("score") >= LABEL_THRESHOLD).cast("int"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: what the patterns find, counted and as
    a digest, and all spans."""
    docs = read_documents(spark, tables_dir)
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of texts that its near duplicates connect."""
    return shingle_join.near_duplicate_components(read_documents(spark, tables_dir))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes of every document, and its source's share."""
    mix = source_mixing.mix_sources(read_documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along each of the main components, scaled to variance 1.
    ``deviation`` is null where the exact number doesn't fit 64 bits."""
    steps = whitening.usable_vectors(read_embeddings(spark, tables_dir))
    fitted = whitening.fit_whitening(steps)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = whitening.identity_error(steps, fitted)
    explained = F.array(*(F.lit(float(share)) for share in fitted.explained)).cast("array<double>")
    return whitening.whiten(steps, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster, with its distance and the cluster's figures."""
    return centroid_clustering.with_inertia(*centroid_clustering.cluster_vectors(read_embeddings(spark, tables_dir)))
