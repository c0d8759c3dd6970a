"""Jobs over a folder of corpus tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.byte_pairs import decode_ids, encode_texts
from shopstream.llm.class_model import fit_classes, score_texts
from shopstream.llm.decontaminate import find_benchmark_hits
from shopstream.llm.labels import labelled_sample
from shopstream.llm.languages import fit_languages, label_languages, texts_per_language
from shopstream.llm.near_duplicates import near_duplicates
from shopstream.llm.pseudonyms import pseudonymise
from shopstream.llm.quality import fit_quality, score_quality
from shopstream.llm.quality_rules import cutoffs_of, judged, measured
from shopstream.llm.repeats import remove_repeats
from shopstream.llm.texts import read_table, remainder, stored
from shopstream.llm.toxicity import fit_passages, score_passages
from shopstream.llm.vector_codes import compress
from shopstream.llm.whitening import fit_whitening, identity_error, whiten


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind all pseudonyms: the session setting spark.shopstream.pseudonymKey.

    Without it, each run draws its own: equal values stay linked within the run only.
    """
    return spark.conf.get("spark.shopstream.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(documents, pseudonym_key(spark))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the certified quality rules keep, with the measures behind them.

    The cutoffs are certified on all labelled documents. Each text is measured
    once, and only its measures meet the labels.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measures = stored(measured(documents).drop("text"), "measures")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    cutoffs = cutoffs_of(measures.join(labels.where("label is not null"), "doc_id"))
    return judged(measures, cutoffs).drop("n_lines", "n_capitals")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: token counts, with digests of ids and bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, rank_file()).drop("text"), rank_file())
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain passages of which benchmark items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_hits(documents, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 3) == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_passages(documents, fit_passages(labelled_sample(documents, labels, "toxic")))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every document's language; a quarter of the labels is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = fit_languages(texts_per_language(documents.where(~held_out)))
    labelled = label_languages(documents.select("doc_id", "text"), model)
    return labelled.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_share").alias("score"),
        "language_mix",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the labels is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 4) == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(documents, fit_quality(labelled_sample(documents, labels, "quality")))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose two-word shingles are at least 80 % alike; the first of each group is kept."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), size=2, similarity=0.8)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words and more that an earlier document already has."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model; a seventh of them is held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 7) == 2
    model = fit_classes(documents.where(~held_out))
    scored = score_texts(documents, model)
    return scored.withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, one row per component.

    ``deviation`` is null where the exact number is too large for a long.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(embeddings)
    whitened = stored(whiten(embeddings, model), "whitened")
    explained = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    parts = whitened.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(whitened, len(model.values))).alias("identity_error"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding, with its error and that of all embeddings of its label."""
    coded, codebooks = compress(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"))
    coded = stored(coded, "coded")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    rows = coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
