"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. All but the last return the columns of ``docs``; other columns pass
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.byte_pairs import encode_texts
from shopstream.llm.decontaminate import cut_hits, find_benchmark_hits
from shopstream.llm.jobs import pseudonym_key, rank_file
from shopstream.llm.labels import labelled_sample
from shopstream.llm.near_duplicates import near_duplicates
from shopstream.llm.pseudonyms import pseudonymise
from shopstream.llm.texts import read_table, small_batches, stored
from shopstream.llm.toxicity import fit_passages, score_passages

#: Documents with at least this probability of being toxic go.
TOXIC = 0.7


def wrapped(docs: DataFrame) -> DataFrame:
    """doc_id, text and all columns but text in one, so that no name clashes with an operator's columns."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("whole_row"))


def unwrapped(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("whole_row")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = fit_passages(labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic"))
    return unwrapped(score_passages(wrapped(docs), model).where(F.col("toxicity") < TOXIC), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose five-word shingles are 80 % alike, the one with the smallest doc_id stays.

    Each row counts as a document, also where its doc_id is repeated or null; one
    without a doc_id stays only if its whole group has none. Texts without words
    all stay.
    """
    # The keys are stored with the rows, as they may differ when computed again.
    keyed = stored(wrapped(docs).withColumn("row_key", F.monotonically_increasing_id()), "keyed")
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = stored(groups.select(F.col("doc_id").alias("row_key"), "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    firsts = groups.join(keyed.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key"))
    copies = groups.join(firsts, "row_key", "left_anti").select("row_key")
    return unwrapped(keyed.join(copies, "row_key", "left_anti"), docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    # Stored in between, as a task that finds and cuts at once needs two Python processes.
    found = stored(find_benchmark_hits(wrapped(docs), read_table(spark, data_dir, "benchmark")), "benchmark-hits")
    return unwrapped(cut_hits(found), docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return unwrapped(pseudonymise(wrapped(docs), pseudonym_key(spark)), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids in place of their text."""
    return encode_texts(docs, rank_file()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
