"""Turn raw documents into packed training sequences, one written stage after another.

Each stage takes (spark, documents, folder of the input tables) and works on everything that the
stage before it kept. All but the last return the columns of documents. Within a stage, rows go by
a hash of their doc_id and text, so a document needs no doc_id, and several may share one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.decontamination import contaminated_documents
from fathom.llm.jaccard_join import similar_documents
from fathom.llm.language_id import CONFIDENCE, UNKNOWN, identify_languages, learn_languages
from fathom.llm.packing import pack_documents
from fathom.llm.substring_dedup import remove_repeated
from fathom.sources.store import shared_dir
from fathom.sources.tables import read_table

#: The whole row of a document, carried under a name that no column of it can clash with.
ROW = "_row"
#: Near copies have this many percent of their runs of NEAR_WORDS words in common.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def by_row(docs: DataFrame) -> DataFrame:
    """The whole row of each document, its text, and a doc_id that only exact repeats of the row share."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", F.struct("*").alias(ROW))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents whose language can't be told. If no document has a language to learn from, all stay."""
    model = learn_languages(docs)
    if model is None:
        return docs
    found = identify_languages(docs.select(F.struct("*").alias(ROW), "text"), model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= CONFIDENCE)).select(f"{ROW}.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id, once.

    A near copy left here would lose the text it shares when repeated passages are cut, and so would its original.
    """
    rows = by_row(docs)
    groups = similar_documents(rows, shingle=NEAR_WORDS, similarity=NEAR_PERCENT).select("doc_id", "component_id")
    named = groups.join(rows.select("doc_id", F.col(f"{ROW}.doc_id").alias("own")), "doc_id")
    kept = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("own").alias("unnamed"), "own", "doc_id")).alias("first")).select("first.doc_id")
    return rows.select("doc_id", ROW).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(f"{ROW}.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; drop a text of which nothing is left."""
    # The text travels once, beside the other columns.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias(ROW)
    left = remove_repeated(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", others), carry=ROW, whole_as_is=True)
    values = {c: F.col("text") if c == "text" else F.col(ROW)[c] for c in docs.columns}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(f"{ROW}.n_chars")).cast(dict(docs.dtypes)["n_chars"])
    return left.where("n_removed = 0 or n_removed < n_words").select(*(v.alias(c) for c, v in values.items()))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    rows = by_row(docs)
    leaks = contaminated_documents(rows, read_table(spark, folder, "benchmark"))
    return rows.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(f"{ROW}.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    base = f"{shared_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
