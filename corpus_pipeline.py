"""Cleaning of a text corpus for language-model training, from documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.decontaminate import drop_contaminated
from reelrank.llm.language_id import UNDETERMINED, default_vocabulary, fit_language_model, identify_language
from reelrank.llm.packing import default_ranks, pack_documents, read_ranks
from reelrank.llm.queries import surrogate_key
from reelrank.llm.simhash import near_duplicates
from reelrank.llm.storage import stored
from reelrank.llm.surrogates import replace_private
from reelrank.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language: null texts and those without a letter."""
    model = fit_language_model(docs, default_vocabulary())
    return identify_language(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, by ``doc_id``, of each group of near-duplicates.

    A repeated row counts once.  Documents without an id belong to no group and stay.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    first = near_duplicates(known).where("doc_id = component_id").select("doc_id").distinct()
    kept = known.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.union(docs.where(F.col("doc_id").isNull()))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark")).select(*docs.columns)


def hide_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates; ``n_chars`` follows the new text."""
    hidden = replace_private(docs, surrogate_key(spark))
    return hidden.withColumn("n_chars", F.when(F.col("n_private") > 0, F.length("text").cast("long"))
                             .otherwise(F.col("n_chars"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences: the place of each piece."""
    places, _ = pack_documents(docs, read_ranks(default_ranks()))
    return places.drop("row")


STAGES = [
    ("language ID", keep_identified),
    ("SimHash near-dedup", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("PII", hide_private),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), stage.__name__)
    return docs
