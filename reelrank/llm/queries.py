"""The corpus operators applied to whole stored tables, with production settings.

Each query takes ``(spark, data_dir)``; ``data_dir`` has one Parquet table per name.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.chat_format import digest_conversations, format_conversations
from reelrank.llm.context_tree import score_documents
from reelrank.llm.decontaminate import find_contamination
from reelrank.llm.language_id import default_vocabulary, fit_language_model, identify_language
from reelrank.llm.license_scan import scan_licenses
from reelrank.llm.packing import default_ranks, pack_documents, read_ranks
from reelrank.llm.permutation_index import nearest_vectors
from reelrank.llm.repeats import collapse_repeats
from reelrank.llm.simhash import near_duplicates
from reelrank.llm.sketches import likeness, sketch_texts
from reelrank.llm.surrogates import replace_private
from reelrank.llm.url_filter import Rule, judge_urls
from reelrank.llm.whitening import fit_whitening, whiten
from reelrank.sources.tables import read_table

URL_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
#: Session setting with the key for surrogates; without it every run draws its own.
SURROGATE_KEY = "spark.reelrank.surrogateKey"


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds - 1`` for each document."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = fit_language_model(docs.where(~held_out), default_vocabulary())
    return identify_language(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and detected licences of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items, and where."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    places, _ = pack_documents(read_table(spark, data_dir, "documents"), read_ranks(default_ranks()))
    return places.drop("row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, fold("doc_id", 10) != 0)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def documents_without_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_private(docs, surrogate_key(spark))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, read back from the formatted text."""
    return digest_conversations(format_conversations(turns))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """Every ``vector`` of whole numbers, by ``vec_id``, on the 16 leading components of all of them."""
    white = whiten(vectors, fit_whitening(vectors, count=16))
    return (white.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")))
            .select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained",
                    "identity_error"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """For every document its longest run, and checksums of all its runs and of its text without them.

    Of equally long runs the first counts, then that of the smallest period.
    """
    found = collapse_repeats(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, F.concat(r.period, F.lit("\n"))))
    rows = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("run"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return rows.select("doc_id", "n_runs", (-F.col("run.start")).alias("start"), "run.length", (-F.col("run.period")).alias("period"),
                       F.expr("run.length * 1000 div -run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def version_likeness(docs: DataFrame) -> DataFrame:
    """How much of each ``text`` its ``edited`` version and its ``next`` document share with it, from sketches."""
    rows = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"), "text", "edited", "next")
    found = sketch_texts(rows, {"text": "sketch", "edited": "edited_sketch", "next": "next_sketch"},
                         ["doc_id", "n_chars", "edited_sha256"])

    def printed(sketch: str) -> Column:
        return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
    return found.select("doc_id", "n_chars", "edited_sha256", printed("sketch").alias("fingerprint"),
                        printed("edited_sketch").alias("edited_fingerprint"),
                        likeness("sketch", "edited_sketch").alias("near_edited"), likeness("sketch", "next_sketch").alias("near_next"))
