"""Pairs of catalogue entries whose titles share most of their words.

An exact set-similarity join.  Titles with the same words are taken as one set.  A set's words
are put in order, rarest first; if two sets are similar enough, the first word they share is
among the first few words of both.  So only those are posted in the index, by word and by
the size a partner may have, and the most common words are looked up by hardly any set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources import sinks

#: Two titles are similar if they share at least three quarters of all words in either.
SHARED, OF_ALL = 3, 4


def title_words(title: str) -> Column:
    """The distinct words of a title: runs of letters, marks and digits, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(title, F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1)), F.lower))


def word_sets(movies: DataFrame) -> DataFrame:
    """(words, movie_id, title) of every movie with a word in its title; ``words`` is sorted."""
    return movies.select(F.array_sort(title_words("title")).alias("words"), "movie_id", "title").where(F.size("words") > 0)


def similar_sets(sets: DataFrame) -> DataFrame:
    """(words, other_words, similarity) of all different sets that are similar; each pair once.

    ``sets`` has one column, ``words``, and no set twice.  It is read three times.
    """
    found = F.explode("words").alias("word")
    known = sets.select("words", found)
    frequency = known.groupBy("word").agg(F.count("*").alias("n"))
    ranked = (known.join(frequency, "word").groupBy("words")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "word"))), lambda w: w["word"]).alias("rarest")))
    size = F.size("rarest")
    least = F.ceil(size * SHARED / OF_ALL).cast("int")
    posted = ranked.select("words", "rarest", size.alias("size"), least.alias("least"),
                           F.explode(F.slice("rarest", F.lit(1), size - least + 1)).alias("word"))
    # The larger set of a pair, or the first of two equally large ones, looks for the other.
    larger = posted.withColumn("other_size", F.explode(F.sequence("least", "size")))
    smaller = posted.select(F.col("words").alias("other_words"), F.col("rarest").alias("other_rarest"),
                            F.col("size").alias("other_size"), "word")
    common = F.array_intersect("rarest", "other_rarest")
    pairs = (larger.join(smaller, ["word", "other_size"])
             .where((F.col("other_size") < F.col("size")) | (F.col("words") < F.col("other_words")))
             .withColumn("common", common).where(F.col("common")[0] == F.col("word"))  # found by other words too
             .withColumn("shared", F.size("common")).withColumn("all", F.col("size") + F.col("other_size") - F.col("shared")))
    return pairs.where(F.col("shared") * OF_ALL >= F.col("all") * SHARED).select(
        "words", "other_words", (F.col("shared") / F.col("all")).alias("similarity"))


def similar_titles(movies: DataFrame, out: str) -> DataFrame:
    """Every pair of movies with similar titles, the lower id first; intermediate tables go to ``out``."""
    spark = movies.sparkSession
    titled = sinks.persist_table(spark, word_sets(movies), f"{out}/titles")
    sets = sinks.persist_table(spark, titled.groupBy("words").agg(F.count("*").alias("n")), f"{out}/sets")
    same = sets.where("n > 1").select("words", F.col("words").alias("other_words"), F.lit(1.0).alias("similarity"))
    pairs = similar_sets(sets.select("words")).unionByName(same)
    other = titled.select(F.col("words").alias("other_words"), F.col("movie_id").alias("other_id"), F.col("title").alias("other_title"))
    met = pairs.join(titled, "words").join(other, "other_words").where(
        (F.col("words") != F.col("other_words")) | (F.col("movie_id") < F.col("other_id")))
    first = F.col("movie_id") < F.col("other_id")
    return met.select(F.least("movie_id", "other_id").alias("movie_id"), F.greatest("movie_id", "other_id").alias("similar_id"),
                      F.when(first, F.col("title")).otherwise(F.col("other_title")).alias("title"),
                      F.when(first, F.col("other_title")).otherwise(F.col("title")).alias("similar_title"), "similarity")
