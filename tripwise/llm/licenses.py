"""Licence notices in documents, found by where their rare words stand.

Known notices are indexed by word and position. The words that the fewest documents hold
are looked up in every text. Hits that agree on where the notice would begin vote for it,
and it counts once its key phrase stands there too. Some phrases name a licence by
themselves and are always labelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, words of the notice, and the phrase in it that must be there.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-4.0", "creative commons attribution 4 0 international license", "attribution 4 0 international"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]
RARE_WORDS = 3         # looked up per notice
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD), F.lit(0))


def _postings(spark: SparkSession) -> DataFrame:
    """One row per word of every notice: notice, label, at, word, key (whether it is in the key phrase)."""
    rows = []
    for k, (label, notice, phrase) in enumerate(NOTICES):
        start = len(notice[:f" {notice} ".index(f" {phrase} ")].split())
        inside = range(start, start + len(phrase.split()))
        rows += [F.struct(F.lit(k).alias("notice"), F.lit(label).alias("label"), F.lit(i).alias("at"), F.lit(w).alias("word"),
                          F.lit(i in inside).alias("key")) for i, w in enumerate(notice.split())]
    return spark.range(1).select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def notices(texts: DataFrame) -> DataFrame:
    """Notices in ``texts`` (text_key, words): text_key, found (labels) and share (of rare words that agree)."""
    postings = _postings(texts.sparkSession)
    holders = (texts.select(F.explode(F.array_distinct("words")).alias("word"))
               .join(F.broadcast(postings.select("word").distinct()), "word").groupBy("word").count())
    by_notice = Window.partitionBy("notice")
    index = (postings.join(F.broadcast(holders), "word", "left")
             .withColumn("rare", F.row_number().over(by_notice.orderBy(F.coalesce("count", F.lit(0)), "at")) <= RARE_WORDS)
             .where("rare or key")
             .withColumns({"rares": F.sum(F.col("rare").cast("int")).over(by_notice), "keys": F.sum(F.col("key").cast("int")).over(by_notice)}))
    hits = (texts.select("text_key", F.posexplode("words").alias("pos", "word")).join(F.broadcast(index), "word")
            .select("text_key", "notice", "label", "rares", "keys", (F.col("pos") - F.col("at")).alias("begin"), "at", "rare", "key").distinct())
    return (hits.groupBy("text_key", "notice", "label", "rares", "keys", "begin")
            .agg(F.sum(F.col("rare").cast("int")).alias("votes"), F.sum(F.col("key").cast("int")).alias("held"))
            .where("held = keys and 2 * votes >= rares")
            .groupBy("text_key").agg(F.collect_set("label").alias("found"), F.max(F.expr("votes / rares")).alias("share")))


def license_labels(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score.

    ``n_base`` counts all places of the phrases in ``PHRASES``, first and last word are the
    smallest and largest of them. ``labels`` adds the notices found. The score is the
    share of a notice's rare words that are in place, at least 0.5 with a phrase, else 0.
    Null and empty texts have no words; equal texts get equal results.
    """
    read = docs.select("doc_id", F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_key"), words(F.col("text")).alias("words"))
    at = lambda i, phrase: [F.get(F.col("words"), i + k) == w for k, w in enumerate(phrase.split())]

    def starts(phrase: str) -> Column:
        every = lambda i: at(i, phrase)[0] & at(i, phrase)[1] & at(i, phrase)[-1]
        places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), every)
        # Few texts hold the phrase's last word; only those are searched.
        return F.when(F.array_contains("words", phrase.split()[-1]) & F.array_contains("words", phrase.split()[0]), places) \
            .otherwise(F.array().cast("array<int>"))

    found = {label: starts(phrase) for phrase, label in PHRASES.items()}
    based = (read.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), *[c.alias(f"at_{k}") for k, c in enumerate(found.values())])
             .withColumn("places", F.concat(*[f"at_{k}" for k in range(len(found))]))
             .withColumn("base", F.array_compact(F.array(*[F.when(F.size(f"at_{k}") > 0, label) for k, label in enumerate(found)]))))
    return (based.join(notices(read), "text_key", "left")
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
                    F.array_join(F.array_sort("base"), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
                    F.greatest(F.coalesce("share", F.lit(0.0)), F.when(F.size("base") > 0, 0.5).otherwise(0.0)).cast("double").alias("score")))
