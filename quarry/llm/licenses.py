"""License notices in texts, retrieved by MinHash over overlapping windows, in DataFrame operations.

Texts are read in windows of eight words that overlap by four, so each
five-word shingle lies in one window. A window has one MinHash per band. A
window that shares one of its four shingles with a notice collides with it in
some of 24 bands with probability 1 - (3/4)^24 = 0.999, with two shingles 1 - 6e-8.
The share of the notice's shingles in the text around the window then decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import word_array
from quarry.session import read_table

SHINGLE = 5
SHINGLES_PER_WINDOW = 4
BANDS = 24
PERCENT = 75

# Notices that texts and source files carry, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either"
                " version 3 of the License, or (at your option) any later version"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)


def _shingle(at: Column) -> Column:
    """Hash of five words from place ``at``; 0 if the text ends before."""
    last = F.get("words", at + (SHINGLE - 1))
    return F.when(last.isNull(), 0).otherwise(F.xxhash64(*(F.get("words", at + k) for k in range(SHINGLE - 1)), last))


def _banded(texts: DataFrame, step: int) -> DataFrame:
    """MinHash bands of the windows that start at every ``step``-th word: columns of ``texts``, position, band."""
    at = texts.where(F.size("words") >= SHINGLE).withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE, F.lit(step))))
    parts = [f"s{k}" for k in range(SHINGLES_PER_WINDOW)]
    at = at.select("*", *(_shingle(F.col("position") + k).alias(s) for k, s in enumerate(parts)))
    at = at.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
    return at.withColumn("band", F.least(*(F.when(F.col(s) != 0, F.xxhash64("k", s)) for s in parts))).drop("k", *parts)


def _shingles(words: str | Column) -> Column:
    """Distinct five-word shingles of an array of words, as hashes."""
    words = F.col(words) if isinstance(words, str) else words
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (SHINGLE - 1))),
                                        lambda k: F.xxhash64(F.slice(words, k, SHINGLE))))


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """License notices as rows (license, text)."""
    return spark.createDataFrame(list(notices), "license string, text string")


def license_notices(docs: DataFrame, notices: DataFrame, percent: int = PERCENT) -> DataFrame:
    """License notices in documents: one row (doc_id, license, containment, first_word) per document and license.

    A text has a notice if one place of it, twice as long as the notice at
    most, holds ``percent`` % or more of the notice's five-word shingles;
    containment is the largest such share, first_word the first window (counted
    in words) that led to it. Case, punctuation and white space don't count.
    Notices of fewer than five words, null texts and rows without doc_id are
    left out. ``notices`` is a table of templates, small by its nature: it is
    broadcast, and refused beyond 10,000 rows.
    """
    if notices.limit(10_001).count() > 10_000:
        raise ValueError("more than 10,000 license notices")
    known = notices.select("license", F.filter(word_array(F.col("text")), lambda w: w != "").alias("words"))
    known = _banded(known, 1).select("band", "license", F.size("words").alias("n"), _shingles("words").alias("shingles")).distinct()
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", word_array(F.col("text")).alias("words"))
    first = F.greatest(F.lit(0), F.col("position") - F.col("n"))
    around = F.slice("words", first + 1, F.col("position") - first + F.col("n") + SHINGLE + SHINGLES_PER_WINDOW)
    # The bands of a window lead to the same place of the text: it is cut out at once and compared once.
    places = _banded(texts, SHINGLES_PER_WINDOW).join(F.broadcast(known), "band").select(
        "doc_id", "license", "position", "shingles", around.alias("around"))
    places = places.groupBy(*places.columns).agg(F.count("*").alias("bands"))
    # Reading the count keeps the comparison behind the grouping; before it, Spark would compare at every band.
    share = F.size(F.array_intersect("shingles", _shingles("around"))) / F.size("shingles")
    hits = places.select("doc_id", "license", "position", F.when(F.col("bands") > 0, share).alias("containment"))
    return hits.where(F.col("containment") * 100 >= percent).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.min("position").alias("first_word"))


def documents_with_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, root, "documents", ["doc_id", "text"]), notice_table(spark))
