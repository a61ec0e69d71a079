"""Find license notices in texts by diagonal voting.

Templates and texts are cut into rolling k-grams of words. A Spark join finds
where a text has a template's k-gram; text position minus template position
is the diagonal on which the notice lies, and each common k-gram is a vote for
it. A diagonal with all votes is a verbatim copy. Where words were added or
left out, the votes of one notice lie on neighbouring diagonals, and a changed
word takes the votes of all k-grams that hold it. So neighbouring diagonals are
merged into a span, few votes make it a candidate, and it counts if enough of its
words align with those of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.alignment import in_common
from clickflow.llm.bits import BitFilter
from clickflow.llm.words import ALPHANUMERIC, find_words, hash_words, hashes_of, lists_by_text, rolling, rolling_in_texts, slices
from clickflow.sources.workspace import stored

#: Phrases whose verbatim places are counted, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further notices: names of licenses, and the paragraphs that grant their rights.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
    "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
    "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit",
    "apache license": "apache",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain "
    "a copy of the license at": "apache",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "lesser general public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation either version 3 of the license or at your option any later version": "gpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
    "documentation and or other materials provided with the distribution": "bsd",
}

#: Words of a k-gram; a shorter template is one k-gram of its own length.
GRAM = 3
#: Merged diagonals lie at most so many words apart.
SLACK = 3
#: A span is a candidate with this share of the template's k-grams, and counts with
#: this share of its words.
CANDIDATE, COVERAGE = 0.25, 0.8
#: Words around k-grams that stand close together are kept to be aligned: those up
#: to NEAR words from one that has another within NEAR words.
NEAR = 12

GRAMS = "struct<n_words: bigint, grams: array<struct<at: bigint, gram: bigint>>, words: array<struct<at: bigint, word: bigint>>>"


def _template_grams(templates: list[str]) -> list[tuple[int, int, int, int]]:
    """Template number, number of its k-grams, place and hash of each k-gram."""
    out = []
    for i, template in enumerate(templates):
        hashes = hashes_of(template, ALPHANUMERIC)
        grams = rolling(hashes, tuple(range(min(GRAM, len(hashes))))).view(np.int64)
        out += [(i, len(grams), at, int(g)) for at, g in enumerate(grams)]
    return out


def _grams(text: Column, lengths: list[int], keep) -> Column:
    """Number of words of each text, its k-grams that ``keep`` may hold, and the
    words around those that stand close together."""

    def lists(at: np.ndarray, values: np.ndarray, name: str, words) -> pa.Array:
        of_text = np.searchsorted(words.bounds, at, side="right") - 1
        own = pa.StructArray.from_arrays([pa.array(at - words.bounds[of_text]), pa.array(values)], ["at", name])
        return lists_by_text(own, of_text, len(words.bounds) - 1)

    @F.arrow_udf(GRAMS)
    def grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for part in slices(texts):
                words = find_words(part, ALPHANUMERIC)
                hashes = hash_words(part, words)
                found = []
                for k in lengths:
                    values, at = rolling_in_texts(hashes, words, tuple(range(k)))
                    kept = keep.value.find(values)
                    found.append(np.stack([at[kept], values[kept].view(np.int64)]))
                at, values = np.concatenate(found, axis=1)
                order = np.argsort(at, kind="stable")
                at, values = at[order], values[order]
                places = np.unique(at)
                close = np.diff(places) <= NEAR
                places = places[np.append(close, False) | np.append(False, close)[: len(places)]] if len(places) > 1 else places[:0]
                edges = np.zeros(len(hashes) + 1, dtype=np.int32)
                np.add.at(edges, np.maximum(places - NEAR, 0), 1)
                np.add.at(edges, np.minimum(places + NEAR + GRAM, len(hashes)), -1)
                near = np.flatnonzero(np.cumsum(edges[:-1]))
                counts = pa.array(np.diff(words.bounds).astype(np.int64))
                columns = [counts, lists(at, values, "gram", words), lists(near, hashes[near].view(np.int64), "word", words)]
                parts.append(pa.StructArray.from_arrays(columns, ["n_words", "grams", "words"]))
            yield pa.concat_arrays(parts)

    return grams.asNondeterministic()(text)  # so that Spark runs it once a row


def _aligned(templates: list[str]):
    """For each span (template, first and last diagonal) the share of the template's
    words that align with the text's."""
    known = [hashes_of(t, ALPHANUMERIC).view(np.int64).tolist() for t in templates]

    @F.arrow_udf("array<double>")
    def shares(words: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for own, found in zip(words, spans):
            at, values = (own.values.field(i).to_numpy() for i in (0, 1))
            each = []
            for span in found.as_py():
                template = known[span["template"]]
                a, b = np.searchsorted(at, [span["start"] - SLACK, span["end"] + len(template) + SLACK])
                each.append(float(in_common(template, values[a:b].tolist()).mean()))
            out.append(each)
        return pa.array(out, pa.list_(pa.float64()))

    return shares


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices of each row of ``docs``: ``doc_id``; ``n_words``, its runs
    of letters and digits; ``n_base``, the places where one of the ``phrases``
    stands verbatim; ``first_word`` and ``last_word``, the first and the last such
    place (words count from 0; null without any); ``base_labels``, the labels
    of these phrases; ``labels``, these and the labels of ``notices`` found
    (both distinct, sorted and joined by commas); and ``score``, the share of
    words found of the template that is covered best.

    Phrases and notices are lower-case words between single spaces. A null
    text counts as empty: no words, no labels, score 0.
    """
    spark = docs.sparkSession
    templates = [*phrases, *notices]
    labels = [*phrases.values(), *notices.values()]
    grams = _template_grams(templates)
    known = spark.createDataFrame(grams, "template int, n_grams int, template_at long, gram long")
    names = spark.createDataFrame([(i, s, i < len(phrases)) for i, s in enumerate(labels)], "template int, label string, base boolean")
    lengths = sorted({min(GRAM, len(t.split())) for t in templates})
    keep = spark.sparkContext.broadcast(BitFilter.of(known.select("gram")))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), _grams(F.col(text_col), lengths, keep).alias("own"))
    rows = stored(rows.select("row", "doc_id", "own.*"), "license-grams")

    votes = rows.select("row", F.explode("grams").alias("g")).select("row", "g.*").join(F.broadcast(known), "gram")
    votes = votes.withColumn("diagonal", F.col("at") - F.col("template_at"))
    lines = votes.groupBy("row", "template", "n_grams", "diagonal").agg(F.collect_set("template_at").alias("places"))
    whole = F.size("places") == F.col("n_grams")
    verbatim = lines.where(whole).select("row", "template", F.col("diagonal").alias("start"), F.lit(1.0).alias("share"), F.lit(True).alias("verbatim"))

    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(order) > SLACK).cast("int")
    parts = lines.where(~whole).withColumn("span", F.sum(F.coalesce(apart, F.lit(0))).over(order))
    parts = parts.groupBy("row", "template", "n_grams", "span").agg(
        F.min("diagonal").alias("start"), F.max("diagonal").alias("end"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n")
    )
    spans = parts.where(F.col("n") >= CANDIDATE * F.col("n_grams")).groupBy("row").agg(F.collect_list(F.struct("template", "start", "end")).alias("spans"))
    spans = rows.select("row", "words").join(spans, "row").select("row", "spans", _aligned(templates)("words", "spans").alias("shares"))
    spans = spans.select("row", F.explode(F.arrays_zip("spans", "shares")).alias("s"))
    aligned = spans.select("row", "s.spans.template", "s.spans.start", F.col("s.shares").alias("share"), F.lit(False).alias("verbatim"))

    found = verbatim.union(aligned).join(F.broadcast(names), "template")
    base = F.col("base") & F.col("verbatim")
    joined = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    found = found.groupBy("row").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.when(base | ~F.col("base") & (F.col("share") >= COVERAGE), F.col("label"))).alias("labels"),
        F.max("share").alias("score"),
    )
    found = rows.drop("grams", "words").join(found, "row", "left").drop("row")
    return found.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def license_scan(spark, tables: str) -> DataFrame:
    """License notices in the documents table."""
    return license_notices(spark.read.parquet(f"{tables}/documents.parquet"))
