"""Find licence notices in texts, with DataFrame functions only.

Texts and templates become words (lower case, letters and digits), and every run of five
words is a window.  Windows overlap, one starting at each word.  MinHash values of a
window's words are joined into bands, and a text window that shares a band with a
template window retrieves that template.  Equal windows share every band, and windows
with word similarity s share one with probability 1 - (1 - s^ROWS)^BANDS.  A retrieved
template is reported if at least the given share of its own five-word shingles stands in
one place of the text, compared word by word, and with them the name and version of the
licence.  Where places overlap only the best match counts.

The templates are cut into blocks of bounded size.  The bands of a block are constants
that windows are tested with where they arise, so only windows that retrieve something
go on.  Null and empty texts hold no notice.  A template of fewer than five words is one
shingle of its own length, compared with the text's windows of that length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 2
ROWS = 2
CONTAINMENT = 0.8
BLOCK_WORDS = 20_000  # words of templates searched for at a time

# Usual notices by SPDX identifier: the short statements and the opening or header text
# of the licences themselves, with the words that tell a licence from its relatives.
TEMPLATES = (
    ("MIT", "Released under the MIT License.", ("MIT License",)),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files (the \"Software\"), to deal in the Software without restriction,", ()),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("Apache License, Version 2.0",)),
    ("Apache-2.0", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
     ("apache.org/licenses", "LICENSE-2.0")),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ("BY-NC 4.0",)),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ("Attribution 4.0",)),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     ("Attribution-ShareAlike 4.0",)),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"
                     " provided that the following conditions are met:", ()),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
     ("Mozilla Public License", "v. 2.0")),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved.", ()),
    *((license, text.format(name=name, version=version), (f"GNU {name} License", f"version {version}"))
      for license, name, version in (
          ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"),
          ("LGPL-2.0", "Library General Public", "2"), ("LGPL-2.1", "Lesser General Public", "2.1"),
          ("LGPL-3.0", "Lesser General Public", "3"), ("AGPL-3.0", "Affero General Public", "3"))
      for text in (
          "This work is licensed under the GNU {name} License, version {version}.",
          "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
          " License as published by the Free Software Foundation, either version {version} of the License,")),
)


def default_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license string, text string, names array<string>")


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _windows(texts: DataFrame, lengths: list[int], *columns: str, wanted: list[int] | None = None) -> DataFrame:
    """``(at, length, shingle, band)``: every window of ``words`` of the given lengths with
    the word it starts at, once per band; only those with a ``wanted`` band if given."""
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(SHINGLE)]
    window = [F.col(f"window.w{i}") for i in range(SHINGLE)]
    least = [F.least(*[F.xxhash64(word, F.lit(seed)) for word in window]) for seed in range(BANDS * ROWS)]
    hashes = [(SHINGLE, F.xxhash64(F.lit(band), *least[band * ROWS:(band + 1) * ROWS])) for band in range(BANDS)]
    hashes += [(length, F.xxhash64(F.lit(-length), *window[:length])) for length in range(1, SHINGLE)]
    hashes = [(length, value) for length, value in hashes if length in lengths]
    bands = [F.when(window[length - 1].isNotNull(), value).alias(f"band{i}") for i, (length, value) in enumerate(hashes)]
    # The outer form: for the plain one Spark adds a filter that splits each text twice.
    rows = (texts.select(*columns, F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "window"))
                 .select(*columns, "at", "window", *bands))
    if wanted is not None:
        rows = rows.filter(reduce(lambda a, b: a | b, [F.col(f"band{i}").isin(wanted) for i in range(len(bands))]))
    each = [F.struct(F.lit(length).alias("length"), F.concat_ws(" ", *window[:length]).alias("shingle"),
                     F.col(f"band{i}").alias("band")) for i, (length, _) in enumerate(hashes)]
    return (rows.select(*columns, "at", F.explode(F.array(*each)).alias("found"))
                .select(*columns, "at", "found.*").filter("band IS NOT NULL"))


def scan_licenses(documents: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, license, containment, first_word)``: each licence found in a document,
    with its best match and the first word (from 0) of that.

    ``templates`` are ``(license, text)`` and, if wanted, ``names``: up to five words each
    that a match must hold."""
    names = F.col("names") if "names" in templates.columns else F.lit(None)
    names = F.coalesce(names.cast("array<string>"), F.array().cast("array<string>"))
    known = templates.select("license", F.xxhash64("license", "text").alias("template"), _words("text").alias("words"),
                             F.transform(names, lambda name: F.array_join(_words(name), " ")).alias("names"))
    total = known.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // BLOCK_WORDS))
    texts = documents.select("doc_id", _words("text").alias("words"))
    found = [_scan(texts, known.filter(F.pmod("template", F.lit(blocks)) == number)) for number in range(blocks)]
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("place")))
    return (_best_places(reduce(DataFrame.unionByName, found).filter(F.col("containment") >= containment))
            .groupBy("doc_id", "license").agg(best.alias("best"))
            .select("doc_id", "license", "best.containment", (-F.col("best.place")).alias("first_word")))


def _best_places(places: DataFrame) -> DataFrame:
    """The places that no better match overlaps: one with a higher share of its template,
    or of a longer template."""
    rank = F.struct("containment", "size")
    word = F.explode(F.sequence("first_word", "last_word")).alias("word")
    beaten = F.max(rank).over(Window.partitionBy("doc_id", "word")) > rank
    return (places.select("*", word).withColumn("beaten", beaten)
                  .groupBy("doc_id", "license", "containment", "size", "first_word", "last_word")
                  .agg(F.max("beaten").alias("beaten")).filter(~F.col("beaten")))


def _scan(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``(doc_id, license, containment, size, first_word, last_word)`` per template of one
    block and place in a text that holds the template's names.

    Shingles belong to one place if they stand about as far apart as in the template: the
    start of the template that each implies differs by at most half its length.
    """
    own = F.least(F.size("words"), F.lit(SHINGLE)).alias("own")
    shingles = (_windows(known.select("*", own), list(range(1, SHINGLE + 1)), "license", "template", "names", "own")
                .filter(F.col("length") == F.col("own")))
    sizes = shingles.groupBy("template").agg(F.size(F.collect_set("shingle")).alias("size"))
    padded = F.concat(F.lit(" "), "shingle", F.lit(" "))
    held = F.filter("names", lambda name: padded.contains(F.concat(F.lit(" "), name, F.lit(" "))))
    bands = shingles.join(sizes, "template").select(
        "license", "template", F.size(F.array_distinct("names")).alias("names"), held.alias("held"), "size",
        F.col("at").alias("offset"), "length", "shingle", "band").distinct()
    rows = bands.collect()
    if not rows:
        return texts.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"),
                            *[F.lit(0).alias(name) for name in ("size", "first_word", "last_word")]).limit(0)
    wanted, lengths = list({row["band"] for row in rows}), sorted({row["length"] for row in rows})
    small = F.broadcast(texts.sparkSession.createDataFrame(rows, bands.schema))
    met = _windows(texts, lengths, "doc_id", wanted=wanted).join(small, ["length", "band", "shingle"])
    # Places overlap by half, so that starts which differ by that much share one.
    half = F.ceil(F.col("size") / 2)
    cell = F.floor((F.col("at") - F.col("offset")) / half)
    return (met.withColumn("place", F.explode(F.array(cell - 1, cell))).groupBy("doc_id", "license", "template", "place")
               .agg((F.size(F.collect_set("shingle")) / F.first("size")).alias("containment"), F.first("size").alias("size"),
                    F.min("at").alias("first_word"), F.max(F.col("at") + F.col("length") - 1).alias("last_word"),
                    (F.size(F.array_distinct(F.flatten(F.collect_set("held")))) == F.first("names")).alias("named"))
               .filter("named").drop("template", "place", "named"))


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"), default_templates(spark))
