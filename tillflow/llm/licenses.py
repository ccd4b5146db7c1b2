"""Licence notices inside documents, by MinHash bands over text windows.

A notice is short and its document long, so documents are read in overlapping
windows: for notices of S/2 to S word shingles, windows of 2S shingles that
begin every S, one of which holds the whole notice. Each of the window's MinHash
minima is a band; there are enough bands for at least one of them to agree with
the notice's, up to a stated chance. Notices retrieved that way are verified by
exact shingle containment in the document.

A band can only agree in a window that holds the shingle with the notice's own
minimum. So bands are computed for the windows around these few shingles only,
which loses nothing.

Everything is built from Spark's own functions. Words are runs of letters and
digits, A-Z as a-z.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillflow.config import written


# Chance that no band of a window agrees with a notice it holds.
MISS = 1e-4

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"


def _gnu(name: str, version: str) -> str:
    return (f"under the terms of the GNU {name} General Public License as published by the Free Software Foundation, either "
            f"version {version} of the License, or (at your option) any later version")


# Notices by SPDX identifier, in the words in which projects state them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License, or (at your option) any later version"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", _BSD_NAMES),
    ("BSD-3-Clause", f"{_BSD} 3. {_BSD_NAMES} {_BSD_END}"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_END}"),
    ("AGPL-3.0", _gnu("Affero", "3")),
    ("LGPL-3.0", _gnu("Lesser", "3")),
    ("LGPL-2.1", _gnu("Lesser", "2.1")),
    ("LGPL-2.0", _gnu("Library", "2")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as (license, text) rows."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often
    ``use`` refers to it, also inside lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; empty for shorter and null texts."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower())
    words = F.filter(F.split(plain, r"[\x00-/:-`{-\x7f]+"), lambda w: w != "")
    return _once(words, lambda known: F.transform(
        F.slice(known, 1, F.greatest(F.size(known) - (size - 1), F.lit(0))),
        lambda _, i: F.xxhash64(F.slice(known, i + 1, size))))


def band_count(threshold: float) -> int:
    """Bands that find the least similar pair there is: a notice of S/2
    shingles, of which the share ``threshold`` lies in a window of 2S."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold / (5 - threshold)))


def _minima(hashes: Column, bands: int) -> Column:
    """One MinHash minimum per band; the band's number is part of the hash."""
    return _once(hashes, lambda known: F.transform(
        F.sequence(F.lit(1), F.lit(bands)), lambda band: F.array_min(F.transform(known, lambda h: F.xxhash64(h, band)))))


def _explained(one: Column, other: Column) -> Column:
    """Whether all that was found of ``one`` belongs to ``other``, another
    licence's notice that fits the passage better."""
    more = (F.size(other["found"]) > F.size(one["found"])) | (other["containment"] > one["containment"])
    return (one["license"] != other["license"]) & more & (F.size(F.array_except(one["found"], other["found"])) == 0)


def license_notices(documents: DataFrame, templates: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, license, containment) for every licence whose notice stands in
    a document: at least ``threshold`` of its distinct shingles occur. Notices
    of several licences may share most of their words; of those that cover the
    same passage only the one that fits it best is given.

    ``templates`` has (license, text) rows, a list small enough to be part of
    the query plan; a licence may have several notices, of which the best one
    counts. Notices shorter than a shingle are never found. Rows that repeat a
    doc_id are one document with several texts. Documents without a notice
    have no row.
    """
    bands = band_count(threshold)
    own = (templates.select("license", F.array_distinct(shingles(F.col("text"), size)).alias("wanted")).distinct()
           .where(F.size("wanted") > 0)
           .withColumn("span", F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted")))).cast("int"))
           .withColumn("minima", _minima(F.col("wanted"), bands))
           # The shingles that have the minima: only they can make bands agree.
           .withColumn("least", F.filter("wanted", lambda h: F.exists(F.sequence(F.lit(1), F.lit(bands)),
                                                                      lambda b: F.array_contains("minima", F.xxhash64(h, b))))))
    known = own.collect()
    if not known:
        return documents.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment")).limit(0)
    least = F.array(*map(F.lit, sorted({h for t in known for h in t.least})))
    read = documents.select("doc_id", shingles(F.col("text"), size).alias("hashes"))
    marks = _once(F.array_intersect("hashes", least), lambda present: F.filter(
        F.transform("hashes", lambda h, i: F.when(F.array_contains(present, h), i)), lambda i: i.isNotNull()))
    near = written(read.where(F.arrays_overlap("hashes", least)).withColumn("marks", marks), "license-candidates")
    # One row per template and band; a few thousand at most for a plan's list.
    filed = written(own.select("license", "wanted", "span", F.explode("minima").alias("minimum")), "license-bands")
    found = []
    for span in sorted({t.span for t in known}):
        # The two windows that hold a marked shingle; the last one ends the text.
        last = F.greatest(F.size("hashes") - span - 1, F.lit(0))
        around = F.flatten(F.transform("marks", lambda i: F.array(i - i % span, i - i % span - span)))
        begins = F.array_distinct(F.filter(around, lambda begin: (begin >= 0) & (begin <= last)))
        windows = near.select("doc_id", "hashes", F.explode(begins).alias("begin"))
        agreed = (windows.select("doc_id", "hashes", F.explode(F.array_distinct(_minima(F.slice("hashes", F.col("begin") + 1, 2 * span), bands))).alias("minimum"))
                  .join(F.broadcast(filed.where(F.col("span") == span)), "minimum"))
        shared = agreed.select("doc_id", F.xxhash64("hashes").alias("text"), "license", F.size("wanted").alias("size"),
                               F.array_intersect("wanted", "hashes").alias("found"))
        found.append(shared.withColumn("containment", F.size("found") / F.col("size")).where(F.col("containment") >= threshold))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    # Per text, one entry for each notice found in it.
    texts = every.groupBy("doc_id", "text").agg(F.collect_set(F.struct("license", "containment", "found")).alias("all"))
    best = F.filter("all", lambda one: ~F.exists("all", lambda other: _explained(one, other)))
    stated = texts.select("doc_id", "all", F.transform(best, lambda one: one["license"]).alias("licenses"))
    return (stated.select("doc_id", F.inline(F.filter("all", lambda one: F.array_contains("licenses", one["license"]))))
            .groupBy("doc_id", "license").agg(F.max("containment").alias("containment")))
