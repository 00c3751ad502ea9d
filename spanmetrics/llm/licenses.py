"""License notices in documents, retrieved by MinHash bands over text windows.

Documents are cut into overlapping windows of eight words, which hold four shingles of
five words; license templates are cut into windows of one shingle. A window's signature
has ``BANDS`` minwise values, one to a band. A document's window that holds a template's
shingle agrees with it in some band with a probability of over 0.999. The
shingles of windows that agree are then compared exactly: a license is reported if a
document holds 75 % or more of its template's shingles. Of licenses with much text in
common, those are left out of which a document has nothing that a better match does not
hold too. All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE, IN_WINDOW = 5, 4
BANDS = 32
PERCENT = 75
_WORD = r"[\p{L}\p{N}]+"

#: Notices by SPDX identifier; a license may have several.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
)

_GNU = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Standard headers and short license texts.
HEADERS = (
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU.format("program", "General Public License", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
)


@cache
def all_templates() -> tuple[tuple[str, str], ...]:
    """Notices, headers and the full texts in ``license_texts``, whose files are named by license."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return TEMPLATES + HEADERS + tuple((file.stem, file.read_text("utf-8")) for file in files)


def _windows(text: Column, size: int) -> Column:
    """The hashes s0 to s3 of the ``size`` shingles of each window; what is missing repeats the last."""
    hashed = F.transform(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), lambda word: F.xxhash64(word))
    shingles = lambda words: F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0))),
        lambda word, at: F.xxhash64(word, *(F.get(words, at + j) for j in range(1, SHINGLE))),
    )
    cut = lambda found: F.when(
        F.size(found) > 0,
        F.transform(
            F.sequence(F.lit(0), F.size(found) - 1, F.lit(size)),
            lambda at: F.struct(*(F.get(found, F.least(at + min(k, size - 1), F.size(found) - 1)).alias(f"s{k}") for k in range(IN_WINDOW))),
        ),
    )
    bound = lambda value, use: F.get(F.transform(F.array(value), use), 0)
    return F.inline(bound(bound(hashed, shingles), cut))


def _minwise() -> Column:
    """The shingle of the window that is lowest in the order of each band, which the band's mask gives.

    The masks begin with all patterns of five bits, so that each order of the highest bits occurs.
    Written out for every band, the expression would be too long for the JVM to compile.
    """
    masks = F.lit([(band << 59 | 0x9E3779B97F4A7C15 * (band + 1) % (1 << 59)) - (1 << 63) for band in range(BANDS)])
    return F.transform(masks, lambda mask: F.least(*(F.col(f"s{k}").bitwiseXOR(mask) for k in range(IN_WINDOW))).bitwiseXOR(mask))


def _template_table(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    rows = [(i, name, text) for i, (name, text) in enumerate(templates)]
    return spark.createDataFrame(rows, "template int, license string, notice string")


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Licenses named in each document: doc_id, ``license`` and ``containment``.

    ``templates`` are pairs of a license and a notice or full text of five words or more,
    ``all_templates()`` if not given; their shingles are broadcast. Case and punctuation do not count. There is one row for
    each document and license found, with the best notice's share of shingles found.
    Null and empty texts have none; rows that repeat an id count as one document. Further
    columns are not read.
    """
    table = _template_table(docs.sparkSession, all_templates() if templates is None else templates)
    wanted = table.select("template", "license", _windows(F.col("notice"), 1)).select("template", "license", F.col("s0").alias("shingle")).distinct()
    needed = wanted.groupBy("template").agg(F.count("*").alias("n"))
    # A template's window has one shingle, which is its minwise value in every band.
    windows = (
        docs.select("doc_id", _windows(F.col("text"), IN_WINDOW))
        .select("*", F.explode(F.array_distinct(_minwise())).alias("lowest"))
        .join(F.broadcast(wanted.select(F.col("shingle").alias("lowest")).distinct()), "lowest", "left_semi")
    )
    found = (
        windows.select("doc_id", F.explode(F.array(*(f"s{k}" for k in range(IN_WINDOW)))).alias("shingle"))
        .join(F.broadcast(wanted), "shingle")  # as small as the templates
        .groupBy("doc_id", "template", "license")
        .agg(F.collect_set("shingle").alias("held"))
        .join(F.broadcast(needed), "template")
        .where(100 * F.size("held") >= PERCENT * F.col("n"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("license", (F.size("held") / F.col("n")).alias("share"), "held")).alias("all"))
    )
    better = lambda one, other: (
        (other["license"] != one["license"]) & (other["share"] > one["share"]) & (F.size(F.array_except(one["held"], other["held"])) == 0)
    )
    left = F.filter("all", lambda one: ~F.exists("all", lambda other: better(one, other)))
    return (
        found.select("doc_id", F.explode(left).alias("one"))
        .groupBy("doc_id", F.col("one.license").alias("license"))
        .agg(F.max("one.share").alias("containment"))
    )
