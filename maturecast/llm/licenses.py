"""Finding license notices in documents with MinHash over text windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Wordings of common notices; a license can have several.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "This project is licensed under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]
_WIDTH = 5


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order; words are runs of letters and digits in either case."""
    split = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Inside the outer lambda the words are a value; named outside, they would be split anew for every shingle.
    runs = F.transform(
        F.array(split),
        lambda words: F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - (_WIDTH - 1), F.lit(0))),
            lambda _, i: F.xxhash64(*(F.get(words, i + k) for k in range(_WIDTH))),
        ),
    )
    return F.get(runs, F.lit(0))


def _signature(shingles: Column, bands: int) -> Column:
    """One MinHash per band."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda band: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band))))


def find_licenses(docs: DataFrame, templates: DataFrame, percent: int = 80, bands: int = 48, most_sent: int = 50_000) -> DataFrame:
    """Find documents that contain ``percent`` or more of a template's five-word shingles close together.

    Shingles that no template has can't count towards one, so they are dropped as
    they are made. For this, up to ``most_sent`` template shingles are sent to every task; with
    more, the documents' shingles are joined with them, to the same result. The others are gathered in overlapping windows twice as long as
    a template of their size class, so every stretch of a template's length
    lies in one. Windows with equal content are looked up once: a MinHash of one row in
    each of ``bands`` bands retrieves templates, and the exact containment decides.
    A window with 80 % of a template has a Jaccard similarity of 0.19 at least,
    in the worst case that all else in it belongs to other templates; 48 bands
    miss such a one with a probability of 0.00004, and one without other templates never in practice.

    ``docs`` needs doc_id and text, ``templates`` license and text. Returns doc_id,
    license, percent_found (best window) and windows (how many match). Null and short
    texts match nothing, templates under five words neither; repeated rows count as one.
    """
    known = templates.select("license", F.array_distinct(_shingles(F.col("text"))).alias("template")).filter("size(template) > 0").distinct()
    known = known.withColumn("class", F.pow(F.lit(2), F.ceil(F.log2(F.size("template")))).cast("int"))
    sizes = known.groupBy("class").agg(F.sum(F.size("template")).alias("shingles")).collect()
    classes = sorted(row["class"] for row in sizes) or [1]
    wanted = known.select(F.explode("template").alias("shingle")).distinct()
    few = sum(row["shingles"] for row in sizes) <= most_sent

    if few:
        shingles = [row.shingle for row in wanted.collect()]
        found = docs.select("doc_id", _shingles(F.col("text")).alias("all")).select(
            "doc_id",
            F.filter(
                F.transform("all", lambda s, i: F.when(s.isin(shingles), F.struct(i.alias("at"), s.alias("shingle")))), lambda hit: hit.isNotNull()
            ).alias("hits"),
        ).filter("size(hits) > 0")
        hits = found.select("doc_id", F.inline("hits")).distinct()
    else:
        hits = docs.select("doc_id", F.posexplode(_shingles(F.col("text"))).alias("at", "shingle")).join(wanted, "shingle").distinct()
    spans = F.explode(F.array(*(F.struct(F.lit(c).alias("class"), F.lit(k).alias("back")) for c in classes for k in (0, 1))))
    placed = hits.select("doc_id", "at", "shingle", spans.alias("span")).select(
        "doc_id", "shingle", "span.class", (F.floor(F.col("at") / F.col("span.class")) - F.col("span.back")).alias("window")
    )
    windows = placed.groupBy("doc_id", "class", "window").agg(F.array_sort(F.collect_set("shingle")).alias("content")).checkpoint()

    contents = windows.select("class", "content").distinct()
    banded = contents.select("class", "content", F.posexplode(_signature(F.col("content"), bands)).alias("band", "least"))
    marks = known.select("class", "license", "template", F.posexplode(_signature(F.col("template"), bands)).alias("band", "least"))
    part = F.size(F.array_intersect("content", "template")) * 100 / F.size("template")
    matches = (
        banded.join(F.broadcast(marks) if few else marks, ["class", "band", "least"]).select("class", "content", "license", part.alias("part"))
        .filter(F.col("part") >= percent).groupBy("class", "content", "license").agg(F.max("part").alias("part"))
    )
    return windows.join(matches, ["class", "content"]).groupBy("doc_id", "license").agg(
        F.max("part").alias("percent_found"), F.count("*").alias("windows")
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with a notice of a common license."""
    templates = spark.createDataFrame(NOTICES, "license string, text string")
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"), templates)
