"""Find license notices in documents, with DataFrame functions only.

Texts become hashed shingles of three words. Overlapping windows of a few shingles are described by MinHash
values, one to a band. A window that agrees with a template in any band retrieves it, and the template is
reported if enough of its shingles do occur there, also of those that tell it from each related license. With 24 bands, a window that holds a whole notice of three
shingles retrieves it with probability 1 - (1 - 3/8)**24, over 99.99 %; longer notices fill more of a window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 3
WINDOW = 8
STRIDE = 4
BANDS = 24
CONTAINED = 0.8
RELATED = 0.5  # share of a template's shingles that a related one has too

TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3."),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingles(text: Column) -> Column:
    """Hashes of all runs of three words, in order; letters and digits of any script make words."""
    def hashes(words: Column) -> Column:
        runs = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
        made = F.transform(runs, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
        return F.when(F.size(words) >= SHINGLE, made).otherwise(F.array().cast("array<bigint>"))

    return let(F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " "), hashes)


def minima(window: Column) -> Column:
    """A MinHash value for each band; each band orders the hashes by their distance from a constant of its own."""
    def value(k: int) -> Column:
        seed = (0x9E3779B97F4A7C15 * (k + 1)) % (1 << 63)
        return F.xxhash64(F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(seed)))), F.lit(k))

    return F.array(*(value(k) for k in range(BANDS)))


def windows(hashes: Column, stride: int = STRIDE) -> Column:
    """Start and shingles of the overlapping windows."""
    starts = F.when(F.size(hashes) > 0, F.sequence(F.lit(1), F.size(hashes), F.lit(stride))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(hashes, i, WINDOW).alias("own")))


def with_differences(notices: DataFrame) -> DataFrame:
    """``notices`` with ``telling``: for each related template of another license, the shingles that it lacks."""
    other = notices.select(F.col("license").alias("_license"), F.col("wanted").alias("_wanted"))
    lacking = F.array_except("wanted", "_wanted")
    related = (F.col("license") != F.col("_license")) & (F.size(lacking) <= (1 - RELATED) * F.size("wanted")) & (F.size(lacking) > 0)
    telling = notices.join(F.broadcast(other), related).groupBy("template").agg(F.collect_set(lacking).alias("telling"))
    return notices.join(telling, "template", "left").withColumn("telling", F.coalesce("telling", F.array().cast("array<array<bigint>>")))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document and license with a notice in it: ``key``, ``license``, ``first_word``, ``contained``.

    ``contained`` is the share of the template's shingles found at the best place, ``first_word`` the number
    of a word near its beginning. Documents that are null, empty or without notices have no row; repeated
    documents have a row each. ``templates`` is a list of the caller and broadcast.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(k, *t) for k, t in enumerate(templates)], "template int, license string, notice string")
    notices = notices.select("template", "license", F.array_distinct(shingles(F.col("notice"))).alias("wanted"), shingles(F.col("notice")).alias("hashes"))
    bands = notices.select("template", F.explode(windows(F.col("hashes"), 1)).alias("w")).where((F.col("w.start") == 1) | (F.size("w.own") == WINDOW))
    bands = bands.select("template", F.explode(minima(F.col("w.own"))).alias("band")).distinct()
    known = F.lit([r[0] for r in notices.select(F.explode("wanted")).distinct().collect()])
    # A band can only agree if its least shingle is one of a template, so windows without any need no MinHash.
    found = (
        docs.select(F.monotonically_increasing_id().alias("_row"), key, shingles(F.col(text)).alias("hashes"))
        .where(F.arrays_overlap("hashes", known))
        .withColumn("near", F.filter(windows(F.col("hashes")), lambda w: F.arrays_overlap(w["own"], known)))
        .select("_row", key, F.explode(F.transform("near", lambda w: F.struct(
            w["start"].alias("start"), w["own"].alias("own"),
            F.slice("hashes", F.greatest(w["start"] - 2 * WINDOW, F.lit(1)), 6 * WINDOW).alias("around")))).alias("w")))
    retrieved = (found.select("_row", key, "w.start", "w.around", F.explode(minima(F.col("w.own"))).alias("band"))
                 .join(F.broadcast(bands), "band").join(F.broadcast(with_differences(notices.drop("hashes"))), "template"))
    checked = retrieved.withColumn("contained", F.size(F.array_intersect("wanted", "around")) / F.size("wanted"))
    best = F.max(F.struct("contained", (-F.col("start")).alias("at")))
    told = F.forall("telling", lambda t: F.size(F.array_intersect(t, F.col("around"))) >= CONTAINED * F.size(t))
    return (checked.where((F.col("contained") >= CONTAINED) & told).groupBy("_row", key, "license").agg(best.alias("best"))
            .select(key, "license", (-F.col("best.at") - 1).alias("first_word"), "best.contained"))
