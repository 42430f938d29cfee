"""Find license notices in whole texts with SQL functions only.

Texts become arrays of hashed five-word shingles.  Punctuation does not count, so
a notice is the same in a comment, in other line breaks or without its full stop.
Overlapping windows of shingles get MinHash bands, and a window that shares a
band with a notice retrieves it.  A retrieved notice is reported when enough of
its own shingles occur in the text (exact containment).

Retrieval is certain for a notice that stands in the text unchanged: notices are
cut into windows at every offset, so a text window that lies inside one equals
one of its windows.  Windows hold ``WINDOW`` shingles for notices at least twice
as long, which leaves room for such a window whatever the alignment, and a
single shingle for shorter notices.  A longer notice with edits is still found
through any window that the edits spare, and a window of similarity ``s`` with
probability ``1 - (1 - s**ROWS)**BANDS``.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowkit.llm.expressions import let

WIDTH = 5
WINDOW = 8
BANDS = 3
ROWS = 2
CONTAINMENT = 0.8

# Customary short notices and opening statements of common licenses.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
}

# ASCII punctuation, typographic quotes, dashes, bullets and the ellipsis.
PUNCTUATION = string.punctuation + "\u00ab\u00bb\u2018\u2019\u201c\u201d\u201e\u2010\u2011\u2013\u2014\u00b7\u2022\u2026"

_masks = random.Random(7)
_MASKS = [[_masks.getrandbits(63) for _ in range(ROWS)] for _ in range(BANDS)]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, A-Z lower-cased; a shorter text is one run; null gives none.

    Words lose their punctuation, and those of punctuation alone are dropped.
    """
    plain = F.translate(text, string.ascii_uppercase + PUNCTUATION, string.ascii_lowercase)
    words = F.transform(F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WIDTH - 1), F.lit(1)))
        return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(WIDTH)))))

    return F.coalesce(let(words, runs), F.array().cast("array<bigint>"))


def band_keys(hashes: Column, step: int) -> Column:
    """MinHash band keys of the windows that begin every ``step`` shingles.

    Exclusive-or with a random mask permutes the hash space, so the smallest
    masked hash is a random member of the window.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(1)), F.lit(step))
    windows = F.transform(starts, lambda i: F.slice(hashes, i, F.lit(WINDOW)))

    def minimum(window: Column, mask: int) -> Column:
        return F.array_min(F.transform(window, lambda h: h.bitwiseXOR(F.lit(mask))))

    def keys(window: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(band), *[minimum(window, m) for m in masks]) for band, masks in enumerate(_MASKS)])

    return F.flatten(F.transform(windows, keys))


def notice_table(spark, notices: dict[str, list[str]]) -> list[tuple[str, str, list[int], list[int]]]:
    """Per notice: license, text, shingles and retrieval keys.  The list is as short as ``notices``."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    frame = spark.createDataFrame(rows, "license string, notice string").withColumn("hashes", shingles(F.col("notice")))
    long = F.size("hashes") >= 2 * WINDOW - 1
    keys = F.when(long, band_keys(F.col("hashes"), 1)).otherwise(F.col("hashes"))
    return [tuple(r) for r in frame.select("license", "notice", F.array_distinct("hashes"), F.array_distinct(keys)).collect()]


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  notices: dict[str, list[str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and license found: key, ``license``, ``notice`` and ``containment``.

    ``containment`` is the share of the notice's shingles that occur in the text;
    of several notices of one license the fullest is reported.  Null and empty
    texts have no license.  Rows that share a key are reported once.  No text is
    shuffled: only matches leave the scan.
    """
    known = notice_table(docs.sparkSession, NOTICES if notices is None else notices)
    table = docs.sparkSession.createDataFrame(
        [(k, name, said, hashes) for name, said, hashes, keys in known for k in keys],
        "found long, license string, notice string, wanted array<bigint>")
    wanted = F.lit(sorted({k for *_, keys in known for k in keys})).cast("array<bigint>")
    scanned = docs.select(F.col(key), let(shingles(F.col(text)), lambda hashes: F.struct(
        hashes.alias("hashes"),
        F.array_intersect(F.concat(hashes, band_keys(hashes, WINDOW // 2)), wanted).alias("found"))).alias("scan"))
    share = F.size(F.array_intersect("hashes", "wanted")) / F.size("wanted")
    return (scanned.select(key, "scan.hashes", F.explode("scan.found").alias("found")).join(F.broadcast(table), "found")
            .select(key, "license", "notice", share.alias("containment")).where(F.col("containment") >= containment)
            .groupBy(key, "license").agg(F.max(F.struct("containment", "notice")).alias("best"))
            .select(key, "license", "best.notice", "best.containment"))
