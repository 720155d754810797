"""Licences of files: from notices in their text, else from the nearest directory above.

Notices are lines and sentences that speak of a licence, and the whole text of licence
files. Sentences go on over line breaks and comment marks, as headers are wrapped. Each is
compared with licence templates by the cosine of TF-IDF vectors, whose document
frequencies come from all files. Related licences share most of their wording, so a notice
must also agree with the template in what tells them apart: the version, and words such as
"lesser" or "non-commercial". A notice that is close to a template but agrees with none in
these is of an unknown licence. A file without a notice of its own takes the licence of the
closest directory above it that holds a licence file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import written

_GPL = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {}")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted"

#: Licence, a notice or opening sentence that is typical of it, and a phrase found elsewhere in its text
#: if that tells it from a licence that opens alike.
TEMPLATES = (
    ("MIT", "Released under the MIT License.", ""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:", ""),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ""),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1.", ""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License.", ""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", ""),
    ("GPL-2.0", _GPL.format("General Public License", "2"), ""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", ""),
    ("GPL-3.0", _GPL.format("General Public License", "3"), ""),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1.", ""),
    ("LGPL-2.1", _GPL.format("Lesser General Public License", "2.1"), ""),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3.", ""),
    ("LGPL-3.0", _GPL.format("Lesser General Public License", "3"), ""),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", ""),
    ("AGPL-3.0", _GPL.format("Affero General Public License", "3"), ""),
    ("BSD-2-Clause", _BSD, ""),
    ("BSD-3-Clause", _BSD, "endorse or promote products"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", ""),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", ""),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0.", ""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ""),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0.", ""),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0.", ""),
    ("proprietary", "All rights reserved.", ""),
)
#: What tells related licences apart, in lower case: found in a notice, it must be in the template, and the other way round.
DIFFERENCES = {
    "lesser": r"\b(lesser|library) general public|\blgpl", "affero": r"\baffero|\bagpl",
    "non-commercial": r"\bby[- ]nc\b|non-?commercial", "no derivatives": r"\bby[- ](nc[- ])?nd\b|no-?deriv",
    "share alike": r"\bby[- ](nc[- ])?sa\b|share-?alike",
}
#: A template's version must be the notice's.
VERSION = r"(?:\bversion|\bv\.?|\bby[a-z-]*|\ba?l?gpl|\bmpl|\bapache)[ ,-]*v?\.?\s*(\d+(?:\.[1-9]\d*)?)"
#: The template's third part matters to notices with these words only.
OPENS_ALIKE = "redistribution and use in source"
UNKNOWN = "unknown"
#: Stands beside licences too, so any other licence of the same file counts before it.
RESERVED = "proprietary"
NOTICE = r"(?i)licen[cs]e|copyright|rights reserved|redistribut|permission is hereby"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
#: A line that names the holder; it belongs to no paragraph, as licence texts follow it directly.
HOLDER_LINE = r"(?im)^[^\p{L}\p{N}\n]*(copyright(?!\s+(notice|holder|owner|law|licen))|(\(c\)|©)\s*\d{4}).*$"
#: Lines without a letter or digit, such as empty comment lines, separate paragraphs.
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
LINE_BREAK = r"\n[^\p{L}\p{N}\n]*"
SENTENCE_END = r"(?<=[.:;!?])\s+(?=[^\p{L}\p{N}\s]*\p{Lu})"
LEAST_COSINE = 0.6
WORD = r"[a-z0-9][a-z0-9.-]*[a-z0-9]|[a-z0-9]"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def sentences(text: Column) -> Column:
    """Sentences of ``text``, each on one line and without the comment marks between its lines."""
    paragraphs = F.split(F.regexp_replace(text, HOLDER_LINE, ""), PARAGRAPH_END)
    return F.flatten(F.transform(paragraphs, lambda p: F.split(F.regexp_replace(p, LINE_BREAK, " "), SENTENCE_END)))


def _differences(notice: Column, whole: Column) -> Column:
    """Version and sorted other marks by which ``notice``, from the text ``whole``, differs from its relatives."""
    lower = F.lower(notice)
    marks = [F.when(lower.rlike(pattern), name) for name, pattern in DIFFERENCES.items()]
    further = sorted({t[2] for t in TEMPLATES if t[2]})
    marks += [F.when(F.contains(lower, F.lit(OPENS_ALIKE)) & F.contains(F.lower(whole), F.lit(phrase)), phrase) for phrase in further]
    return F.struct(F.nullif(F.regexp_extract(lower, VERSION, 1), F.lit("")).alias("version"),
                    F.array_join(F.array(*marks), ",").alias("marks"))


def _weighted(counted: DataFrame, rarity: DataFrame, unseen: float, key: list[str]) -> DataFrame:
    """TF-IDF weight of each word, divided by the length of its vector.

    ``rarity`` has a row for each word of the templates, so it is broadcast.
    """
    weight = F.col("n") * F.coalesce("idf", F.lit(unseen))
    weights = counted.join(F.broadcast(rarity), "word", "left").withColumn("weight", weight)
    norms = weights.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weights.join(norms, key).select(*key, "word", (F.col("weight") / F.col("norm")).alias("weight"))


def find_licenses(files: DataFrame) -> DataFrame:
    """``path``, ``license``, ``score`` and ``found_in`` for each distinct path of ``files`` (path, text).

    ``found_in`` is ``notice`` for a licence in the file itself, else the directory whose
    licence file applies (empty for the root); all are null without a licence, and
    ``score`` only belongs to notices. The most similar licence counts, of equally similar
    ones the first by name; ``unknown`` only if the file names none of the templates', and
    reserved rights only if it names no licence at all. Rows of one path count as one file.
    Null texts have no notice; a null path inherits nothing. Other columns are ignored.
    """
    spark = files.sparkSession
    templates = (spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, license string, text string, further string")
                 .withColumn("wanted", _differences(F.col("text"), F.concat_ws(" ", "text", "further"))))
    counted = (templates.select("template", F.explode(words(F.col("text"))).alias("word"))
               .groupBy("template", "word").agg(F.count("*").alias("n")))
    vocabulary = sorted({r["word"] for r in counted.select("word").collect()})

    is_license_file = F.col("path").rlike(LICENSE_FILE)
    pieces = F.array_distinct(F.concat(F.split("text", "\n"), sentences(F.col("text"))))
    lines = F.when(F.col("text").rlike(NOTICE), F.filter(pieces, lambda piece: piece.rlike(NOTICE))).otherwise(
        F.array().cast("array<string>"))
    notices = F.when(is_license_file, F.array_append(lines, F.col("text"))).otherwise(lines)
    known = F.array_intersect(words(F.col("text")), F.array(*map(F.lit, vocabulary)))
    # One pass over the texts keeps their known words and the words of their notices.
    texts = written(files.select("path", known.alias("known"), F.transform(notices, lambda n: F.struct(
        words(n).alias("words"), _differences(n, F.col("text")).alias("own"))).alias("notices")), "license-notices")

    total = texts.count()
    rarity = (texts.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("documents"))
              .select("word", (1 + F.log((F.lit(total) + 1) / (F.col("documents") + 1))).alias("idf")))
    rarest = math.log(total + 1) + 1
    rarity = (spark.createDataFrame([(w,) for w in vocabulary], "word string").join(rarity, "word", "left")
              .select("word", F.coalesce("idf", F.lit(rarest)).alias("idf")))

    found = texts.select("path", F.posexplode("notices").alias("notice", "n")).select("path", "notice", "n.own", "n.words")
    counts = (found.select("path", "notice", "own", F.explode("words").alias("word"))
              .groupBy("path", "notice", "own", "word").agg(F.count("*").alias("n")))
    ours = _weighted(counts, rarity, rarest, ["path", "notice", "own"])
    theirs = _weighted(counted, rarity, rarest, ["template"]).withColumnRenamed("weight", "theirs")
    fits = (F.col("own.marks") == F.col("wanted.marks")) & F.coalesce(
        F.col("wanted.version").isNull() | (F.col("own.version") == F.col("wanted.version")), F.lit(False))
    license_ = F.when(fits, F.col("license")).otherwise(UNKNOWN)
    rank = F.when(license_ == RESERVED, 2).when(license_ == UNKNOWN, 1).otherwise(0)
    best = (ours.join(F.broadcast(theirs), "word").groupBy("path", "notice", "own", "template")
            .agg(F.sum(F.col("weight") * F.col("theirs")).alias("score")).where(F.col("score") >= LEAST_COSINE)
            .join(templates.select("template", "license", "wanted"), "template").groupBy("path")
            .agg(F.min(F.struct(rank.alias("rank"), (-F.round("score", 9)).alias("order"), license_.alias("license"))).alias("best"))
            .select("path", F.col("best.license").alias("own"), (-F.col("best.order")).alias("score")))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    roots = (best.where(is_license_file).groupBy(folder.alias("above"))
             .agg(F.min(F.struct("path", "own")).alias("file")).select("above", F.col("file.own").alias("inherited")))
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    paths = texts.select("path").distinct()
    nearest = (paths.select("path", F.explode(F.array_distinct(above)).alias("above")).join(roots, "above")
               .groupBy("path").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("near")))
    found_in = F.when(F.col("own").isNotNull(), "notice").otherwise(F.col("near.above"))
    return (paths.join(best, "path", "left").join(nearest, "path", "left")
            .select("path", F.coalesce("own", "near.inherited").alias("license"), "score", found_in.alias("found_in")))
