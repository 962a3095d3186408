"""Licence notices in documents, in DataFrame operations only.

A logistic regression over word n-grams says how likely each candidate paragraph grants a licence
of each family, such as the GPL, or none.  Templates confirm this: a paragraph must have most of
a template's word pairs, and its licence name and version.  So versions that differ in a number
alone stay apart, and a paragraph may hold several notices.

The model learns from the templates, from shortened forms of them, and from paragraphs that name
no known licence.  N-grams that it hasn't learned carry no weight, so a notice inside a long
paragraph is found as well.  Long licences are recognised by their title and by the header that
they ask authors to use.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
CONFIRMED = 0.6  # share of a template's word pairs that a paragraph must have
# Words that name a licence; a paragraph must have those of the template.
NAMES = "apache mozilla mpl mit bsd isc gpl lgpl agpl lesser library affero cc cc0 attribution noncommercial sharealike noderivatives".split()


def gnu(name: str, short: str, version: str, dated: str, work: str = "program") -> list[str]:
    """Notices of a GNU licence: short ones, the standard header, and the title of its text."""
    return [f"This work is licensed under the GNU {name}, version {version}", f"Licensed under the GNU {name} v{version}",
            f"Released under the {short} version {version}", f"Released under the {short} {version}",
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
            f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.",
            f"GNU {name} Version {version}, {dated}"]


def creative_commons(name: str, short: str, version: str) -> list[str]:
    kind = "International" if version == "4.0" else "Unported"
    return [f"This work is licensed under a Creative Commons {name} {version} {kind} License", f"Licensed under CC {short} {version}"]


BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
       "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
       "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
       "in the documentation and/or other materials provided with the distribution.")

# Notices as authors write them, by SPDX identifier of the licence.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Released under the Apache 2.0 license", "Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "Apache-1.1": ["Licensed under the Apache Software License, Version 1.1"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"],
    "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Released under the BSD license",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted", BSD],
    "GPL-1.0": gnu("General Public License", "GPL", "1", "February 1989"),
    "GPL-2.0": gnu("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": gnu("General Public License", "GPL", "3", "29 June 2007"),
    "LGPL-2.0": gnu("Library General Public License", "LGPL", "2", "June 1991", "library"),
    "LGPL-2.1": gnu("Lesser General Public License", "LGPL", "2.1", "February 1999", "library"),
    "LGPL-3.0": gnu("Lesser General Public License", "LGPL", "3", "29 June 2007", "library"),
    "AGPL-3.0": gnu("Affero General Public License", "AGPL", "3", "19 November 2007"),
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "Licensed under the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0", "Licensed under the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{f"CC-{short}-{version}": creative_commons(name, short, version) for version in ("3.0", "4.0") for name, short in (
        ("Attribution", "BY"), ("Attribution-ShareAlike", "BY-SA"), ("Attribution-NonCommercial", "BY-NC"), ("Attribution-NoDerivatives", "BY-ND"),
        ("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"), ("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"))},
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0"],
}
TEMPLATES = {licence: [*texts, f"SPDX-License-Identifier: {licence}"] for licence, texts in TEMPLATES.items()}
# Paragraphs that speak of licences without granting a known one.
OTHERS = [
    "All rights reserved", "Copyright by the authors", "Permission denied", "This work is licensed under terms that are available on request",
    "A driving licence is needed to rent a car", "The license of the restaurant was renewed", "Licensed under the terms of our customer agreement",
    "You may obtain permission from the publisher", "The software comes without warranty", "See the license file for details",
    "Released under a proprietary license", "The city granted permission to redistribute the land", "The public domain of the crown", "version 2.0 was released in May",
]
# Every template, and so every notice that can be confirmed, has one of these.
TRIGGER = r"(?i)licen[cs]e|permission is hereby|permission to use|redistribution and use|public domain|GPL"
BLANK = r"\n[\s*#/;%-]*\n"  # an empty line between paragraphs, also inside a comment of program code


def family(licence: str) -> str:
    """The licence without its version."""
    return licence.rstrip("0123456789.").rstrip("-")


def words(column):
    """Lower-case words and numbers; full stops stay inside numbers only, and v2.0 or version 2.0 reads as 2."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(column), r"(gpl|mpl|\b)v\.?\s?(?=\d)", "$1 version "), r"(\d)\.0(?![\d.]*\d)", "$1")
    return F.filter(F.split(plain, r"[^\p{L}\p{N}.]+|\.(?!\p{N})"), lambda w: w != "")


def pairs(column):
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(column, 1, F.greatest(F.size(column) - 1, F.lit(0))), F.slice(column, 2, F.greatest(F.size(column), F.lit(1))),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def train(spark: SparkSession) -> tuple[PipelineModel, list[str]]:
    """Fit n-gram weights for each family and for *unknown* on the notices and their shortened forms."""
    rows = [(family(licence), text) for licence, texts in TEMPLATES.items() for text in texts] + [(UNKNOWN, text) for text in OTHERS]
    notices = spark.createDataFrame(rows, "family string, notice string").withColumn("words", words(F.col("notice")))
    # Notices that miss their first words, as after a line break, and whole ones in a longer text.
    cut = F.explode(F.transform(F.sequence(F.lit(0), F.lit(2)), lambda i: F.slice("words", i + 1, F.size("words"))))
    examples = notices.select("family", cut.alias("words")).where("size(words) > 1").coalesce(1)
    stages = [StringIndexer(inputCol="family", outputCol="label")]
    for n in (1, 2, 3):
        stages += [NGram(n=n, inputCol="words", outputCol=f"runs{n}"), CountVectorizer(inputCol=f"runs{n}", outputCol=f"counts{n}", binary=True)]
    stages += [VectorAssembler(inputCols=["counts1", "counts2", "counts3"], outputCol="features"),
               LogisticRegression(maxIter=60, regParam=0.002, family="multinomial")]
    model = Pipeline(stages=stages).fit(examples)
    return PipelineModel(model.stages[1:]), model.stages[0].labels


def templates(spark: SparkSession, labels: list[str]) -> DataFrame:
    """One row: all templates with their licence, label, word pairs, and the words and pairs that name licence and version."""
    rows = [(licence, labels.index(family(licence)), text) for licence, texts in TEMPLATES.items() for text in texts]
    known = spark.createDataFrame(rows, "licence string, label int, notice string").withColumn("words", words(F.col("notice"))).withColumn("pairs", pairs(F.col("words")))
    needed = F.concat(F.array_intersect("words", F.array(*map(F.lit, NAMES))), F.filter("pairs", lambda p: p.rlike(r" ([0-9.]+|n[cd]|sa|noncommercial|noderivatives|sharealike)$") | (p == "gnu general")))
    return known.withColumn("needed", needed).agg(
        F.collect_list(F.struct("licence", "label", "pairs", "needed")).alias("templates"),
        F.array_distinct(F.flatten(F.collect_list(F.concat("pairs", "needed")))).alias("terms"))


def notices(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph and the confirmed licences, each with its confidence, of each paragraph that may hold a notice."""
    spark = docs.sparkSession
    model, labels = train(spark)
    found = docs.select("doc_id", F.explode(F.filter(F.split("text", BLANK), lambda p: p.rlike(TRIGGER))).alias("paragraph"))
    judged = model.transform(found.withColumn("words", words(F.col("paragraph")))).select(
        "doc_id", "paragraph", vector_to_array("probability").alias("chances"), F.concat("words", pairs(F.col("words"))).alias("own"))
    # Terms that no template has are dropped once, so each template meets a short list.
    near = judged.crossJoin(F.broadcast(templates(spark, labels))).withColumn("own", F.array_intersect("terms", "own"))
    confirmed = F.filter("templates", lambda t: (F.size(F.array_except(t["needed"], F.col("own"))) == 0)
                         & (F.size(F.array_intersect(t["pairs"], F.col("own"))) >= CONFIRMED * F.size(t["pairs"]))
                         & (F.get("chances", t["label"]) >= F.get("chances", F.lit(labels.index(UNKNOWN)))))
    return near.select("doc_id", "paragraph", F.array_distinct(F.transform(confirmed, lambda t: F.struct(
        t["licence"].alias("licence"), F.get("chances", t["label"]).alias("confidence")))).alias("licences"))


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_paragraphs, licences, confidence and n_unknown.

    Paragraphs end at blank lines.  ``licences`` lists the licences whose notices are confirmed;
    ``confidence`` is the best of them, null without any; ``n_unknown`` counts paragraphs that
    speak of licences but grant no known one.  Rows that repeat a doc_id share their findings; a
    null text has no paragraphs.
    """
    found = notices(docs).groupBy("doc_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("licences.licence")))).alias("licences"),
        F.max(F.array_max("licences.confidence")).alias("confidence"),
        F.count_if(F.size("licences") == 0).alias("n_unknown"))
    paragraphs = F.coalesce(F.size(F.filter(F.split("text", BLANK), lambda p: F.trim(p) != "")), F.lit(0)).cast("long")
    all_ = docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(paragraphs).cast("long").alias("n_paragraphs"))
    return all_.join(found, "doc_id", "left").select(
        "doc_id", "n_paragraphs", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "confidence",
        F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each row of the table ``documents``."""
    return licence_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
