"""Licence paragraphs and their families, by a trained classifier and a comparison with templates.

A logistic regression on hashed words and word pairs learns the families from
fragments of the templates, and the class "unknown" from ordinary paragraphs of the
documents. It scores every paragraph. The probability that a family needs is set on all
paragraphs that are like no template, so that few of them pass. The prediction is
confirmed only if a template of the family agrees with the paragraph better than those
of all other families.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.session import staged

CREATIVE = "This work is licensed under a Creative Commons {} 4.0 International License."
GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the "
       "Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
GNU_COPY = "You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
# Notices, file headers and grants by which works state their licence.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.",
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", "Apache License", "Apache-2.0"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.", "This project is licensed under the MIT License.", "SPDX-License-Identifier: MIT", "MIT License"],
    "gpl": [GNU.format("General Public License"), GNU_COPY.format("General Public License"),
            "This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0",
            "GNU General Public License", "GPL-3.0", "GPL-2.0"],
    "lgpl": [GNU.format("Lesser General Public License"), GNU_COPY.format("Lesser General Public License"),
             "This library is licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0",
             "GNU Lesser General Public License", "LGPL-3.0", "LGPL-2.1"],
    "agpl": [GNU.format("Affero General Public License"), GNU_COPY.format("Affero General Public License"),
             "This work is licensed under the GNU Affero General Public License, version 3.", "SPDX-License-Identifier: AGPL-3.0",
             "GNU Affero General Public License", "AGPL-3.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
        "Released under the BSD License.", "SPDX-License-Identifier: BSD-3-Clause", "BSD License", "BSD-3-Clause",
        "BSD-2-Clause"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "SPDX-License-Identifier: MPL-2.0",
        "Mozilla Public License", "MPL-2.0"],
    "cc-by": [CREATIVE.format("Attribution"), "Licensed under CC BY 4.0.", "CC BY 4.0"],
    "cc-by-sa": [CREATIVE.format("Attribution-ShareAlike"), "Licensed under CC BY-SA 4.0.", "CC BY-SA 4.0"],
    "cc-by-nd": [CREATIVE.format("Attribution-NoDerivatives"), "Licensed under CC BY-ND 4.0.", "CC BY-ND 4.0"],
    "cc-by-nc": [CREATIVE.format("Attribution-NonCommercial"), "Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0"],
    "cc-by-nc-sa": [CREATIVE.format("Attribution-NonCommercial-ShareAlike"), "Licensed under CC BY-NC-SA 4.0.", "CC BY-NC-SA 4.0"],
    "cc-by-nc-nd": [CREATIVE.format("Attribution-NonCommercial-NoDerivatives"), "Licensed under CC BY-NC-ND 4.0.", "CC BY-NC-ND 4.0"],
    "all-rights-reserved": ["All rights reserved.", "Copyright 2020 the authors. All rights reserved."],
}
FAMILIES = ("unknown", *TEMPLATES)
FRAGMENT_WORDS = (5, 8, 12, 20, 40)
ORDINARY = 2_000  # ordinary paragraphs that the classifier is fitted to, at most
FALSE_SHARE = 0.01  # of ordinary paragraphs that may reach the threshold
LEAST = 0.2  # probability from which a paragraph is compared with the templates
OVERLAP = 0.5  # of the word pairs of the paragraph or the template, whichever has fewer
SOME_PAIRS = 3  # that they must share at least, unless the paragraph has the whole template


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    """Neighbouring words, each pair once."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def _agreement(pairs: Column) -> Column:
    """How well the best template of each family agrees: ``agreement, family``, the best first."""
    def share(template: str) -> Column:
        own = _pairs(_words(F.lit(template)))
        common = F.size(F.array_intersect(pairs, own))
        return F.when(common >= F.least(F.size(own), F.lit(SOME_PAIRS)), common / F.least(F.size(pairs), F.size(own))).otherwise(0.0)

    return F.sort_array(F.array(*[F.struct(F.array_max(F.array(*map(share, texts))).alias("agreement"), F.lit(family).alias("family"))
                                  for family, texts in TEMPLATES.items()]), asc=False)


def scan_licences(documents: DataFrame) -> DataFrame:
    """Paragraphs that look like a licence: ``doc_id, paragraph, family, probability, overlap``.

    ``paragraph`` counts lines from 0. ``family`` is "unknown" where the classifier isn't sure
    enough or no template confirms it, as for words that several licences share. Other paragraphs, and null or blank
    texts, have no row. ``overlap`` is the agreement with the family's best template.
    """
    spark = documents.sparkSession
    paragraphs = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    notices = spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts], "family string, text string")
    fragments = (notices.select("family", F.split("text", " ").alias("w"), F.explode(F.array(*map(F.lit, FRAGMENT_WORDS))).alias("n"))
                 .select("family", "w", "n", F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - F.col("n"), F.lit(0)))).alias("i"))
                 .select("family", F.array_join(F.slice("w", F.col("i") + 1, F.col("n")), " ").alias("text")).distinct())
    # The same sample in every run, from all partitions; paragraphs like a template aren't ordinary.
    sample = staged(paragraphs.select("text").orderBy(F.xxhash64("doc_id", "paragraph", "text"), "text").limit(ORDINARY), "licence-sample")
    ordinary = sample.where(_agreement(_pairs(_words(F.col("text"))))[0]["agreement"] < OVERLAP).select(F.lit("unknown").alias("family"), "text")
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 12, binary=True)

    def features(rows: DataFrame) -> DataFrame:
        words = rows.withColumn("words", _words(F.col("text")))
        return hashing.transform(words.withColumn("terms", F.concat("words", _pairs(F.col("words")))))

    labelled = features(staged(fragments.unionByName(ordinary), "licence-examples")).withColumn(
        "label", (F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1).cast("double"))
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60).fit(labelled)

    shares = F.slice(vector_to_array("probability"), 2, len(TEMPLATES))
    best = F.array_max(F.transform(shares, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
    likely = 1 - F.get(vector_to_array("probability"), F.lit(0))
    scored = model.transform(features(paragraphs)).select(
        "doc_id", "paragraph", likely.alias("probability"), F.get(F.array(*map(F.lit, TEMPLATES)), best["i"]).alias("predicted"),
        F.when(likely >= LEAST, _pairs(F.col("words"))).alias("pairs"))
    scored = staged(scored, "licence-scores")
    compared = staged(scored.where("pairs IS NOT NULL").withColumn("found", _agreement(F.col("pairs"))).drop("pairs"), "licence-candidates")

    # The lowest hundredth that few enough of all ordinary paragraphs reach.
    alike = F.col("found")[0]["agreement"] >= OVERLAP
    all_ordinary = scored.count() - compared.where(alike).count()
    reached = compared.where(~alike).groupBy(F.floor(F.col("probability") * 100).alias("p")).count().orderBy(F.desc("p")).collect()
    limit, passed = LEAST, 0
    for row in reached:
        passed += row["count"]
        if passed > FALSE_SHARE * all_ordinary:
            limit = (row.p + 1) / 100
            break

    own = F.array_max(F.transform(F.filter("found", lambda t: t["family"] == F.col("predicted")), lambda t: t["agreement"]))
    others = F.array_max(F.transform(F.filter("found", lambda t: t["family"] != F.col("predicted")), lambda t: t["agreement"]))
    sure = (F.col("probability") >= min(limit, 0.99)) & (F.col("overlap") >= OVERLAP) & (F.col("overlap") > others)
    return (compared.withColumn("overlap", own).select("doc_id", "paragraph", F.when(sure, F.col("predicted"))
            .otherwise("unknown").alias("family"), "probability", "overlap"))
