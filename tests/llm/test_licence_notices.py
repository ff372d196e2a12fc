"""Licence notices planted in ordinary text: the right family, or "unknown" where the words fit several."""

import os

from factloom.llm.licences import scan_licences
from factloom.sources.tables import read_table

NOTICES = {
    "GPL-3.0": "gpl", "Released under CC BY 4.0": "cc-by", "All rights reserved.": "all-rights-reserved",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa", "This work is licensed under CC BY-ND 4.0": "cc-by-nd",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation.": "lgpl",
    "Licensed under the GNU Affero General Public License, version 3.": "agpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software.": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at the address below.": "apache",
}


def test_planted_notices(spark, root):
    texts = [(r.doc_id, r.text) for r in read_table(spark, os.path.join(root, "sf0.001"), "documents").select("doc_id", "text").collect()]
    planted = [(-1 - i, f"{texts[i][1]}\n{notice}\n{texts[i + 1][1]}") for i, notice in enumerate(NOTICES)]
    rows = [*texts, *planted, (-100, None), (-101, ""), planted[0]]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    place = {-1 - i: (texts[i][1] or "").count("\n") + 1 for i in range(len(NOTICES))}
    got = {r.doc_id: r.family for r in found if place.get(r.doc_id) == r.paragraph}
    assert [got.get(-1 - i) for i in range(len(NOTICES))] == list(NOTICES.values())
    # Nothing else gets a family but the notices that the documents have themselves.
    lines = {i: (t or "").split("\n") for i, t in rows}
    own = [lines[r.doc_id][r.paragraph] for r in found if r.family != "unknown" and place.get(r.doc_id) != r.paragraph]
    assert own and all(any(w in line for w in ("icense", "rights reserved")) for line in own)


def test_no_documents(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
