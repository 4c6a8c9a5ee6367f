"""Licence notices planted in prose made up for the test."""

from __future__ import annotations

import random

from curbside.llm import licenses

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This code is RELEASED under the MIT license": "MIT",
    "(c) 2020 Someone. All rights reserved.": "Proprietary",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
}


def test_planted_notices(spark):
    rng = random.Random(3)
    prose = "the report of this year was under review and may be used by all free people with no license to copy".split()
    rows, expected = [], {}
    for i in range(400):
        lines = [" ".join(rng.choices(prose, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 5))]
        if i % 4 == 0:
            notice = rng.choice(list(NOTICES))
            at = rng.randint(0, len(lines))
            lines.insert(at, notice)
            expected[i] = (at, NOTICES[notice])
        rows.append((i, "\n".join(lines), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, "\n\n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    model = licenses.fit(spark, docs)
    got = {r.doc_id: (r.paragraph, r.family) for r in licenses.find_licenses(docs, model).where("confirmed").collect()}
    assert sum(got.get(k) == v for k, v in expected.items()) >= 0.97 * len(expected)
    assert len(set(got) - set(expected)) <= 2


WRAPPED = {
    "GPL": "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License",
    "MIT": "// Permission is granted hereby, free of charge,\n// to any person obtaining\n// a copy of this library",
    "BSD": "# Redistribution and use in source\n# and binary forms, with or without\n# changes, are permitted.",
    "Apache-2.0": " * you may not use these files except\n * in compliance with\n * the Apache License",
}


def test_wrapped_notices(spark):
    """One row for a notice over several lines, where its paragraph begins."""
    rows = [(i, f"first line\nsecond line\n\n{notice}\n *\nlast line") for i, notice in enumerate(WRAPPED.values())]
    rows.append((9, "free software of the public\nis under review\n\nAll rights reserved.\nsome other line"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = licenses.find_licenses(docs, licenses.fit(spark, docs)).where("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in got) == [
        *((i, 3, family) for i, family in enumerate(WRAPPED)), (9, 3, "Proprietary")]


def test_no_document(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.find_licenses(none, licenses.fit(spark, none)).count() == 0
