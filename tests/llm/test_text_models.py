"""The trained text models on held-out texts, and the list and licence joins on written-out rows."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pandas as pd
from corpus_pipeline import keep_known_languages
from dwellspark.llm.language_id import ByteTagger, identify_language, train_tagger
from dwellspark.llm.license_templates import NOTICES, license_texts
from dwellspark.llm.licenses import scan_licenses
from dwellspark.llm.sampling import labelled_sample
from dwellspark.llm.sampling import draw_documents
from dwellspark.llm.toxicity import score_toxicity, train_scorer
from dwellspark.llm.url_filter import filter_captures


def test_backpropagation_matches_numeric_slopes():
    draw = np.random.default_rng(0)
    model = ByteTagger(["a", "b"], hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    windows, labels, there = draw.integers(0, 256, (5, 4)).astype(np.uint8), np.array([0, 1, 1, 0]), np.ones((5, 4))

    def loss():
        return -np.log(model.probabilities(windows)[:, labels, np.arange(4)]).mean()

    for name, slope in model.gradients(windows, labels, there).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        values = []
        for step in (1e-3, -2e-3):
            model.weights[name][at] += step
            values.append(loss())
        model.weights[name][at] += 1e-3
        assert abs((values[0] - values[1]) / 2e-3 - slope[at]) < 2e-3 * max(1, abs(slope[at]))


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    # Invented words of two made-up languages.
    parts = {"xx": ["ka", "to", "ri", "mu"], "yy": ["schel", "ßen", "grö", "pft"]}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 4))) for _ in range(n))
    rows = [(text(lang, draw.randint(2, 60)), lang, "x") for lang in parts for _ in range(150)]
    tagger = train_tagger(spark.createDataFrame([*rows, (None, "xx", ""), ("a", None, "")], "text string, lang string, score string"), steps=60)
    held = [(text(lang, draw.randint(2, 60)), lang, "x") for lang in parts for _ in range(30)]
    odd = [(None, "und", "x"), ("", "und", "x"), ("12 %&! 7", "und", "x")]
    found = identify_language(spark.createDataFrame(held + odd, "text string, lang string, score string"), tagger).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert (found["lang_pred"][-3:] == "und").all() and found["score"].between(0, 1).all()
    assert identify_language(spark.createDataFrame([("a",)], "text string"), None).first().lang_pred == "und"


def test_copies_do_not_swell_a_training_sample(spark):
    copied = spark.range(40_000).selectExpr("concat('text ', id % 4) AS text", "'xx' AS lang")
    others = spark.range(2000).selectExpr("concat('other ', id) AS text", "'yy' AS lang")
    found = labelled_sample(copied.union(others), "text", "lang", n_rows=2004, n_chars=100)
    assert len(found) == 2004 and found["text"].is_unique


def test_toxic_sentences_are_found_from_document_labels(spark):
    draw = random.Random(2)
    words = [f"w{i}" for i in range(60)]

    def text(toxic):
        sentences = [" ".join(draw.choices(words, k=8)) for _ in range(draw.randint(1, 9))]
        at = draw.randrange(len(sentences))
        if toxic:
            sentences[at] += " " + draw.choice(["vilething", "foulword"])  # made up for the test
        return ". ".join(sentences), toxic, len(". ".join(sentences[:at]))

    rows = [text(i % 5 == 0) for i in range(600)]
    table = spark.createDataFrame([(i, t, int(x)) for i, (t, x, _) in enumerate(rows)], "doc_id int, text string, toxic int")
    scorer = train_scorer(table.drop("toxic"), table.drop("text"))
    held = [text(i % 2 == 0) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, (t, *_) in enumerate(held)] + [(98, None), (99, "")], "doc_id int, text string")
    found = {r.doc_id: r for r in score_toxicity(docs, scorer).collect()}
    assert all((found[i].score >= 0.5) == toxic for i, (_, toxic, _) in enumerate(held))
    assert all(len(found[i].offending) == 1 and found[i].offending[0].start >= start for i, (_, toxic, start) in enumerate(held) if toxic)
    assert found[98].score == found[99].score == 0
    clean = ". ".join(" ".join(draw.choices(words, k=8)) for _ in range(100_000))
    long = spark.createDataFrame([(1, clean), (2, f"{clean}. w1 vilething w2")], "doc_id int, text string")
    assert {r.doc_id: r.score >= 0.5 for r in score_toxicity(long, scorer).collect()} == {1: False, 2: True}


def test_rare_labels_are_drawn_up_to_their_least_share(spark):
    rows = [(i, f"text {i % 9000}" if i % 997 else None, int(i % 100 == 0)) for i in range(10_000)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int").repartition(4)
    drawn = draw_documents(table, table.select("doc_id", "toxic"), "doc_id", "text", "toxic", n_rows=1000)
    counts = {r.toxic: r["count"] for r in drawn.withColumnRenamed("label", "toxic").groupBy("toxic").count().collect()}
    assert 60 < counts[1] <= 100 and 850 < counts[0] < 1150 and drawn.distinct().count() == drawn.count()


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda month, day: datetime(2026, month, day)
    changes = [("Bad.org", "spam", day(2, 1), True), ("bad.org", "spam", day(5, 1), False), ("bad.org", "spam", day(8, 1), True)]
    changes += [("a.bad.org", "malware", day(3, 1), True), (None, "spam", day(1, 1), True), ("x.org", "spam", None, True)]
    urls = [("http://u:p@A.bad.org:80/x", day(2, 2)), ("http://a.bad.org", day(4, 1)), ("https://bad.org./?q", day(5, 1)), ("https://bad.org/", day(12, 1))]
    urls += [("http://notbad.org/", day(4, 1)), ("bad.org", day(4, 1)), (None, day(4, 1)), ("http://bad.org/", None), ("http://bad.org/", day(1, 31))]
    captures = spark.createDataFrame([(i, u, t, "x") for i, (u, t) in enumerate(urls)], "page_id int, url string, fetched_at timestamp, domain string")
    lists = spark.createDataFrame(changes, "domain string, list_name string, changed_at timestamp, listed boolean")
    found = {r.capture_id: (r.domain, r.list_name) for r in filter_captures(captures, lists).collect() if r.blocked}
    assert found == {0: ("bad.org", "spam"), 1: ("a.bad.org", "malware"), 3: ("bad.org", "spam")}
    assert filter_captures(captures, lists.limit(0)).where("blocked").count() == 0
    assert filter_captures(captures.limit(0), lists).count() == 0


def test_files_inherit_from_the_nearest_licence_file(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = {
        "p/LICENSE": mit,
        "p/a.c": "int main",
        "p/sub/a.c": f"code\n{gpl} More words follow here.",
        "p/sub/deep/b.c": "the license of this text is under discussion",
        "p/sub2/COPYING.txt": gpl,
        "p/sub2/x/y/c.c": None,
        "q/c.c": "",
        "top.c": "x",
    }
    docs = spark.createDataFrame(pd.DataFrame({"path": files.keys(), "text": files.values(), "license": "x"}))
    found = {r.path: (r.license, r.found_in) for r in scan_licenses(docs).collect()}
    assert found == {
        "p/LICENSE": ("MIT", "notice"),
        "p/a.c": ("MIT", "p"),
        "p/sub/a.c": ("GPL-3.0-only", "notice"),
        "p/sub/deep/b.c": ("MIT", "p"),
        "p/sub2/COPYING.txt": ("GPL-3.0-only", "notice"),
        "p/sub2/x/y/c.c": ("GPL-3.0-only", "p/sub2"),
        "q/c.c": (None, None),
        "top.c": (None, None),
    }
    assert scan_licenses(docs.limit(0)).count() == 0


def test_a_notice_with_ordinary_words_is_found_in_tables_of_any_size(spark):
    notice = "This project is released under the MIT License."
    for n in (100, 20_000):
        texts = spark.range(n).selectExpr("concat('src/', id) AS path", f"if(id % 10 = 0, '{notice}', 'this project is a text of ordinary words') AS text")
        found = scan_licenses(texts).groupBy("license").count().collect()
        assert {r.license: r["count"] for r in found} == {"MIT": n // 10, None: n - n // 10}


def test_usual_headers_and_whole_licence_texts_are_found(spark):
    texts = dict(license_texts())
    mit, bsd_2, bsd_3 = (max((text for name, text in NOTICES if name == x), key=len).replace("*", "") for x in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    gpl = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {} Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY.
 */
int main() {{ return 0; }}"""
    # Files and copyright holders are made up for the test.
    expected = {
        "a/LICENSE": ("MIT", "MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit),
        "b/LICENSE": ("BSD-3-Clause", "Copyright 2011 Some One\n\n" + bsd_3.replace("1. ", "\n\n1. ").replace("2. ", "\n\n2. ").replace("3. ", "\n\n3. ")),
        "c/LICENSE.txt": ("BSD-2-Clause", "Copyright 2011 Some One\n\n" + bsd_2),
        **{f"{name}/COPYING": (name, text) for name, text in texts.items()},
        "s/1.c": ("GPL-2.0-or-later", "/* a tool\n *\n" + gpl.format("General", "2")),
        "s/2.c": ("GPL-3.0-or-later", "/*\n" + gpl.format("General", "3")),
        "s/3.c": ("LGPL-2.1-or-later", "/*\n" + gpl.format("Lesser General", "2.1")),
        "s/4.py": ("MIT", "# MIT License\nimport os"),
        "s/5.py": ("Apache-2.0 OR MIT", "# SPDX-License-Identifier: Apache-2.0 OR MIT\nimport os"),
        "s/6.c": ("Zlib", "/* SPDX-License-Identifier: Zlib */"),
        "s/7.txt": ("GPL-2.0-only", "GNU General Public License, version 2"),
        "s/8.md": ("GPL-3.0-only", "A tool.\n\nThis tool is licensed under the\nGPLv3."),
        "s/9.md": ("MIT", "Released under the\nMIT licence."),
        "s/10.js": ("Apache-2.0", '// Licensed under the Apache License, Version 2.0 (the "License");\n// you may not use this file except in compliance with the License.'),
        "s/11.md": ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
        "s/12.md": (None, "We sold a license to the city for the software, and the public was general in its praise."),
        "s/13.js": ("MIT", "x = 1\n\n/*\n" + mit.replace(". ", ".\n\n") + "*/\n\ny = 2"),
    }
    docs = spark.createDataFrame([(path, text) for path, (_, text) in expected.items()], "path string, text string")
    found = {r.path: r.license for r in scan_licenses(docs).collect()}
    assert found == {path: name for path, (name, _) in expected.items()}


def test_documents_without_any_known_language_stay_in_the_corpus(spark):
    rows = [(1, "some words", None), (2, "12 %&! 7", None), (3, "ß", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 3}
