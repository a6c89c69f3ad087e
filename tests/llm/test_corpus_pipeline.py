"""Each stage of the corpus pipeline on small invented documents with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline
import pytest

# Names that the stages' operators use themselves, and the pipeline's own.
EXTRA = ["plan", "mix", "copies", "cut", "size", "n_removed", "score", "row_key", "component_id", "kept.words", "id", "other"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{c}` string" for c in EXTRA)


def invented_texts():
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "lo", "mi", "ter") for b in ("ran", "sol", "den", "quo", "vit")]
    text = lambda n: " ".join(draw.choices(words, k=n))
    return text, words


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 59 are ordinary; later ones are copies, leaks, repeated lines and odd texts."""
    base = tmp_path_factory.mktemp("corpus")
    text, _ = invented_texts()
    item, menu = text(40), "home about contact terms privacy imprint"
    texts = [text(80) for _ in range(60)]
    texts += [texts[3], texts[3] + " end", f"{text(30)} {item} {text(30)}", f"{menu}\n{text(60)}", f"{text(60)}\n{menu}", None, "", " \n", "12 34", texts[5]]
    rows = [(i if i < 69 else 5, t, "xx", f"s{i % 3}" if i % 10 else None, None if t is None else len(t), *(f"{c} {i}" for c in EXTRA)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{base}/benchmark.parquet")
    return str(base)


def found_by(stage, spark, folder, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    found = stage(spark, docs, folder)
    return found, {r.doc_id: r for r in found.collect()}


STAGE_NAMES = [name for name, _ in pipeline.STAGES]


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stages_keep_every_column_of_a_document(spark, folder, name):
    found, rows = found_by(dict(pipeline.STAGES)[name], spark, folder)
    names = SCHEMA.replace("`", "").split(", ")
    wanted = [n.rsplit(" ", 1)[0] for n in names]
    assert sorted(found.columns) == sorted(wanted)
    for doc_id in (1, 7, 30):
        if doc_id in rows:
            assert all(rows[doc_id][c] == f"{c} {doc_id}" for c in EXTRA if c != "copies" or name != "mix")
    assert dict(pipeline.STAGES)[name](spark, spark.createDataFrame([], SCHEMA), folder).collect() == []


def test_what_each_stage_decides(spark, folder):
    stages = dict(pipeline.STAGES)
    kept = lambda name: set(found_by(stages[name], spark, folder)[1])
    everything = set(range(69))
    assert everything - kept("language") == {65, 66, 67, 68}  # no letters
    lines = found_by(stages["lines"], spark, folder)[1]
    assert set(lines) == everything and "home about" in lines[63].text and "home about" not in lines[64].text
    assert lines[64].n_chars == len(lines[64].text)
    assert everything - kept("near_duplicates") >= {60, 66, 67} and kept("near_duplicates") >= set(range(60))
    assert everything - kept("benchmark") == {62}
    copies = found_by(stages["mix"], spark, folder)[1]
    assert all(1 <= r.copies <= 3 for r in copies.values())


def test_the_whole_pipeline(spark, folder):
    found = {r.doc_id: r.text for r in pipeline.run(spark, folder).collect()}
    assert set(found) >= {1, 2, 4} and not set(found) & {62, 65, 66, 67, 68}
    texts = [text for text in found.values() if text]
    assert len(texts) == len(set(texts))
