"""The text operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from dwellspark.llm import line_dedup, substring_dedup
from dwellspark.llm.decontaminate import benchmark_leaks, tiled_words
from dwellspark.llm.line_dedup import dedup_lines, within_edits
from dwellspark.llm.mixing import mix_sources
from dwellspark.llm.order_minhash import as_text, likeness, order_minhash
from dwellspark.llm.simhash import GrayIndex, gray_rank, near_duplicates, near_links
from dwellspark.llm.substring_dedup import remove_repeated_passages
from dwellspark.llm.words import word_hashes
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string, simhash string, size string, plan string"


def table(spark, texts, schema=SCHEMA):
    """Documents 0, 1, ... with the given texts and columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", "x", "x") for i, t in enumerate(texts)], schema)


def made_up_texts(seed=3, n=40):
    """Invented texts with copies, shared passages, an empty one, a NULL, blanks and a very long one."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(n)]
    shared = " ".join(draw.choices(words, k=30))
    texts += [f"{draw.choice(words)} {shared}\n{draw.choice(words)}" for _ in range(6)] + texts[:5]
    return [*texts, None, "", " \t\n", "one", " ".join(draw.choices(words, k=30_000)), shared]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_word_hashes_follow_the_words():
    text = b"  one two\tone \xc3\xa9t\xc3\xa9 " + b"x" * 5000 + b"\x0bone"
    words, hashes = text.split(), word_hashes(text).tolist()
    assert len(hashes) == len(words) and len(set(hashes)) == len(set(words))
    assert hashes[0] == hashes[2] == hashes[-1] == word_hashes(b"one")[0]
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0


def test_gray_index_finds_the_pairs_of_a_full_comparison():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (400, 3), dtype=np.uint64)
    prints = np.unique(draw.choice(base, 400) ^ np.bitwise_xor.reduce(flips, axis=1))
    prints = prints[np.argsort(gray_rank(prints))]
    found = set(zip(*(x.tolist() for x in GrayIndex(prints).search(prints, 3))))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert found == set(zip(*(x.tolist() for x in np.nonzero(near)))) and len(found) > len(prints)


def test_links_reach_what_all_near_pairs_reach(spark):
    draw = random.Random(2)
    prints = [0, *(sum(1 << b for b in draw.sample(range(63), draw.randint(1, 4))) for _ in range(150)), *(draw.getrandbits(63) for _ in range(50))]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "simhash bigint"), 2).collect()

    def groups(pairs):
        group = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group

    expected = [(a, b) for a, b in combinations(set(prints), 2) if (a ^ b).bit_count() <= 2]
    assert groups([(r.a, r.b) for r in links]) == groups(expected)


def test_simhash_is_the_majority_of_shingle_hashes(spark):
    texts = made_up_texts()
    rows = near_duplicates(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row.doc_id] or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.simhash % 2**64 == bits
    first = {r.doc_id: r.component_id for r in rows}
    assert all(first[40 + 6 + i] == i for i in range(5))
    assert len({first[i] for i, t in enumerate(texts) if not (t or "").split()}) == 1


def test_tiles_cover_a_reordered_item_and_never_a_word_twice():
    item = np.arange(1, 31, dtype=np.uint64)
    assert tiled_words(item, np.concatenate((item[20:], [np.uint64(99)], item[:20])), 5) == 30
    assert tiled_words(item, item[:12], 5) == 12
    assert tiled_words(np.tile(item[:6], 3), item[:6], 5) == 6
    assert tiled_words(item, item[::-1].copy(), 5) == 0


def test_benchmark_leaks(spark):
    item = " ".join(f"q{i}" for i in range(20))
    words = item.split()
    texts = [f"before {item.upper()} after", " ".join(words[10:] + ["and"] + words[:10]), " ".join(words[:9]), None, "", f"x {item}", f"x {item}"]
    items = spark.createDataFrame([(1, item), (1, item), (2, "too short"), (3, None)], "item_id int, text string")
    found = benchmark_leaks(table(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.tiled_words) for r in found) == [(i, 1, 20) for i in (0, 1, 5, 6)]
    assert benchmark_leaks(table(spark, texts), items.limit(0)).count() == 0


def test_repeated_passages_match_a_search_of_all_windows(spark):
    texts = made_up_texts()
    windows, first = 13, {}
    split = [(t or "").split() for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - windows + 1):
            first.setdefault(tuple(words[at : at + windows]), i)
    expected = {}
    for i, words in enumerate(split):
        gone = {at + k for at in range(len(words) - windows + 1) if first[tuple(words[at : at + windows])] < i for k in range(windows)}
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = remove_repeated_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert sum(r.n_removed for r in found) > 100


def test_a_passage_in_very_many_documents_fills_no_shard(spark, monkeypatch):
    draw = random.Random(9)
    words = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    passage, pair = words(40), words(30)
    texts = [f"{words(20)} {passage} {words(20)}" for _ in range(60)] + [passage] * 60 + [f"{words(9)} {pair}", pair]
    expected = {r.doc_id: (r.n_removed, r.kept) for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert [expected[i][0] for i in (0, 1, 59, 60, 119, 120, 121)] == [0, 40, 40, 40, 40, 0, 30]
    repeats = substring_dedup._repeats

    def checked(window):
        def run(batches):
            held = Counter()

            def counted():
                for batch in batches:
                    held.update(batch.column(2).to_pylist())
                    assert max(held.values(), default=0) <= 10
                    yield batch

            return repeats(window)(counted())

        return run

    monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", 10, raising=False)
    monkeypatch.setattr(substring_dedup, "_repeats", checked)
    assert {r.doc_id: (r.n_removed, r.kept) for r in remove_repeated_passages(table(spark, texts)).collect()} == expected


def test_texts_that_repeat_themselves(spark, monkeypatch):
    """Invented texts of one word or one phrase over and over, some of them held by an earlier document."""
    texts = ["a " * 50_000, "a " * 70_000 + "b", "b " + "a " * 12, "x y z " * 2_000, "y z x " * 5 + "end"]
    for most in (substring_dedup.SHARD_STRETCHES, 0):
        monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", most)
        found = remove_repeated_passages(table(spark, texts)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found if r.doc_id in (1, 2, 4)} == {1: (70_001, 70_000, "b"), 2: (13, 0, "b" + " a" * 12), 4: (16, 15, "end")}
        assert {r.doc_id: r.n_removed for r in found if r.doc_id in (0, 3)} == {0: 0, 3: 0}


def test_edit_band_agrees_with_the_full_table():
    draw = random.Random(4)
    for _ in range(3000):
        a, b = ("".join(draw.choices("ab", k=draw.randint(0, 8))) for _ in range(2))
        for most in range(4):
            assert within_edits(a, b, most) == (edit_distance(a, b) <= most)


def test_distance_of_very_long_lines():
    line = "".join(random.Random(8).choices("abcdefgh ", k=300_000))
    changed = line[:1000] + "x" + line[1000:250_000] + line[250_001:]
    assert within_edits(line, changed, 2) and not within_edits(line, changed, 1)


def test_lines_near_an_earlier_one_go(spark):
    draw = random.Random(5)
    lines = ["".join(draw.choices("abcdefgh ", k=draw.randint(20, 60))) for _ in range(30)]
    for line in lines[:20]:
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(line))
            line = draw.choice((line[:at] + line[at + 1 :], line[:at] + "é" + line[at:], line[:at] + "z" + line[at + 1 :]))
        lines.append(line)
    texts = ["\n".join(lines[i : i + 5] + ["short", "short"]) for i in range(0, len(lines), 5)] + [None, "", "\n".join(lines[:5])]
    kept, seen = [], []
    for text in texts:
        left = []
        for line in (text or "").split("\n"):
            if len(line) < 20 or not any(edit_distance(line, other) <= 2 for other in seen):
                left.append(line)
            if len(line) >= 20:
                seen.append(line)
        kept.append(None if text is None else "\n".join(left))
    found = dedup_lines(table(spark, texts))
    assert found.columns == ["doc_id", "text", "source", "simhash", "size", "plan", "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == dict(enumerate(kept))


def test_a_large_group_of_near_lines_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", 400)
    draw = random.Random(8)
    base = "".join(draw.choices("abcdefgh ", k=48))
    lines = [base[:at] + "".join(draw.choices("xyz", k=n)) + base[at + n :] for n in (1, 2, 3, 4) for at in range(0, 40, 3)]
    draw.shuffle(lines)
    kept = {i: line if not any(edit_distance(line, x) <= 2 for x in lines[:i]) else "" for i, line in enumerate(lines)}
    assert 2 < sum(map(bool, kept.values())) < len(lines)
    assert {r.doc_id: r.text for r in dedup_lines(table(spark, lines)).collect()} == kept


def test_order_minhash_sees_edits_and_order(spark):
    words = [f"w{i}" for i in range(400)]
    halves = " ".join(words[200:] + words[:200])
    texts = [" ".join(words), " ".join(words), " ".join(words[:380]), " ".join(reversed(words)), halves, None, "", "one", "the " * 3000]
    prints = table(spark, texts).select("doc_id", order_minhash(F.col("text")).alias("p"))
    first = F.broadcast(prints.where("doc_id = 0").select(F.col("p").alias("first")))
    rows = prints.join(first).select("doc_id", likeness(F.col("p"), F.col("first")).alias("like"), as_text(F.col("p")).alias("t"), F.size("p").alias("n"))
    by = {r.doc_id: r for r in rows.collect()}
    assert by[1].like == 1 and by[1].t == by[0].t
    assert 1 > by[2].like > 0.8 and by[3].like == 0 and by[4].like < by[2].like
    assert by[5].n == by[6].n == 0 and by[7].n == 1 and by[8].n == 64


@pytest.mark.parametrize("by_length", [False, True])
def test_mix_meets_the_targets(spark, by_length):
    draw = random.Random(6)
    rows = [(i, "w " * draw.randint(0, 40), ["a", "b", None][0 if i < 400 else 1 + i % 2], "x") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, plan string")
    found = mix_sources(docs, merit=F.length("text") + 1 if by_length else None).toPandas()
    assert len(found) == 1200 and found["copies"].between(0, 3).all()
    sums = found.assign(taken=found["copies"] * found["size"]).groupby("source", dropna=False)
    assert (abs(sums["taken"].sum() - sums["target"].first()) <= 40).all()
    total = found["size"].sum()
    assert np.allclose(sums["target"].first(), [total / 6, total / 3, total / 2])
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_fill_up_with_documents_that_fit(spark):
    """Ten invented documents a source, some of them far larger than what a source may take."""
    draw = random.Random(11)
    sizes = {(source, i): draw.choice((20, 35, 60, 90, 700)) for source in "abcdefgh" for i in range(10)}
    docs = [(n, "w " * size, source) for n, ((source, _), size) in enumerate(sizes.items())] + [(999, "w " * 30, "a")] * 3
    found = mix_sources(spark.createDataFrame(docs, "doc_id bigint, text string, source string"), weights=(1, 5), merit=F.length("text")).toPandas()
    assert found["copies"].between(0, 3).all() and found.loc[found["doc_id"] == 999, "copies"].nunique() == 1
    for _, rows in found.groupby("source"):
        missing = rows["target"].iloc[0] - (rows["copies"] * rows["size"]).sum()
        least = rows["copies"].min()
        once_more = rows[(rows["copies"] == least) & (least < 3)].groupby("doc_id")["size"].sum()
        # Nothing left would bring the source closer, unless it is close enough.
        assert abs(missing) <= rows["target"].iloc[0] * 0.01 or missing < 0 or (abs(missing - once_more) >= missing).all()


def test_lines_of_documents_without_an_id(spark):
    """Documents without an id come first, so they keep an invented line that all documents hold."""
    line = "an invented line that stands in every document"
    texts = [(None, f"{line}\nfirst"), (1, f"second\n{line}"), (2, line)] + [(i, f"{i}\n{line}\n{line}") for i in range(3, 40)]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in dedup_lines(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    assert found == {None: (2, 0, f"{line}\nfirst"), 1: (2, 1, "second"), 2: (1, 1, "")} | {i: (3, 2, str(i)) for i in range(3, 40)}
