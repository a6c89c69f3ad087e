"""Manifest, whitening and packing against plain versions, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from dwellspark.config import materialize
from dwellspark.functions.digests import row_digest
from dwellspark.llm.merkle import ADDRESSES, BLOCK_LEAVES, build_manifest, verify
from dwellspark.llm.packing import best_fit, fill_bins, least_bins, n_bins, pack_pieces, sequences, token_pieces
from dwellspark.llm.queries import embedding_whitening, packed_documents
from dwellspark.llm.whitening import characteristic_polynomial, largest_roots, null_vector, roots_above, whitened_embeddings
from dwellspark.operators.places import place_in_groups
from pyspark.sql import functions as F


def test_places_count_from_zero_in_each_group(spark):
    rows = [("a" if i % 3 else "b", None if i % 50 == 0 else i % 97) for i in range(5000)]
    found = place_in_groups(spark.createDataFrame(rows, "name string, n int").repartition(7), "name", ["n"]).collect()
    for name in "ab":
        part = sorted((r.place, r.n if r.n is not None else -1, r.of) for r in found if r.name == name)
        assert [p for p, _, _ in part] == list(range(len(part))) and {of for _, _, of in part} == {len(part)}
        assert [n for _, n, _ in part] == sorted(n for _, n, _ in part)


def h(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of digests and each one's siblings, level by level."""
    owners, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    siblings[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, owners = [h("".join(nodes[i] for i in run)) for run in runs], [[leaf for i in run for leaf in owners[i]] for run in runs]
    return nodes[0], siblings


def plain_manifest(rows):
    """``rows``: (id, group, leaf, received). Results per row, by the rules written out one by one."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[name] = plain_tree([r[2] for r in groups[name]])
    root, above = plain_tree([trees[name][0] for name in names])
    found = []
    for name, upper in zip(names, above):
        subroot, siblings = trees[name]
        for (row_id, _, leaf, received), lower in zip(groups[name], siblings):
            folded = received or leaf
            for left, right in lower + upper:
                folded = h(left + folded + right)
            found.append((row_id, leaf, subroot, root, h("".join(a + b for a, b in lower + upper)), folded, folded == root))
    return found


def test_van_emde_boas_order_is_a_permutation_of_whole_subtrees():
    places = ADDRESSES[4]
    assert sorted(np.concatenate(places).tolist()) == list(range(585))
    # Split at half height: every node at depth two is followed by its eight leaves.
    assert all(places[3][8 * i : 8 * i + 8].tolist() == list(range(at + 1, at + 9)) for i, at in enumerate(places[2].tolist()))


def test_manifest_equals_plain_tree(spark):
    groups = ["en"] * (BLOCK_LEAVES * 8 + 3) + ["de"] * 65 + ["é"] * 8 + [None] * 9 + ["", "lone"]
    texts = [None, "", "Ab", "é" * 50] + [f"Text {i}" for i in range(len(groups) - 4)]
    rows = [(i if i % 500 else 7, g, t, "clash") for i, (g, t) in enumerate(zip(groups, texts))] + [(None, "de", "x", "clash")] * 3
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, place string")
    received = F.when(F.col("doc_id") % 3 == 0, row_digest(F.col("doc_id"), F.lower("text")))
    got = [tuple(r) for r in verify(build_manifest(docs, row_digest(F.col("doc_id"), F.col("text")), "doc_id", "lang", received)).collect()]

    def leaf(row_id, text):
        return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row_id, text)))

    want = plain_manifest([(i, g, leaf(i, t), leaf(i, t.lower() if t else t) if i is not None and i % 3 == 0 else None) for i, g, t, _ in rows])
    assert Counter(got) == Counter(want)
    assert {verified for *_, verified in got} == {True, False}


def test_manifest_of_an_empty_table_and_of_one_row(spark):
    docs = spark.createDataFrame([(5, None, "x")], "doc_id bigint, lang string, text string")
    leaf = row_digest(F.col("text"))
    assert verify(build_manifest(docs.limit(0), leaf, "doc_id", "lang")).collect() == []
    (row,) = verify(build_manifest(docs, leaf, "doc_id", "lang")).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == h("1:x") and row.proof_sha256 == h("") and row.verified


def test_characteristic_polynomial_and_its_roots_are_exact(spark):
    roots = [10**12, 10**12, 50, 3, 0]
    turn = np.array([[1, 2, 0, 0, 0], [0, 1, 3, 0, 0], [0, 0, 1, -1, 0], [0, 0, 0, 1, 2], [0, 0, 0, 0, 1]], dtype=object)
    back = np.array(np.round(np.linalg.inv(turn.astype(float))).astype(int), dtype=object)
    polynomial = characteristic_polynomial(spark, turn @ np.diag(np.array(roots, dtype=object)) @ back)
    want = [1]
    for root in roots:
        want = [a - root * b for a, b in zip([0, *want], [*want, 0])]
    assert polynomial == want
    assert [roots_above(polynomial, t) for t in (-1, 0, 3, 49, 10**12 - 1, 10**12)] == [5, 4, 3, 3, 2, 0]
    assert [r / 2**100 for r in largest_roots(polynomial, 5, 10**13)] == roots


def test_components_of_variances_that_almost_agree():
    """Two variances that differ in the 15th digit still get their own components."""
    matrix = np.diag(np.array([10**15, 10**15 + 1, 7], dtype=object))
    found = null_vector(matrix, (10**15 + 1) << 100, [])
    assert np.allclose(found, [0, 1, 0], atol=1e-14)


def made_up_vectors(n=700, d=6):
    """Invented vectors of unequal spread, with copies, a NULL, an empty one, NaN, infinite, NULL entries and another length."""
    draw = np.random.default_rng(4)
    found = (draw.standard_normal((n, d)) * [3, 2, 1, 0.5, 0.2, 0.1] + 5).astype(np.float32).tolist()
    return found + found[:90] + [None, [], [float("nan")] * d, [float("inf")] * d, [None] + [1.0] * (d - 1), [1.0, 2.0]]


def test_whitening_equals_eigenvectors_in_numpy(spark):
    rows = [(i, v, "clash") for i, v in enumerate(made_up_vectors())]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string").repartition(5)
    got = defaultdict(dict)
    for r in whitened_embeddings(frame).collect():
        got[r.component][r.vec_id] = r
    x = np.floor(np.array([v for _, v, _ in rows[:790]]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert sorted(got) == [1, 2, 3, 4] and all(sorted(part) == list(range(790)) for part in got.values())
    for component, part in got.items():
        want = (x - fit.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        have = np.array([part[i].whitened for i in range(790)])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-9
        assert abs(part[0].explained - values[-component] / values.sum()) < 1e-12 and part[0].identity_error < 1e-9 and part[0].n == len(fit)
    off = x * len(fit) - fit.sum(axis=0)
    assert [int(got[1][i].deviation) for i in range(790)] == (off**2).sum(axis=1).tolist()


def test_whitening_of_odd_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitened_embeddings(spark.createDataFrame([], schema)).collect() == []
    assert whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    # Two different vectors vary in one direction only; huge entries stay exact.
    for size in (1.0, 3e30):
        found = whitened_embeddings(spark.createDataFrame([(1, [0.0, size]), (2, [size, 0.0])], schema)).collect()
        assert [(r.component, round(abs(r.whitened), 9), r.explained) for r in found] == [(1, 1.0, 1.0)] * 2


def least_number(items, capacity):
    """Fewest bins by trying every assignment."""
    items, best = sorted(items, reverse=True), len(items)

    def place(i, spaces):
        nonlocal best
        if len(spaces) >= best:
            return
        if i == len(items):
            best = len(spaces)
            return
        for at in {space: at for at, space in enumerate(spaces) if space >= items[i]}.values():
            place(i + 1, [*spaces[:at], spaces[at] - items[i], *spaces[at + 1 :]])
        place(i + 1, [*spaces, capacity - items[i]])

    place(0, [])
    return best


def test_fillings_use_the_fewest_bins():
    draw, improved = random.Random(9), 0
    for _ in range(400):
        capacity = draw.choice([10, 20, 37, 60])
        items = [draw.randint(capacity // 5 + 1, capacity // 2 + 1) if draw.random() < 0.7 else draw.randint(1, capacity) for _ in range(draw.randint(0, 10))]
        counts, held = Counter(items), Counter()
        fillings, fewest = fill_bins(counts, capacity), least_number(items, capacity)
        for n, filling in fillings:
            assert n > 0 and sum(length * times for length, times in filling) <= capacity
            held.update({length: n * times for length, times in filling})
        assert held == counts and least_bins(counts, capacity) <= fewest == n_bins(fillings)
        improved += n_bins(best_fit(counts, capacity)) > fewest
    assert improved  # the search does better than best fit alone


def test_fillings_of_very_many_items_are_few():
    draw = random.Random(2)
    counts = {length: draw.randint(10**6, 10**9) for length in draw.sample(range(1, 4097), 3000)}
    fillings = fill_bins(counts, 4096)
    assert sum(n * times for n, filling in fillings for _, times in filling) == sum(counts.values())
    assert len(fillings) < 3 * 4096 and n_bins(fillings) < 1.005 * least_bins(counts, 4096)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_hold_the_tokens_of_every_text(spark, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    letters = "aB Σς'\t\ń̸<=>é'sT1٣.!\x1c\x85 ‍Å"
    draw = random.Random(3)
    # Invented texts of odd characters, blanks, a very long text, a very long word and a special token's name.
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n", "Word, word. " * 3000, "q" * 9000, "a<|endoftext|>b <|ENDOFTEXT|>", "isn't it's, they'LL!!"] + texts[:5]
    docs = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, length int")
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity=64), "pieces")
    packed = pack_pieces(pieces, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    wanted = Counter()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.update((i // 2, at // 64, at, tuple(ids[at : at + 64])) for at in range(0, len(ids), 64))
    rows = [(r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in packed.itertuples()]
    assert Counter(rows) == wanted
    for _, part in packed.groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum()[:-1]] and part["length"].sum() <= 64
    whole = {r.sequence_id: bytes(r.ids) for r in sequences(spark.createDataFrame(packed)).collect()}
    assert whole == {i: b"".join(part["ids"]) for i, part in packed.groupby("sequence_id")}
    assert pack_pieces(pieces.limit(0), capacity=64).collect() == []


def test_queries_return_a_row_per_piece_and_component(spark, small):
    packed = packed_documents(spark, small).toPandas()
    assert packed.columns.tolist() == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    filled = packed.groupby("sequence_id")["length"].sum()
    assert filled.max() <= 4096 and len(filled) == -(-packed["length"].sum() // 4096)
    assert zlib.crc32(np.array([1], "<u4").tobytes()) not in packed["ids_crc32"][packed["length"] > 1].tolist()
    whitened = embedding_whitening(spark, small).toPandas()
    assert whitened.columns.tolist() == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert whitened["identity_error"].max() < 1e-9 and len(whitened) == 4 * whitened["vec_id"].nunique()
