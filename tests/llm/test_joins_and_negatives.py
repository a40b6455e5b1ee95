"""Spelling variants, the exact similarity join and hard negatives against brute force. All inputs are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import hard_negatives, jaccard_join, spelling

SEED_WORDS = ["harbour", "lantern", "meadowland", "été", "Größenwahn", "aaaaaaaa", "x" * 300]


def edits(word, rng):
    at, letter = rng.randrange(len(word)), rng.choice("abcdxyzé")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_variants(counts, ratio):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng, rows = random.Random(1), [None, "", "short", "onlyonce"]
    for word in SEED_WORDS:
        word = word.lower()
        rows += [word] * 230
        for _ in range(12):
            variant = edits(word, rng)
            rows += [variant] * rng.choice([2, 3, 23, 40]) + [edits(variant, rng)] * 2
    counts = {w: n for w, n in Counter(rows).items() if w and len(w) >= 7 and n >= 2}
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in rows], "word string"))
    want = brute_variants(counts, 10)
    assert any(root != form for _, form, root, *_ in want if form)
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_words_of_texts(spark):
    rows = [(1, "Harbour-LANTERN, été Étéétéé ok"), (None, "seventy7letters"), (2, None), (3, ""), (1, "Harbour")]
    found = spelling.letter_words(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    assert Counter(map(tuple, found)) == Counter(
        [(1, "harbour"), (1, "lantern"), (1, "Étéétéé"), (None, "seventy"), (None, "letters"), (1, "harbour")]
    )


def test_variants_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


@pytest.mark.parametrize("percent", [60, 80, 85])
def test_similar_sets_share_a_key(percent):
    """Pairs that just reach the similarity, of all small sizes and some large ones."""
    rng = np.random.default_rng(percent)
    for n in [*range(1, 120), *range(120, 1_500, 90)] * 3:
        common = rng.integers(1, 2**63, n).astype(np.uint64)
        more = rng.integers(1, 2**63, n * 100 // percent - n).astype(np.uint64)
        cut = int(rng.integers(0, len(more) + 1))
        found = [jaccard_join.signature(np.unique(np.concatenate([common, part])), percent) for part in (more[:cut], more[cut:])]
        (index_a, probe_a), (index_b, probe_b) = [
            [set(keys[roles & role > 0].tolist()) for role in (jaccard_join.INDEXED, jaccard_join.PROBED)] for keys, roles, _ in found
        ]
        assert index_a & probe_b or index_b & probe_a


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(None, "a row without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "two words")]
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.choice([5, 8, 12, 30, 90, 400]))
        for copy in range(6):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            if copy == 5:
                text.append("end")
            rows.append((100 + group * 10 + copy, " ".join(text)))
    rows += rows[-3:]
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) or frozenset([tuple(w)] if w else []))
    label = list(range(len(rows)))
    for _ in range(8):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    least = {}
    for (doc_id, _), group in zip(rows, label):
        if doc_id is not None:
            least[group] = min(doc_id, least.get(group, doc_id))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, keys string")
    found = jaccard_join.similar_groups(docs, 80, 5).collect()
    assert Counter(map(tuple, found)) == Counter((i, len(s), least.get(g)) for (i, _), s, g in zip(rows, sets, label))


def test_only_sets_in_pairs_move(spark, tmp_path):
    spark.createDataFrame([(1, 2), (3, 4)], "a long, b long").write.parquet(str(tmp_path / "pairs"))
    rows = [(1, [1, 2, 3, 4]), (2, [1, 2, 3, 4, 5]), (3, [6, 7]), (4, [6, 8]), (5, [1, 2, 3, 4])]
    spark.createDataFrame(rows, "node long, shingles array<long>").write.parquet(str(tmp_path / "sets"))
    pairs, sets = (spark.read.parquet(str(tmp_path / name)) for name in ("pairs", "sets"))
    found = jaccard_join.confirmed(pairs, sets, 80)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Both sides of the comparison take only the sets that are in a pair.
    assert plan.count("Join LeftSemi") == 2
    assert [tuple(row) for row in found.collect()] == [(1, 2)]


def test_groups_of_nothing(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [3, 200, 2**20, 2**28])
def test_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size, (5, 150)), rng.integers(-size, size, (7, 150))
    primes, product = [], 1
    while product <= 2 * 150 * size**2:
        primes.append(hard_negatives.PRIMES[len(primes)])
        product *= primes[-1]
    assert (hard_negatives.exact_products(a, b, primes) == a.astype(object) @ b.T.astype(object)).all()


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 50)
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)], rng.randrange(3)) for i in range(200)]
    rows += [(300, None, 1), (301, [1.0, None], 1), (302, [float("nan")] * 6, 1), (303, [1.0] * 6, None), (304, [float("inf")] * 6, 0)]
    rows += [(None, [1.0] * 6, 1), (305, [1.0] * 5, 1), (306, [], 2), (307, [1e30] * 6, 2), rows[0], rows[1]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label long, score int")
    vectors = hard_negatives.whole_vectors(table)
    found = hard_negatives.mine_hard_negatives(vectors.where("vec_id % 20 = 0"), vectors)
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows[:200]}
    want = set()
    for i in range(0, 200, 20):
        scored = sorted((-sum(x * y for x, y in zip(whole[i][1], v)), j, label) for j, (label, v) in whole.items() if j != i)
        for p, positive in [(-s, j) for s, j, label in scored if label == whole[i][0]][:5]:
            hard = [(-s, j) for s, j, label in scored if label != whole[i][0] and 80 * p <= -100 * s <= 100 * p][:5]
            want |= {(i, positive, rank, j, p, s) for rank, (s, j) in enumerate(hard, 1)}
    assert want and Counter(map(tuple, found.collect())) == Counter(want)


def test_negatives_of_nothing(spark):
    none = hard_negatives.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label long"))
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0


def test_keys_take_no_disk_after_the_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jaccard_join, "scratch_dir", lambda *_: str(tmp_path))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "u v w x y z")], "doc_id long, text string")
    assert {(row.doc_id, row.component_id) for row in jaccard_join.similar_groups(docs).collect()} == {(1, 1), (2, 1), (3, 3)}
    kept = [path.name for path in tmp_path.iterdir() if "keys" in spark.read.parquet(str(path)).columns]
    assert kept and all(spark.read.parquet(str(tmp_path / name)).isEmpty() for name in kept)
