"""Corpus operators against brute force, exact round trips and held-out labels. All texts are made up."""

import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import contamination, hidden_markov, html_text, line_quality, near_duplicates, pieces, repeats, token_counts, top_k, toxicity
from tarmac.llm.labels import fold

WORDS = ["the", "of", "and", "river", "stone", "cloud", "Häuser", "été", "maps", "12", "late", "green", "walks", "x,", "a"]
ODD = [(1, None), (2, ""), (3, "one"), (3, "one"), (None, "a row without an id"), (4, " \n\t "), (5, "漢字 😀 <|endoftext|> é ▁")]


def words(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, copies, near copies, a passage in two texts, and a text that repeats itself."""
    passage, base = words(1, 120), words(2, 200)
    rows = ODD + [(10 + i, words(10 + i, 150)) for i in range(6)]
    rows += [(20, base), (21, base), (22, base + " end"), (23, "start " + base + " end")]
    rows += [(30, words(30, 40) + " " + passage + " " + words(31, 9)), (31, passage + " tail"), (32, "again and " * 200), (33, words(9, 9000))]
    # A column that clashes with a name that the operators use.
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, kept string").cache()


def texts(docs):
    return [(row.doc_id, row.text or "") for row in docs.collect()]


def test_near_duplicates_equal_brute_force(docs):
    rows = texts(docs)
    sets = []
    for _, text in rows:
        w = text.encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = {i: i for i, _ in rows if i is not None}
    for _ in rows:
        for (i, _), a in zip(rows, sets):
            for (j, _), b in zip(rows, sets):
                if i is not None and j is not None and a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter(
        (i, len(s), group.get(i)) for (i, _), s in zip(rows, sets)
    )
    assert all(r.kept == (r.doc_id == r.component_id or r.doc_id is None) for r in found)


@pytest.mark.parametrize("bucket", [1_024, 1])
def test_repeats_equal_brute_force(docs, monkeypatch, bucket):
    """Also with every bucket compared by window instead of by suffix array."""
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", bucket)
    data, least, places = [text.encode() for _, text in texts(docs)], 200, defaultdict(list)
    for n, text in enumerate(data):
        for i in range(len(text) - least + 1):
            places[text[i : i + least]].append((n, i))
    kept = [bytearray(text) for text in data]
    gone = [bytearray(len(text)) for text in data]
    for found in places.values():
        for n, i in found if len(found) > 1 else ():
            gone[n][i : i + least] = b"\1" * least
    expected = Counter((len(text), bytes(b for b, g in zip(k, g_) if not g)) for text, k, g_ in zip(data, kept, gone))
    assert Counter((r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs, least).collect()) == expected


def test_digests_come_with_the_text_that_is_left(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"first {passage}"), (2, f"{passage} second"), (3, "alone"), (4, None)], "doc_id long, text string")
    left = {row.doc_id: row.text for row in repeats.digests(repeats.remove_repeats(docs, 400)).collect()}
    assert left == {1: "first ", 2: " second", 3: "alone", 4: ""}


def test_maximal_repeats_list_all_occurrences():
    found = repeats.maximal_repeats([b"xabcdefghijy", b"zabcdefghijw", b"qabcdefghijy"], 9)
    groups = {
        (length, tuple(sorted(zip(found.segment[a:b].tolist(), found.offset[a:b].tolist())))) for length, a, b in found.intervals
    }
    assert groups == {(10, ((0, 1), (1, 1), (2, 1))), (11, ((0, 1), (2, 1)))}


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in pieces.encode_documents(docs, path).collect())
    assert found == Counter((i, tuple(library.encode(t)), library.decode(library.encode(t))) for i, t in texts(docs))


def test_long_words_equal_the_library():
    """Words without spaces, where merges could wait for each other: letters, rows of one sign, no known characters."""
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(7)
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    long = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoinshrdlu", "abcXYZ019+/", "的一是x") for n in (257, 900, 3_000)]
    long += ["".join(rng.choice("=-a ") * rng.randrange(1, 400) for _ in range(6)) for _ in range(40)]
    assert [ids.tolist() for ids in model.encode(long)] == [library.encode(text) for text in long]


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = Counter(map(tuple, token_counts.count_tokens(docs, path).collect()))
    assert found == Counter((i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts(docs))


@pytest.mark.parametrize("block", [8_192, 20])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    """Also with the candidates dealt over several tasks."""
    monkeypatch.setattr(top_k, "CANDIDATES_PER_BLOCK", block)
    monkeypatch.setattr(top_k, "BLOCKS_PER_PART", 2)
    rng = random.Random(3)
    rows = [(i, [rng.randint(-2, 2) / 4 for _ in range(3)]) for i in range(230)]
    odd = [(300, None), (400, [1.0, None, 0.0]), (500, [1.0, float("nan"), 0.0]), (600, [float("inf"), 0.0, 0.0])]
    vectors = top_k.quantise(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    found = {tuple(r) for r in top_k.exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, 10).collect()}
    whole = {i: [int(1024 * x) for x in v] for i, v in rows}
    score = lambda i, j: sum(a * b for a, b in zip(whole[i], whole[j]))
    expected = set()
    for i in (0, 100, 200):
        best = sorted((-score(i, j), j) for j in whole if j != i)[:10]
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert found == expected
    assert top_k.exact_top_k(vectors.limit(0), vectors, 10).count() == 0


def test_main_text():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <div id="top-menu"><a href="/">Home</a></div><header>Site</header>
    <article><h1>Tea &amp; cake</h1><p>It  is\nlate.<p>Yes.<div class="ad">Buy!</div><section class="comments"><p>First!</p></section></article>
    <footer>Imprint</footer>"""
    assert html_text.main_text(page) == "Tea & cake\nIt is late.\nYes."
    body = "This is the text that a reader came for, and it goes on for a while with the words of a sentence."
    plain = f"<ul><li><a href=1>Other</a></li></ul><h2>Head</h2><p>{body}</p><p>Short.</p><div class=sidebar>{body}</div>"
    assert html_text.main_text(plain) == f"Head\n{body}\nShort."
    named = '<h2 id="social-life">Life</h2><p title="the hidden lake">A lake.<ul><li><a href=2>Linked</a></ul><div class="cookie-banner">No</div>'
    assert html_text.main_text(f"<article>{named}<section id=related-work>Work<div hidden>No</div></article>") == "Life\nA lake.\nLinked\nWork"
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_leaks_with_other_names_and_numbers(spark):
    item = "Anna has 12 apples and gives 5 to Tom Smith, then Anna walks 3.5 km to school."
    docs = spark.createDataFrame(
        [
            (1, "Hello. " + item.upper().lower()),
            (2, "Well, Maria has 7 apples and gives 2 to Peter Jones, then Maria walks 10km to school."),
            (3, "Well, Maria has 7 apples and gives 7 to Peter Jones, then Lisa walks 7 km to school."),
            (4, None), (5, ""), (6, words(6, 300)),
        ],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(1, "So " + item), (2, "too short"), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 1)}


def leaked(spark, pairs):
    """The numbers of the pairs of an item and a document in which the item is found in its document."""
    docs = spark.createDataFrame([(i, doc) for i, (_, doc) in enumerate(pairs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(pairs)], "item_id long, text string")
    return {r.doc_id for r in contamination.find_leaks(docs, benchmark).collect() if r.doc_id == r.item_id}


def test_leaks_with_numbers_that_do_not_correspond(spark):
    pairs = [
        (
            "on the way home we met Anna near the old mill and later that day Anna sold us three of her best hens",
            "on the way home we met Anna near the old mill and later that day Lisa sold us three of her best hens",
        ),
        ("a farm has 2 dogs and 2 cats so how many animals live there", "a farm has 3 dogs and 5 cats so how many animals live there"),
        ("a bus waits 1 hour here and then 2 hours at the port", "a bus waits 3 hours here and then 5 hours at the port"),
        ("we saw Anna pay 5 to Tom and Anna pay 6 to Eva", "we saw Lisa pay 4 to Ben and Mary pay 7 to Ida"),
    ]
    assert leaked(spark, pairs) == {0, 1, 2}


def test_leaks_with_other_names_at_sentence_starts(spark):
    pairs = [
        (
            "Anna has 12 apples. Anna gives 5 to Tom. Anna eats 3 of them. How many are left?",
            "Maria has 9 apples. Maria gives 2 to Ben. Maria eats 4 of them. How many are left?",
        ),
        ("What is the sum of 12 and 30?", "Tell me what is the sum of 15 and 41?"),
        ("So Anna pays 5 to Tom. Anna pays 6 to Eva.", "So Lisa pays 4 to Ben. Mary pays 7 to Ida."),
    ]
    assert leaked(spark, pairs) == {0, 1}


def test_leaks_with_inserted_and_missing_words(spark):
    text = "a farmer walks to the market with seven brown hens and sells most of them before noon while rain falls on the roofs"
    split = text.split()
    named = "Tom has 12 apples and gives 5 away, then Tom walks home and eats 3 of them with Tom"
    pairs = [
        (text, " ".join(["once", *split[:11], "really", *split[11:]])),
        (text, " ".join(["once", *split[:11], *split[12:]])),
        (" ".join(split[:12]), " ".join([*split[:7], "big", *split[7:12]])),
        (named, named.replace("Tom", "Ann Lee")),
        (named.replace("Tom", "Ann Lee"), named),
        (text, " ".join([*split[:7], *words(8, 100).split(), *split[15:]])),
    ]
    assert leaked(spark, pairs) == {0, 1, 2, 3, 4}


def test_numbers_alone_are_no_leak(spark):
    """Made-up tables of numbers against items that ask something about numbers."""
    rng = random.Random(4)
    numbers = lambda: " ".join(str(rng.randint(1, 999)) for _ in range(12))
    asked, listed = "find the mean of " + numbers(), numbers()
    pairs = [(asked, numbers() + " " + numbers()), (asked, "please find the mean of " + numbers()), (listed, numbers()), (listed, "so " + listed)]
    assert leaked(spark, pairs) == {1, 3}


def test_short_leaks_at_any_place(spark):
    item, copy = "which large river flows past the old stone bridge here", "which large river flows past the new stone bridge here"
    pairs = [(item, f"{'so ' * n}{copy}") for n in range(3)] + [("who built the old stone bridge", f"{'so ' * n}who built the old stone bridge") for n in range(3)]
    assert leaked(spark, pairs) == set(range(6))


def test_model_beats_word_counts_on_held_out_texts(spark):
    """Two made-up languages, which the model's states can tell apart."""
    rows = [(i, " ".join(random.Random(i).choices([f"{'ab'[i % 2]}{n}" for n in range(60)], k=80))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "unseen")], "doc_id long, text string")
    found = hidden_markov.score_texts(docs, fold("doc_id", 7) == 2).collect()
    held = [r for r in found if r.held_out and r.n_tokens > 10]
    assert len(found) == 402 and held
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert {r.doc_id: r.n_tokens for r in found}[900] == 1


def test_state_probabilities_equal_full_enumeration():
    """Every path of states through short sequences of made-up probabilities."""
    random_state = np.random.RandomState(5)
    start, move = random_state.dirichlet([1] * 3), random_state.dirichlet([1] * 3, 3)
    lengths = np.array([2, 4, 1, 4])
    begin = np.cumsum(lengths) - lengths
    local = random_state.rand(3, lengths.sum())
    active, places, owner = hidden_markov._by_time(begin, lengths)
    _, scale = hidden_markov._forward(local[:, places], active, start[:, None], move)
    likelihood = np.exp(np.bincount(owner, np.log(scale)))
    found, moves = hidden_markov._posterior(local[:, places], active, np.repeat(start[:, None], 4, 1), move)
    in_order = np.empty_like(found)
    in_order[:, places] = found
    all_moves = np.zeros((3, 3))
    for i, (first, n) in enumerate(zip(begin, lengths)):
        total, states = 0.0, np.zeros((3, n))
        here = np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            p = start[path[0]] * np.prod([move[a, b] for a, b in zip(path, path[1:])])
            p *= np.prod([local[k, first + t] for t, k in enumerate(path)])
            total += p
            for t, k in enumerate(path):
                states[k, t] += p
            for a, b in zip(path, path[1:]):
                here[a, b] += p
        all_moves += here / total
        assert np.isclose(likelihood[i], total)
        assert np.allclose(in_order[:, first : first + n], states / total)
    assert np.allclose(moves, all_moves)


def test_joined_words_score_like_broadcast_ones(spark, monkeypatch):
    """Odd rows too: a repeated row, null and empty texts, unseen words and a column named like an intermediate one."""
    rows = [(i, " ".join(random.Random(i).choices([f"w{n}" for n in range(90)], range(1, 91), k=400)), i) for i in range(60)]
    rows += [rows[3], (100, None, 0), (101, "", 0), (102, "never seen NEVER w5", 0), (None, "w1 w2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, symbols long")
    monkeypatch.setattr(hidden_markov, "SYMBOLS", 5)
    results = []
    for table in (500, 20, 0):
        monkeypatch.setattr(hidden_markov, "TABLE", table)
        monkeypatch.setattr(hidden_markov, "SYMBOLS", min(5, table))
        results.append(sorted(map(tuple, hidden_markov.score_texts(docs, fold("doc_id", 7) == 2).collect()), key=str))
    assert len(results[0]) == len(rows)
    for one, two in zip(results[0], results[1]):
        assert one[:5] == two[:5] and np.allclose(one[5:], two[5:], rtol=1e-4)
    # Without a table the rounds can't tell words apart, but counts and base scores stay.
    for one, two in zip(results[0], results[2]):
        assert one[:5] == two[:5] and np.isclose(one[5], two[5])
    trained = Counter(w for i, text, _ in rows if zlib.crc32(str("" if i is None else i).encode()) % 7 != 2 for w in [*(text or "").lower().split(), "\n"])
    whole = sum(trained.values()) + len(trained) + 1
    expected = {i: sum(math.log10((trained[w] + 1) / whole) for w in [*(text or "").lower().split(), "\n"]) for i, text, _ in rows}
    assert all(np.isclose(row[5], expected[row[0]]) for row in results[1])


def test_classifiers_on_held_out_texts():
    rng = random.Random(5)
    insults = ["blockhead", "dimwit", "nitwit"]
    made = [(words(i, 60) + (" " + rng.choice(insults) + " " + words(-i, 5)) * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit(made[:300])
    savings = toxicity.Savings(model)
    assert [int(savings.most(text) >= model.threshold) for text, _ in made[300:]] == [label for _, label in made[300:]]
    assert savings.most(None) == savings.most("") == 0
    lines = [("\n".join([words(i, 12) + "." if i % 3 else words(i, 12).upper() + "!! %%% $$$"] * 3), int(i % 3 > 0)) for i in range(150)]
    scores = line_quality.quality([text for text, _ in lines[100:]] + ["", None], line_quality.fit(lines[:100]))
    assert [int(s >= 0.5) for s in scores[:-2]] == [label for _, label in lines[100:]]
    assert ((scores >= 0) & (scores <= 1)).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tokenizers = os.environ["TOKENIZER_DIR"]
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert pieces.encode_documents(none, os.path.join(tokenizers, "piece_bpe_32k.model")).count() == 0
    assert token_counts.count_tokens(none, os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0
    assert hidden_markov.score_texts(none, fold("doc_id", 7) == 2).count() == 0
    assert contamination.find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
