"""Fingerprint groups, conversation trees and spelling variants against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

pytest.importorskip("tagtally.llm")

from tagtally.llm import prefix_tree, simhash_trie, spelling


def frame(spark, rows):
    # The extra columns bear names that the operators use themselves.
    return spark.createDataFrame(
        [(doc_id, text, 1, "x") for doc_id, text in rows], "doc_id long, text string, id int, fingerprint string"
    )


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(items, linked):
    """The least item that each one reaches, by comparing all pairs."""
    low = {item: item for item in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if low[a] > low[b] and linked(a, b):
                    low[a], changed = low[b], True
    return low


def test_fingerprint_groups(spark):
    rng = random.Random(4)
    rows = [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "ONE"), (6, "One two\nthree four"), (7, "é É 漢字 ß x"), (8, "long " * 40_000)]
    for k in range(25):
        text = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(rng.choice([5, 60, 900]))]
        rows += [(100 + 3 * k, " ".join(text)), (101 + 3 * k, " ".join([*text, "end"])), (102 + 3 * k, " ".join(text))]
    got = simhash_trie.near_duplicates(frame(spark, [*rows, rows[5], (None, "one")])).collect()
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    want = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(got) == len(rows) + 2
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got if r.doc_id} == {(k, f"{prints[k]:016x}", want[k]) for k in prints}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_rows_of_one_id_join_the_groups_of_their_texts(spark):
    rows = [(1, "a b c d e"), (2, "v w x y z"), (3, "a b c d e"), (3, "v w x y z"), (4, "p q r s t")]
    got = {r.doc_id: r.component_id for r in simhash_trie.near_duplicates(frame(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}


@pytest.mark.parametrize("node_rows", [4, 60, 5000])
def test_crowded_nodes_lose_no_link(spark, node_rows):
    """Groups of near fingerprints and single ones, with node pairs split at different sizes."""
    rng = random.Random(node_rows)
    values = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(6):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))) for _ in range(60)}
    values = np.array(sorted(values), np.uint64)
    table = spark.createDataFrame([(int(v), k) for k, v in enumerate(values.view(np.int64))], "fingerprint long, id long")
    links = simhash_trie.similar_prints(table, node_rows).collect()
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 4)
    want = simhash_trie.grouped(len(values), a, b)
    got = simhash_trie.grouped(len(values), np.array([x.a for x in links]), np.array([x.b for x in links]))
    assert (got == want).all()


def plain_tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ended = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ended.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("component_turns", [1, 15, 1000])
def test_conversation_tree(spark, component_turns):
    # Made-up turns: common openings, a long chain, copies, and a conversation without turns.
    rng = random.Random(2)
    said = {k: [(rng.choice(["user", "tool"]), rng.choice(["", "a", "bé", "漢字 x"])) for _ in range(rng.randint(1, 6))] for k in range(1, 60)}
    said[70] = [("user", "again")] * 90
    said[71], said[72], said[-7], said[99] = said[70][:60], said[70], said[3], []
    rows = [(c, t, role or None, text or None, 0) for c, turns in said.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows] + [(None, 1, "user", "lost", 0)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    known = spark.createDataFrame([(c,) for c in [*said, 99, None]], "conv_id long")
    got = prefix_tree.prefix_tree(turns, known, component_turns).collect()
    assert len(got) == len(set(got)) and {tuple(row) for row in got} == plain_tree(said)


def test_tree_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(turns, turns.select("conv_id")).count() == 0


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(6)
    counts = Counter({"banana" + "a" * k: 3 ** (k % 5) + 1 for k in range(1, 40)})
    for _ in range(60):
        word = "".join(rng.choices("abcé", k=rng.randint(7, 11)))
        for n in (5000, 400, 30, 2):
            counts[word] += n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "b", "éa"]) + word[at + 1 :]
    counts["x" * 3000] = 50
    counts["x" * 1700 + "y" + "x" * 1299] = 5
    counts = {word: n for word, n in counts.items() if len(word) >= 7}
    near = {a: [b for b in counts if abs(len(a) - len(b)) < 2 and one_letter_apart(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b), default=None) for a in counts}
    form = {a: b if b and counts[b] >= 10 * counts[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    assert got == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert sum(root(w) not in (w, form[w]) for w in counts) > 10


def test_words_of_texts(spark):
    rows = [(1, None), (2, ""), (3, "Ärztliche ärztliche ÄRZTLICHE words1words WORDSMITH"), (4, "wordsmith-short short"), (4, "wordsmith-short short")]
    got = {r.word: r.n for r in spelling.word_counts(frame(spark, rows)).collect()}
    # Only A to Z are lower-cased.
    assert got == {"wordsmith": 3, "Ärztliche": 2}
    assert spelling.grouped_spellings(frame(spark, [])).count() == 0


def test_words_are_never_broadcast(spark):
    """Not even when there are few: their number grows with the corpus, and a broadcast passes through the driver."""
    words = spark.createDataFrame([("station", 50), ("statiom", 2), ("stations", 3)], "word string, n long")
    found = spelling.spelling_variants(words)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {row.word: row.root for row in found.collect()} == dict.fromkeys(["station", "statiom", "stations"], "station")
