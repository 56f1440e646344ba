"""Counting rules on random small catalogs, against a brute-force implementation."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagtally import schemas
from tagtally.operators import pairs, words
from tests.fixtures import games_rows

# Made-up tag and name pieces, chosen to hit every cleaning rule.
TAG_PIECES = ["Action", "Free to Play", "Documentary", "tags=RPG", "1,000", "{x}", "[y]", "", " ", "a  b",
              "Indie ", "é", "null", "Docu ment"]
NAMES = ["Acme", "Birch", "", " ", "ACME"]

tags = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(TAG_PIECES)), max_size=5))
names = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(NAMES)), max_size=3))
documents = st.lists(st.tuples(st.integers(0, 3), names, names, tags), min_size=1, max_size=12)


def brute_words(docs):
    out = Counter()
    for _, _, _, tag_list in docs:
        if tag_list is None:
            continue
        line = " ".join("null" if t is None else t for t in tag_list)
        line = line.replace("Document", "").replace("tags=", "")
        line = "".join(c for c in line if c not in ",[]{}").rstrip(" ")
        if line:
            out.update(line.split(" "))
    return out


def brute_pairs(docs, entity_index):
    out = Counter()
    for doc in docs:
        developer, entity, tag_list = doc[1], doc[entity_index], doc[3]
        if developer is not None and "" in developer:
            continue
        if entity is None:
            continue
        if entity and tag_list is None:
            continue
        if entity and tag_list and any(e is None for e in entity):
            continue
        for e in entity:
            if e == "" or e is None:
                continue
            for t in tag_list or []:
                out[(e, t)] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=documents)
def test_counts_follow_the_rules(spark, docs):
    rows = [(i + 1, batch, developer, publisher, tag_list) for i, (batch, developer, publisher, tag_list) in enumerate(docs)]
    games = spark.createDataFrame(games_rows(rows), schemas.GAMES)
    got_words = Counter({r.word: r["count"] for r in words.word_totals(games).collect()})
    assert got_words == brute_words(docs)
    per_batch = words.word_counts_per_batch(games).collect()
    assert sum(r["count"] for r in per_batch) == sum(got_words.values())
    dev = Counter({(r.developer, r.tag): r["count"] for r in pairs.entity_tag_totals(games, "developer").collect()})
    pub = Counter({(r.publisher, r.tag): r["count"] for r in pairs.entity_tag_totals(games, "publisher").collect()})
    assert dev == brute_pairs(docs, 1)
    assert pub == brute_pairs(docs, 2)


# Made-up stored rows and new totals over a tiny key space, null tags included.
pub_keys = st.tuples(st.sampled_from(["P", "Q"]), st.one_of(st.none(), st.sampled_from(["", "a", "b"])))
stored = st.lists(st.tuples(pub_keys, st.integers(-5, 50)), max_size=8)
fresh = st.dictionaries(pub_keys, st.integers(1, 50), max_size=5)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old_rows=stored, new_totals=fresh)
def test_upsert_keeps_each_new_key_once_and_other_rows_as_stored(spark, old_rows, new_totals):
    from tagtally.sinks.keyed import upsert

    schema = "publisher string, tag string, count bigint"
    old = spark.createDataFrame([(p, t, c) for (p, t), c in old_rows], schema)
    new = spark.createDataFrame([(p, t, c) for (p, t), c in new_totals.items()], schema)
    got = Counter(tuple(r) for r in upsert(old, new, ["publisher", "tag"]).collect())
    want = Counter((p, t, c) for (p, t), c in new_totals.items())
    want.update((p, t, c) for (p, t), c in old_rows if (p, t) not in new_totals)
    assert got == want
    twice = upsert(upsert(old, new, ["publisher", "tag"]), new, ["publisher", "tag"])
    assert Counter(tuple(r) for r in twice.collect()) == want
