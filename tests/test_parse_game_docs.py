"""The JSON export parser against a brute-force line-by-line parser."""

import json

import pytest
from tagtally.plans import reports
from tests.conftest import catalog_dirs

INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _unique_keys(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def brute_force_parse(line_id, body):
    """What one line parses to, decided with Python's strict JSON parser."""
    empty = dict(line_id=line_id, game_id=None, title=None, developer=None, publisher=None, tags=None)
    try:
        doc = json.loads(body, parse_constant=_reject_constant, object_pairs_hook=_unique_keys)
    except ValueError:
        return {**empty, "reason": "unparsable"}
    if not isinstance(doc, dict):
        return {**empty, "reason": "unparsable"}
    out = dict(empty, reason=None)
    appid = doc.get("appid")
    if isinstance(appid, int) and not isinstance(appid, bool) and INT64[0] <= appid <= INT64[1]:
        out["game_id"] = appid
    if isinstance(doc.get("name"), str):
        out["title"] = doc["name"]
    for field in ("developer", "publisher", "tags"):
        value = doc.get(field)
        if value is None:
            continue
        if isinstance(value, dict):
            out["reason"] = "bad_field"
        elif isinstance(value, list):
            out[field] = [_text(v) for v in value]
        else:
            out[field] = [_text(value)]
    return out


# Made-up export lines for the test: every kind of damage the parser must handle.
ODD_LINES = [
    '{"appid": 10, "name": "A", "developer": ["X"], "publisher": ["P"], "tags": ["T"]}',
    '﻿{"appid": 11, "tags": ["T"]}',
    '{"appid": 12, "tags": ["T"],}',
    '{"appid": 13, "tags": ["T"]',
    "not json",
    "",
    "null",
    "[]",
    "{}",
    '   {"appid": 14, "tags": "Solo"}  \n',
    '{\n  "appid": 15,\n  "developer": "",\n  "tags": ["a", null, 1, true, 2.5]\n}',
    '{"appid": 16, "developer": [null], "publisher": [], "tags": {"Indie": 3}}',
    '{"appid": "17", "name": 5, "developer": "[\\"Name\\"]", "tags": null}',
    '{"appid": 18.5, "name": "\\u00c9t\\u00e9", "tags": ["\\u00e9", "é"]}',
    '{"appid": 12345678901234567890, "publisher": 7, "tags": [["x"], {"k": 1}]}',
]


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_export_parses_like_brute_force(spark, catalog):
    import duckdb

    rows = duckdb.connect().execute(
        f"SELECT line_id, body FROM read_parquet('{catalog}/game_docs.parquet')"
    ).fetchall()
    want = {line_id: brute_force_parse(line_id, body) for line_id, body in rows}
    got = {r.line_id: r.asDict() for r in reports.parse_game_docs(spark, catalog).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]
    assert any(w["reason"] == "unparsable" for w in want.values())


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_quarantine_summary_counts_failed_lines_per_file(spark, catalog):
    import duckdb
    from collections import Counter

    rows = duckdb.connect().execute(
        f"SELECT line_id, body, source_file FROM read_parquet('{catalog}/game_docs.parquet')"
    ).fetchall()
    want = Counter()
    for line_id, body, source_file in rows:
        reason = brute_force_parse(line_id, body)["reason"]
        if reason is not None:
            want[(source_file, reason)] += 1
    got = {(r.source_file, r.reason): r.lines for r in reports.quarantine_summary(spark, catalog).collect()}
    assert got == dict(want)


def _brute_docs_pairs(parsed, entity):
    from collections import Counter

    out = Counter()
    for doc in parsed:
        if doc["reason"] is not None:
            continue
        developer, names, tags = doc["developer"], doc[entity], doc["tags"]
        if developer is not None and "" in developer:
            continue
        if names is None or (names and tags is None) or (names and tags and None in names):
            continue
        for name in names:
            if name in ("", None):
                continue
            for tag in tags or []:
                out[(name, tag)] += 1
    return out


def _brute_docs_words(parsed):
    from collections import Counter

    out = Counter()
    for doc in parsed:
        if doc["reason"] is not None or doc["tags"] is None:
            continue
        line = " ".join("null" if t is None else t for t in doc["tags"])
        line = "".join(c for c in line.replace("Document", "").replace("tags=", "") if c not in ",[]{}").rstrip(" ")
        if line:
            out.update(line.split(" "))
    return out


@pytest.mark.parametrize("catalog", catalog_dirs())
def test_export_totals_follow_the_catalog_rules(spark, catalog):
    import duckdb

    from tagtally.streaming import runs

    rows = duckdb.connect().execute(
        f"SELECT line_id, body FROM read_parquet('{catalog}/game_docs.parquet')"
    ).fetchall()
    parsed = [brute_force_parse(line_id, body) for line_id, body in rows]
    for entity, run in (("publisher", runs.docs_to_publisher_tag_totals), ("developer", runs.docs_to_developer_tag_totals)):
        got = {(r[entity], r.tag): r["count"] for r in run(spark, catalog).collect()}
        assert got == dict(_brute_docs_pairs(parsed, entity)), entity
    words = {r.word: r["count"] for r in runs.docs_to_word_totals(spark, catalog).collect()}
    assert words == dict(_brute_docs_words(parsed))
    accepted = {r.line_id for r in runs.ingest_game_docs(spark, catalog).collect()}
    assert accepted == {d["line_id"] for d in parsed if d["reason"] is None}
