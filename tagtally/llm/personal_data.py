"""Personal data in texts: fixed patterns, plus spans that weak labelers agree on.

Spans that match a strict pattern are always reported.  Looser candidates, such
as ``jo (at) example (dot) org`` or a phone number without its country code, are
judged by three labelers that vote or abstain: the strict pattern, word lists,
and the words before the span.  Expectation-maximisation estimates how reliable
each labeler is from all candidates of the corpus, and a logistic classifier
trained on the resulting probabilities makes the final decision.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import materialise, per_row

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats keep long runs of digits linear to scan.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(r"(?<![\w.])[\w.+-]{1,64} ?(?:\(at\)|\[at\]) ?[\w-]{1,64}(?: ?(?:\(dot\)|\[dot\]|\.) ?[\w-]{1,64}){1,4}", re.ASCII),
    "phone": re.compile(r"(?<![\w+.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])", re.ASCII),
}
DOMAIN_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu"}
CUES = {
    "email": {"email", "e-mail", "mail", "contact", "write", "reach", "correo", "courriel"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "whatsapp", "telefon", "teléfono", "téléphone"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"},
    "ip": {"ip", "address", "host", "server"},
}
AGAINST = {"version", "isbn", "order", "invoice", "article", "figure", "page", "part", "model"}

SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("stop", pa.int64()), ("base", pa.bool_()), ("pattern", pa.string())])
FOUND = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS), ("base_sha256", pa.string()), ("found", pa.list_(SPAN))])
FOUND_DDL = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
    "found array<struct<start: long, rank: int, stop: long, base: boolean, pattern: string>>"
)


def luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str):
    """Leftmost matches, found from each @ so that long runs of letters stay cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Strict matches as (start, rank of the kind, end), in that order.

    A match that fails its check (address parts, digit counts, check digit) is
    dropped, and the search goes on behind it.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def votes(text: str, start: int, stop: int, kind: str, strict: bool) -> str:
    """The labelers' votes on a span (+, - or 0 for abstaining), after the kind: ``phone:0+0``."""
    before = re.findall(r"[\w-]+", text[max(0, start - 40) : start].lower())[-4:]
    last = re.split(r"\W+", text[start:stop].lower())[-1]
    listed = "0" if kind != "email" else "+" if last in DOMAIN_ENDINGS else "-"
    context = "+" if CUES[kind] & set(before) else "-" if AGAINST & set(before) else "0"
    return f"{kind}:{'+' if strict else '0'}{listed}{context}"


def candidates(doc_id: int | None, text: str | None) -> list[tuple]:
    """One row of FOUND: counts and digest of the strict spans, and all spans with their votes."""
    text = text or ""
    base = base_spans(text)
    spelled = ",".join(f"{KINDS[rank]}:{start}:{stop}" for start, rank, stop in base)
    spans = [(start, rank, stop, True, votes(text, start, stop, KINDS[rank], True)) for start, rank, stop in base]
    for kind, pattern in LOOSE.items():
        for match in pattern.finditer(text):
            if not any(start < match.end() and match.start() < stop for start, _, stop in base):
                rank = KINDS.index(kind)
                spans.append((match.start(), rank, match.end(), False, votes(text, *match.span(), kind, False)))
    counts = [sum(rank == k for _, rank, _ in base) for k in range(len(KINDS))]
    return [(doc_id, *counts, hashlib.sha256(spelled.encode()).hexdigest(),
             [dict(zip(("start", "rank", "stop", "base", "pattern"), span, strict=True)) for span in spans])]


def reliable_patterns(counts: dict[str, int], rounds: int = 50) -> set[str]:
    """The vote patterns (``kind:votes``) that the final classifier accepts.

    counts: how many spans of the corpus have each pattern.  Their number is
    fixed by kinds, labelers and votes, however large the corpus is.
    """
    patterns = sorted(counts)
    if not patterns:
        return set()
    weight = np.array([counts[p] for p in patterns], float)
    cast = np.array([["+-0".index(v) for v in p.split(":")[1]] for p in patterns])
    shown = np.eye(3)[cast]
    # Start from the share of positive votes, then alternate reliabilities and posteriors.
    truth = np.clip(0.5 + 0.3 * (shown[:, :, 0].sum(1) - shown[:, :, 1].sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for side in (truth, 1 - truth):
            mass = weight * side
            rates = (np.einsum("p,plv->lv", mass, shown) + 1) / (mass.sum() + 3)
            logs.append(np.log((mass.sum() + 1) / (weight.sum() + 2)) + (np.log(rates) * shown).sum((1, 2)))
        truth = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    kinds = np.eye(len(KINDS))[[KINDS.index(p.split(":")[0]) for p in patterns]]
    x = np.concatenate((shown.reshape(len(patterns), -1), kinds), axis=1)
    share, beta = weight / weight.sum(), np.zeros(x.shape[1])
    for _ in range(3000):
        error = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30))) - truth
        beta -= 0.5 * (x.T @ (share * error) + 1e-4 * beta)
    return {p for p, score in zip(patterns, x @ beta, strict=True) if score > 0 and "+" in p}


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    spans lists ``kind:start:end`` by start, then kind, in code points with the
    end exclusive; base_sha256 is the digest of the strict ones written alike.
    A null text is an empty one, without spans.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialise(ids.mapInArrow(per_row(FOUND, candidates), FOUND_DDL), "spans")
    counts = rows.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count()
    accepted = sorted(reliable_patterns({row["pattern"]: row["count"] for row in counts.collect()}))
    names = F.array(*map(F.lit, KINDS))
    kept = F.filter("found", lambda s: s["base"] | s["pattern"].isin(accepted)) if accepted else F.filter("found", lambda s: s["base"])
    spelled = F.transform(
        F.array_sort(kept),
        lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["stop"].cast("string")),
    )
    return rows.select(*[name for name in FOUND.names if name != "found"], F.array_join(spelled, ",").alias("spans"))
