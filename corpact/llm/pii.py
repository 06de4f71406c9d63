"""Find personal data in whole texts by anchors.

One Aho-Corasick pass finds the characters and words that personal data cannot
do without: at-signs, plus signs, digits, opening brackets, URL schemes and
identifier cues.  A small parser for each kind then expands the anchor to the
full span and validates it.  Every parser starts at or after the end of its
kind's last span, so spans of a kind never overlap and the leftmost one wins.
"""

from __future__ import annotations

import functools
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds beyond the base ones: North American numbers without a country code, URLs with a login, keys and passwords.
MORE_KINDS = ("local_phone", "login_url", "secret")
KINDS = BASE_KINDS + MORE_KINDS

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"\([2-9][0-9]{2}\) ?[2-9][0-9]{2}[ -][0-9]{4}(?![0-9])")
LOGIN = re.compile(r"[^\s/@:]++:[^\s/@]++@[A-Za-z0-9.-]++(?:/[^\s]*+)?")
#: Words that end, or stand in, the names of keys and passwords; they are found in lower, upper and title case.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "private_key")
#: What follows such a word: the rest of the name, then a value after = or :, with blanks and quotes as one likes.
#: Only a value right after = may lack digits, which tells values from prose.
ASSIGNED = re.compile(r"""[A-Za-z0-9_-]*+["']?(?:=(?=[^\s"']{8})|[ \t]*+[:=][ \t]*+["']?(?=[^\s"'0-9]*+[0-9]))[^\s"']{8,}+["']?""")
SECRETS = {form(name): ASSIGNED for name in SECRET_NAMES for form in (str.lower, str.upper, str.title)} | {"AKIA": re.compile(r"[A-Z0-9]{16}(?![A-Z0-9])")}
ANCHORS = {"@": "email", "+": "phone", "(": "local_phone", "://": "login_url"} | dict.fromkeys("0123456789", "digit") | dict.fromkeys(SECRETS, "secret")

Span = tuple[int, int] | None


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_at(text: str, at: int, free: int) -> Span:
    """The address round the at-sign at ``at``, none of it before ``free``."""
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1)
    return (start, domain.end()) if domain and start < at else None


@functools.cache
def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for cue, kind in ANCHORS.items():
        found.add_word(cue, (len(cue), cue, kind))
    found.make_automaton()
    return found


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by start, then kind; ends are exclusive."""
    if not text:
        return []
    spans: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end  # a failing match is used up too
        if valid:
            spans.append((kind, start, end))

    for last, (size, cue, kind) in automaton().iter(text):
        at = last - size + 1
        if kind == "digit":
            starts_run = at == 0 or text[at - 1] not in "0123456789"
            if starts_run and at >= free["ip"] and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.groups()))
            if at >= free["card"]:
                end = DIGIT_GROUPS.match(text, at).end()
                digits = text[at:end].replace(" ", "").replace("-", "") if end - at <= 40 else ""
                take("card", at, end, 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif kind == "email":
            if span := email_at(text, at, free["email"]):
                take("email", *span)
        elif kind == "phone":
            if m := PHONE.match(text, at):
                take("phone", at, m.end(), 10 <= sum(map(str.isdigit, m[0])) <= 15)
        elif kind == "secret":
            if at >= free["secret"] and (m := SECRETS[cue].match(text, last + 1)):
                take("secret", at, m.end())
        elif m := (LOCAL_PHONE.match(text, at) if kind == "local_phone" else LOGIN.match(text, last + 1)):
            if at >= free[kind]:
                take(kind, at, m.end())
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def with_personal_spans(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Add an array of (kind, start, end) in code points for each whole text; empty for null or empty text."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in personal_spans(t)] for t in texts])

    return docs.withColumn(into, spans(F.col(text)))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    found = with_personal_spans(docs.select("doc_id", "text")).drop("text")
    of = lambda *kinds: F.filter("personal", lambda s: s["kind"].isin(*kinds))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(text(of(*BASE_KINDS)), 256).alias("base_sha256"),
        text(F.col("personal")).alias("spans"),
    )
