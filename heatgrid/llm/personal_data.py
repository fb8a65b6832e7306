"""Personal data in texts, found by expanding anchors.

One Aho-Corasick automaton finds the anchors: at-signs, plus signs, digits,
schemes of addresses, and words that announce an account or a secret. At each
anchor a small parser reads outward to the borders of the item and validates it.
Text between anchors is read once, by the automaton.

Kinds: ``email``, ``ip`` (IPv4), ``card`` (16 to 19 digits with a right check
digit), ``phone`` (international form), ``login`` (user and password in an
address), ``iban`` (with right check digits), ``account`` (a number announced as
one) and ``secret`` (a token or key announced as one).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatgrid.llm.tables import read_corpus

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account", "secret")
SCHEMES = ("http://", "https://", "ftp://", "ssh://", "sftp://", "postgres://", "mysql://")
# Words before a number or secret, as written in lower case.
CUES = {"iban": ("iban",),
        "account": ("account", "acct", "konto", "cuenta", "compte", "passport", "ssn"),
        "secret": ("token", "api_key", "apikey", "api key", "secret", "password", "passwort")}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
FOUR_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
# What may stand between a cue and its value.
NUMBER_AHEAD = re.compile(r"(?: ?(?:number|no|nr|num)\b\.?)? ?[:=#]? ?(?=[A-Z]{0,2}[0-9])", re.IGNORECASE)
ACCOUNT_NUMBER = re.compile(r"[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,33}(?![A-Za-z0-9])")
IBAN_NUMBER = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
SECRET_AHEAD = re.compile(r"\s?[:=]\s?[\"']?")
SECRET_VALUE = re.compile(r"[A-Za-z0-9_+/=-]{16,}")

Span = tuple[str, int, int]


def right_check_digit(digits: str) -> bool:
    """Luhn's test."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def right_iban(number: str) -> bool:
    """Whether the number, its first four signs moved to the end and letters read as 10 to 35, leaves 1 modulo 97."""
    number = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


@cache
def anchors() -> ahocorasick.Automaton:
    """Each anchor with its length and what it announces; words in lower case, capitalised and in capitals."""
    found = ahocorasick.Automaton()
    for sign in "0123456789":
        found.add_word(sign, (1, "digit"))
    found.add_word("@", (1, "email"))
    found.add_word("+", (1, "phone"))
    for kind, words in {"login": SCHEMES, **CUES}.items():
        for word in words:
            for form in (word, word.capitalize(), word.upper()):
                found.add_word(form, (len(form), kind))
    found.make_automaton()
    return found


def _announced(text: str, kind: str, cue: int, end: int) -> Span | None:
    """The value that a scheme or cue word from ``cue`` to ``end`` announces."""
    if kind == "login":
        value = USER_INFO.match(text, end)
        return value and (kind, *value.span())
    if text[cue - 1:cue].isalnum() or text[end:end + 1].isalnum():
        return None
    if kind == "secret":
        ahead = SECRET_AHEAD.match(text, end)
        value = ahead and SECRET_VALUE.match(text, ahead.end())
        mixed = value and any(c.isdigit() for c in value[0]) and any(c.isalpha() for c in value[0])
        return (kind, *value.span()) if mixed else None
    ahead = NUMBER_AHEAD.match(text, end)
    if not ahead:
        return None
    if kind == "iban":
        # Words in capitals may follow the number, so its last groups are given up until the check digits fit.
        value = IBAN_NUMBER.match(text, ahead.end())
        number = value[0] if value else ""
        while number and not right_iban(number):
            number = number.rpartition(" ")[0]
        return (kind, ahead.end(), ahead.end() + len(number)) if number else None
    value = ACCOUNT_NUMBER.match(text, ahead.end())
    return value and (kind, *value.span())


def personal_data(text: str | None) -> list[Span]:
    """(kind, start, end) of the items in a text, in the order of ``KINDS``, then of their start.

    Items of one kind don't overlap: reading from the left, each begins at the
    first place where one of its form can and is as long as that form allows; if
    it then fails validation it is left out whole.
    """
    text = text or ""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    # Where the last item of each form ended, valid or not, and the last run of digits.
    done = dict.fromkeys((*KINDS, "digit"), 0)
    for last, (length, kind) in anchors().iter(text):
        at = last - length + 1
        if at < done[kind]:
            continue
        if kind == "digit":
            end = done["digit"] = DIGITS.match(text, at).end()
            if at >= done["ip"] and text[end:end + 1] == "." and (item := FOUR_PARTS.match(text, at)):
                done["ip"] = item.end()
                parts = [p.lstrip("0") for p in item[0].split(".")]
                if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
                    found["ip"].append(("ip", *item.span()))
            if at >= done["card"] and (item := SPACED_DIGITS.match(text, at)):
                done["card"] = item.end()
                digits = item[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and right_check_digit(digits):
                    found["card"].append(("card", *item.span()))
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (item := DOMAIN.match(text, at + 1)):
                done["email"] = item.end()
                found["email"].append(("email", start, item.end()))
        elif kind == "phone":
            if item := DIALLED.match(text, at):
                done["phone"] = item.end()
                if 8 <= sum(c.isdigit() for c in item[0]) <= 15:
                    found["phone"].append(("phone", *item.span()))
        elif item := _announced(text, kind, at, last + 1):
            done[kind] = item[2]
            found[kind].append(item)
    return [span for kind in KINDS for span in found[kind]]


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with every item replaced by its kind in angle brackets; of overlapping items the first, then longest."""
    if not spans:
        return text
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += text[end:start], f"<{kind}>"
        end = max(end, stop)
    return "".join(parts) + text[end:]


def with_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add the items of each text as an array of (kind, start, end), counted in code points, end exclusive.

    Null and empty texts have none. A column called ``name`` is replaced.
    """
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in personal_data(t)])

    return docs.withColumn(name, find(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each item in their text replaced by its kind; null texts stay null."""
    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: masked(t, personal_data(t)))

    return docs.withColumn(text, mask(F.col(text)))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four common kinds, a digest of their places, and all places."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = with_personal_data(docs).select("doc_id", "personal_data")
    common = KINDS[:4]

    def number_of(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(number_of, common), F.sha2(
        places(F.filter("personal_data", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        places(F.col("personal_data")).alias("spans"))
