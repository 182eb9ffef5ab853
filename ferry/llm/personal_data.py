"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds anchors: at-signs, plus signs,
digits, URL schemes and words that announce an identifier.  A small parser per
kind expands each anchor to the boundaries of a candidate and validates it.
Parsers never step back, so a text takes time in proportion to its length.

Kinds, with code-point spans that don't overlap within a kind:

* ``email``: a local part, ``@`` and a domain of at least two labels;
* ``ip``: four dotted numbers of at most 255;
* ``card``: 13 to 19 digits, single blanks or hyphens between them, passing the Luhn check;
* ``phone``: ``+`` and 9 to 15 digits with blanks, dots, hyphens and brackets;
* ``url``: a web address with its scheme;
* ``account``: an identifier of 6 to 34 letters and digits, at least 4 of them
  digits, after a word such as IBAN, account, SSN or passport; dates and spans of
  years are none.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
SPANS = "array<struct<kind: string, start: long, end: long>>"

# Words that announce an identifier.
CUES = ("iban", "account", "acct", "konto", "cuenta", "compte", "ssn", "passport", "tax id", "customer id", "member id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]++")
_URL = re.compile(r"://[^\s<>\"']++")
_ACCOUNT = re.compile(r"(?:[ \t]*+(?:number|no\.?|nr\.?|(?i:number|no|nr|is|was)(?![A-Za-z0-9])\.?|[:=#]))*+[ \t]*+([A-Za-z0-9](?:[ -]?[A-Za-z0-9])*+)")
_YEAR = "(?:19|20)[0-9]{2}"
_DATE = re.compile(rf"(?:{_YEAR}[ -]+{_YEAR}|{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}|[0-9]{{1,2}}-[0-9]{{1,2}}-{_YEAR})(?![A-Za-z0-9-])")
_DIGIT = re.compile("[0-9]")
_DIGITS = frozenset("0123456789")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, (anchor, len(anchor)))
    for cue in CUES:
        for words in product(*({word, word.title(), word.upper()} for word in cue.split())):
            found.add_word(" ".join(words), ("cue", len(cue)))
    found.make_automaton()
    return found


def _passes_luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _account_end(text: str, begin: int, most: int = 34) -> int:
    """End of the groups of letters and digits from ``begin`` that hold a digit each."""
    end = begin
    for group in re.compile(r"[ -]?+([A-Za-z0-9]++)").finditer(text, begin):
        if group.start() != end or not _DIGIT.search(group[1]) or group.end() - begin > most + 8:
            break
        end = group.end()
    return end


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind, then start; nothing for null."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on
    digits_end = 0
    for last, (anchor, size) in _anchors().iter(text or ""):
        at = last + 1 - size
        if anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                spans["email"].append((start, domain.end()))
                done["email"] = domain.end()
        elif anchor == "+":
            if at >= done["phone"] and (run := _PHONE.match(text, at)):
                number = run[0].rstrip(" ().-")
                if len(number) > 3:
                    done["phone"] = at + len(number)
                    if 9 <= len(_DIGIT.findall(number)) <= 15:
                        spans["phone"].append((at, at + len(number)))
        elif anchor == "://":
            start = at
            while start > done["url"] and text[start - 1].isalpha() and text[start - 1].isascii():
                start -= 1
            if start < at and (rest := _URL.match(text, at)):
                done["url"] = at + len(rest[0].rstrip(".,;:!?)"))
                if done["url"] > at + 3:
                    spans["url"].append((start, done["url"]))
        elif anchor == "cue":
            edge = (at == 0 or not text[at - 1].isalnum()) and not text[last + 1 : last + 2].isalnum()
            if edge and at >= done["account"] and (named := _ACCOUNT.match(text, last + 1)):
                end = _account_end(text, named.start(1))
                value = re.sub("[ -]", "", text[named.start(1) : end])
                if not _DATE.match(text, named.start(1)) and 6 <= len(value) <= 34 and len(_DIGIT.findall(value)) >= 4:
                    spans["account"].append((named.start(1), end))
                    done["account"] = end
        elif at >= digits_end:  # the first of a run of digits
            digits_end = at + 1
            while text[digits_end : digits_end + 1] in _DIGITS:
                digits_end += 1
            if at >= done["ip"] and (address := _IP.match(text, at)):
                done["ip"] = address.end()
                if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in address.groups()):
                    spans["ip"].append(address.span())
            if at >= done["card"] and (run := _CARD.match(text, at)):
                done["card"] = run.end()
                digits = run[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _passes_luhn(digits):
                    spans["card"].append(run.span())
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def _redacted(text: str | None) -> str | None:
    if text is None:
        return None
    parts, end = [], 0
    for start, stop, kind in sorted((start, stop, kind) for kind, start, stop in personal_spans(text)):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: [dict(zip(("kind", "start", "end"), span)) for span in personal_spans(text)])


def _without(texts: pd.Series) -> pd.Series:
    return texts.map(_redacted)


def find_personal_data(text: Column | str) -> Column:
    """The spans of a text column, an empty array for null and for clean texts."""
    return F.pandas_udf(_spans, SPANS)(text)


def redact(text: Column | str) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become the first one's."""
    return F.pandas_udf(_without, "string")(text)
