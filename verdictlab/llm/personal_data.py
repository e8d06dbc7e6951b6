"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust.

Every span has a kind, code point positions (end exclusive) and a score. E-mail and IP
addresses, payment cards and international phone numbers are found by fixed patterns and
rules ("plain" spans). A second look adds what those miss: numbers that run into a
neighbouring number, bank accounts (IBAN) that pass the mod-97 check, and identity
numbers that only a nearby word tells from other numbers.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Added spans need this score; plain ones are kept at any.
LEAST_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT = 40
CONTEXT_WORDS = {
    "email": {"email", "e-mail", "mail", "contact", "correo", "kontakt", "courriel"},
    "ip": {"ip", "server", "host", "address", "login"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "carte", "karte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "teléfono", "téléphone"},
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "security", "taxpayer"},
}
_BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.2}
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, so these read each run once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_ALONE = re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?:[ -]?[0-9]{1,3})?(?![0-9])")
_PHONE_ALONE = re.compile(r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN (no spaces) leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """Goes from one @ to the next, so long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield "email", start, done
        at = text.find("@", done)


def _card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def plain_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, by kind and start."""
    spans = list(_emails(text))
    if re.search("[0-9]", text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        spans += [("card", *m.span()) for m in _DIGITS.finditer(text) if m.end() - m.start() >= 16 and _card(m[0])]
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _score(text: str, span: Span) -> float:
    before = set(re.findall(r"[\w-]+", text[max(0, span[1] - CONTEXT) : span[1]].lower()))
    return min(1.0, _BASE_SCORE[span[0]] + 0.4 * bool(before & CONTEXT_WORDS[span[0]]))


def added_spans(text: str, plain: list[Span]) -> list[Span]:
    """Further spans that checks or context confirm and that no plain span of the kind overlaps."""
    if not re.search("[0-9]", text):
        return []
    found = [("card", *m.span()) for m in _CARD_ALONE.finditer(text) if _card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE_ALONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    found += [("iban", *m.span()) for m in _IBAN.finditer(text) if 15 <= len(a := m[0].replace(" ", "")) <= 34 and mod97(a)]
    found += [("ssn", *m.span()) for m in _SSN.finditer(text)]
    starts, ends = ({kind: [p[i] for p in plain if p[0] == kind] for kind in KINDS} for i in (1, 2))

    def free(span: Span) -> bool:
        """Of the plain spans, which are in order, only the last that begins before the end can overlap."""
        kind, start, end = span
        before = bisect_left(starts[kind], end)
        return not before or ends[kind][before - 1] <= start

    return [s for s in found if free(s) and _score(text, s) >= LEAST_SCORE]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(text: Column) -> Column:
    """Struct of counts and a digest of the plain spans, and of all spans with their scores.

    A null or empty text has no spans.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, scores array<double>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            value = value or ""
            plain = plain_spans(value)
            spans = sorted(plain + added_spans(value, plain), key=lambda s: (KINDS.index(s[0]), s[1]))
            counts = [sum(s[0] == kind for s in plain) for kind in KINDS[:4]]
            rows.append((*counts, hashlib.sha256(_listed(plain).encode()).hexdigest(), _listed(spans), [_score(value, s) for s in spans]))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "scores"])

    return find(text)
