"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Each kind of value is numbered: a card number by its digits before the check digit, a date by its day. A
Feistel network permutes these numbers under a secret key, and the result is written in the value's own
format, so a valid card number becomes another valid one. Equal values get equal pseudonyms in all documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import lru_cache
from hashlib import shake_256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.llm.batches import annotate

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """Another number below ``size``, one to one for each key and kind.

    The network works on a power of four; what falls outside ``size`` is sent through again.
    """
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = number >> half, number & mask
        for k in range(ROUNDS):
            state = key + f"/{kind}/{size}/{k}/".encode() + right.to_bytes(width, "big")
            left, right = right, left ^ int.from_bytes(shake_256(state).digest(width), "big") & mask
        number = left << half | right
        if number < size:
            return number


def luhn(digits: str) -> int:
    """The check digit that follows ``digits`` in a card number."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return -total % 10


def _digits_like(value: str, digits: Iterable[str]) -> str:
    """``value`` with its digits replaced in order, all else kept."""
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), value)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 13 <= len(digits) <= 19 or luhn(digits[:-1]) != int(digits[-1]):
        return None
    n = len(digits) - 1
    new = str(permute(int(digits[:-1]), 10**n, key, "card")).zfill(n)
    return _digits_like(value, f"{new}{luhn(new)}")


def _card_runs(value: str, new: Callable[[str], str | None]) -> list[tuple[int, int]]:
    """Where card numbers lie in groups of digits that other numbers may stand among: the valid runs that cover the most digits."""
    groups = [m.span() for m in re.finditer(r"\d+", value)]
    covered, last = [0], [0]  # of the first groups: digits in valid runs, and where a run that ends there begins
    for end in range(1, len(groups) + 1):
        most, begin, digits = covered[-1], end, 0
        for start in range(end - 1, -1, -1):
            digits += groups[start][1] - groups[start][0]
            if digits > 19:
                break
            if digits >= 13 and covered[start] + digits > most and new(value[groups[start][0] : groups[end - 1][1]]) is not None:
                most, begin = covered[start] + digits, start
        covered.append(most)
        last.append(begin)
    out, end = [], len(groups)
    while end:
        if last[end] < end:
            out.append((groups[last[end]][0], groups[end - 1][1]))
        end = min(last[end], end - 1)
    return out


def _phone(value: str, key: bytes) -> str | None:
    """The country code stays, the national number is permuted."""
    code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", value)[0]
    rest = value[len(code):]
    digits = re.sub(r"\D", "", rest)
    if not 7 <= len(digits) <= 14:
        return None
    return code + _digits_like(rest, str(permute(int(digits), 10 ** len(digits), key, "phone")).zfill(len(digits)))


def _social(value: str, key: bytes) -> str | None:
    """US social security numbers; areas 000, 666 and from 900 and groups or serials of zeros are never issued."""
    def valid(n: int) -> bool:
        return n // 10**6 not in (0, 666) and n < 900 * 10**6 and bool(n // 10**4 % 100) and bool(n % 10**4)

    number = int(value.replace("-", ""))
    if not valid(number):
        return None
    number = permute(number, 10**9, key, "social")
    while not valid(number):
        number = permute(number, 10**9, key, "social")
    return _digits_like(value, f"{number:09d}")


def _address(value: str, key: bytes) -> str | None:
    """IPv4 addresses."""
    parts = [int(x) for x in value.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(str(b) for b in permute(int.from_bytes(parts, "big"), 1 << 32, key, "address").to_bytes(4, "big"))


#: Characters of an account number by country.
IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 "
    "FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 "
    "MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 "
    "SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30").split()}


def _iban_runs(value: str, new: Callable[[str], str | None]) -> list[tuple[int, int]]:
    """The account number at the beginning, without what follows it; of unknown countries the longest valid one."""
    ends = [m.end() for m in re.finditer(r"\w", value)]
    length = IBAN_LENGTHS.get(value[:2])
    for n in [length] if length else range(len(ends), 14, -1):
        if n <= len(ends) and not value[ends[n - 1] : ends[n - 1] + 1].strip() and new(value[: ends[n - 1]]) is not None:
            return [(0, ends[n - 1])]
    return []


def _iban(value: str, key: bytes) -> str | None:
    """The country stays; digits and letters of the account are permuted among their like, and the check digits follow."""
    def rest(plain: str) -> int:
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97

    plain = value.replace(" ", "")
    if not 15 <= len(plain) <= 34 or rest(plain) != 1:
        return None
    account = _shaped(plain[4:], key, "account")
    new = iter(f"{plain[:2]}{98 - rest(f'{plain[:2]}00{account}'):02d}{account}")
    return re.sub(r"\S", lambda _: next(new), value)


def _day(value: str, key: bytes) -> str | None:
    """Dates as year-month-day, day.month.year or month/day/year; one day has one pseudonym in all forms."""
    a, b, c = map(int, re.split(r"\D", value))
    order = "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else "%m/%d/%Y"
    year, month, day = (a, b, c) if "-" in value else (c, b, a) if "." in value else (c, a, b)
    try:
        number = (date(year, month, day) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    return (FIRST_DAY + timedelta(permute(number, DAYS, key, "day"))).strftime(order)


CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _shaped(value: str, key: bytes, kind: str, classes: tuple[str, ...] = CLASSES) -> str:
    """Digits, small and capital letters are permuted among their like; other characters stay."""
    sets = [next((s for s in classes if c in s), c) for c in value]
    number, size = 0, 1
    for c, s in zip(value, sets):
        number, size = number * len(s) + s.index(c), size * len(s)
    number = permute(number, size, key, kind + re.sub(r"\w", "", value)) if size > 1 else 0
    out = []
    for s in reversed(sets):
        number, place = divmod(number, len(s))
        out.append(s[place])
    return "".join(reversed(out))


def _mail(value: str, key: bytes) -> str:
    """Both the name and the host are replaced; the top-level domain stays."""
    rest, top = value.rsplit(".", 1)
    name, host = rest.split("@")
    return f"{_shaped(name, key, 'name')}@{_shaped(host, key, 'host')}.{top}"


def _secret(value: str, key: bytes) -> str:
    """Access tokens; those in hexadecimal digits stay so."""
    hexadecimal = next((c for c in ("0123456789abcdef", "0123456789ABCDEF") if not set(value) - set(c)), None)
    return _shaped(value, key, "secret", (hexadecimal,) if hexadecimal else CLASSES)


#: The name of a secret, quoted or not, and the sign before its value, which may be in quotes of either kind or in none.
NAMED = r"""(?i:token|secret|api[_-]?key|password)(?:\\?["'])?[ \t]*[:=][ \t]*"""
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.%+-])[\w%+-]+(?:\.[\w%+-]+)*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", _mail),
    "secret": (NAMED + r"""(?:\\?"([^"\r\n]{8,}?)\\?"|\\?'([^'\r\n]{8,}?)\\?'|([^\s"'\\][^\s"']{7,}))""", _secret),
    "iban": (r"\b(?=([A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}\w?))", _iban),
    "date": (r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w-])", _day),
    "address": (r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)", _address),
    "social": (r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _social),
    "card": (r"(?<![\w+])\d+(?:[ -]\d+)*(?!\w)", _card),
    "phone": (r"(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)", _phone),
}
#: Kinds whose values are looked for inside of a match.
RUNS = {"iban": _iban_runs, "card": _card_runs}
#: Kinds with loose patterns, which are looked for only where no kind before them is found.
LOOSE = ("card", "phone")
#: Every kind has digits, an at sign or the name of a secret; most texts have none of the values.
HINT = re.compile(r"\d[\d.() -]{5}|\d\d/\d\d/\d|@\w|[A-Z]{2}\d\d ?[A-Z0-9]|" + NAMED)


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with personal values in the text column replaced, and ``replaced``: kind, start and length of each new value.

    Numbers count only if they are valid (check digits, ranges, calendar). A number that is no value of one
    kind is not tried as another. Null and empty texts stay as they are, with an empty list. An existing
    column ``replaced`` is overwritten. ``n_chars`` of the caller is left alone.
    """
    def make() -> Callable[[pa.Array], dict[str, pa.Array]]:
        finders = [(kind, re.compile(pattern), lru_cache(100_000)(lambda value, change=change: change(value, key))) for kind, (pattern, change) in KINDS.items()]

        def change(value: str) -> tuple[str, list[dict]]:
            spans: list[tuple[int, int, str, str]] = []
            for kind, pattern, new in finders:
                searched = value
                if kind in LOOSE and spans:
                    free = list(value)
                    for start, end, *_ in spans:
                        free[start:end] = "\n" * (end - start)
                    searched = "".join(free)
                for m in pattern.finditer(searched):
                    first, found = m.start(m.lastindex or 0), m[m.lastindex or 0]
                    for a, b in RUNS[kind](found, new) if kind in RUNS else [(0, len(found))]:
                        if (p := new(found[a:b])) is not None:
                            spans.append((first + a, first + b, kind, p))
            out, marks, at, length = [], [], 0, 0
            for start, end, kind, new in sorted(spans, key=lambda s: (s[0], -s[1])):
                if start >= at:
                    out += [value[at:start], new]
                    length += start - at
                    marks.append({"kind": kind, "start": length, "length": len(new)})
                    length, at = length + len(new), end
            return "".join(out) + value[at:], marks

        def run(column: pa.Array) -> dict[str, pa.Array]:
            pairs = [change(v) if v and HINT.search(v) else (v, []) for v in column.to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
            return {text: pa.array([t for t, _ in pairs], pa.string()), "replaced": pa.array([m for _, m in pairs], kind)}

        return run

    return annotate(docs, text, f"`{text}` string, replaced array<struct<kind: string, start: int, length: int>>", make)


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with its own columns and personal values replaced; ``n_chars`` follows where there is one."""
    columns = docs.columns
    held = docs.toDF(*("text" if c == "text" else f"_{k}" for k, c in enumerate(columns)))
    out = pseudonymise(held, key).select(*held.columns).toDF(*columns)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else out
