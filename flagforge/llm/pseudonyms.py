"""Format-preserving pseudonyms for personal data in texts.

Validated values - payment cards, phone numbers, social security numbers, IBANs, IP addresses,
e-mail addresses, dates and access keys - are replaced by values of the same format. A value is read as
one number in the mixed radix of its format, permuted there by a keyed Feistel network, and
written back, with check digits made right again. Equal values therefore get equal pseudonyms in
all documents, different values different ones, and no value stays as it was.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from bisect import bisect
from datetime import date
from functools import cache
from math import isqrt, prod
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


@cache
def _letters(block: int, kind: str) -> str:
    """Letters of one kind (such as small ones) in a block of 128 characters."""
    return "".join(c for c in map(chr, range(block, block + 128)) if category(c) == kind)


def alphabet_of(character: str, alphabets: tuple[str, ...]) -> str | None:
    """The letters or digits that may stand for a character; a letter outside ASCII stays in its script and case."""
    if character.isascii() or not character.isalpha():
        return next((a for a in alphabets if character in a), None)
    return _letters(ord(character) & ~127, category(character))


class Permutation:
    """Keyed permutations of the numbers below any size, without fixed points."""

    def __init__(self, key: bytes):
        self.key = hashlib.sha256(key).digest()

    def _round(self, kind: str, size: int, i: int, half: int) -> int:
        data = f"{kind}|{size}|{i}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def _feistel(self, value: int, kind: str, size: int, inverse: bool) -> int:
        """Feistel network over pairs below ``a`` and ``b``; it is repeated while it leaves the domain."""
        a = isqrt(size - 1) + 1
        b = -(-size // a)
        while True:
            left, right = divmod(value, b)
            for i in (reversed(range(ROUNDS)) if inverse else range(ROUNDS)):
                sign = -1 if inverse else 1
                if i % 2 == 0:
                    left = (left + sign * self._round(kind, size, i, right)) % a
                else:
                    right = (right + sign * self._round(kind, size, i, left)) % b
            value = left * b + right
            if value < size:
                return value

    def apply(self, value: int, kind: str, size: int) -> int:
        """Go to the keyed order, one step on, and back: a bijection that moves every value."""
        if size < 2:
            return value
        return self._feistel((self._feistel(value, kind, size, True) + 1) % size, kind, size, False)

    def digits(self, values: list[int], radices: list[int], kind: str) -> list[int]:
        """Permute a number given by its digits in mixed radix."""
        number = 0
        for v, r in zip(values, radices, strict=True):
            number = number * r + v
        number, out = self.apply(number, kind, prod(radices)), []
        for r in reversed(radices):
            number, v = divmod(number, r)
            out.append(v)
        return out[::-1]

    def characters(self, text: str, kind: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
        """Permute letters and digits within their own alphabets; other characters stay in place."""
        places = [(i, a) for i, c in enumerate(text) if (a := alphabet_of(c, alphabets))]
        new = self.digits([a.index(text[i]) for i, a in places], [len(a) for _, a in places], kind)
        out = list(text)
        for (i, a), v in zip(places, new, strict=True):
            out[i] = a[v]
        return "".join(out)


def luhn_digit(digits: str) -> str:
    """Check digit that completes a payment card number."""
    total = sum(sum(divmod(int(c) * (2 if i % 2 == 0 else 1), 10)) for i, c in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_checksum(country: str, account: str) -> str:
    number = int("".join(str(int(c, 36)) for c in account + country + "00"))
    return f"{98 - number % 97:02d}"


def _refill(text: str, characters: str) -> str:
    """Put new letters and digits in the places of the old ones; separators stay."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in text)


def _card(p: Permutation, text: str) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = digits[0] + p.characters(digits[1:-1], "card")
    return _refill(text, body + luhn_digit(body))


def _phone(p: Permutation, text: str) -> str | None:
    digits = re.sub(r"\D", "", text)
    if text.startswith("+") and not digits.startswith("1"):
        return _refill(text, digits[:2] + p.characters(digits[2:], "phone")) if 8 <= len(digits) <= 15 else None
    # Area and exchange codes begin with 2 to 9; a code that begins with 0 or 1 keeps doing so.
    country, number = digits[:-10], digits[-10:]
    alphabets = [("01" if c in "01" else DIGITS[2:]) if i in (0, 3) else DIGITS for i, c in enumerate(number)]
    new = p.digits([a.index(c) for a, c in zip(alphabets, number, strict=True)], [len(a) for a in alphabets], "phone")
    return _refill(text, country + "".join(a[v] for a, v in zip(alphabets, new, strict=True)))


def _ssn(p: Permutation, text: str) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    area, group, serial = p.digits([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], "ssn")
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _iban(p: Permutation, text: str) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if iban_checksum(country, account) != plain[2:4]:
        return None
    new = p.characters(account, "iban")
    return _refill(text, country + iban_checksum(country, new) + new)


def _ip(p: Permutation, text: str) -> str | None:
    parts = [int(x) for x in text.split(".")]
    return ".".join(map(str, p.digits(parts, [256] * 4, "ip"))) if max(parts) < 256 else None


def _date(p: Permutation, text: str) -> str | None:
    """Dates with the year first or last; the order day-month is tried before month-day."""
    parts = re.split(r"[-/.]", text)
    year_first = len(parts[0]) == 4
    for order in ((0, 1, 2),) if year_first else ((2, 1, 0), (2, 0, 1)):
        try:
            day = date(*(int(parts[i]) for i in order)).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = date.fromordinal(FIRST_DAY + p.apply(day - FIRST_DAY, "date", LAST_DAY - FIRST_DAY + 1))
        values = dict(zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"), strict=True))
        return "".join(values[i // 2] if i % 2 == 0 else s
                       for i, s in enumerate(re.split(r"([-/.])", text)))
    return None


def _email(p: Permutation, text: str) -> str:
    local, _, domain = text.rpartition("@")
    return f"{p.characters(local, 'email')}@{domain}"


def _key(p: Permutation, text: str) -> str:
    return text[:4] + p.characters(text[4:], "key")


def _secret(p: Permutation, text: str) -> str:
    alphabets = (DIGITS + "abcdef",) if re.fullmatch(r"[0-9a-f]+", text) else (DIGITS, LOWER, UPPER)
    return p.characters(text, "secret", alphabets)


# Kind, a string or pattern without which a text cannot hold it, its pattern, and its replacement.
# The order matters: what an earlier kind has replaced is not looked at again.
KINDS = (
    ("email", "@", r"(?<![\w.%+\-])\w[\w.%+\-]*+@[\w\-]++(?:\.[\w\-]+)*\.[^\W\d_]{2,}", _email),
    ("secret", '"', r'(?i:(?<=token = ")|(?<=token=")|(?<=secret = ")|(?<=secret=")|(?<=password = ")|(?<=password=")'
                    r'|(?<=api_key = ")|(?<=api_key="))[^"\s]{8,}(?=")', _secret),
    ("key", "AKIA", r"\bAKIA[A-Z0-9]{16}\b", _key),
    ("iban", None, r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _iban),
    ("card", None, r"(?<![\w.])\d(?:[ \-]?\d){12,18}(?![\w])", _card),
    ("ssn", None, r"(?<![\w\-])\d{3}-\d{2}-\d{4}(?![\w\-])", _ssn),
    ("ip", None, r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _ip),
    ("date", None, r"(?<![\w\-/.])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?![\w\-/]|\.\d)", _date),
    ("phone", None, r"(?<![\w+.])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{3}\) ?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?![\w])"
                    r"|(?<![\w+])\+\d{1,3}(?:[ .\-]?\d{2,4}){2,5}(?![\w])", _phone),
)
_COMPILED = [(kind, hint, re.compile(pattern), change) for kind, hint, pattern, change in KINDS]
_DIGIT = re.compile(r"\d")


def pseudonymise(text: str | None, permutation: Permutation) -> tuple[str | None, int]:
    """The text with every validated value replaced, and how many there were."""
    if not text or not ("@" in text or '"' in text or _DIGIT.search(text)):
        return text, 0
    found: list[tuple[int, int, str]] = []
    for _, hint, pattern, change in _COMPILED:
        if hint is None or hint in text:
            # Matches of one kind never overlap, so only those of earlier kinds are looked up.
            starts, earlier = [start for start, _, _ in found], list(found)
            for m in pattern.finditer(text):
                i = bisect(starts, m.start())
                if (i == 0 or earlier[i - 1][1] <= m.start()) and (i == len(starts) or m.end() <= starts[i]):
                    new = change(permutation, m.group())
                    if new is not None:
                        found.append((m.start(), m.end(), new))
            found.sort()
    out, at = [], 0
    for a, b, new in found:
        out += [text[at:a], new]
        at = b
    return "".join([*out, text[at:]]), len(found)


def pseudonymise_texts(docs: DataFrame, key: bytes | None = None, text_col: str = "text",
                       count_col: str | None = None) -> DataFrame:
    """Replace personal data in the text column; all other columns and their order stay.

    Runs with the same key give the same pseudonyms. Without a key, a random one is made for this
    run and never stored, so nobody can trace pseudonyms back. ``count_col`` adds (or replaces) a
    column with the number of replaced values. Null texts stay null. Texts are read whole, and repeated rows
    stay; time grows with a text's length and not with its square."""
    permutation = Permutation(key or secrets.token_bytes(32))
    fields = [f for f in docs.schema.fields if f.name != count_col]
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == text_col else f for f in fields]
                          + ([T.StructField(count_col, T.IntegerType())] if count_col else []))

    def change(batches):
        for batch in batches:
            i = batch.schema.get_field_index(text_col)
            new = [pseudonymise(t, permutation) for t in batch.column(i).to_pylist()]
            columns = list(batch.columns)
            columns[i] = pa.array([t for t, _ in new], pa.string())
            names = list(batch.schema.names)
            if count_col:
                columns.append(pa.array([n for _, n in new], pa.int32()))
                names.append(count_col)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(*[f.name for f in fields]).mapInArrow(change, schema)
