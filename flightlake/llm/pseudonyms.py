"""Format-preserving pseudonyms for personal data in texts.

Phone, card, account and social-security numbers, network addresses, dates,
mail addresses and access keys are found by pattern and checked (check digits,
calendar, ranges).  Each is replaced by another value of the same format: its
digits and letters form a number that a keyed Feistel network permutes within
the numbers of that format, again and again until the result passes the same
check.  That is one-to-one, so equal values get equal pseudonyms in every
document, and different values different ones, without any table.
"""

from __future__ import annotations

import re
import secrets
from calendar import monthrange
from collections.abc import Callable
from functools import cache
from hashlib import blake2b
from math import isqrt
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from flightlake.llm.words import slices
from flightlake.sources.tables import table_path

#: Session setting with the key.  Without it each run draws its own, and
#: pseudonyms link documents within that run only.
KEY_SETTING = "spark.flightlake.pseudonymKey"
_ROUNDS = 8
_DIGITS = "0123456789"


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of ``range(size)``, by a Feistel network on two halves."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in range(_ROUNDS):
            half = right if turn % 2 == 0 else left
            mixed = int.from_bytes(blake2b(b"%d:%d:%s" % (turn, half, kind.encode()), key=key).digest())
            if turn % 2 == 0:
                left = (left + mixed) % left_size
            else:
                right = (right + mixed) % right_size
        value = left * right_size + right
        if value < size:
            return value


@cache
def _alphabet(c: str) -> str:
    """What may stand for ``c``: digits, or letters of its case and script; other characters only themselves."""
    if not c.isalnum():
        return c
    first = ord(c) & ~127
    return "".join(x for x in map(chr, range(first, first + 128)) if category(x) == category(c) and x.isalnum())


def replaced(text: str, key: bytes, kind: str, valid: Callable[[str], bool]) -> str:
    """Permute the digits and letters of ``text``, each within its own kind, until ``valid`` holds again.

    Long hexadecimal texts stay hexadecimal.
    """
    sets = []
    hexadecimal = next((s for s in ("0123456789abcdef", "0123456789ABCDEF") if len(text) > 11 and set(text) <= set(s)), "")
    for c in text:
        sets.append(hexadecimal if hexadecimal and not text.isdigit() else _alphabet(c))
    value, size = 0, 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    while True:
        value = permute(value, size, key, kind)
        rest, out = value, []
        for s in reversed(sets):
            rest, k = divmod(rest, len(s))
            out.append(s[k])
        found = "".join(reversed(out))
        if valid(found):
            return found


def _luhn(digits: str) -> bool:
    twice = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(twice) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _account(match: str, key: bytes) -> str | None:
    """Permute an account number without its spaces and put them back.

    Words in capitals may follow a number in groups of four, so groups are left
    off at the end until the check digits are right; only the rest is returned.
    """
    while match:
        plain = "".join(match.split())
        if 15 <= len(plain) <= 34 and _iban(plain):
            new = iter(plain[:2] + replaced(plain[2:], key, "iban" + plain[:2], lambda x: _iban(plain[:2] + x)))
            return "".join(c if c.isspace() else next(new) for c in match)
        match = re.sub(r"(?:^|\s)\S+$", "", match)
    return None


def _social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _number(match: str, key: bytes, kind: str, valid: Callable[[str], bool], keep: int = 0) -> str | None:
    """Permute the digits after the first ``keep``; separators stay where they are."""
    digits = "".join(c for c in match if c in _DIGITS)
    if not valid(digits):
        return None
    head = digits[:keep]
    new = iter(head + replaced(digits[keep:], key, kind + head, lambda d: valid(head + d)))
    return "".join(next(new) if c in _DIGITS else c for c in match)


def _phone(match: str, key: bytes) -> str | None:
    code = re.match(r"\+(\d{1,3})(?=\D)|", match)[1] or ""
    return _number(match, key, "phone", lambda d: 8 <= len(d) <= 15, len(code))


def _address(match: str, key: bytes) -> str | None:
    parts = [int(x) for x in match.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, "address").to_bytes(4)))


def _date(match: str, key: bytes) -> str | None:
    """Dates keep their two centuries (1900 to 2099, ...), order of parts and separators."""
    parts = re.split(r"(\D)", match)
    if len(parts[0]) == 4:
        order = (0, 2, 4)
    else:
        order = (4, 0, 2) if "/" in match else (4, 2, 0)
    year, month, day = (int(parts[i]) for i in order)
    if not (year and 0 < month < 13 and 0 < day <= monthrange(year, month)[1]):
        return None
    start = max(1, (year - 1900) // 200 * 200 + 1900)
    value = ((year - start) * 12 + month - 1) * 31 + day - 1
    while True:
        value = permute(value, 200 * 372, key, f"date{start}")
        months, new_day = divmod(value, 31)
        new_year, new_month = start + months // 12, months % 12 + 1
        if new_year < 10_000 and new_day < monthrange(new_year, new_month)[1]:
            break
    for i, new in zip(order, (new_year, new_month, new_day + 1)):
        parts[i] = str(new).zfill(len(parts[i]))
    return "".join(parts)


def _mail(match: str, key: bytes) -> str:
    name, _, host = match.partition("@")
    return replaced(name, key, "mail" + host.lower(), lambda _: True) + "@" + host


def _secret(match: str, key: bytes) -> str:
    head = re.match(r"AKIA|[Pp]assword\s*[=:]\s*|", match)[0]
    return head + replaced(match[len(head):], key, "secret", lambda _: True)


#: Kinds of personal data in the order they are tried at a place in the text.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"(?:(?<![\w\u0300-\u036f.+-])[\w\u0300-\u036f.%+-]{1,64}|(?<=[^\x00-\x7f])[A-Za-z0-9._%+-]{1,64})"
             r"@(?:[\w-]{1,63}\.){1,8}(?:[A-Za-z]{2,24}(?![A-Za-z0-9_])|[^\W\d_]{2,24}\b)", _mail),
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|\b[Pp]assword\s{0,3}[=:]\s{0,3}[^\s\"']{6,128}"
               r"|\b(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,128}\b|\b(?=[A-F]*\d)(?=\d*[A-F])[0-9A-F]{32,128}\b",
               _secret),
    "iban": (r"\b[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?:[ \u00a0][A-Z0-9]{4}){2,7}(?:[ \u00a0][A-Z0-9]{1,3})?)\b", _account),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\.?\d)"
              r"|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d.-])", _phone),
    "card": (r"(?<![\d.-])(?:\d{13,19}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{6} \d{5})(?![\d-])",
             lambda m, key: _number(m, key, "card", lambda d: 13 <= len(d) <= 19 and _luhn(d), keep=1)),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", lambda m, key: _number(m, key, "social", _social)),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "date": (r"(?<![\d.-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./])\d{1,2}([./])\d{1,2}\1\d{4}(?![\d/])", _date),
}
# Each kind is one named group; the back reference of dates is by name for that.
_PATTERN = re.compile("|".join(
    f"(?P<{kind}>{pattern.replace('([./])', '(?P<mark>[./])').replace(chr(92) + '1', '(?P=mark)')})"
    for kind, (pattern, _) in KINDS.items()))
_CLUE = re.compile("[0-9@]|assword")


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with all personal data replaced, and how many places that were."""
    if not _CLUE.search(text):
        return text, 0
    out, count, done, at = [], 0, 0, 0
    while match := _PATTERN.search(text, at):
        kind = next(k for k in KINDS if match[k] is not None)
        new = KINDS[kind][1](match[0], key)
        if new is None:  # other data may begin inside what only looked like this kind
            at = match.start() + 1
            continue
        out += text[done:match.start()], new
        done = at = match.start() + len(new) if kind == "iban" else match.end()
        count += 1
    return "".join(out) + text[done:], count


def hide_personal_data(docs: DataFrame, key: bytes | None = None, text_column: str = "text",
                       count_column: str | None = None) -> DataFrame:
    """The documents with personal data in ``text_column`` replaced, all other columns as they are.

    ``count_column`` names a column to add with the number of replacements.
    Null texts stay null.  ``key`` defaults to the session's key setting.
    """
    if key is None:
        setting = docs.sparkSession.conf.get(KEY_SETTING, None)
        key = blake2b(setting.encode()).digest() if setting else secrets.token_bytes(32)
    at = docs.columns.index(text_column)
    schema = StructType(docs.schema.fields + ([StructField(count_column, LongType())] if count_column else []))

    def rows(batches):
        for batch in slices(batches):
            done = [(None, 0) if x is None else pseudonymise(x, key) for x in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = pa.array([x for x, _ in done], batch.schema.field(at).type)
            names = batch.schema.names
            if count_column:
                columns, names = [*columns, pa.array([n for _, n in done], pa.int64())], [*names, count_column]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(rows, schema)


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return hide_personal_data(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"),
                              count_column="n_replaced")
