"""Built-in column expressions shared by many jobs (all JVM-side)."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Python's white-space class in Java regex syntax (includes the no-break space
# and the separator controls U+001C..U+001F that str.split treats as space).
WHITESPACE_CLASS = r"(?U)[\s\x{1c}-\x{1f}\x{85}\x{a0}]"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def collapse_ws(text: Column) -> Column:
    """Runs of Unicode white space become one space; the ends are trimmed."""
    return F.regexp_replace(F.regexp_replace(text, WHITESPACE_CLASS + "+", " "), r"^ | $", "")


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL, null when there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1))


def canonical_url(url: Column) -> Column:
    """Canonical request form of a URL: fragment dropped, scheme and host
    lower-cased, query parameters sorted as whole ``name=value`` strings."""
    pattern = r"^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?$"
    scheme = F.lower(F.regexp_extract(url, pattern, 1))
    has_auth = F.regexp_extract(url, pattern, 2) != ""
    authority = F.lower(F.regexp_extract(url, pattern, 3))
    path = F.regexp_extract(url, pattern, 4)
    query = F.regexp_extract(url, pattern, 6)
    sorted_query = F.array_join(F.array_sort(F.split(query, "&")), "&")
    head = F.concat(scheme, F.lit(":"), F.when(has_auth, F.concat(F.lit("//"), authority)).otherwise(F.lit("")), path)
    canon = F.when(query != "", F.concat(head, F.lit("?"), sorted_query)).otherwise(head)
    return F.when(F.regexp_like(url, F.lit(pattern)), canon).otherwise(F.regexp_replace(url, "#.*$", ""))


def _fold_table():
    """Letters whose canonical decomposition is a base letter plus combining
    marks, mapped to that base letter; combining marks map to nothing."""
    src, dst, drop = [], [], []
    for cp in range(0x00C0, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.combining(ch):
            drop.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(drop), "".join(dst)


_FOLD_FROM, _FOLD_TO = _fold_table()


#: The letters that Korean syllables are made of: first consonants, vowels and last consonants.
_LEADS, _VOWELS, _TAILS = ("".join(map(chr, range(a, a + n))) for a, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


def _syllable_letters(text: Column) -> Column:
    """Korean syllables taken apart into their letters. A syllable's number counts last consonants fastest (28, with none), then vowels."""
    n = len(_TAILS) + 1

    def letters(c: Column) -> Column:
        code = F.ascii(c) - ord("가")
        lead, vowel, tail = F.floor(code / (n * len(_VOWELS))), F.floor(code / n) % len(_VOWELS), code % n
        parts = [F.substring(F.lit(chars), at.cast("int"), F.lit(1)) for chars, at in ((_LEADS, lead + 1), (_VOWELS, vowel + 1), (_TAILS, tail))]
        return F.when(c.between("가", "힣"), F.concat(*parts[:2], F.when(tail > 0, parts[2]).otherwise(""))).otherwise(c)

    return F.when(text.rlike("[가-힣]"), F.array_join(F.transform(F.split(text, ""), letters), "")).otherwise(text)


def fold_diacritics(text: Column) -> Column:
    """Remove diacritics: canonical decomposition with combining marks dropped."""
    return _syllable_letters(F.translate(text, _FOLD_FROM, _FOLD_TO))


TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Lower-cased, diacritic-free maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(fold_diacritics(F.lower(text)), F.lit(TOKEN_PATTERN), 0)
