"""Column functions that clean extracted text: all native Spark expressions.

They run inside whole-stage code generation on the JVM; none needs a UDF.
Spark runs with ANSI mode on, so every conversion uses a ``try_`` form and
a bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII whitespace, the
# information separators U+001C..U+001F, and Unicode spaces and line breaks.
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
WHITESPACE_CLASS = f"[{WHITESPACE}]"

# Star-rating words and their values; any other word rates 0.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

# Contract types by priority: the first phrase found in the description wins.
CONTRACT_PHRASES = (("full-time", "Full-Time"), ("part-time", "Part-Time"), ("contract", "Contract"))
UNKNOWN_CONTRACT = "Unknown"

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Unicode-aware); keep inner spaces."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_price(c: Column | str) -> Column:
    """'£12.50', 'Â£12.50' -> 12.5.  Anything but a finite decimal number -> null."""
    s = strip_text(F.translate(_col(c), "£Â", ""))
    v = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    return F.when(v.between(-_MAX_DOUBLE, _MAX_DOUBLE), v)


def class_tokens(c: Column | str) -> Column:
    """A class attribute split on whitespace, without empty pieces."""
    s = strip_text(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, f"{WHITESPACE_CLASS}+"))


def parse_rating(class_attr: Column | str) -> Column:
    """Second class token One..Five -> 1..5 (case-sensitive); other word 0; none -> null."""
    word = F.get(class_tokens(class_attr), 1)
    mapping = F.create_map(*[x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(word.isNotNull(), F.coalesce(F.try_element_at(mapping, word), F.lit(0))).cast("int")


def stock_first_number(c: Column | str) -> Column:
    """First run of digits as a count ('2 of 15' -> 2); 0 when none; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.coalesce(F.regexp_substr(c, F.lit("[0-9]+")).try_cast("bigint"), F.lit(0).cast("bigint")))


def stock_all_digits(c: Column | str) -> Column:
    """All digits joined as a count ('2 of 15' -> 215); 0 when none; null stays null."""
    c = _col(c)
    return F.when(
        c.isNotNull(), F.coalesce(F.regexp_replace(c, "[^0-9]", "").try_cast("bigint"), F.lit(0).cast("bigint"))
    )


def standardize_date(c: Column | str) -> Column:
    """First 'dddd-dd-dd' substring, unchecked against the calendar; else null."""
    return F.regexp_substr(_col(c), F.lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))


def classify_contract(description: Column | str) -> Column:
    """Full-Time / Part-Time / Contract by the first phrase found (any case), else Unknown."""
    low = F.lower(F.coalesce(_col(description), F.lit("")))
    out = F.lit(UNKNOWN_CONTRACT)
    for phrase, label in reversed(CONTRACT_PHRASES):
        out = F.when(low.contains(phrase), F.lit(label)).otherwise(out)
    return out


def validate_url(c: Column | str) -> Column:
    """Keep a URL that has a scheme and a non-empty authority; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]"), c)


def keyword_match(keyword: str, *cols: Column | str) -> Column:
    """Case-insensitive literal substring test over several text columns (ORed)."""
    k = keyword.lower()
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(F.lower(_col(c)).contains(F.lit(k)), F.lit(False))
    return out


def regex_search(c: Column | str, pattern: str) -> Column:
    """Case-insensitive, Unicode-aware regular-expression search; null never matches."""
    return F.coalesce(_col(c).rlike("(?iu)" + pattern), F.lit(False))
