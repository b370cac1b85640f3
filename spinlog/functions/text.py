"""Column expressions for normalizing and matching names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    reflect,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    translate,
    trim,
    when,
)

# The ideographic space, U+3000, is the highest whitespace code point in Unicode.
UNICODE_SPACES = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def strip(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. `trim` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(UNICODE_SPACES))


def whole_number(text: Column, *, signed: bool = True, dtype: str = "long") -> Column:
    """Parse ASCII digits as an integer; null for any other text or if it overflows `dtype`."""
    pattern = r"\A[+-]?[0-9]+\z" if signed else r"\A[0-9]+\z"
    return when(text.rlike(pattern), text.try_cast(dtype))


def base_title(title: Column) -> Column:
    """Strip the version suffix from a title: "Tide (Live)" and "Tide - Edit" both become "Tide".

    Truncates at the first "(", provided a ")" follows, and then at the first "-" preceded by ASCII
    whitespace. So "Tide-B" and "Tide (open" are unchanged, and "(Intro)" becomes empty.
    The patterns never backtrack, which keeps the cost linear in the length of the title.
    """
    before_paren = rtrim(substring_index(title, "(", 1), lit(string.whitespace))
    without_parens = when(title.rlike(r"\A[^(]*+\([^)]*+\)"), before_paren).otherwise(
        title
    )
    return trim(regexp_replace(without_parens, r"(?s)(?<!\s)\s++-.*", ""))


def normalize_search_term(text: Column) -> Column:
    """Trim and lowercase a search term. Null becomes an empty term, which matches everything.

    A term may match anywhere in a name, so leading and trailing `%` are redundant and stripped.
    """
    return btrim(lower(trim(coalesce(text, lit("")))), lit("%"))


def contains_term(name: Column, term: Column) -> Column:
    """Return whether a lowercase name contains a term from `normalize_search_term`.

    `%` and `_` are wildcards; backslashes are literal. Each segment between `%` signs takes its
    leftmost match, which never rules out an overall match. So unlike `LIKE`, this doesn't
    backtrack, regardless of the number of wildcards.
    """
    escaped = regexp_replace(term, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    pattern = concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))
    has_wildcard = term.contains("%") | term.contains("_")
    return when(has_wildcard, regexp_like(name, pattern)).otherwise(name.contains(term))


def normalize_name(name: Column) -> Column:
    """Build a match key from a name: apply Unicode NFKC, lowercase, and remove whitespace."""
    # Spark has no NFKC function, so call the equivalent in its bundled ICU library.
    icu_compose = (lit("com.ibm.icu.text.Normalizer"), lit("compose"))
    normalized = when(name.isNotNull(), reflect(*icu_compose, name, lit(True)))
    return translate(lower(normalized), UNICODE_SPACES, "")
