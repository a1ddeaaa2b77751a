"""Column functions for post text: keyword match, URL and location removal, hashtags, states.

Word characters are ASCII letters, digits and underscore throughout, matching how the feed's
hashtags and state codes are written; all functions are built-in regex and array expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "A-Za-z0-9_"
NON_WORD_RUN = "[^A-Za-z0-9_]+"
# Runs of Unicode whitespace, no-break space included, plus the ASCII separator controls that
# str.split() also treats as space.
WHITESPACE = "\\p{IsWhite_Space}\\x{1C}-\\x{1F}"
WHITESPACE_RUN = f"[{WHITESPACE}]+"
URL = "http[^ ]*"


def keyword_pattern(keywords: Iterable[str]) -> str:
    """Case-insensitive whole-word pattern for any of ``keywords``."""
    words = "|".join("\\Q" + k + "\\E" for k in keywords)
    return f"(?i)(?<![{WORD}])(?:{words})(?![{WORD}])"


def mentions_keyword(text: Column, keywords: Iterable[str] = ("job",)) -> Column:
    """True when ``text`` holds one of ``keywords`` as a whole word, in any case; null is false."""
    return F.coalesce(text.rlike(keyword_pattern(keywords)), F.lit(False))


def strip_urls(text: Column) -> Column:
    """Delete every stretch from ``http`` up to (not including) the next space."""
    return F.regexp_replace(text, URL, "")


def location_pattern(codes: Iterable[str]) -> str:
    alts = "|".join(sorted(codes))
    return f"[{WORD}]+, (?:{alts})(?![{WORD}])"


def strip_locations(text: Column, codes: Iterable[str]) -> Column:
    """Delete ``Word, ST`` locations: a word, a comma, one space and a state code.

    The regex only runs on texts holding ", " at all."""
    return F.when(text.contains(", "), F.regexp_replace(text, location_pattern(codes), "")
                  ).otherwise(text)


def clean_text(text: Column, codes: Iterable[str]) -> Column:
    """Text with URLs, then locations, removed: the input of hashtag extraction."""
    return strip_locations(strip_urls(text), codes)


def hashtags(clean: Column) -> Column:
    """Hashtags of cleaned text, in order with repeats: whitespace-separated tokens starting
    with ``#``, reduced to ASCII word characters and lower-cased; empty results are dropped.
    Null gives [].

    Written without lambdas so that it compiles to generated code: the tokens are extracted by
    one regex, joined by spaces, cleaned in one pass and split again.
    """
    tokens = F.regexp_extract_all(clean, F.lit(f"(?<![^{WHITESPACE}])#[^{WHITESPACE}]*"),
                                  F.lit(0))
    cleaned = F.lower(F.regexp_replace(F.array_join(tokens, " "), f"[^{WORD} ]", ""))
    tags = F.array_remove(F.split(cleaned, " "), "")
    return F.coalesce(tags, F.array().cast("array<string>"))


def state_of(text: Column, codes: Iterable[str]) -> Column:
    """The last token of ``text`` (split at non-word runs) that is one of ``codes``, or null.

    Codes are two capital letters, so the tokens of exactly two capitals are found first (one
    cheap regex), and the last of them that is a code is taken: intersecting the reversed list
    with the codes keeps the order of the reversed list.
    """
    code_list = sorted(codes)
    if any(len(c) != 2 or not c.isascii() or not c.isupper() or not c.isalpha()
           for c in code_list):
        alts = "|".join(code_list)
        pattern = f"(?<![{WORD}])(?:{alts})(?![{WORD}])"
        return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.lit(-1))
    pairs = F.regexp_extract_all(text, F.lit(f"(?<![{WORD}])[A-Z][A-Z](?![{WORD}])"), F.lit(0))
    known = F.array(*[F.lit(c) for c in code_list])
    return F.try_element_at(F.array_intersect(F.reverse(pairs), known), F.lit(1))
