"""Text normalisation: accent folding for join keys, fixed substitutions, newlines, tokens."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Small Latin letters that stand for several, or that do not decompose, and their spellings.
FOLD_EXPANSIONS = [
    ("ß", "ss"), ("œ", "oe"), ("æ", "ae"), ("ǽ", "ae"), ("ǣ", "ae"), ("þ", "th"),
    ("ǆ", "dz"), ("ǳ", "dz"), ("ĳ", "ij"), ("ǉ", "lj"), ("ǌ", "nj"), ("ŉ", "n"),
]
FOLD_SINGLE = [("ð", "d"), ("ı", "i"), ("ĸ", "k"), ("ŋ", "n"), ("ſ", "s"), ("ẛ", "s"), ("ẜ", "s"), ("ẝ", "s")]
# A letter's Unicode name tells its base letter where it has a stroke, hook or tail instead of an accent.
_NAMED = re.compile(r"LATIN SMALL LETTER ([A-Z])(?: WITH .*)?")
_MARKS = r"(?<=\p{IsLatin})[\u0300-\u036F]+"

# From Latin-1 Supplement to IPA Extensions, and Latin Extended Additional, -C and -D.
_LATIN_RANGES = [(0x00C0, 0x02B0), (0x1E00, 0x1F00), (0x2C60, 0x2C80), (0xA720, 0xA800)]


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """Source and target strings for ``translate``: each accented small Latin letter to its base letter.

    Generated from the letters' Unicode names, such as "small letter o with stroke".
    """
    src, dst = [], []
    for lo, hi in _LATIN_RANGES:
        for cp in range(lo, hi):
            named = _NAMED.fullmatch(unicodedata.name(chr(cp), ""))
            if named:
                src.append(chr(cp))
                dst.append(named[1].lower())
    for ch, base in FOLD_SINGLE:
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


def fold(c: Column | str) -> Column:
    """Accent-free, lower-case text for join keys; other characters stay, NULL stays NULL.

    Each letter is lower-cased by itself first, so a text and its capitals have one key.
    """
    out = F.regexp_replace(lower_each(c), _MARKS, "")
    for ch, repl in FOLD_EXPANSIONS:
        out = F.replace(out, F.lit(ch), F.lit(repl))
    src, dst = fold_table()
    return F.translate(out, src, dst)


# The fixed character replacements applied to lower-cased titles.
TITLE_SUBSTITUTIONS = [("á", "a"), ("é", "e"), ("ớ", "o"), ("ú", "u")]


def char_substitute(c: Column | str, pairs=TITLE_SUBSTITUTIONS) -> Column:
    """Lower-case, then replace each listed character by its substitute."""
    src = "".join(a for a, _ in pairs)
    dst = "".join(b for _, b in pairs)
    return F.translate(F.lower(_col(c)), src, dst)


def lower_each(c: Column | str) -> Column:
    """Lower-case character by character: a capital sigma becomes the same letter wherever it stands in a word."""
    return F.lower(F.translate(_col(c), "Σ", "σ"))


def flatten_newlines(c: Column | str) -> Column:
    """Each line feed replaced by one space; the length is unchanged."""
    return F.translate(_col(c), "\n", " ")


# Maximal runs of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def word_tokens(c: Column | str) -> Column:
    """Lower-cased word tokens of a text in order; NULL text gives an empty array."""
    text = F.coalesce(_col(c), F.lit(""))
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))
