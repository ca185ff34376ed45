"""Column expressions shared by the lexicon expansion and the screening rules.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiscreen.functions.rules import DEFAULT_RULES

# Rule labels, in the order the rules are tried within one field.
ONLY_SYMBOLS = "ONLY SYMBOLS"
REGEXP = "REGEXP"
OBFUSCATION = "TRANSPOSITION/SYMBOLS/VOWELS"
LEET = "LEET SPEAK"
RULES = [ONLY_SYMBOLS, REGEXP, OBFUSCATION, LEET]

# --- Regular expressions (Java syntax) ------------------------------------

WORD_CHAR = "[A-Za-z0-9_]"
ASCII_PUNCT = r"\p{Punct}"             # Java's class is ASCII only
WHITESPACE = r"\s"                      # space, \t, \n, \x0B, \f, \r in Java
# ASCII word boundary, so that accented letters count as non-word characters.
BOUNDARY = f"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})|(?<!{WORD_CHAR})(?={WORD_CHAR}))"
# Characters with a meaning in a regular expression.
REGEX_META = r"[\\.\[\]{}()*+?^$|]"
# ASCII characters that are not word characters (escaped by esc()).
ASCII_NON_WORD = r"[\x00-\x7F&&[^A-Za-z0-9_]]"


def lit_str(value: str) -> Column:
    return F.lit(value).cast("string")


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def lower(c: Column) -> Column:
    return F.lower(c)


def squash(c: Column) -> Column:
    """Delete every ASCII punctuation and whitespace character."""
    return F.regexp_replace(c, f"[{ASCII_PUNCT}{WHITESPACE}]", "")


def tokens(c: Column) -> Column:
    """Maximal runs of non-whitespace characters."""
    return F.regexp_extract_all(c, F.lit(r"\S+"), 0)


def word_runs(c: Column) -> Column:
    """Maximal runs of ASCII word characters."""
    return F.regexp_extract_all(c, F.lit(f"{WORD_CHAR}+"), 0)


def has_ascii_punct(c: Column) -> Column:
    return c.rlike(ASCII_PUNCT)


def strip_wildcards(c: Column) -> Column:
    """The stem: the text with every '.*' removed."""
    return F.replace(c, lit_str(".*"), lit_str(""))


def is_wildcard(c: Column) -> Column:
    return c.startswith(".*") | c.endswith(".*")


def esc(c: Column) -> Column:
    """Backslash before every ASCII character that is not a word character."""
    return F.regexp_replace(c, f"({ASCII_NON_WORD})", r"\\$1")


def swap(c: Column, i: Column) -> Column:
    """Exchange the characters at 0-based positions i and i+1."""
    return F.overlay(c, F.reverse(F.substring(c, i + 1, 2)), i + 1, F.lit(2))


def replace_first(c: Column, old: Column, new: Column) -> Column:
    """Replace the first occurrence of ``old``; unchanged when absent."""
    pos = F.instr(c, old)
    return F.when(pos > 0, F.overlay(c, new, pos, F.length(old))).otherwise(c)


def delete_first(c: Column, old: Column) -> Column:
    pos = F.instr(c, old)
    return F.when(pos > 0, F.overlay(c, lit_str(""), pos, F.length(old))).otherwise(c)


def leet(c: Column, lookalikes: Sequence[tuple[str, str]]) -> Column:
    """Every look-alike letter replaced at once."""
    src = "".join(k for k, _ in lookalikes)
    dst = "".join(v for _, v in lookalikes)
    return F.translate(c, src, dst)


def java_regex(display: Column) -> Column:
    """Rewrite a pattern's ``\\b`` into an ASCII word boundary for Java.

    Escaped backslashes are kept apart first so ``\\\\b`` stays a literal
    backslash followed by ``b``.
    """
    hold = "\u0000"
    step = F.replace(display, lit_str("\\\\"), lit_str(hold))
    step = F.replace(step, lit_str("\\b"), lit_str(BOUNDARY))
    return F.concat(lit_str("(?i)"), F.replace(step, lit_str(hold), lit_str("\\\\")))


def regex_is_valid(c: Column) -> Column:
    """True when ``c`` compiles as a Java regular expression."""
    checked = F.call_function(
        "try_reflect", lit_str("java.util.regex.Pattern"), lit_str("matches"), c, lit_str("")
    )
    return checked.isNotNull()


def symbols_only(norm: Column, min_len: int = DEFAULT_RULES.symbols_only_min_len) -> Column:
    """No Unicode letter, at least ``min_len`` characters and not only ASCII digits."""
    return (
        ~norm.rlike(r"\p{L}")
        & (F.length(norm) >= min_len)
        & ~norm.rlike(r"\A[0-9]+\z")
    )


def before_symbols_only(line: Column, min_len: int = DEFAULT_RULES.symbols_only_min_len) -> Column:
    """The comma-separated line up to its first field that is :func:`symbols_only`; all of it if none is."""
    return F.regexp_replace(line, rf"(?s)(?<![^,])(?=[0-9]*+[^0-9,])[^\p{{L}},]{{{min_len},}}+(?![^,]).*", "")
