"""The values that the term-list expansions and the screening rules work with, as one settings object."""

from __future__ import annotations

from dataclasses import dataclass

# Family and "holy" words, in the order they are joined into the pattern.
CONTEXT_WORDS = (
    "mother", "mothered", "motherhood", "mothering", "motherland", "motherless",
    "motherlike", "motherly", "mothers", "motherwort",
    "father", "fathered", "fatherhood", "fathering", "fatherland", "fatherless",
    "fatherlike", "fatherly", "fathers", "fathership",
    "stepfather", "stepsister", "stepson", "stepsons",
    "sis", "sisal", "siseraries", "siserary", "siskin", "siskins",
    "siss", "sisses", "sissier", "sissies", "sissiest", "sissified", "sissoo",
    "sissoos", "sissy", "sist", "sisted", "sister", "sistered", "sisterhood",
    "sistering", "sisterless", "sisterly", "sisters", "sisting",
    "holy", "holystone", "holystoned", "holystones",
)

# Look-alike symbol for each letter, in the order the rules list them.
LOOKALIKES = (
    ("s", "$"),
    ("i", "!"),
    ("l", "1"),
    ("a", "@"),
    ("e", "3"),
    ("g", "8"),
    ("o", "0"),
    ("h", "#"),
    ("t", "+"),
    ("u", "4"),
)


@dataclass(frozen=True)
class RuleSettings:
    """All values that can be edited; ``dataclasses.replace`` makes a changed copy. Lengths are in characters."""

    #: Removed by the dropped-vowel spellings.
    vowels: tuple[str, ...] = ("a", "e", "i", "o", "u")
    #: Single symbols that mask one letter of a term.
    symbols: tuple[str, ...] = ("@", "#", "$", "%", "^", "&", "*", "_")
    #: Doubled symbols that overwrite two neighbouring characters of a term.
    masks: tuple[str, ...] = ("**", "--", "@@", "##", "$$", "%%", "^^", "&&", "__")
    #: Letters and their look-alike symbols, for look-alike and leet spellings.
    lookalikes: tuple[tuple[str, str], ...] = LOOKALIKES
    #: Words that must come before a short dropped-vowel spelling for it to count.
    context_words: tuple[str, ...] = CONTEXT_WORDS
    #: Dropped-vowel spellings this short need a context word.
    gate_max_len: int = 5
    #: Terms masked by one symbol need this many letters.
    symbol_min_letters: int = 4
    #: Swaps, masks and look-alikes need terms this long.
    edit_min_len: int = 5
    #: Leet spellings need a stem this long.
    leet_min_stem: int = 3
    #: A value without letters must be this long to count.
    symbols_only_min_len: int = 5
    #: A field must be this long for the obfuscation rule.
    obfuscation_min_len: int = 3
    #: A field must be this long for the leet rule.
    leet_min_field: int = 5


DEFAULT_RULES = RuleSettings()
