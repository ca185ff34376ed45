"""A slow, direct reading of the screening rules in plain Python, used only to check the Spark jobs.

It expands the term list and tests every value against every pattern and
spelling one by one, with no indexing, so it shares no logic with the library.
"""

from __future__ import annotations

import re
import string

VOWELS = "aeiou"
SYMBOLS = "@#$%^&*_"
MASKS = ["**", "--", "@@", "##", "$$", "%%", "^^", "&&", "__"]
LOOK = {"s": "$", "i": "!", "l": "1", "a": "@", "e": "3", "g": "8", "o": "0", "h": "#", "t": "+", "u": "4"}
CONTEXT = (
    "mother|mothered|motherhood|mothering|motherland|motherless|motherlike|motherly|mothers|motherwort|"
    "father|fathered|fatherhood|fathering|fatherland|fatherless|fatherlike|fatherly|fathers|fathership|"
    "stepfather|stepsister|stepson|stepsons|sis|sisal|siseraries|siserary|siskin|siskins|siss|sisses|"
    "sissier|sissies|sissiest|sissified|sissoo|sissoos|sissy|sist|sisted|sister|sistered|sisterhood|"
    "sistering|sisterless|sisterly|sisters|sisting|holy|holystone|holystoned|holystones"
)
PUNCT = set(string.punctuation)
WS = " \t\n\x0b\f\r"
B = r"(?:(?<=[A-Za-z0-9_])(?![A-Za-z0-9_])|(?<![A-Za-z0-9_])(?=[A-Za-z0-9_]))"


def clean_terms(raw_terms):
    out = set()
    for t in raw_terms:
        if t.endswith("\r"):
            t = t[:-1]
        t = t.lower()
        if t.replace(".*", "") == "":
            continue
        if t.startswith(".*") or t.endswith(".*"):
            try:
                re.compile(t)
            except re.error:
                continue
        out.add(t)
    return out


def has_punct(s):
    return any(c in PUNCT for c in s)


def esc(s):
    return "".join("\\" + c if ord(c) < 128 and not (c.isalnum() or c == "_") else c for c in s)


def is_wild(s):
    return s.startswith(".*") or s.endswith(".*")


def patterns(term):
    out = set()
    if is_wild(term):
        out.add(term)
    elif not has_punct(term):
        out.add(r"\b" + term + r"\b")
    else:
        out.add(r"\b" + esc(term) + r"\b")
    bodies = set()
    for v in sorted(set(c for c in term if c in VOWELS)):
        bodies.add(term.replace(v, "", 1))
    bodies.add("".join(c for c in term if c not in VOWELS))
    for body in bodies:
        if body == "":
            continue
        if not has_punct(body):
            w, plain = body, body
        elif is_wild(body):
            w = plain = body.replace(".*", "")
        else:
            w, plain = esc(body), body
        if len(plain) > 5:
            out.add(r"\b" + w + r"\b")
        else:
            out.add(r"\b(" + CONTEXT + r")\s*" + w + r"\b")
    return out


def swap(s, i):
    return s[:i] + s[i + 1] + s[i] + s[i + 2:]


def obfuscations(term):
    stem = term.replace(".*", "")
    out = set()
    if re.fullmatch(r"[a-zA-Z]+", stem) and len(stem) >= 4:
        sym = {stem.replace(c, s, 1) for c in set(stem) for s in SYMBOLS}
        out |= sym
        out |= {swap(v, i) for v in sym for i in range(1, len(v) - 1)}
    if not is_wild(term) and len(term) >= 5:
        n = len(term)
        out |= {swap(term, i) for i in range(1, n - 3)}
        out |= {term[:i] + m + term[i + 2:] for i in range(1, n - 1) for m in MASKS}
        looks = {term.replace(k, v) for k, v in LOOK.items() if k in term}
        out |= looks
        out |= {swap(v, i) for v in looks for i in range(1, len(v) - 1)}
    return out


def leet(term):
    stem = term.replace(".*", "")
    if len(stem) < 3:
        return None
    return "".join(LOOK.get(c, c) for c in stem)


class Screener:
    def __init__(self, raw_terms):
        terms = clean_terms(raw_terms)
        pats = set()
        self.obf = set()
        self.leet = set()
        for t in terms:
            pats |= patterns(t)
            self.obf |= obfuscations(t)
            lt = leet(t)
            if lt is not None:
                self.leet.add(lt)
        self.patterns = []
        for p in sorted(pats, key=lambda x: x.encode("utf-8")):
            java_like = p.replace("\\\\", "\0").replace("\\b", B).replace("\0", "\\\\")
            try:
                self.patterns.append((p, re.compile(java_like, re.ASCII | re.IGNORECASE)))
            except re.error:
                continue

    def rule(self, value):
        """(reason, pattern) of the first hitting rule for one non-empty field value."""
        norm = value.lower()
        squashed = "".join(c for c in norm if c not in PUNCT and c not in WS)
        toks = [t for t in re.split("[" + re.escape(WS) + "]+", norm) if t]
        if not any(c.isalpha() for c in norm) and len(norm) >= 5 and not re.fullmatch(r"[0-9]+", norm):
            return "ONLY SYMBOLS", None
        for text in (norm, squashed):
            for p, rx in self.patterns:
                if rx.search(text):
                    return "REGEXP", p
        if len(norm) >= 3 and (set(toks) | {squashed}) & self.obf:
            return "TRANSPOSITION/SYMBOLS/VOWELS", None
        if len(norm) >= 5 and set(toks) & self.leet:
            return "LEET SPEAK", None
        return None, None

    def screen(self, first, last):
        for label, value in (("first", first), ("last", last)):
            if value is None or value == "":
                continue
            reason, pattern = self.rule(value)
            if reason is not None:
                return label, reason, pattern
        return None, None, None
