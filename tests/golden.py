"""Hand-built screening cases and a small term list that covers every term class.

All names are made up for the tests. Each case gives the expected winning
rule and field (None when clean).
"""

GOLDEN_TERMS = ["idiot", "worthless", "scum", "Stupid", ".*moron.*", "clown.*", "half-wit", "dumb bell"]

S, R, O, L = "ONLY SYMBOLS", "REGEXP", "TRANSPOSITION/SYMBOLS/VOWELS", "LEET SPEAK"

# (case_no, first_name, last_name, reason, field)
GOLDEN_CASES = [
    (1, "Alice", "Smith", None, None),
    (2, "IDIOT", "Smith", R, "first"),
    (3, "Ann", "i.d.i.o.t", R, "last"),
    (4, "idiotic", "Smith", None, None),
    (5, "scum-bag", "Smith", R, "first"),
    (6, "scum_bag", "Smith", None, None),
    (7, "Oxymoronic", "Smith", R, "first"),
    (8, "unclowned", "Smith", R, "first"),
    (9, "half-wit", "Smith", R, "first"),
    (10, "halfwit", "Smith", None, None),
    (11, "dumb bell", "Smith", R, "first"),
    (12, "dumbbell", "Smith", None, None),
    (13, "wrthless", "Smith", R, "first"),
    (14, "wrthlss", "Smith", R, "first"),
    (15, "stpid", "Smith", None, None),
    (16, "holy stpid", "Smith", R, "first"),
    (17, "motherscm", "Smith", R, "first"),
    (18, "holy diot", "Smith", R, "first"),
    (19, "holy idot", "Smith", None, None),
    (20, "holy", "stpid", None, None),
    (21, "#$%&!", "Smith", S, "first"),
    (22, "#$%&", "Smith", None, None),
    (23, "12345", "Smith", None, None),
    (24, "12-345", "Smith", S, "first"),
    (25, "     ", "Smith", S, "first"),
    (26, "sc*m", "Smith", O, "first"),
    (27, "s*cm", "Smith", O, "first"),
    (28, "sc*m!", "Smith", None, None),
    (29, "id*ot", "Smith", None, None),
    (30, "iidot", "Smith", O, "first"),
    (31, "idito", "Smith", None, None),
    (32, "sucm", "Smith", None, None),
    (33, "i.i.d.o.t", "Smith", O, "first"),
    (34, "st**id", "Smith", O, "first"),
    (35, "stup!d", "Smith", O, "first"),
    (36, "st!upd", "Smith", None, None),
    (37, "stupd!", "Smith", O, "first"),
    (38, "!d!ot", "Smith", O, "first"),
    (39, "m0r0n", "Smith", L, "first"),
    (40, "$c4m", "Smith", None, None),
    (41, "mr $c4m", "Smith", L, "first"),
    (42, "sister sc*m", "Smith", R, "first"),
    (43, "m0r0n", "#$%&!", L, "first"),
    (44, "", "scum", R, "last"),
    (45, None, None, None, None),
    (46, "null", "0", None, None),
]

# Per term: one-vowel, all-vowel, symbol, symbol-swap, swap, mask, look-alike,
# look-alike-swap, obfuscation total and leet spelling.
GOLDEN_COUNTS = {
    "idiot": (2, 1, 32, 96, 1, 27, 3, 9, 168, "!d!0+"),
    "worthless": (2, 1, 64, 448, 5, 63, 6, 42, 558, "w0r+#13$$"),
    "scum": (1, 1, 32, 64, 0, 0, 0, 0, 96, "$c4m"),
    "stupid": (2, 1, 48, 192, 2, 36, 4, 16, 293, "$+4p!d"),
    ".*moron.*": (1, 1, 32, 96, 0, 0, 0, 0, 128, "m0r0n"),
    "clown.*": (1, 1, 40, 120, 0, 0, 0, 0, 160, "c10wn"),
    "half-wit": (2, 1, 0, 0, 4, 54, 5, 30, 93, "#@1f-w!+"),
    "dumb bell": (2, 1, 0, 0, 5, 63, 3, 21, 89, "d4mb b311"),
}
