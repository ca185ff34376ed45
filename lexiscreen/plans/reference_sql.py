"""DuckDB SQL stating what the term-list and screening queries return.

The tables are visible as views under their own names. The SQL follows the
rules directly (cross products and per-pattern regex tests), so it is a
slow, independent statement of the results, for comparison only. DuckDB's
regular expressions use ASCII word boundaries, as the rules do; ``\\s`` is
widened to include the vertical tab.
"""

from __future__ import annotations

from lexiscreen.functions import text as T
from lexiscreen.functions.rules import CONTEXT_WORDS

VERSION = "2025-04"

_CONTEXT = "|".join(CONTEXT_WORDS)
_PUNCT = r"[!-/:-@\[-`{-~]"
_WS = r"[\t\n\x0B\f\r ]"
_META = r"[\\.\[\]{}()*+?^$|]"


def _esc(x: str) -> str:
    return rf"regexp_replace({x}, '([\x00-\x2F\x3A-\x40\x5B-\x5E\x60\x7B-\x7F])', '\\\1', 'g')"


def _swap(v: str, i: str) -> str:
    return f"(left({v}, {i}) || substr({v}, {i} + 2, 1) || substr({v}, {i} + 1, 1) || substr({v}, {i} + 3))"


_WILD = "(prefix({x}, '.*') OR suffix({x}, '.*'))"

TERM_LIST_CTES = f"""
lines AS (
  SELECT list_version, line_no, term AS raw,
         lower(CASE WHEN suffix(term, chr(13)) THEN left(term, length(term) - 1) ELSE term END) AS term
  FROM term_lines),
checked AS (
  SELECT list_version, line_no, raw, term,
         CASE WHEN replace(term, '.*', '') = '' THEN 'empty_stem'
              WHEN {_WILD.format(x='term')} AND try(regexp_matches('', term)) IS NULL THEN 'invalid_pattern'
              WHEN line_no > min(line_no) OVER (PARTITION BY list_version, term) THEN 'repeated' END AS problem
  FROM lines),
terms AS ({{terms}}),
lexicon AS (
  SELECT term, replace(term, '.*', '') AS stem,
         CASE WHEN {_WILD.format(x='term')} THEN 'wildcard'
              WHEN regexp_matches(term, '{_PUNCT}') THEN 'punctuated' ELSE 'plain' END AS term_class
  FROM terms),
base AS (
  SELECT term, term_class,
         CASE term_class WHEN 'plain' THEN '\\b' || term || '\\b'
                         WHEN 'punctuated' THEN '\\b' || {_esc('term')} || '\\b'
                         ELSE term END AS pattern,
         CASE WHEN term_class <> 'wildcard' THEN term
              WHEN NOT regexp_matches(regexp_replace(term, '^(\\.\\*)+|(\\.\\*)+$', '', 'g'), '{_META}')
              THEN regexp_replace(term, '^(\\.\\*)+|(\\.\\*)+$', '', 'g') END AS lit
  FROM lexicon),
one_vowel AS (
  SELECT DISTINCT term, vowel, body FROM (
    SELECT term, vowel, left(term, strpos(term, vowel) - 1) || substr(term, strpos(term, vowel) + 1) AS body
    FROM (SELECT term, unnest(['a', 'e', 'i', 'o', 'u']) AS vowel FROM lexicon)
    WHERE strpos(term, vowel) > 0)
  WHERE body <> ''),
all_vowels AS (
  SELECT DISTINCT term, regexp_replace(term, '[aeiou]', '', 'g') AS body FROM lexicon
  WHERE regexp_replace(term, '[aeiou]', '', 'g') <> ''),
bodies AS (
  SELECT term, 'drop_one' AS source, body FROM one_vowel
  UNION SELECT term, 'drop_all' AS source, body FROM all_vowels),
gate_parts AS (
  SELECT term, source, body,
         CASE WHEN NOT regexp_matches(body, '{_PUNCT}') THEN body
              WHEN {_WILD.format(x='body')} THEN replace(body, '.*', '')
              ELSE {_esc('body')} END AS w,
         length(CASE WHEN regexp_matches(body, '{_PUNCT}') AND {_WILD.format(x='body')}
                     THEN replace(body, '.*', '') ELSE body END) AS n
  FROM bodies),
gate AS (
  SELECT term, source, body, n <= 5 AS gated,
         CASE WHEN n > 5 THEN '\\b' || w || '\\b' ELSE '\\b({_CONTEXT})\\s*' || w || '\\b' END AS pattern,
         CASE WHEN NOT (regexp_matches(body, '{_PUNCT}') AND {_WILD.format(x='body')}) THEN body
              WHEN NOT regexp_matches(replace(body, '.*', ''), '{_META}') THEN replace(body, '.*', '') END AS lit
  FROM gate_parts),
pattern_set AS (
  SELECT term, min(kind) AS kind, pattern, min(lit) AS lit FROM (
    SELECT term, 'base' AS kind, pattern, lit FROM base
    UNION ALL SELECT term, 'vowel' AS kind, pattern, lit FROM gate)
  GROUP BY term, pattern),
symbol_v AS (
  SELECT DISTINCT term, left(stem, strpos(stem, c) - 1) || s || substr(stem, strpos(stem, c) + 1) AS variant
  FROM (SELECT term, stem, unnest(list_distinct(string_split(stem, ''))) AS c FROM lexicon
        WHERE regexp_full_match(stem, '[a-zA-Z]+') AND length(stem) >= 4),
       (SELECT unnest(['@', '#', '$', '%', '^', '&', '*', '_']) AS s)),
symbol_swap_v AS (
  SELECT DISTINCT term, {_swap('variant', 'i')} AS variant
  FROM (SELECT term, variant, unnest(generate_series(1, length(variant) - 2)) AS i FROM symbol_v)),
edit_terms AS (SELECT term FROM lexicon WHERE term_class <> 'wildcard' AND length(term) >= 5),
swap_v AS (
  SELECT DISTINCT term, {_swap('term', 'i')} AS variant
  FROM (SELECT term, unnest(generate_series(1, length(term) - 4)) AS i FROM edit_terms)),
mask_v AS (
  SELECT DISTINCT term, left(term, i) || m || substr(term, i + 3) AS variant
  FROM (SELECT term, unnest(generate_series(1, length(term) - 2)) AS i FROM edit_terms),
       (SELECT unnest(['**', '--', '@@', '##', '$$', '%%', '^^', '&&', '__']) AS m)),
lookalike_v AS (
  SELECT DISTINCT term, replace(term, k, v) AS variant
  FROM edit_terms,
       (SELECT unnest(['s', 'i', 'l', 'a', 'e', 'g', 'o', 'h', 't', 'u']) AS k,
               unnest(['$', '!', '1', '@', '3', '8', '0', '#', '+', '4']) AS v)
  WHERE contains(term, k)),
lookalike_swap_v AS (
  SELECT DISTINCT term, {_swap('variant', 'i')} AS variant
  FROM (SELECT term, variant, unnest(generate_series(1, length(variant) - 2)) AS i FROM lookalike_v)),
obfuscation_v AS (
  SELECT term, variant FROM symbol_v UNION SELECT term, variant FROM symbol_swap_v
  UNION SELECT term, variant FROM swap_v UNION SELECT term, variant FROM mask_v
  UNION SELECT term, variant FROM lookalike_v UNION SELECT term, variant FROM lookalike_swap_v),
leet_v AS (
  SELECT term, translate(stem, 'silaegohtu', '$!1@380#+4') AS variant FROM lexicon WHERE length(stem) >= 3)
"""


VERSION_TERMS = (
    f"SELECT DISTINCT term FROM checked WHERE list_version = '{VERSION}' "
    "AND (problem IS NULL OR problem = 'repeated')"
)
PART_WORD_TERMS = (
    "SELECT DISTINCT w AS term FROM (SELECT unnest(regexp_split_to_array(lower(p_name), '\\s+')) AS w FROM part) "
    "WHERE w <> ''"
)


def _with(body: str, terms: str = VERSION_TERMS) -> str:
    return "WITH " + TERM_LIST_CTES.strip().replace("{terms}", terms) + "\n" + body


VALIDATE_TERM_LIST_SQL = _with("SELECT list_version, line_no, raw, term, problem FROM checked")
READ_TERM_LIST_SQL = _with(f"SELECT '{VERSION}' AS list_version, term FROM terms")
CLASSIFY_TERMS_SQL = _with(f"SELECT '{VERSION}' AS list_version, term, stem, term_class FROM lexicon")
BASE_PATTERNS_SQL = _with("SELECT term, term_class, pattern FROM base")
DROP_ONE_VOWEL_SQL = _with("SELECT term, vowel, body FROM one_vowel")
DROP_ALL_VOWELS_SQL = _with("SELECT term, body FROM all_vowels")
GATE_SHORT_VARIANTS_SQL = _with("SELECT term, source, body, gated, pattern FROM gate")
PATTERN_SET_SQL = _with("SELECT term, kind, pattern FROM pattern_set")
SYMBOL_VARIANTS_SQL = _with("SELECT term, variant FROM symbol_v")
SYMBOL_SWAP_VARIANTS_SQL = _with("SELECT term, variant FROM symbol_swap_v")
SWAP_VARIANTS_SQL = _with("SELECT term, variant FROM swap_v")
MASK_VARIANTS_SQL = _with("SELECT term, variant FROM mask_v")
LOOKALIKE_VARIANTS_SQL = _with("SELECT term, variant FROM lookalike_v")
LOOKALIKE_SWAP_VARIANTS_SQL = _with("SELECT term, variant FROM lookalike_swap_v")
OBFUSCATION_SET_SQL = _with("SELECT term, variant FROM obfuscation_v")
LEET_VARIANTS_SQL = _with("SELECT term, variant FROM leet_v")
LEXICON_VERSION_DIFF_SQL = """
WITH lines AS (
  SELECT list_version, line_no,
         lower(CASE WHEN suffix(term, chr(13)) THEN left(term, length(term) - 1) ELSE term END) AS term
  FROM term_lines),
usable AS (
  SELECT DISTINCT list_version, term FROM lines
  WHERE replace(term, '.*', '') <> ''
    AND NOT ((prefix(term, '.*') OR suffix(term, '.*')) AND try(regexp_matches('', term)) IS NULL)),
o AS (SELECT term FROM usable WHERE list_version = '2025-03'),
n AS (SELECT term FROM usable WHERE list_version = '2025-04')
SELECT term, 'added' AS change FROM (SELECT term FROM n EXCEPT SELECT term FROM o)
UNION ALL
SELECT term, 'removed' AS change FROM (SELECT term FROM o EXCEPT SELECT term FROM n)
"""

_COUNT = "(SELECT term, count(*) AS c FROM {t} GROUP BY term)"


def _expansion_counts(terms: str) -> str:
    return _with(
        "SELECT l.term, l.term_class, "
        + ", ".join(
            f"coalesce({a}.c, 0)::BIGINT AS {name}"
            for a, name in [
                ("c1", "n_one_vowel"), ("c2", "n_all_vowels"), ("c3", "n_symbol"), ("c4", "n_symbol_swap"),
                ("c5", "n_swap"), ("c6", "n_mask"), ("c7", "n_lookalike"), ("c8", "n_lookalike_swap"),
                ("c9", "n_obfuscation"), ("c10", "n_patterns"),
            ]
        )
        + ", lv.variant AS leet FROM lexicon l "
        + " ".join(
            f"LEFT JOIN {_COUNT.format(t=t)} {a} ON {a}.term = l.term"
            for a, t in [
                ("c1", "one_vowel"), ("c2", "all_vowels"), ("c3", "symbol_v"), ("c4", "symbol_swap_v"),
                ("c5", "swap_v"), ("c6", "mask_v"), ("c7", "lookalike_v"), ("c8", "lookalike_swap_v"),
                ("c9", "obfuscation_v"), ("c10", "pattern_set"),
            ]
        )
        + " LEFT JOIN leet_v lv ON lv.term = l.term",
        terms,
    )


EXPANSION_COUNTS_SQL = _expansion_counts(VERSION_TERMS)
PART_WORD_EXPANSION_SQL = _expansion_counts(PART_WORD_TERMS)
EXPAND_LEXICON_SQL = _with(
    f"""SELECT '{VERSION}' AS list_version, term, kind, value FROM (
  SELECT term, 'pattern' AS kind, pattern AS value FROM pattern_set
  UNION SELECT term, 'obfuscation' AS kind, variant AS value FROM obfuscation_v
  UNION SELECT term, 'leet' AS kind, variant AS value FROM leet_v)"""
)

# Screening of the delivered lines (first name, then last name).
SCREEN_CTES = f""",
records AS (
  SELECT src_file, line_no, coalesce(p[1], '') AS rec_key, coalesce(p[6], '') AS first_name,
         coalesce(p[8], '') AS last_name
  FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM person_lines)),
pf AS (
  SELECT src_file, line_no, rec_key, field, field_pos, value, lower(value) AS norm,
         regexp_replace(lower(value), '{_PUNCT[:-1]}\\t\\n\\x0B\\f\\r ]', '', 'g') AS squashed,
         regexp_extract_all(lower(value), '[^\\t\\n\\x0B\\f\\r ]+') AS tokens
  FROM (SELECT src_file, line_no, rec_key, 'first' AS field, 1 AS field_pos, first_name AS value FROM records
        UNION ALL
        SELECT src_file, line_no, rec_key, 'last' AS field, 2 AS field_pos, last_name AS value FROM records)
  WHERE value <> ''),
forms AS (
  SELECT norm, regexp_replace(norm, '{_PUNCT[:-1]}\\t\\n\\x0B\\f\\r ]', '', 'g') AS squashed,
         regexp_extract_all(norm, '[^\\t\\n\\x0B\\f\\r ]+') AS tokens
  FROM ({{values}})),
rx AS (
  SELECT DISTINCT pattern, lit, '(?i)' || replace(pattern, '\\s', '{_WS}') AS re2 FROM pattern_set
  WHERE try(regexp_matches('', '(?i)' || replace(pattern, '\\s', '{_WS}'))) IS NOT NULL),
-- A match always contains the pattern's literal text, so test only those pairs.
cand AS (
  SELECT f.norm, f.squashed, rx.pattern, rx.re2 FROM forms f JOIN rx
  ON rx.lit IS NULL OR contains(f.norm, rx.lit) OR contains(f.squashed, rx.lit)),
d2m AS (
  SELECT norm, min(CASE WHEN regexp_matches(norm, re2) THEN pattern END) AS pn,
         min(CASE WHEN regexp_matches(squashed, re2) THEN pattern END) AS ps
  FROM cand GROUP BY norm),
d2 AS (SELECT norm, coalesce(pn, ps) AS pattern FROM d2m WHERE coalesce(pn, ps) IS NOT NULL),
obf AS (SELECT DISTINCT variant FROM obfuscation_v),
lt AS (SELECT DISTINCT variant FROM leet_v),
d3 AS (
  SELECT norm, min(w) AS matched FROM (SELECT norm, unnest(list_append(tokens, squashed)) AS w FROM forms
                                       WHERE length(norm) >= 3) JOIN obf ON w = variant GROUP BY norm),
d4 AS (
  SELECT norm, min(w) AS matched FROM (SELECT norm, unnest(tokens) AS w FROM forms WHERE length(norm) >= 5)
  JOIN lt ON w = variant GROUP BY norm),
d1 AS (
  SELECT norm FROM forms
  WHERE NOT regexp_matches(norm, '\\pL') AND length(norm) >= 5 AND NOT regexp_full_match(norm, '[0-9]+')),
verdict AS (
  SELECT f.norm,
         CASE WHEN d1.norm IS NOT NULL THEN 'ONLY SYMBOLS'
              WHEN d2.pattern IS NOT NULL THEN 'REGEXP'
              WHEN d3.norm IS NOT NULL THEN 'TRANSPOSITION/SYMBOLS/VOWELS'
              WHEN d4.norm IS NOT NULL THEN 'LEET SPEAK' END AS reason,
         CASE WHEN d1.norm IS NULL THEN d2.pattern END AS pattern,
         concat_ws('+', CASE WHEN d1.norm IS NOT NULL THEN 'ONLY SYMBOLS' END,
                   CASE WHEN d2.norm IS NOT NULL THEN 'REGEXP' END,
                   CASE WHEN d3.norm IS NOT NULL THEN 'TRANSPOSITION/SYMBOLS/VOWELS' END,
                   CASE WHEN d4.norm IS NOT NULL THEN 'LEET SPEAK' END) AS rules
  FROM forms f LEFT JOIN d1 USING (norm) LEFT JOIN d2 USING (norm) LEFT JOIN d3 USING (norm)
  LEFT JOIN d4 USING (norm)),
joined AS (
  SELECT r.src_file, r.line_no, r.rec_key,
         CASE WHEN r.first_name <> '' THEN lower(r.first_name) END AS n1, v1.reason AS r1, v1.pattern AS p1,
         CASE WHEN r.last_name <> '' THEN lower(r.last_name) END AS n2, v2.reason AS r2, v2.pattern AS p2
  FROM records r
  LEFT JOIN verdict v1 ON v1.norm = CASE WHEN r.first_name <> '' THEN lower(r.first_name) END
  LEFT JOIN verdict v2 ON v2.norm = CASE WHEN r.last_name <> '' THEN lower(r.last_name) END),
screened AS (
  SELECT src_file, line_no, rec_key,
         (coalesce(r1, r2) IS NOT NULL)::INTEGER AS flag,
         CASE WHEN r1 IS NOT NULL THEN 'first' WHEN r2 IS NOT NULL THEN 'last' END AS field,
         CASE WHEN r1 IS NOT NULL THEN n1 WHEN r2 IS NOT NULL THEN n2 END AS value,
         coalesce(r1, r2) AS reason,
         CASE WHEN r1 IS NOT NULL THEN (CASE WHEN r1 = 'REGEXP' THEN p1 END)
              WHEN r2 = 'REGEXP' THEN p2 END AS pattern
  FROM joined)
"""


NAME_VALUES = "SELECT DISTINCT norm FROM pf"


def _screen(body: str, values: str = NAME_VALUES) -> str:
    return _with(SCREEN_CTES.replace("{values}", values) + body)


SCREEN_FIELDS_SQL = _screen("SELECT src_file, line_no, rec_key, flag, field, value, reason, pattern FROM screened")
PREPARE_FIELDS_SQL = _screen(
    "SELECT src_file, line_no, rec_key, field, field_pos, value, norm, squashed, tokens FROM pf"
)
DETECT_SYMBOLS_ONLY_SQL = _screen(
    "SELECT src_file, line_no, rec_key, field, norm FROM pf JOIN d1 USING (norm)"
)
DETECT_PATTERNS_SQL = _screen(
    "SELECT src_file, line_no, rec_key, field, norm, coalesce(pn, ps) AS pattern, "
    "CASE WHEN pn IS NOT NULL THEN 'norm' ELSE 'squashed' END AS matched_on "
    "FROM pf JOIN d2m USING (norm) WHERE coalesce(pn, ps) IS NOT NULL"
)
DETECT_OBFUSCATIONS_SQL = _screen("SELECT src_file, line_no, rec_key, field, norm, matched FROM pf JOIN d3 USING (norm)")
DETECT_LEET_SQL = _screen("SELECT src_file, line_no, rec_key, field, norm, matched FROM pf JOIN d4 USING (norm)")
SCREEN_DISTINCT_VALUES_SQL = _screen(
    "SELECT c.norm, v.reason, CASE WHEN v.reason = 'REGEXP' THEN v.pattern END AS pattern, c.n_fields "
    "FROM (SELECT norm, count(*) AS n_fields FROM pf GROUP BY norm) c JOIN verdict v USING (norm)"
)
RULE_OVERLAP_COUNTS_SQL = _screen(
    "SELECT v.rules, count(*) AS n FROM pf JOIN verdict v USING (norm) WHERE v.rules <> '' GROUP BY v.rules"
)
TOP_FLAGGED_VALUES_SQL = _screen(
    "SELECT (row_number() OVER (ORDER BY n DESC, value ASC))::INTEGER AS rank, value, reason, n FROM ("
    "SELECT value, min(reason) AS reason, count(*) AS n FROM screened WHERE flag = 1 GROUP BY value "
    "ORDER BY n DESC, value ASC LIMIT 100)"
)
DUPLICATE_KEY_REPORT_SQL = _screen(
    """SELECT p.rec_key, p.n_positions, p.n_name_pairs,
       coalesce(f.has0 AND f.has1, false) AS conflicting
FROM (SELECT rec_key, count(*) AS n_positions, count(DISTINCT (first_name, last_name)) AS n_name_pairs
      FROM (SELECT DISTINCT rec_key, src_file, line_no, first_name, last_name FROM records) GROUP BY rec_key
      HAVING count(*) > 1) p
LEFT JOIN (SELECT rec_key, min(flag) = 0 AS has0, max(flag) = 1 AS has1 FROM screened GROUP BY rec_key) f
USING (rec_key)"""
)

ALL_FIELD_VALUES = (
    "SELECT DISTINCT lower(v) AS norm FROM (SELECT unnest(string_split(line, ',')) AS v FROM person_lines) "
    "WHERE v <> ''"
)
SCREEN_ALL_FIELDS_SQL = _screen(
    """,
allf AS (
  SELECT DISTINCT src_file, line_no, value, idx FROM (
    SELECT src_file, line_no, unnest(p) AS value, unnest(range(len(p))) AS idx
    FROM (SELECT src_file, line_no, string_split(line, ',') AS p FROM person_lines))
  WHERE value <> ''),
win AS (
  SELECT src_file, line_no, min(idx) AS idx, arg_min_null(reason, idx) AS reason, arg_min_null(pattern, idx) AS pattern
  FROM (SELECT a.src_file, a.line_no, a.idx, v.reason, v.pattern FROM allf a
        JOIN verdict v ON v.norm = lower(a.value) WHERE v.reason IS NOT NULL)
  GROUP BY src_file, line_no)
SELECT r.src_file, r.line_no, r.rec_key, (w.idx IS NOT NULL)::INTEGER AS flag, w.idx::INTEGER AS field_index,
       w.reason, w.pattern
FROM records r LEFT JOIN win w USING (src_file, line_no)""",
    ALL_FIELD_VALUES,
)

REVIEW_VALUES = "SELECT DISTINCT lower(name_value) AS norm FROM name_reviews"
_CONSENSUS = """,
cons AS (
  SELECT lower(name_value) AS norm, count(label) AS n_reviews, count(*) FILTER (WHERE label = 1) AS n_offensive,
         (CASE WHEN count(label) = 0 THEN NULL
               WHEN 2 * count(*) FILTER (WHERE label = 1) > count(label) THEN 1
               WHEN 2 * count(*) FILTER (WHERE label = 1) < count(label) THEN 0 END)::INTEGER AS label
  FROM name_reviews GROUP BY lower(name_value))
"""
REVIEW_PRECISION_SQL = _screen(
    _CONSENSUS
    + """SELECT coalesce(v.reason, 'CLEAN') AS reason, count(*) AS n_names,
       count(*) FILTER (WHERE c.label = 1) AS n_offensive,
       count(*) FILTER (WHERE c.label = 1) / count(*) AS share
FROM cons c JOIN verdict v USING (norm) WHERE c.label IS NOT NULL GROUP BY 1""",
    REVIEW_VALUES,
)
MISSED_OFFENSIVE_NAMES_SQL = _screen(
    _CONSENSUS
    + """SELECT c.norm, c.n_reviews, c.n_offensive, coalesce(d.n, 0)::BIGINT AS n_in_delivery
FROM cons c JOIN verdict v USING (norm)
LEFT JOIN (SELECT norm, count(*) AS n FROM pf GROUP BY norm) d USING (norm)
WHERE c.label = 1 AND v.reason IS NULL""",
    REVIEW_VALUES,
)
_TERM_HITS = """,
th AS (
  SELECT DISTINCT c.norm, ps.term FROM cand c JOIN pattern_set ps USING (pattern)
  WHERE regexp_matches(c.norm, c.re2) OR regexp_matches(c.squashed, c.re2)
  UNION
  SELECT f.norm, o.term FROM (SELECT norm, unnest(list_append(tokens, squashed)) AS w FROM forms
                              WHERE length(norm) >= 3) f JOIN obfuscation_v o ON f.w = o.variant
  UNION
  SELECT f.norm, l.term FROM (SELECT norm, unnest(tokens) AS w FROM forms WHERE length(norm) >= 5) f
  JOIN leet_v l ON f.w = l.variant),
per_term AS (
  SELECT t.term, coalesce(x.n_fields, 0)::BIGINT AS n_fields, coalesce(x.n_lines, 0)::BIGINT AS n_lines
  FROM terms t LEFT JOIN (
    SELECT term, count(*) AS n_fields, count(DISTINCT (src_file, line_no)) AS n_lines
    FROM pf JOIN th USING (norm) GROUP BY term) x USING (term))
"""
TERM_HIT_COUNTS_SQL = _screen(_TERM_HITS + "SELECT term, n_fields, n_lines FROM per_term")
UNUSED_TERMS_SQL = _screen(
    _TERM_HITS + "SELECT p.term, l.term_class FROM per_term p JOIN lexicon l USING (term) WHERE p.n_fields = 0"
)

TAGGED_CTE = """tagged AS (
  SELECT src_file, line_no,
         CASE WHEN n = 0 THEN line ELSE substr(line, 1, first_c - 1) END AS tag,
         CASE WHEN n >= 2 THEN substr(line, first_c + 1, last_c - first_c - 1)
              WHEN n = 1 THEN substr(line, first_c + 1) END AS payload,
         CASE WHEN n >= 2 THEN substr(line, last_c + 1) END AS code
  FROM (SELECT *, length(line) - length(replace(line, ',', '')) AS n, strpos(line, ',') AS first_c,
               length(line) - strpos(reverse(line), ',') + 1 AS last_c
        FROM tagged_lines)),
nxt AS (SELECT DISTINCT src_file, line_no - 1 AS line_no, tag AS next_tag, payload AS next_payload,
               code AS next_code FROM tagged),
prev_verdicts AS (
  SELECT payload AS rec_key,
         CASE WHEN regexp_full_match(code, '[+-]?[0-9]+') THEN TRY_CAST(code AS INTEGER) END AS flag
  FROM tagged WHERE tag = 'output'),
parsed AS (
  SELECT src_file, line_no, payload, strpos(payload, ' contains profanity ( ') AS pos,
         substr(payload, strpos(payload, ' contains profanity ( ') + 22) AS after
  FROM tagged WHERE tag = 'detail'),
attached AS (
  SELECT p.src_file, p.line_no,
         CASE WHEN ok THEN left(payload, pos - 1) END AS value,
         CASE WHEN ok THEN left(after, strpos(after, ' )') - 1) END AS reason,
         CASE WHEN ok AND left(after, strpos(after, ' )') - 1) = 'REGEXP'
              THEN regexp_replace(substr(after, strpos(after, ' )') + 2), '^:', '') END AS pattern,
         coalesce(ok, false) AS parsed,
         CASE WHEN n.next_tag = 'output' THEN n.next_payload END AS rec_key
  FROM (SELECT *, pos > 0 AND strpos(after, ' )') > 0 AS ok FROM parsed) p
  LEFT JOIN nxt n ON n.src_file = p.src_file AND n.line_no = p.line_no)"""

SPLIT_TAGGED_OUTPUT_SQL = "WITH " + TAGGED_CTE + "\nSELECT rec_key, flag FROM prev_verdicts"
ATTACH_KEYS_TO_DETAILS_SQL = (
    "WITH " + TAGGED_CTE + "\nSELECT src_file, line_no, value, reason, pattern, parsed, rec_key FROM attached"
)
TAGGED_REASON_COUNTS_SQL = "WITH " + TAGGED_CTE + "\nSELECT reason, count(*) AS n FROM attached GROUP BY reason"
TAGGED_CONSISTENCY_CHECK_SQL = "WITH " + TAGGED_CTE + """
SELECT src_file, n_output, n_flagged, n_detail, n_other, n_orphan_detail,
       n_detail = n_flagged AND n_orphan_detail = 0 AS consistent
FROM (
  SELECT t.src_file,
         count(*) FILTER (WHERE tag = 'output') AS n_output,
         count(*) FILTER (WHERE tag = 'output' AND code = '1') AS n_flagged,
         count(*) FILTER (WHERE tag = 'detail') AS n_detail,
         count(*) FILTER (WHERE tag IS NULL OR tag NOT IN ('output', 'detail')) AS n_other,
         count(*) FILTER (WHERE tag = 'detail' AND NOT coalesce(n.next_tag = 'output' AND n.next_code = '1', false))
           AS n_orphan_detail
  FROM tagged t LEFT JOIN nxt n ON n.src_file = t.src_file AND n.line_no = t.line_no
  GROUP BY t.src_file)"""
VERDICT_FLIPS_SINCE_LAST_RUN_SQL = _screen(
    ", " + TAGGED_CTE + """
SELECT p.rec_key, p.prev_flag, c.cur_flag, c.cur_reason
FROM (SELECT rec_key, max(flag) AS prev_flag FROM prev_verdicts WHERE rec_key <> '' AND flag IS NOT NULL
      GROUP BY rec_key) p
JOIN (SELECT rec_key, max(flag) AS cur_flag, min(reason) AS cur_reason FROM screened WHERE rec_key <> ''
      GROUP BY rec_key) c USING (rec_key)
WHERE p.prev_flag <> c.cur_flag"""
)

VERDICTS_SQL = _screen("SELECT rec_key, flag FROM screened")
REASON_COUNTS_SQL = f"SELECT reason, count(*) AS n FROM ({SCREEN_FIELDS_SQL}) WHERE flag = 1 GROUP BY reason"
REASON_COUNTS_BY_FIELD_SQL = (
    f"SELECT field, reason, count(*) AS n FROM ({SCREEN_FIELDS_SQL}) WHERE flag = 1 GROUP BY field, reason"
)
DETAILS_SQL = f"""
SELECT src_file, line_no, rec_key, field, value, reason, pattern,
       value || ' contains profanity ( ' || reason || ' )'
       || CASE WHEN reason = 'ONLY SYMBOLS' THEN ': ' || value
               WHEN reason = 'REGEXP' THEN ':' || pattern ELSE '' END AS message
FROM ({SCREEN_FIELDS_SQL}) WHERE flag = 1"""
FLAGGED_VALUE_COUNTS_SQL = f"""
SELECT field, value, min(reason) AS reason, min(pattern) AS pattern, count(*) AS n
FROM ({SCREEN_FIELDS_SQL}) WHERE flag = 1 GROUP BY field, value"""
FLAG_RATE_BY_DELIVERY_SQL = f"""
SELECT CASE WHEN contains(src_file, '/') THEN regexp_extract(src_file, '^[^/]*/([^/]*)', 1) END AS delivery,
       count(*) AS lines, sum(flag)::BIGINT AS flagged, sum(flag) / count(*) AS rate
FROM ({SCREEN_FIELDS_SQL}) GROUP BY 1"""

SQL_BY_QUERY = {
    "validate_term_list": VALIDATE_TERM_LIST_SQL,
    "read_term_list": READ_TERM_LIST_SQL,
    "classify_terms": CLASSIFY_TERMS_SQL,
    "base_patterns": BASE_PATTERNS_SQL,
    "drop_one_vowel": DROP_ONE_VOWEL_SQL,
    "drop_all_vowels": DROP_ALL_VOWELS_SQL,
    "gate_short_variants": GATE_SHORT_VARIANTS_SQL,
    "pattern_set": PATTERN_SET_SQL,
    "symbol_variants": SYMBOL_VARIANTS_SQL,
    "symbol_swap_variants": SYMBOL_SWAP_VARIANTS_SQL,
    "swap_variants": SWAP_VARIANTS_SQL,
    "mask_variants": MASK_VARIANTS_SQL,
    "lookalike_variants": LOOKALIKE_VARIANTS_SQL,
    "lookalike_swap_variants": LOOKALIKE_SWAP_VARIANTS_SQL,
    "obfuscation_set": OBFUSCATION_SET_SQL,
    "leet_variants": LEET_VARIANTS_SQL,
    "expansion_counts": EXPANSION_COUNTS_SQL,
    "part_word_expansion": PART_WORD_EXPANSION_SQL,
    "expand_lexicon": EXPAND_LEXICON_SQL,
    "screen_all_fields": SCREEN_ALL_FIELDS_SQL,
    "review_precision": REVIEW_PRECISION_SQL,
    "missed_offensive_names": MISSED_OFFENSIVE_NAMES_SQL,
    "term_hit_counts": TERM_HIT_COUNTS_SQL,
    "unused_terms": UNUSED_TERMS_SQL,
    "lexicon_version_diff": LEXICON_VERSION_DIFF_SQL,
    "screen_fields": SCREEN_FIELDS_SQL,
    "prepare_fields": PREPARE_FIELDS_SQL,
    "detect_symbols_only": DETECT_SYMBOLS_ONLY_SQL,
    "detect_patterns": DETECT_PATTERNS_SQL,
    "detect_obfuscations": DETECT_OBFUSCATIONS_SQL,
    "detect_leet": DETECT_LEET_SQL,
    "screen_distinct_values": SCREEN_DISTINCT_VALUES_SQL,
    "rule_overlap_counts": RULE_OVERLAP_COUNTS_SQL,
    "top_flagged_values": TOP_FLAGGED_VALUES_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "split_tagged_output": SPLIT_TAGGED_OUTPUT_SQL,
    "attach_keys_to_details": ATTACH_KEYS_TO_DETAILS_SQL,
    "tagged_reason_counts": TAGGED_REASON_COUNTS_SQL,
    "tagged_consistency_check": TAGGED_CONSISTENCY_CHECK_SQL,
    "verdict_flips_since_last_run": VERDICT_FLIPS_SINCE_LAST_RUN_SQL,
    "verdicts": VERDICTS_SQL,
    "reason_counts": REASON_COUNTS_SQL,
    "reason_counts_by_field": REASON_COUNTS_BY_FIELD_SQL,
    "details": DETAILS_SQL,
    "flagged_value_counts": FLAGGED_VALUE_COUNTS_SQL,
    "flag_rate_by_delivery": FLAG_RATE_BY_DELIVERY_SQL,
}
