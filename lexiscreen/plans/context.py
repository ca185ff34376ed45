"""Table access, the shared work folder and the per-session lexicon cache."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen import __version__
from lexiscreen.functions.rules import DEFAULT_RULES, RuleSettings
from lexiscreen.operators import detect as D
from lexiscreen.operators import expand as X
from lexiscreen.sources import lexicon as LX
from lexiscreen.storage import content_tag, shared_dir, store_once, table

DEFAULT_VERSION = "2025-04"
PREVIOUS_VERSION = "2025-03"

_MATCHERS: dict[tuple, D.Matcher] = {}
_LEXICONS: dict[tuple, DataFrame] = {}


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, per library version, so outputs of different versions never mix."""
    return os.path.join(shared_dir(spark), "lexiscreen", f"v{__version__}", *parts)


def data_output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """An output folder private to one input folder, so runs over different inputs never mix."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return output_path(spark, f"input={tag}", *parts)


def _list_tag(spark: SparkSession, data_dir: str, version: str) -> str:
    """What the lines of a term-list version hold, so that an edited list is noticed under its old name."""
    return f"{version}-{content_tag(table(spark, data_dir, 'term_lines').filter(F.col('list_version') == version))}"


def classified_terms(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """The classified term list of a version, read, checked and cached once per session and content.

    It is a few hundred rows, partitioned by term, and every expansion starts from it.
    """
    key = (id(spark), _list_tag(spark, data_dir, version))
    if key not in _LEXICONS:
        terms = LX.read_term_list(table(spark, data_dir, "term_lines"), version)
        lexicon = X.classify_terms(terms).cache()
        lexicon.count()
        _LEXICONS[key] = lexicon
    return _LEXICONS[key]


def list_versions(spark: SparkSession, data_dir: str) -> list[str]:
    """The term-list versions there are now."""
    return sorted(r.list_version for r in table(spark, data_dir, "term_lines").select("list_version").distinct().collect())


def stored_expansion(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, rules: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """The expanded lexicon of a term list under these rules: written once, read by every later run and session."""
    settings = hashlib.sha1(repr(rules).encode()).hexdigest()[:12]
    path = output_path(spark, "expanded_lexicon", _list_tag(spark, data_dir, version), settings)
    return store_once(spark, path, lambda: X.expanded_lexicon(classified_terms(spark, data_dir, version), rules))


def term_matcher(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, rules: RuleSettings = DEFAULT_RULES
) -> D.Matcher:
    """The stored expansion of a term list, ready for joins; built once per session, content and rule settings."""
    key = (id(spark), _list_tag(spark, data_dir, version), rules)
    if key not in _MATCHERS:
        lexicon = classified_terms(spark, data_dir, version)
        _MATCHERS[key] = D.build_matcher(lexicon.select("term"), rules, stored_expansion(spark, data_dir, version, rules))
    return _MATCHERS[key]


def matcher_from_terms(terms: DataFrame) -> D.Matcher:
    return D.build_matcher(terms)
