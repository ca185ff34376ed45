"""Named jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds one Parquet table per name (``person_lines``, ``term_lines``,
``tagged_lines``, ``name_changes``, ``name_reviews``, ``part`` ...). Jobs that
publish files write under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.functions.rules import DEFAULT_RULES, RuleSettings
from lexiscreen.operators import changes as CH
from lexiscreen.operators import detect as D
from lexiscreen.operators import expand as X
from lexiscreen.operators import families as FAM
from lexiscreen.operators import history as HI
from lexiscreen.operators import reports as RP
from lexiscreen.operators import reviews as RV
from lexiscreen.operators import tuning as TU
from lexiscreen.plans import context as C
from lexiscreen.plans import delivery as DL
from lexiscreen.plans import purge as PU
from lexiscreen.plans import weekly as WK
from lexiscreen.plans.verdict_table import VerdictTable
from lexiscreen.sources import lexicon as LX
from lexiscreen.sources import records as R
from lexiscreen.sources import tagged as TG
from lexiscreen.storage import content_tag
from lexiscreen.streaming import jobs as S

V = C.DEFAULT_VERSION
OLD = C.PREVIOUS_VERSION


# --- Inputs -------------------------------------------------------------------


def _lines(spark: SparkSession, d: str) -> DataFrame:
    return C.table(spark, d, "person_lines")


def _term_lines(spark: SparkSession, d: str) -> DataFrame:
    return C.table(spark, d, "term_lines")


def _terms(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return _lexicon(spark, d, version).select("list_version", "term")


def _lexicon(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return C.classified_terms(spark, d, version)


def _records(spark: SparkSession, d: str) -> DataFrame:
    return R.read_records(_lines(spark, d))


def _fields(spark: SparkSession, d: str) -> DataFrame:
    return D.prepare_fields(_records(spark, d), R.NAME_FIELDS, ["src_file", "line_no", "rec_key"])


def _screened(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return DL.screen_lines(_lines(spark, d), C.term_matcher(spark, d, version))


# --- Term list and its expansion -----------------------------------------------


def read_term_list(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return _terms(spark, d, version)


def validate_term_list(spark: SparkSession, d: str) -> DataFrame:
    """All lines with their problem; the problem lines are also written to a quarantine table."""
    checked = LX.validate_term_list(_term_lines(spark, d))
    out = C.data_output_path(spark, d, "term_quarantine")
    checked.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    LX.write_quarantine_report(stored, C.data_output_path(spark, d, "term_report"))
    return checked


def classify_terms(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return _lexicon(spark, d, version)


def base_patterns(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.base_patterns(_lexicon(spark, d, version))


def drop_one_vowel(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.drop_one_vowel(_terms(spark, d, version)).select("term", "vowel", "body")


def drop_all_vowels(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.drop_all_vowels(_terms(spark, d, version)).select("term", "body")


def gate_short_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.gate_short_variants(_terms(spark, d, version))


def pattern_set(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.pattern_set(_lexicon(spark, d, version))


def symbol_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.symbol_variants(_lexicon(spark, d, version))


def symbol_swap_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.symbol_swap_variants(_lexicon(spark, d, version))


def swap_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.swap_variants(_lexicon(spark, d, version))


def mask_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.mask_variants(_lexicon(spark, d, version))


def lookalike_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.lookalike_variants(_lexicon(spark, d, version))


def lookalike_swap_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.lookalike_swap_variants(_lexicon(spark, d, version))


def obfuscation_set(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.obfuscation_set(_lexicon(spark, d, version))


def leet_variants(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.leet_variants(_lexicon(spark, d, version))


def expansion_counts(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return X.expansion_counts(_lexicon(spark, d, version))


def expand_lexicon(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    """The expanded lexicon of a version, stored once for as long as its terms stay the same; all screening reads it."""
    return C.stored_expansion(spark, d, version).select(F.lit(version).alias("list_version"), "term", "kind", "value")


def lexicon_version_diff(spark: SparkSession, d: str, old: str = OLD, new: str = V) -> DataFrame:
    return LX.lexicon_version_diff(_term_lines(spark, d), old, new)


def part_word_expansion(spark: SparkSession, d: str) -> DataFrame:
    """Expansion counts of the distinct words of part names, as a larger term list."""
    words = X.words_as_terms(C.table(spark, d, "part"), "p_name")
    return X.expansion_counts(X.classify_terms(words))


# --- Records --------------------------------------------------------------------


def read_records(spark: SparkSession, d: str) -> DataFrame:
    return _records(spark, d)


def quarantine_malformed_lines(spark: SparkSession, d: str) -> DataFrame:
    bad = R.quarantine_malformed_lines(_lines(spark, d))
    bad.write.mode("overwrite").parquet(C.data_output_path(spark, d, "line_quarantine"))
    return bad


def prepare_fields(spark: SparkSession, d: str) -> DataFrame:
    return _fields(spark, d)


def current_records(spark: SparkSession, d: str) -> DataFrame:
    return CH.current_records(R.read_records(_lines(spark, d), keep=["src_file", "line_no", "landed_at"]))


def duplicate_key_report(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RP.duplicate_key_report(_records(spark, d), _screened(spark, d, version))


def file_integrity_check(spark: SparkSession, d: str) -> DataFrame:
    return RP.file_integrity_check(_lines(spark, d))


def profile_record_fields(spark: SparkSession, d: str) -> DataFrame:
    return R.profile_fields(_lines(spark, d))


# --- Screening --------------------------------------------------------------------


def screen_delivery(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    out = C.data_output_path(spark, d, "delivery", f"list_version={version}")
    return DL.screen_delivery_job(spark, _lines(spark, d), lambda: C.term_matcher(spark, d, version), out, version)


def screen_to_tagged(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    out = C.data_output_path(spark, d, "tagged", f"list_version={version}")
    DL.screen_to_tagged_job(_lines(spark, d), C.term_matcher(spark, d, version), out)
    return TG.read_tagged_text(spark, out).select("tag", "payload", "code")


def split_tagged_output(spark: SparkSession, d: str) -> DataFrame:
    base = C.data_output_path(spark, d, "split")
    return DL.split_tagged_job(C.table(spark, d, "tagged_lines"), f"{base}/details", f"{base}/verdicts")


def resume_screening_after_stop(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    out = C.data_output_path(spark, d, "resumable")
    return DL.resumable_screen(spark, _lines(spark, d), C.term_matcher(spark, d, version), out, version)


def publish_weekly_updates(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    """Which deliveries each week's late lines had published anew, and what they held then."""
    path = C.data_output_path(spark, d, "weekly", f"list_version={version}", content_tag(_lines(spark, d), _terms(spark, d, version)))
    return WK.publish_weeks(spark, _lines(spark, d), C.term_matcher(spark, d, version), path).drop("folder")


def screen_all_fields(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return DL.screen_all_fields(_lines(spark, d), C.term_matcher(spark, d, version))


def redact_flagged_names(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    """The delivery with flagged names emptied, also written as text files for later jobs."""
    return DL.redact_delivery(_lines(spark, d), C.term_matcher(spark, d, version), C.data_output_path(spark, d, "redacted", version))


def screen_fields(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return _screened(spark, d, version).select(
        "src_file", "line_no", "rec_key", "flag", "field", "value", "reason", "pattern"
    )


def verdicts(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return _screened(spark, d, version).select("rec_key", "flag")


def reason_counts(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return DL.reason_counts(_screened(spark, d, version))


def details(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return DL.details(_screened(spark, d, version))


def _field_hits(spark: SparkSession, d: str, hits: DataFrame, cols: list[str]) -> DataFrame:
    """Name fields whose value is in ``hits``; the per-value hits are stored, measured and broadcast when small."""
    fields = _fields(spark, d)
    hits = D.sized_broadcast(D.materialize(hits))
    return fields.join(hits, "norm").select("src_file", "line_no", "rec_key", "field", "norm", *cols)


def _field_values(spark: SparkSession, d: str) -> DataFrame:
    return D.distinct_values(_records(spark, d), ["first_name", "last_name"])


def detect_symbols_only(spark: SparkSession, d: str) -> DataFrame:
    return _fields(spark, d).filter(T.symbols_only(F.col("norm"))).select(
        "src_file", "line_no", "rec_key", "field", "norm"
    )


def detect_patterns(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    m = C.term_matcher(spark, d, version)
    hits = D.pattern_hits(_field_values(spark, d), m).groupBy("norm").agg(F.min(F.struct("src", "pattern")).alias("w"))
    hits = hits.select(
        "norm", F.col("w.pattern").alias("pattern"),
        F.when(F.col("w.src") == 0, F.lit("norm")).otherwise(F.lit("squashed")).alias("matched_on"),
    )
    return _field_hits(spark, d, hits, ["pattern", "matched_on"])


def detect_obfuscations(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    m = C.term_matcher(spark, d, version)
    hits = D.obfuscation_hits(_field_values(spark, d), m).groupBy("norm").agg(F.min("matched").alias("matched"))
    return _field_hits(spark, d, hits, ["matched"])


def detect_leet(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    m = C.term_matcher(spark, d, version)
    hits = D.leet_hits(_field_values(spark, d), m).groupBy("norm").agg(F.min("matched").alias("matched"))
    return _field_hits(spark, d, hits, ["matched"])


def screen_distinct_values(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    """The verdict cache: every distinct name value once, with its winning rule and frequency."""
    m = C.term_matcher(spark, d, version)
    counts = _fields(spark, d).groupBy("norm").agg(F.count(F.lit(1)).alias("n_fields"))
    hits = D.screen_values(counts.select("norm"), m).select("norm", "reason", "pattern")
    return counts.join(hits, "norm", "left").select("norm", "reason", "pattern", "n_fields")


def rule_overlap_counts(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    m = C.term_matcher(spark, d, version)
    hits = D.screen_values(_field_values(spark, d), m)
    return RP.rule_overlap_counts(_fields(spark, d), hits)


def term_hit_counts(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    m = C.term_matcher(spark, d, version)
    return RP.term_hit_counts(_fields(spark, d), _field_values(spark, d), m, _terms(spark, d, version))


def unused_terms(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    counts = term_hit_counts(spark, d, version).filter(F.col("n_fields") == 0)
    return counts.join(_lexicon(spark, d, version), "term").select("term", "term_class")


def flagged_value_counts(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RP.flagged_value_counts(_screened(spark, d, version))


def top_flagged_values(spark: SparkSession, d: str, version: str = V, k: int = 100) -> DataFrame:
    return RP.top_flagged_values(_screened(spark, d, version), k)


def flag_rate_by_delivery(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RP.flag_rate_by_delivery(_screened(spark, d, version))


def reason_counts_by_field(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RP.reason_counts_by_field(_screened(spark, d, version))


def approx_distinct_flagged_names(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RP.approx_distinct_flagged_names(_screened(spark, d, version))


def approx_heavy_flagged_values(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RP.approx_heavy_flagged_values(_screened(spark, d, version))


def sample_flagged_for_review(spark: SparkSession, d: str, version: str = V, k: int = 50, seed: int = 7) -> DataFrame:
    return RP.sample_flagged_for_review(_screened(spark, d, version), k, seed)


def rescreen_on_lexicon_change(spark: SparkSession, d: str, old: str = OLD, new: str = V) -> DataFrame:
    """Positions whose winning rule differs between two term-list versions."""
    recs = _records(spark, d).dropDuplicates(["src_file", "line_no"])
    fields = R.NAME_FIELDS
    a = D.screen_fields(recs, fields, C.term_matcher(spark, d, old)).select(
        "src_file", "line_no", "rec_key", F.col("reason").alias("old_reason")
    )
    b = D.screen_fields(recs, fields, C.term_matcher(spark, d, new)).select(
        "src_file", "line_no", F.col("reason").alias("new_reason")
    )
    both = a.join(b, ["src_file", "line_no"])
    return both.filter(~F.col("old_reason").eqNullSafe(F.col("new_reason"))).select(
        "src_file", "line_no", "rec_key", "old_reason", "new_reason"
    )


# --- Tuning the term list and the rules ----------------------------------------------

#: Only dropped-vowel spellings of one or two characters need a family word before them.
FEWER_CONTEXT_WORDS = replace(DEFAULT_RULES, gate_max_len=2)


def near_miss_names(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return TU.near_miss_names(screen_distinct_values(spark, d, version), _lexicon(spark, d, version))


def term_removal_impact(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return TU.term_removal_impact(
        _records(spark, d), review_label_consensus(spark, d), _terms(spark, d, version), C.term_matcher(spark, d, version)
    )


def rank_terms_by_added_lines(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    """How short a list would still do: each term with the further lines it catches after the terms ranked before it."""
    hits = D.term_hits(_field_values(spark, d), C.term_matcher(spark, d, version))
    return TU.rank_by_added_lines(TU.caught_together(_fields(spark, d), hits))


def compare_rule_settings(
    spark: SparkSession, d: str, version: str = V, old: RuleSettings = DEFAULT_RULES, new: RuleSettings = FEWER_CONTEXT_WORDS
) -> DataFrame:
    """Record lines whose verdict changes when the rules' values are edited."""
    return TU.compare_verdicts(_records(spark, d), C.term_matcher(spark, d, version, old), C.term_matcher(spark, d, version, new))


def propose_wildcard_terms(spark: SparkSession, d: str, version: str = V, min_names: int = 3) -> DataFrame:
    acceptable = review_label_consensus(spark, d).filter("label = 0")
    missed = missed_offensive_names(spark, d, version)
    return TU.propose_wildcard_terms(_records(spark, d), missed, acceptable, C.term_matcher(spark, d, version), min_names)


# --- Earlier run's tagged output ------------------------------------------------------


def _tagged(spark: SparkSession, d: str) -> DataFrame:
    return TG.read_tagged(C.table(spark, d, "tagged_lines"))


def read_tagged(spark: SparkSession, d: str) -> DataFrame:
    return _tagged(spark, d)


def attach_keys_to_details(spark: SparkSession, d: str) -> DataFrame:
    tagged = _tagged(spark, d)
    det = tagged.filter(F.col("tag") == "detail")
    marker = " contains profanity ( "
    p = F.col("payload")
    pos = F.instr(p, marker)
    after = F.substring(p, pos + F.lit(len(marker)), F.length(p))
    end = F.instr(after, " )")
    parsed = (pos > 0) & (end > 0)
    value = F.substring(p, F.lit(1), pos - 1)
    reason = F.substring(after, F.lit(1), end - 1)
    rest = F.substring(after, end + 2, F.length(after))
    pattern = F.when(reason == T.REGEXP, F.regexp_replace(rest, r"\A:", ""))
    out = det.select(
        "src_file", "line_no",
        F.when(parsed, value).alias("value"), F.when(parsed, reason).alias("reason"),
        F.when(parsed, pattern).alias("pattern"), F.coalesce(parsed, F.lit(False)).alias("parsed"),
    )
    nxt = TG.next_rows(tagged)
    joined = out.join(nxt, ["src_file", "line_no"], "left")
    return joined.select(
        "src_file", "line_no", "value", "reason", "pattern", "parsed",
        F.when(F.col("next_tag") == "output", F.col("next_payload")).alias("rec_key"),
    )


def tagged_reason_counts(spark: SparkSession, d: str) -> DataFrame:
    return attach_keys_to_details(spark, d).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def tagged_consistency_check(spark: SparkSession, d: str) -> DataFrame:
    tagged = _tagged(spark, d)
    nxt = TG.next_rows(tagged)
    j = tagged.join(nxt, ["src_file", "line_no"], "left")
    is_detail = F.col("tag") == "detail"
    ok_next = (F.col("next_tag") == "output") & (F.col("next_code") == "1")
    orphan = is_detail & ~F.coalesce(ok_next, F.lit(False))
    agg = j.groupBy("src_file").agg(
        F.count(F.when(F.col("tag") == "output", 1)).alias("n_output"),
        F.count(F.when((F.col("tag") == "output") & (F.col("code") == "1"), 1)).alias("n_flagged"),
        F.count(F.when(is_detail, 1)).alias("n_detail"),
        F.count(F.when(~F.coalesce(F.col("tag").isin("output", "detail"), F.lit(False)), 1)).alias("n_other"),
        F.count(F.when(orphan, 1)).alias("n_orphan_detail"),
    )
    return agg.withColumn(
        "consistent", (F.col("n_detail") == F.col("n_flagged")) & (F.col("n_orphan_detail") == 0)
    )


def verdict_flips_since_last_run(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    prev = (
        TG.split_verdicts(_tagged(spark, d))
        .filter((F.col("rec_key") != "") & F.col("flag").isNotNull())
        .groupBy("rec_key").agg(F.max("flag").alias("prev_flag"))
    )
    cur = (
        _screened(spark, d, version).filter(F.col("rec_key") != "")
        .groupBy("rec_key").agg(F.max("flag").alias("cur_flag"), F.min("reason").alias("cur_reason"))
    )
    return prev.join(cur, "rec_key").filter(F.col("prev_flag") != F.col("cur_flag")).select(
        "rec_key", "prev_flag", "cur_flag", "cur_reason"
    )


# --- Change feed --------------------------------------------------------------------------


def _changes(spark: SparkSession, d: str) -> DataFrame:
    return C.table(spark, d, "name_changes")


def latest_name_changes(spark: SparkSession, d: str) -> DataFrame:
    return CH.latest_name_changes(_changes(spark, d))


def name_history_intervals(spark: SparkSession, d: str) -> DataFrame:
    return CH.name_history_intervals(_changes(spark, d))


def resent_change_events(spark: SparkSession, d: str) -> DataFrame:
    return CH.resent_change_events(_changes(spark, d))


def merged_names(spark: SparkSession, d: str) -> DataFrame:
    """Record names after applying the whole change feed to the delivered records."""
    summary = CH.change_summary(CH.start_state(_lines(spark, d)), _changes(spark, d))
    return CH.current_names(summary)


def merge_name_changes(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    """The current verdict per key, in a stored table that takes up only changes it doesn't have yet.

    Other record lines or another term list start a table of their own.
    """
    basis = content_tag(_lines(spark, d), _terms(spark, d, version))
    path = C.data_output_path(spark, d, "verdict_table", f"list_version={version}", basis)
    table = VerdictTable(spark, path, C.term_matcher(spark, d, version), lambda: CH.start_state(_lines(spark, d)))
    table.apply(_changes(spark, d))
    return table.read()


def verdict_history(spark: SparkSession, d: str) -> DataFrame:
    """From when to when each record was flagged and why, through name changes and all versions of the term list."""
    matchers = {v: C.term_matcher(spark, d, v) for v in C.list_versions(spark, d)}
    return HI.verdict_history(CH.start_state(_lines(spark, d)), _changes(spark, d), matchers)


def purge_deleted_records(spark: SparkSession, d: str) -> DataFrame:
    """The deliveries and the earlier run's output without the persons whose record was deleted, written anew."""
    keyed = {name: PU.with_line_key(C.table(spark, d, name)) for name in ("person_lines", "earlier_person_lines")}
    keyed["tagged_lines"] = PU.with_tagged_key(C.table(spark, d, "tagged_lines"))
    return PU.purge(keyed, _changes(spark, d), C.data_output_path(spark, d, "purged"))[0]


# --- Reviews ------------------------------------------------------------------------------


def _reviews(spark: SparkSession, d: str) -> DataFrame:
    return C.table(spark, d, "name_reviews")


def review_label_consensus(spark: SparkSession, d: str) -> DataFrame:
    return RV.review_label_consensus(_reviews(spark, d))


def review_precision(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RV.review_precision(RV.review_label_consensus(_reviews(spark, d)), C.term_matcher(spark, d, version))


def missed_offensive_names(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return RV.missed_offensive_names(
        RV.review_label_consensus(_reviews(spark, d)), _fields(spark, d), C.term_matcher(spark, d, version)
    )


def learn_name_classifier(spark: SparkSession, d: str) -> DataFrame:
    names = _fields(spark, d).select("norm").distinct()
    scores, _ = RV.learn_name_classifier(
        spark, _reviews(spark, d), names, C.data_output_path(spark, d, "name_classifier")
    )
    return scores


def variant_families(spark: SparkSession, d: str) -> DataFrame:
    return FAM.variant_families(_fields(spark, d).select("norm"))


# --- Streaming ------------------------------------------------------------------------------
# Each job runs its stream until the source is consumed (availableNow) and
# returns the sink table; run again, it resumes from its checkpoint.


def _table_glob(d: str, name: str) -> str:
    """A table file as a one-file glob, which a file stream source accepts."""
    return f"{d}/{name}.parque[t]"


def _stream_dir(spark: SparkSession, d: str, name: str, version: str | None = None) -> str:
    parts = [name] + ([f"list_version={version}"] if version else [])
    return C.data_output_path(spark, d, "stream", *parts)


def _screened_stream_table(spark: SparkSession, d: str, version: str) -> str:
    base = _stream_dir(spark, d, "screen_lines", version)
    S.screen_lines_stream(
        spark, _table_glob(d, "person_lines"), C.term_matcher(spark, d, version), f"{base}/table", f"{base}/checkpoint"
    )
    return f"{base}/table"


def stream_screen_lines(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    return S.read_screened_table(spark, _screened_stream_table(spark, d, version))


def stream_screen_with_list_updates(spark: SparkSession, d: str) -> DataFrame:
    """Each line's verdict by the term list in force when it landed."""
    base = _stream_dir(spark, d, "screen_with_list_updates")
    S.screen_with_list_updates_stream(
        spark, _table_glob(d, "person_lines"), lambda: C.list_versions(spark, d), lambda v: C.term_matcher(spark, d, v),
        f"{base}/table", f"{base}/checkpoint",
    )
    return spark.read.parquet(f"{base}/table").select(*DL.SCREEN_COLUMNS, "list_version")


def stream_reason_counts(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    table = _screened_stream_table(spark, d, version)
    base = _stream_dir(spark, d, "reason_counts", version)
    S.reason_counts_stream(spark, table, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_flags_by_landing_hour(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    table = _screened_stream_table(spark, d, version)
    base = _stream_dir(spark, d, "flags_by_hour", version)
    S.flags_by_landing_hour_stream(spark, table, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def stream_dedup_lines(spark: SparkSession, d: str) -> DataFrame:
    base = _stream_dir(spark, d, "dedup_lines")
    S.dedup_lines_stream(spark, _table_glob(d, "person_lines"), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select("src_file", "line_no", "landed_at", "line")


def stream_alert_on_changes(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    base = _stream_dir(spark, d, "alerts", version)
    S.alert_on_changes_stream(
        spark, _table_glob(d, "name_changes"), C.term_matcher(spark, d, version), f"{base}/table", f"{base}/checkpoint"
    )
    return spark.read.parquet(f"{base}/table").select("change_id", "rec_key", "field", "new_value", "reason", "landed_at")


def stream_merge_name_changes(spark: SparkSession, d: str, version: str = V) -> DataFrame:
    base = _stream_dir(spark, d, "merge_changes", version)
    start = CH.start_state(_lines(spark, d))
    S.merge_changes_stream(
        spark, _table_glob(d, "name_changes"), start, C.term_matcher(spark, d, version), f"{base}/state", f"{base}/checkpoint"
    )
    return S.current_verdict_table(spark, f"{base}/state")


# --- Reference SQL (DuckDB, tables as views) for queries that SQL states directly ----------

READ_RECORDS_SQL = """
SELECT src_file, line_no,
       coalesce(parts[1], '') AS rec_key,
       coalesce(parts[6], '') AS first_name,
       coalesce(parts[8], '') AS last_name,
       len(parts)::INTEGER AS n_fields
FROM (SELECT *, string_split(line, ',') AS parts FROM person_lines)
"""

QUARANTINE_MALFORMED_LINES_SQL = """
SELECT src_file, line_no, len(parts)::INTEGER AS n_fields,
       CASE WHEN len(parts) <> 81 THEN 'field_count' ELSE 'bad_key' END AS problem, line
FROM (SELECT *, string_split(line, ',') AS parts FROM person_lines)
WHERE len(parts) <> 81 OR NOT regexp_full_match(parts[1], '[0-9]{10}')
"""

FILE_INTEGRITY_CHECK_SQL = """
WITH pos AS (
  SELECT src_file, line_no, count(*) AS c,
         max(CASE WHEN len(string_split(line, ',')) <> 81 THEN 1 ELSE 0 END) AS bad,
         min(landed_at) AS lo, max(landed_at) AS hi
  FROM person_lines GROUP BY src_file, line_no)
SELECT src_file, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_positions,
       (sum(c) - count(*))::BIGINT AS n_repeated, max(line_no) AS max_line_no,
       (greatest(max(line_no), 0) - count(*) FILTER (WHERE line_no >= 1))::BIGINT AS n_gaps,
       sum(bad)::BIGINT AS n_malformed, min(lo) AS first_landed, max(hi) AS last_landed
FROM pos GROUP BY src_file
"""

PROFILE_RECORD_FIELDS_SQL = r"""
WITH fields AS (
  SELECT src_file, unnest(range(len(parts)))::INTEGER AS field_index, unnest(parts) AS value
  FROM (SELECT DISTINCT src_file, line_no, string_split(line, ',') AS parts FROM person_lines))
SELECT src_file, field_index, count(*) AS n_lines, count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (value = 'null') AS n_null_text, count(*) FILTER (regexp_full_match(value, '-?[0-9]+')) AS n_number,
       count(DISTINCT value) AS n_distinct, min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length
FROM fields GROUP BY src_file, field_index
"""

CURRENT_RECORDS_SQL = """
WITH r AS (
  SELECT src_file, line_no, landed_at, coalesce(p[1], '') AS rec_key,
         coalesce(p[6], '') AS first_name, coalesce(p[8], '') AS last_name
  FROM (SELECT *, string_split(line, ',') AS p FROM person_lines)),
k AS (
  SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY rec_key) AS n_lines
  FROM r WHERE rec_key <> '')
SELECT rec_key, first_name, last_name, src_file, line_no, n_lines FROM k WHERE rn = 1
"""

LATEST_NAME_CHANGES_SQL = """
SELECT rec_key, field, new_value, changed_at, change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY rec_key, field ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM name_changes WHERE op = 'U') WHERE rn = 1
"""

RESENT_CHANGE_EVENTS_SQL = """
SELECT change_id, original_id, landed_at FROM (
  SELECT change_id, landed_at,
         min(change_id) OVER (PARTITION BY rec_key, field, op, new_value, changed_at) AS original_id
  FROM name_changes) WHERE change_id <> original_id
"""

REVIEW_LABEL_CONSENSUS_SQL = """
SELECT lower(name_value) AS norm, count(label) AS n_reviews,
       count(*) FILTER (WHERE label = 1) AS n_offensive,
       (CASE WHEN count(label) = 0 THEN NULL
             WHEN 2 * count(*) FILTER (WHERE label = 1) > count(label) THEN 1
             WHEN 2 * count(*) FILTER (WHERE label = 1) < count(label) THEN 0 END)::INTEGER AS label
FROM name_reviews GROUP BY lower(name_value)
"""

READ_TAGGED_SQL = """
SELECT src_file, line_no,
       CASE WHEN n = 0 THEN line ELSE substr(line, 1, first_c - 1) END AS tag,
       CASE WHEN n >= 2 THEN substr(line, first_c + 1, last_c - first_c - 1)
            WHEN n = 1 THEN substr(line, first_c + 1) END AS payload,
       CASE WHEN n >= 2 THEN substr(line, last_c + 1) END AS code
FROM (SELECT *, length(line) - length(replace(line, ',', '')) AS n, strpos(line, ',') AS first_c,
             length(line) - strpos(reverse(line), ',') + 1 AS last_c
      FROM tagged_lines)
"""

SQL_BY_QUERY = {
    "read_records": READ_RECORDS_SQL,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES_SQL,
    "file_integrity_check": FILE_INTEGRITY_CHECK_SQL,
    "profile_record_fields": PROFILE_RECORD_FIELDS_SQL,
    "current_records": CURRENT_RECORDS_SQL,
    "latest_name_changes": LATEST_NAME_CHANGES_SQL,
    "resent_change_events": RESENT_CHANGE_EVENTS_SQL,
    "review_label_consensus": REVIEW_LABEL_CONSENSUS_SQL,
    "read_tagged": READ_TAGGED_SQL,
}
