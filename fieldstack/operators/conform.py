"""Conforming differently shaped forms into one narrow submission table.

Forms name the same answer differently; each helper resolves the candidate columns
a table has while the plan is built, so the work per row is a handful of native
expressions and all forms stack with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fieldstack.functions import nonblank, parse_export_ts, parse_iso_ts, quote
from fieldstack.functions.resolve import first_nonblank_of, present
from fieldstack.operators.common import bounded_broadcast, union_all

#: Candidate columns, in priority order (matched case-insensitively).
STATE_COLUMNS = ("state", "sta", "Reg", "region", "lga", "ward")
INTERVIEWER_COLUMNS = ("int_name", "interviewer_id", "enumerator_id", "enumeratorid", "deviceid", "username")
DATE_COLUMNS = ("SubmissionDate", "submission_date", "submitted_at", "SubmissionDateTime")
FALLBACK_DATE_COLUMNS = ("starttime", "endtime", "updated_at", "created_at")
PHONE_COLUMNS = ("RPN", "resp_num", "respondent_phone", "phone", "phone_number")
RESPONDENT_NAME_COLUMNS = ("RN", "resp_name", "respondent_name", "respondent_id", "household_id", "hh_id", "case_id")
#: Forms whose state answer is a code of the region code book.
CODED_FORMS = ("network_appraisal",)
CODED_STATE_FALLBACK = ("sta", "Reg", "state", "region")

_EXPORT_PREFIX = r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}"
_ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def clean_review_status(df: DataFrame) -> DataFrame:
    """All columns plus ``review_status_clean``, ``is_approved`` and ``is_rejected``.

    The status is lower-cased but not trimmed, so ' approved' is neither flag.
    """
    s = F.lower(F.col("review_status")) if "review_status" in df.columns else F.lit(None).cast("string")
    return df.withColumns({
        "review_status_clean": F.when(s.isin("approved", "rejected"), s),
        "is_approved": s == "approved",
        "is_rejected": s == "rejected",
    })


def response_facts(df: DataFrame) -> DataFrame:
    """Device, parsed times, interview minutes and cleaned status per submission."""
    def col(name):
        return F.col(name) if name in df.columns else F.lit(None).cast("string")
    started = parse_iso_ts(col("starttime"))
    ended = parse_iso_ts(col("endtime"))
    minutes = (F.unix_micros(ended) - F.unix_micros(started)) / F.lit(60_000_000.0)
    s = F.lower(col("review_status"))
    return df.select(
        "submission_uuid", col("deviceid").alias("device_id"),
        parse_export_ts(col("SubmissionDate")).alias("submitted_at"),
        parse_export_ts(col("CompletionDate")).alias("completed_at"),
        started.alias("started_at"), ended.alias("ended_at"), minutes.alias("duration_minutes"),
        F.when(s.isin("approved", "rejected"), s).alias("review_status_clean"),
        (s == "approved").alias("is_approved"), col("review_status").alias("review_status"))


def conform_fields(df: DataFrame) -> DataFrame:
    """State, interviewer and status from the first non-blank candidate column."""
    state = first_nonblank_of(df, STATE_COLUMNS)
    interviewer = first_nonblank_of(df, INTERVIEWER_COLUMNS)
    status = nonblank(F.col("review_status")) if "review_status" in df.columns else F.lit(None).cast("string")
    return df.select(
        "submission_uuid",
        F.coalesce(state, F.lit("Unknown")).alias("state_name"),
        F.coalesce(interviewer, F.lit("Unknown")).alias("interviewer_id"),
        state.isNull().alias("state_missing"),
        interviewer.isNull().alias("interviewer_missing"),
        F.coalesce(F.lower(status), F.lit("unknown")).alias("review_status"))


def date_from_text(c: Column) -> Column:
    """Export text ('Mon D, YYYY h:mm:ss AM') or ISO text as a UTC calendar date."""
    t = F.trim(c)
    return (F.when(t.rlike(_EXPORT_PREFIX), F.to_date(parse_export_ts(t)))
            .when(t.rlike(_ISO_PREFIX), F.to_date(parse_iso_ts(t))))


def conform_dates(df: DataFrame) -> DataFrame:
    """Submission date from the first date column present (used even where blank)."""
    hits = present(df.columns, DATE_COLUMNS) or present(df.columns, FALLBACK_DATE_COLUMNS)
    source = hits[0] if hits else None
    return df.select("submission_uuid", F.lit(source).cast("string").alias("source_column"), submission_date(df))


def _code_book(boxes: DataFrame) -> DataFrame:
    return (boxes.select(F.regexp_replace(F.trim("region_code"), "^0+", "").alias("_book_code"),
                         F.col("region").alias("_book_region"))
            .dropDuplicates(["_book_code"]))


def _with_decoded_state(df: DataFrame, boxes: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Join the (small, size-checked) code book onto ``df``; returns the frame, the
    state expression and the decoded marker."""
    sta = F.col("sta") if "sta" in df.columns else F.lit(None).cast("string")
    code = F.regexp_replace(F.trim(sta), "^0+", "")
    fallback = F.coalesce(first_nonblank_of(df, CODED_STATE_FALLBACK), F.lit("Unknown"))
    j = df.withColumn("_code", code).join(bounded_broadcast(_code_book(boxes)),
                                          F.col("_code") == F.col("_book_code"), "left")
    decoded = F.coalesce((F.col("_code") != "") & F.col("_book_region").isNotNull(), F.lit(False))
    return j, F.when(decoded, F.col("_book_region")).otherwise(fallback), decoded


def decode_states(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Coded state answers decoded through the region code book (leading zeros
    ignored); unknown codes fall back to the first non-blank of sta, Reg, state, region."""
    sta = F.col("sta") if "sta" in df.columns else F.lit(None).cast("string")
    j, state, decoded = _with_decoded_state(df, boxes)
    return j.select("submission_uuid", sta.alias("sta"), state.alias("state_name"), decoded.alias("decoded"))


def respondent_keys(df: DataFrame) -> DataFrame:
    """Digits of the first phone column present, else the lower-cased first name/id."""
    return df.select("submission_uuid", _key_expr(df))


def conformed_submissions(df: DataFrame, form_id: str, client_schema: str,
                          boxes: DataFrame | None = None, coded_states: bool = False,
                          extra: tuple[Column, ...] = ()) -> DataFrame:
    """One form's narrow conformed rows, computed in a single projection (plus a
    broadcast code-book lookup for coded-state forms). ``extra`` columns of the form
    are kept beside the conformed ones."""
    state = first_nonblank_of(df, STATE_COLUMNS)
    interviewer = first_nonblank_of(df, INTERVIEWER_COLUMNS)
    status = nonblank(F.col("review_status")) if "review_status" in df.columns else F.lit(None).cast("string")
    date, key = submission_date(df), _key_expr(df)
    state_name = F.coalesce(state, F.lit("Unknown"))
    if coded_states and boxes is not None:
        df, state_name, _ = _with_decoded_state(df, boxes)
    return df.select(
        F.lit(form_id).alias("form_id"), F.lit(client_schema).alias("client_schema"), "submission_uuid",
        date, F.coalesce(F.lower(status), F.lit("unknown")).alias("review_status"),
        state_name.alias("state_name"), F.coalesce(interviewer, F.lit("Unknown")).alias("interviewer_id"),
        state.isNull().alias("state_missing"), interviewer.isNull().alias("interviewer_missing"), key, *extra)


def submission_date(df: DataFrame) -> Column:
    """The date of the first date column the form has, NULL where it is blank."""
    hits = present(df.columns, DATE_COLUMNS)
    if hits:
        return date_from_text(F.col(quote(hits[0])).cast("string")).alias("submission_date")
    fb = present(df.columns, FALLBACK_DATE_COLUMNS)
    if fb:
        t = F.trim(F.col(quote(fb[0])).cast("string"))
        return F.when(t.rlike(_ISO_PREFIX), F.to_date(parse_iso_ts(t))).alias("submission_date")
    return F.lit(None).cast("date").alias("submission_date")


def submission_time(df: DataFrame) -> Column:
    """The time in the form's first date column, as export text or ISO text."""
    hits = present(df.columns, DATE_COLUMNS) or present(df.columns, FALLBACK_DATE_COLUMNS)
    if not hits:
        return F.lit(None).cast("timestamp")
    text = F.col(quote(hits[0])).cast("string")
    return F.coalesce(parse_export_ts(text), parse_iso_ts(text))


def _key_expr(df: DataFrame) -> Column:
    ph = present(df.columns, PHONE_COLUMNS)
    nm = present(df.columns, RESPONDENT_NAME_COLUMNS)
    digits = (F.regexp_replace(F.trim(F.col(quote(ph[0])).cast("string")), "[^0-9]", "")
              if ph else F.lit(None).cast("string"))
    name = F.lower(F.trim(F.col(quote(nm[0])).cast("string"))) if nm else F.lit(None).cast("string")
    return F.when(digits != "", digits).when(name != "", name).alias("respondent_key")


def union_forms(frames, boxes: DataFrame | None = None, coded_forms=CODED_FORMS) -> DataFrame | None:
    """Stack conformed rows of every (form_id, client_schema, table) given; a missing
    table (None) adds no rows."""
    parts = [conformed_submissions(df, fid, schema, boxes, coded_states=fid in coded_forms)
             for fid, schema, df in frames if df is not None]
    return union_all(parts)
