"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent statement of a job's result over the warehouse
tables registered as views under their own names; tests run it in DuckDB and
compare with the Spark job. Shared fragments are composed into the statements.
"""

from __future__ import annotations

# A trimmed text answer read as a finite decimal number, else NULL.
_NUM = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def _num(c: str) -> str:
    return _NUM.format(c=c)


# Every stored submission of the three forms with the columns the checks use.
_FORMS = f"""
forms AS (
  SELECT 'network_appraisal' AS form_id, 'client_telco' AS client_schema, submission_uuid,
         {_num('duration_seconds')} AS dur, {_num('latitude')} AS lat, {_num('longitude')} AS lon,
         region, respondent_id AS rid, deviceid AS enum_key, review_status,
         {_num('age')} AS age, {_num('income')} AS income, NULL::DOUBLE AS household_size,
         NULL::DOUBLE AS amount_spent, TRUE AS has_gps
  FROM appraisal_responses
  UNION ALL
  SELECT 'household_census', 'client_internal', submission_uuid,
         {_num('duration_seconds')}, {_num('latitude')}, {_num('longitude')},
         region, respondent_id, enumerator_id, review_status,
         {_num('age')}, {_num('income')}, {_num('household_size')}, NULL::DOUBLE, TRUE
  FROM census_responses
  UNION ALL
  SELECT 'shop_audit', 'client_fmcg', submission_uuid,
         {_num('duration_seconds')}, NULL, NULL, NULL, case_id, enumeratorid, review_status,
         NULL, NULL, NULL, {_num('amount_spent')}, FALSE
  FROM retail_responses
)"""

SPEEDER_FLAGS = f"""
WITH {_FORMS},
p AS (SELECT form_id, quantile_cont(dur, 0.1) AS p10 FROM forms WHERE dur IS NOT NULL GROUP BY form_id)
SELECT f.submission_uuid, f.client_schema, f.form_id, 'speed_violation' AS flag_type, 'high' AS severity,
       f.dur AS duration_seconds, p.p10 AS p10_threshold
FROM forms f JOIN p USING (form_id) WHERE f.dur < p.p10
"""

REJECTION_FLAGS = f"""
WITH {_FORMS}
SELECT submission_uuid, client_schema, form_id, 'surveycto_rejected' AS flag_type, 'high' AS severity, review_status
FROM forms WHERE review_status = 'rejected'
"""

_OUTLIER_LONG = """
long AS (
  SELECT form_id, client_schema, submission_uuid, 'income' AS field, income AS value FROM forms
    WHERE form_id IN ('network_appraisal', 'household_census')
  UNION ALL SELECT form_id, client_schema, submission_uuid, 'age', age FROM forms
    WHERE form_id IN ('network_appraisal', 'household_census')
  UNION ALL SELECT form_id, client_schema, submission_uuid, 'household_size', household_size FROM forms
    WHERE form_id = 'household_census'
  UNION ALL SELECT form_id, client_schema, submission_uuid, 'amount_spent', amount_spent FROM forms
    WHERE form_id = 'shop_audit'
),
st AS (SELECT form_id, field, avg(value) AS m, stddev_samp(value) AS sd FROM long WHERE value IS NOT NULL
       GROUP BY form_id, field)"""

OUTLIER_FLAGS = f"""
WITH {_FORMS}, {_OUTLIER_LONG}
SELECT l.submission_uuid, l.client_schema, l.form_id, 'statistical_outlier' AS flag_type, 'medium' AS severity,
       l.field, l.value, round((l.value - st.m) / st.sd, 2) AS z_score
FROM long l JOIN st USING (form_id, field)
WHERE l.value IS NOT NULL AND st.sd > 0 AND abs((l.value - st.m) / st.sd) > 3
"""

DUPLICATE_PHONE_FLAGS = """
WITH c AS (
  SELECT submission_uuid, respondent_phone AS phone,
         CASE WHEN regexp_full_match(trim(submission_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(trim(submission_date) AS TIMESTAMP)::DATE END AS d
  FROM census_responses)
SELECT a.submission_uuid, 'client_internal' AS client_schema, 'household_census' AS form_id,
       'duplicate_phone' AS flag_type, 'critical' AS severity, b.submission_uuid AS matched_uuid,
       a.phone, a.d AS submission_date
FROM c a JOIN c b ON a.phone = b.phone AND a.d = b.d AND a.submission_uuid <> b.submission_uuid
WHERE a.phone IS NOT NULL AND trim(a.phone) <> '' AND a.d IS NOT NULL
"""

OUT_OF_REGION_FLAGS = f"""
WITH {_FORMS}
SELECT f.submission_uuid, f.client_schema, f.form_id, 'gps_out_of_region' AS flag_type, 'high' AS severity,
       f.region, f.lat AS latitude, f.lon AS longitude
FROM forms f JOIN gps_boxes b ON f.region = b.region
WHERE f.has_gps AND f.lat IS NOT NULL AND f.lon IS NOT NULL
  AND NOT (f.lat BETWEEN b.min_lat::DOUBLE AND b.max_lat::DOUBLE AND f.lon BETWEEN b.min_lon::DOUBLE AND b.max_lon::DOUBLE)
"""

WRONG_LOCATION_FLAGS = f"""
WITH {_FORMS},
sf AS (SELECT DISTINCT ON (respondent_id, form_id, client_schema) respondent_id, form_id, client_schema,
              expected_lat::DOUBLE AS elat, expected_lon::DOUBLE AS elon, tolerance_metres FROM sample_frame),
j AS (
  SELECT f.*, sf.tolerance_metres,
         round(2 * 6371000 * asin(least(1, sqrt(power(sin(radians(sf.elat - f.lat) / 2), 2)
               + cos(radians(f.lat)) * cos(radians(sf.elat)) * power(sin(radians(sf.elon - f.lon) / 2), 2)))), 1) AS dist
  FROM forms f JOIN sf ON sf.respondent_id = f.rid AND sf.form_id = f.form_id AND sf.client_schema = f.client_schema
  WHERE f.has_gps AND f.lat IS NOT NULL AND f.lon IS NOT NULL)
SELECT submission_uuid, client_schema, form_id, 'gps_wrong_field_location' AS flag_type, 'critical' AS severity,
       rid AS respondent_id, dist AS distance_metres, tolerance_metres
FROM j WHERE dist > tolerance_metres
"""

CLUSTERED_ENUMERATOR_FLAGS = f"""
WITH {_FORMS},
st AS (
  SELECT form_id, enum_key, count(*) AS n, stddev_samp(lat) * 111320 AS sl,
         stddev_samp(lon) * 111320 * cos(radians(avg(lat))) AS so
  FROM forms WHERE has_gps AND enum_key IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  GROUP BY form_id, enum_key)
SELECT f.submission_uuid, f.client_schema, f.form_id, 'gps_enumerator_clustering' AS flag_type,
       'critical' AS severity, f.enum_key AS enumerator_id, st.n AS submission_count,
       round(st.sl, 1) AS spread_lat_m, round(st.so, 1) AS spread_lon_m
FROM forms f JOIN st ON f.form_id = st.form_id AND f.enum_key = st.enum_key
WHERE st.n >= 5 AND st.sl < 50 AND st.so < 50
"""

_SCORES = f"""
{_FORMS},
fl AS (SELECT form_id, client_schema, submission_uuid, count(*) AS n,
              count(*) FILTER (WHERE severity = 'critical') AS c, count(*) FILTER (WHERE severity = 'high') AS h,
              count(*) FILTER (WHERE severity = 'medium') AS m
       FROM flag_log GROUP BY ALL),
scores AS (
  SELECT f.enum_key AS enumerator_id, f.form_id, f.client_schema, count(*) AS total_submissions,
         coalesce(sum(fl.n), 0)::BIGINT AS total_flags, coalesce(sum(fl.c), 0)::BIGINT AS critical_flags,
         coalesce(sum(fl.h), 0)::BIGINT AS high_flags, coalesce(sum(fl.m), 0)::BIGINT AS medium_flags
  FROM forms f LEFT JOIN fl ON fl.form_id = f.form_id AND fl.client_schema = f.client_schema
       AND fl.submission_uuid = f.submission_uuid
  WHERE f.enum_key IS NOT NULL GROUP BY ALL),
scored AS (SELECT *, greatest(0, 100 - 10 * critical_flags - 5 * high_flags - 2 * medium_flags)::DECIMAL(5,2)
                     AS quality_score FROM scores)"""

ENUMERATOR_SCORES = f"""
WITH {_SCORES}
SELECT enumerator_id, form_id, client_schema, total_submissions, total_flags, critical_flags, high_flags,
       medium_flags, quality_score FROM scored
"""

ENUMERATOR_LEADERBOARD = f"""
WITH {_SCORES}
SELECT enumerator_id, form_id, client_schema, total_submissions, total_flags, critical_flags, high_flags,
       medium_flags, quality_score,
       rank() OVER (PARTITION BY form_id, client_schema ORDER BY quality_score DESC NULLS LAST) AS rank_in_form,
       CASE WHEN total_submissions > 0
            THEN round(total_flags::DECIMAL(18,0) / total_submissions::DECIMAL(18,0), 4)::DECIMAL(12,4) END AS flag_rate
FROM scored
"""

ENUMERATOR_REVIEW_SLICE = f"""
WITH {_FORMS}, {_OUTLIER_LONG},
p AS (SELECT form_id, quantile_cont(dur, 0.1) AS p10 FROM forms WHERE dur IS NOT NULL GROUP BY form_id),
found AS (
  SELECT f.form_id, f.submission_uuid, 'high' AS sev FROM forms f JOIN p USING (form_id) WHERE f.dur < p.p10
  UNION ALL SELECT form_id, submission_uuid, 'high' FROM forms WHERE review_status = 'rejected'
  UNION ALL SELECT l.form_id, l.submission_uuid, 'medium' FROM long l JOIN st USING (form_id, field)
    WHERE l.value IS NOT NULL AND st.sd > 0 AND abs((l.value - st.m) / st.sd) > 3),
per AS (SELECT form_id, submission_uuid, count(*) FILTER (WHERE sev = 'high') AS h,
               count(*) FILTER (WHERE sev = 'medium') AS m FROM found GROUP BY ALL),
agg AS (SELECT f.form_id, f.enum_key AS enumerator_id, count(*) AS total_submissions,
               coalesce(sum(per.h), 0)::BIGINT AS high_flags, coalesce(sum(per.m), 0)::BIGINT AS medium_flags
        FROM forms f LEFT JOIN per USING (form_id, submission_uuid) WHERE f.enum_key IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, greatest(0, 100 - 5 * high_flags - 2 * medium_flags)::DECIMAL(5,2) AS quality_score FROM agg),
r2 AS (SELECT *, rank() OVER (PARTITION BY form_id ORDER BY quality_score DESC) AS score_rank FROM ranked)
SELECT form_id, enumerator_id, total_submissions, high_flags, medium_flags, quality_score, score_rank
FROM r2 WHERE quality_score < 60
"""

ADVANCE_SYNC_STATE = """
SELECT pipeline_name,
       arg_max(run_at, (run_at, run_id)) FILTER (WHERE status = 'success') AS last_successful_sync,
       arg_max(last_submission_key, (run_at, run_id)) FILTER (WHERE status = 'success') AS last_submission_key,
       arg_max(status, (run_at, run_id)) AS last_run_status,
       max(run_at) AS updated_at
FROM sync_runs GROUP BY pipeline_name
"""

RECENCY_CHECK = """
SELECT pipeline_name, max(run_at) AS newest_run_at FROM sync_runs GROUP BY pipeline_name
HAVING max(run_at) < TIMESTAMPTZ '2026-06-29 00:00:00+00' - INTERVAL 1 DAY
"""

REFERENCE_CHECK = """
SELECT submission_uuid, respondent_id FROM census_responses c
WHERE respondent_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM sample_frame s WHERE s.form_id = 'household_census' AND s.respondent_id = c.respondent_id)
"""

TABLE_DIFF = """
WITH a AS (SELECT DISTINCT region AS value FROM census_responses WHERE region IS NOT NULL),
     b AS (SELECT DISTINCT region AS value FROM gps_boxes)
SELECT value, 'a_only' AS side FROM (SELECT value FROM a EXCEPT SELECT value FROM b)
UNION ALL SELECT value, 'b_only' FROM (SELECT value FROM b EXCEPT SELECT value FROM a)
"""

FREQUENCY_DIFF = """
WITH a AS (SELECT state AS value, count(*) AS n FROM census_responses GROUP BY 1),
     b AS (SELECT region AS value, count(*) AS n FROM census_responses GROUP BY 1)
SELECT coalesce(a.value, b.value) AS value, coalesce(a.n, 0) AS count_a, coalesce(b.n, 0) AS count_b
FROM a FULL JOIN b ON a.value IS NOT DISTINCT FROM b.value
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

ROW_COUNT_COMPARE = """
WITH a AS (SELECT respondent_id, count(*) AS n FROM census_responses GROUP BY 1),
     b AS (SELECT respondent_id, count(*) AS n FROM sample_frame WHERE form_id = 'household_census' GROUP BY 1)
SELECT coalesce(a.respondent_id, b.respondent_id) AS respondent_id, coalesce(a.n, 0) AS count_a,
       coalesce(b.n, 0) AS count_b
FROM a FULL JOIN b ON a.respondent_id IS NOT DISTINCT FROM b.respondent_id
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

PIVOT_COUNTS = """
SELECT state, count(*) FILTER (WHERE dwelling_type = 'flat') AS flat,
       count(*) FILTER (WHERE dwelling_type = 'bungalow') AS bungalow,
       count(*) FILTER (WHERE dwelling_type = 'compound') AS compound,
       count(*) FILTER (WHERE dwelling_type = 'hut') AS hut,
       count(*) FILTER (WHERE dwelling_type = 'other') AS other,
       count(*) FILTER (WHERE dwelling_type = '') AS blank
FROM census_responses GROUP BY state
"""

UNPIVOT_COLUMNS = """
SELECT submission_uuid, 'age' AS field_name, age AS value FROM appraisal_responses
UNION ALL SELECT submission_uuid, 'income', income FROM appraisal_responses
UNION ALL SELECT submission_uuid, 'network_rating', network_rating FROM appraisal_responses
"""

VALUE_COUNTS = """
SELECT row_number() OVER (ORDER BY n DESC, value ASC NULLS LAST)::INTEGER AS position, value, n
FROM (SELECT region AS value, count(*) AS n FROM appraisal_responses GROUP BY 1)
"""

SURROGATE_KEYS = """
SELECT respondent_id, form_id, client_schema,
       md5(concat_ws('-', coalesce(respondent_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(form_id, '_dbt_utils_surrogate_key_null_'),
                     coalesce(location_name, '_dbt_utils_surrogate_key_null_'))) AS surrogate_key
FROM sample_frame
"""

DEDUPLICATE_FLAGS = """
SELECT flag_id, submission_uuid, client_schema, form_id, flag_type, severity, detail, flagged_at
FROM flag_log
QUALIFY row_number() OVER (PARTITION BY submission_uuid, flag_type
                           ORDER BY flagged_at ASC NULLS LAST, flag_id ASC) = 1
"""

FLAG_SUMMARY_ROLLING = """
WITH g AS (
  SELECT (flagged_at AT TIME ZONE 'UTC')::DATE AS flag_date, client_schema, form_id, flag_type, severity,
         count(*) AS flag_count, count(DISTINCT submission_uuid) AS affected_submissions
  FROM flag_log GROUP BY ALL)
SELECT *, sum(flag_count) OVER (PARTITION BY client_schema, form_id, flag_type
                                ORDER BY flag_date ASC NULLS LAST, severity ASC
                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS rolling_7d_count
FROM g
"""

URL_BREAKDOWN = """
WITH u AS (SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS s FROM pages),
p AS (SELECT *, coalesce(nullif(strpos(s, '/'), 0), strpos(s, '?') - 1) AS pos FROM u)
SELECT page_id,
       split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''),
                             '/', 1), '?', 1) AS host,
       split_part(CASE WHEN pos >= 0 THEN substr(s, pos + 1) ELSE s END, '?', 1) AS path,
       nullif(split_part(split_part(url, 'page=', 2), '&', 1), '') AS page,
       nullif(split_part(split_part(url, 'utm_source=', 2), '&', 1), '') AS utm_source
FROM p
"""

SCORE_HISTOGRAM = f"""
WITH {_SCORES}
SELECT form_id, CASE WHEN coalesce(quality_score, 0) >= 100 THEN 6
                     ELSE floor(coalesce(quality_score, 0) / 20)::INTEGER + 1 END AS score_bucket,
       count(*) AS enumerators
FROM scored GROUP BY ALL
"""

COLUMN_CHECKS = """
WITH r AS (
  SELECT 'appraisal_responses' AS table_name, 'submission_uuid' AS column_name, 'not_null' AS test,
         (SELECT count(*) FROM appraisal_responses WHERE submission_uuid IS NULL) AS failures
  UNION ALL SELECT 'appraisal_responses', 'submission_uuid', 'unique',
         (SELECT count(*) FROM (SELECT submission_uuid FROM appraisal_responses WHERE submission_uuid IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'census_responses', 'submission_uuid', 'not_null',
         (SELECT count(*) FROM census_responses WHERE submission_uuid IS NULL)
  UNION ALL SELECT 'census_responses', 'submission_uuid', 'unique',
         (SELECT count(*) FROM (SELECT submission_uuid FROM census_responses WHERE submission_uuid IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'retail_responses', 'submission_uuid', 'not_null',
         (SELECT count(*) FROM retail_responses WHERE submission_uuid IS NULL)
  UNION ALL SELECT 'retail_responses', 'submission_uuid', 'unique',
         (SELECT count(*) FROM (SELECT submission_uuid FROM retail_responses WHERE submission_uuid IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'retail_responses', 'review_status', 'accepted_values',
         (SELECT count(*) FROM retail_responses WHERE review_status IS NOT NULL
                                AND review_status NOT IN ('approved', 'rejected', 'pending'))
  UNION ALL SELECT 'registered_forms', 'form_id', 'not_null', (SELECT count(*) FROM registered_forms WHERE form_id IS NULL)
  UNION ALL SELECT 'registered_forms', 'form_id', 'unique',
         (SELECT count(*) FROM (SELECT form_id FROM registered_forms WHERE form_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'flag_log', 'flag_id', 'not_null', (SELECT count(*) FROM flag_log WHERE flag_id IS NULL)
  UNION ALL SELECT 'flag_log', 'flag_id', 'unique',
         (SELECT count(*) FROM (SELECT flag_id FROM flag_log WHERE flag_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'flag_log', 'submission_uuid', 'not_null', (SELECT count(*) FROM flag_log WHERE submission_uuid IS NULL)
  UNION ALL SELECT 'flag_log', 'severity', 'accepted_values',
         (SELECT count(*) FROM flag_log WHERE severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low'))
  UNION ALL SELECT 'sync_runs', 'status', 'accepted_values',
         (SELECT count(*) FROM sync_runs WHERE status IS NOT NULL AND status NOT IN ('success', 'success_no_data', 'failed'))
  UNION ALL SELECT 'sample_frame', 'expected_lat', 'not_null', (SELECT count(*) FROM sample_frame WHERE expected_lat IS NULL))
SELECT table_name, column_name, test, failures, failures = 0 AS passed FROM r
"""

REVIEW_STATUS_FLAGS = """
WITH s AS (
  SELECT 'network_appraisal' AS form_id, submission_uuid, review_status FROM appraisal_responses
  UNION ALL SELECT 'household_census', submission_uuid, review_status FROM census_responses
  UNION ALL SELECT 'shop_audit', submission_uuid, review_status FROM retail_responses)
SELECT form_id, submission_uuid, review_status,
       CASE WHEN lower(review_status) IN ('approved', 'rejected') THEN lower(review_status) END AS review_status_clean,
       lower(review_status) = 'approved' AS is_approved, lower(review_status) = 'rejected' AS is_rejected
FROM s
"""

RESPONDENT_KEYS = """
WITH s AS (
  SELECT 'network_appraisal' AS form_id, submission_uuid, RPN AS ph, RN AS nm FROM appraisal_responses
  UNION ALL SELECT 'household_census', submission_uuid, respondent_phone, respondent_id FROM census_responses
  UNION ALL SELECT 'shop_audit', submission_uuid, phone_number, resp_name FROM retail_responses)
SELECT form_id, submission_uuid,
       coalesce(nullif(regexp_replace(trim(ph), '[^0-9]', '', 'g'), ''), nullif(lower(trim(nm)), '')) AS respondent_key
FROM s
"""

_REFERENCE_SQL = {
    "speeder_flags": SPEEDER_FLAGS,
    "rejection_flags": REJECTION_FLAGS,
    "outlier_flags": OUTLIER_FLAGS,
    "duplicate_phone_flags": DUPLICATE_PHONE_FLAGS,
    "out_of_region_flags": OUT_OF_REGION_FLAGS,
    "wrong_location_flags": WRONG_LOCATION_FLAGS,
    "clustered_enumerator_flags": CLUSTERED_ENUMERATOR_FLAGS,
    "enumerator_scores": ENUMERATOR_SCORES,
    "enumerator_leaderboard": ENUMERATOR_LEADERBOARD,
    "enumerator_review_slice": ENUMERATOR_REVIEW_SLICE,
    "advance_sync_state": ADVANCE_SYNC_STATE,
    "recency_check": RECENCY_CHECK,
    "reference_check": REFERENCE_CHECK,
    "table_diff": TABLE_DIFF,
    "frequency_diff": FREQUENCY_DIFF,
    "row_count_compare": ROW_COUNT_COMPARE,
    "pivot_counts": PIVOT_COUNTS,
    "unpivot_columns": UNPIVOT_COLUMNS,
    "value_counts": VALUE_COUNTS,
    "surrogate_keys": SURROGATE_KEYS,
    "deduplicate_flags": DEDUPLICATE_FLAGS,
    "flag_summary_rolling": FLAG_SUMMARY_ROLLING,
    "url_breakdown": URL_BREAKDOWN,
    "score_histogram": SCORE_HISTOGRAM,
    "column_checks": COLUMN_CHECKS,
    "review_status_flags": REVIEW_STATUS_FLAGS,
    "respondent_keys": RESPONDENT_KEYS,
}


def all_reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return dict(_REFERENCE_SQL)


def _nb(c: str) -> str:
    """Trimmed value, NULL when blank."""
    return f"nullif(trim({c}), '')"


def _pct(num: str, den: str, scale: int = 2, factor: int = 100, typ: str = "DECIMAL(10,2)") -> str:
    """Exact half-up ``factor * num / den`` for non-negative counts; NULL for den 0."""
    unit = 10 ** scale
    return (f"CASE WHEN ({den}) <> 0 THEN ((({num})::HUGEINT * {2 * factor * unit} + ({den})) // (2 * ({den})))"
            f"::DECIMAL(38,0)::{typ} / {unit} END")


def _day(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_matches({t}, '^[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}') "
            f"THEN try_strptime({t}, '%b %d, %Y %I:%M:%S %p')::DATE "
            f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN (try_cast({t} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')::DATE END")


_BOOK = "book AS (SELECT DISTINCT ON (c) ltrim(trim(region_code), '0') AS c, region FROM gps_boxes)"

_CONFORMED = f"""
{_BOOK},
conformed AS (
  SELECT 'network_appraisal' AS form_id, submission_uuid,
         coalesce({_nb('sta')}, {_nb('a.region')}, 'Unknown') AS plain_state,
         CASE WHEN ltrim(trim(sta), '0') <> '' AND b.region IS NOT NULL THEN b.region
              ELSE coalesce({_nb('sta')}, {_nb('a.region')}, 'Unknown') END AS state_name,
         coalesce({_nb('int_name')}, {_nb('deviceid')}, {_nb('username')}, 'Unknown') AS interviewer_id,
         coalesce({_nb('sta')}, {_nb('a.region')}) IS NULL AS state_missing,
         coalesce({_nb('int_name')}, {_nb('deviceid')}, {_nb('username')}) IS NULL AS interviewer_missing,
         coalesce(lower({_nb('review_status')}), 'unknown') AS review_status,
         'SubmissionDate' AS source_column, {_day('SubmissionDate')} AS submission_date,
         coalesce(nullif(regexp_replace(trim(RPN), '[^0-9]', '', 'g'), ''), nullif(lower(trim(RN)), '')) AS respondent_key
  FROM appraisal_responses a LEFT JOIN book b ON ltrim(trim(a.sta), '0') = b.c
  UNION ALL
  SELECT 'household_census', submission_uuid,
         coalesce({_nb('state')}, {_nb('region')}, {_nb('lga')}, 'Unknown'),
         coalesce({_nb('state')}, {_nb('region')}, {_nb('lga')}, 'Unknown'),
         coalesce({_nb('enumerator_id')}, 'Unknown'),
         coalesce({_nb('state')}, {_nb('region')}, {_nb('lga')}) IS NULL,
         {_nb('enumerator_id')} IS NULL,
         coalesce(lower({_nb('review_status')}), 'unknown'),
         'submission_date', {_day('submission_date')},
         coalesce(nullif(regexp_replace(trim(respondent_phone), '[^0-9]', '', 'g'), ''),
                  nullif(lower(trim(respondent_id)), ''))
  FROM census_responses
  UNION ALL
  SELECT 'shop_audit', submission_uuid,
         coalesce({_nb('Reg')}, {_nb('ward')}, 'Unknown'), coalesce({_nb('Reg')}, {_nb('ward')}, 'Unknown'),
         coalesce({_nb('enumeratorid')}, 'Unknown'),
         coalesce({_nb('Reg')}, {_nb('ward')}) IS NULL, {_nb('enumeratorid')} IS NULL,
         coalesce(lower({_nb('review_status')}), 'unknown'),
         'submitted_at', {_day('submitted_at')},
         coalesce(nullif(regexp_replace(trim(phone_number), '[^0-9]', '', 'g'), ''), nullif(lower(trim(resp_name)), ''))
  FROM retail_responses),
subs AS (
  SELECT c.form_id, r.client_schema, c.submission_uuid, c.submission_date, c.review_status, c.state_name,
         c.interviewer_id, c.state_missing, c.interviewer_missing, c.respondent_key
  FROM conformed c JOIN registered_forms r ON r.form_id = c.form_id AND r.active),
ach AS (
  SELECT form_id, client_schema, state_name, interviewer_id, count(*) AS total_submissions,
         count(*) FILTER (WHERE review_status = 'approved') AS approved_submissions,
         count(*) FILTER (WHERE review_status = 'rejected') AS rejected_submissions,
         count(*) FILTER (WHERE review_status NOT IN ('approved', 'rejected')) AS pending_or_unknown_submissions,
         count(*) FILTER (WHERE state_missing) AS missing_state_count,
         count(*) FILTER (WHERE interviewer_missing) AS missing_interviewer_count,
         min(submission_date) AS first_submission_date, max(submission_date) AS latest_submission_date
  FROM subs GROUP BY ALL)"""

CONFORM_FIELDS = f"""
WITH {_CONFORMED}
SELECT form_id, submission_uuid, plain_state AS state_name, interviewer_id, state_missing, interviewer_missing,
       review_status FROM conformed
"""

CONFORM_DATES = f"""
WITH {_CONFORMED}
SELECT form_id, submission_uuid, source_column, submission_date FROM conformed
"""

DECODE_STATE_CODES = f"""
WITH {_CONFORMED}
SELECT c.submission_uuid, a.sta, c.state_name,
       coalesce(ltrim(trim(a.sta), '0') <> '' AND ltrim(trim(a.sta), '0') IN (SELECT c FROM book), FALSE) AS decoded
FROM conformed c JOIN appraisal_responses a USING (submission_uuid) WHERE c.form_id = 'network_appraisal'
"""

UNION_ACTIVE_FORMS = f"""
WITH {_CONFORMED}
SELECT * FROM subs
"""

PROJECT_DAILY_COUNTS = f"""
WITH {_CONFORMED}
SELECT form_id, client_schema, submission_date, count(*) AS total_submissions,
       count(*) FILTER (WHERE review_status = 'approved') AS approved_submissions,
       count(*) FILTER (WHERE review_status = 'rejected') AS rejected_submissions,
       count(*) FILTER (WHERE review_status NOT IN ('approved', 'rejected')) AS pending_or_unknown_submissions
FROM subs WHERE submission_date IS NOT NULL GROUP BY ALL
"""

ACHIEVEMENTS_BY_STATE = f"""
WITH {_CONFORMED}
SELECT * FROM ach
"""

DUPLICATE_RESPONDENTS = f"""
WITH {_CONFORMED}
SELECT form_id, client_schema, state_name, respondent_key, count(*) AS submission_count,
       count(*) - 1 AS duplicate_count, count(DISTINCT interviewer_id) AS enumerator_count,
       string_agg(DISTINCT interviewer_id, '; ' ORDER BY interviewer_id) AS enumerator_names
FROM subs
WHERE respondent_key IS NOT NULL AND respondent_key NOT IN
      ('0', '00', '0000000000', '00000000000', '08000000000', 'none', 'no', 'nil', 'na', 'n/a', 'unknown')
GROUP BY ALL HAVING count(*) > 1
"""

REGIONAL_PERFORMANCE = f"""
WITH {_CONFORMED},
r AS (SELECT form_id, client_schema, state_name, sum(total_submissions)::BIGINT AS t,
             sum(approved_submissions)::BIGINT AS a, sum(rejected_submissions)::BIGINT AS rj FROM ach GROUP BY ALL)
SELECT state_name AS region_name, client_schema, form_id, t AS total_submissions, a AS approved_submissions,
       rj AS rejected_submissions, {_pct('a', 't')} AS approval_rate_pct, NULL::DOUBLE AS avg_duration_minutes,
       rank() OVER (PARTITION BY client_schema, form_id ORDER BY t DESC)::INTEGER AS rank_by_volume
FROM r
"""

QUOTA_ATTAINMENT = f"""
WITH {_CONFORMED},
q AS (SELECT form_id, client_schema, state_name, wave_name, sum(quota_target)::INTEGER AS quota_target,
             string_agg(CASE WHEN trim(notes) <> '' THEN notes END, '; ' ORDER BY notes) AS quota_notes
      FROM state_quotas WHERE active GROUP BY ALL),
a AS (SELECT form_id, client_schema, state_name, sum(total_submissions) AS ac, sum(approved_submissions) AS ap,
             sum(rejected_submissions) AS rj, sum(pending_or_unknown_submissions) AS pu,
             min(first_submission_date) AS fd, max(latest_submission_date) AS ld FROM ach GROUP BY ALL),
j AS (SELECT q.*, a.state_name AS a_state, a.form_id AS a_form, a.client_schema AS a_schema,
             coalesce(a.ac, 0)::INTEGER AS achieved, coalesce(a.ap, 0)::INTEGER AS ap,
             coalesce(a.rj, 0)::INTEGER AS rj, coalesce(a.pu, 0)::INTEGER AS pu, a.fd, a.ld
      FROM q FULL JOIN a ON q.form_id = a.form_id AND q.client_schema = a.client_schema
           AND lower(trim(q.state_name)) = lower(trim(a.state_name)))
SELECT coalesce(form_id, a_form) AS form_id, coalesce(client_schema, a_schema) AS client_schema,
       coalesce(state_name, a_state) AS state_name, coalesce(wave_name, 'default') AS wave_name, quota_target,
       achieved AS achieved_submissions, ap AS approved_submissions, rj AS rejected_submissions,
       pu AS pending_or_unknown_submissions, {_pct('achieved', 'quota_target')} AS achievement_rate_pct,
       CASE WHEN quota_target IS NOT NULL THEN greatest(quota_target - achieved, 0) END AS remaining_to_quota,
       CASE WHEN quota_target IS NULL THEN 'no_quota' WHEN achieved = 0 THEN 'not_started'
            WHEN achieved >= quota_target THEN 'met' WHEN achieved * 10 >= quota_target * 8 THEN 'on_track'
            ELSE 'behind' END AS quota_status,
       quota_target IS NOT NULL AS has_quota, a_state IS NOT NULL AS has_achievement,
       fd AS first_submission_date, ld AS latest_submission_date, quota_notes
FROM j
"""

_FACTS = """
facts AS (
  SELECT submission_uuid, deviceid AS device_id,
         try_strptime(trim(SubmissionDate), '%b %d, %Y %I:%M:%S %p') AS submitted_at,
         try_strptime(trim(CompletionDate), '%b %d, %Y %I:%M:%S %p') AS completed_at,
         try_cast(trim(starttime) AS TIMESTAMPTZ) AS started_at, try_cast(trim(endtime) AS TIMESTAMPTZ) AS ended_at,
         (epoch_us(try_cast(trim(endtime) AS TIMESTAMPTZ)) - epoch_us(try_cast(trim(starttime) AS TIMESTAMPTZ)))
           / 60000000.0 AS duration_minutes,
         CASE WHEN lower(review_status) IN ('approved', 'rejected') THEN lower(review_status) END AS review_status_clean,
         lower(review_status) = 'approved' AS is_approved, review_status
  FROM appraisal_responses)"""

RESPONSE_FACTS = f"""
WITH {_FACTS}
SELECT submission_uuid, device_id, submitted_at, completed_at, started_at, ended_at, duration_minutes,
       review_status_clean, is_approved FROM facts
"""

DAILY_RESPONSE_STATS = f"""
WITH {_FACTS},
d AS (SELECT submitted_at::DATE AS submission_date, count(*) AS t, count(*) FILTER (WHERE is_approved) AS a,
             count(*) FILTER (WHERE lower(review_status) = 'rejected') AS r, avg(duration_minutes) AS m
      FROM facts WHERE submitted_at IS NOT NULL GROUP BY 1)
SELECT submission_date, t AS total_submissions, a AS approved_submissions, r AS rejected_submissions,
       {_pct('r', 't')} AS rejection_rate_pct, round(m, 2)::DECIMAL(12,2) AS avg_duration_minutes FROM d
"""

BRAND_TRACKER_DAILY = f"""
WITH {_FACTS},
d AS (SELECT submitted_at::DATE AS report_date, count(*) AS t, count(*) FILTER (WHERE is_approved) AS a
      FROM facts WHERE submitted_at IS NOT NULL GROUP BY 1)
SELECT report_date, 'network_appraisal' AS form_id, 'client_telco' AS client_schema, t AS total_responses,
       a AS approved_responses, {_pct('a', 't')} AS approval_rate_pct, NULL::DOUBLE AS avg_awareness_score,
       NULL::DOUBLE AS avg_preference_score FROM d
"""

_STATE = """
st AS (
  SELECT pipeline_name,
         arg_max(run_at, (run_at, run_id)) FILTER (WHERE status = 'success') AS last_successful_sync,
         arg_max(status, (run_at, run_id)) AS last_run_status, max(run_at) AS updated_at
  FROM sync_runs GROUP BY pipeline_name),
eff AS (
  SELECT f.form_id, f.client_schema, f.client, f.etl_deployment, f.qc_deployment, st.last_run_status,
         st.last_successful_sync, st.updated_at,
         CASE WHEN st.last_run_status = 'success_no_data' THEN st.updated_at ELSE st.last_successful_sync END AS e
  FROM registered_forms f LEFT JOIN st ON st.pipeline_name = f.form_id WHERE f.active),
lag AS (SELECT *, (epoch_us(TIMESTAMPTZ '2026-06-29 00:00:00+00') - epoch_us(e)) / 60000000.0 AS mins FROM eff)"""

SYNC_HEALTH = f"""
WITH {_STATE}
SELECT form_id AS pipeline_name, 'data_team' AS owner, client, client_schema, etl_deployment, qc_deployment,
       last_run_status, last_successful_sync, updated_at AS last_attempted_at,
       round(mins)::BIGINT AS minutes_since_last_success, 1440 AS max_lag_minutes,
       (e IS NULL OR mins > 1440) AS is_sla_breached
FROM lag
"""

EXECUTIVE_OVERVIEW = f"""
WITH {_STATE},
rows AS (SELECT 'network_appraisal' AS form_id, count(*) AS n FROM appraisal_responses
         UNION ALL SELECT 'household_census', count(*) FROM census_responses
         UNION ALL SELECT 'shop_audit', count(*) FROM retail_responses),
fl AS (SELECT form_id, client_schema, count(*) AS total, count(*) FILTER (WHERE severity = 'critical') AS crit,
              count(*) FILTER (WHERE severity = 'high') AS high,
              count(*) FILTER (WHERE flagged_at >= TIMESTAMPTZ '2026-06-29 00:00:00+00' - INTERVAL 7 DAY) AS d7,
              count(DISTINCT submission_uuid) AS subs FROM flag_log GROUP BY ALL),
v AS (SELECT form_id, max(detected_at) AS seen, count(DISTINCT version_hash) AS n FROM form_versions GROUP BY ALL),
x AS (SELECT l.*, coalesce(r.n, 0) AS total_submissions, 1800 AS max_lag,
             (l.e IS NULL OR l.mins > 1800) AS breached, coalesce(fl.total, 0) AS total_qc_flags,
             coalesce(fl.crit, 0) AS critical_qc_flags, coalesce(fl.high, 0) AS high_qc_flags,
             coalesce(fl.d7, 0) AS qc_flags_last_7d, coalesce(fl.subs, 0) AS flagged_submissions,
             v.seen AS schema_last_seen_at, coalesce(v.n, 0) AS schema_version_count
      FROM lag l LEFT JOIN rows r USING (form_id)
      LEFT JOIN fl ON fl.form_id = l.form_id AND fl.client_schema = l.client_schema
      LEFT JOIN v ON v.form_id = l.form_id)
SELECT form_id, client_schema, total_submissions, last_run_status, last_successful_sync,
       round(mins)::BIGINT AS minutes_since_last_success, max_lag AS max_lag_minutes, breached AS is_sla_breached,
       total_qc_flags, critical_qc_flags, high_qc_flags, qc_flags_last_7d, flagged_submissions,
       {_pct('flagged_submissions', 'total_submissions')} AS flagged_submission_rate_pct,
       schema_last_seen_at, schema_version_count,
       CASE WHEN last_run_status IN ('success', 'success_no_data') AND NOT breached AND total_submissions = 0
              THEN 'healthy_empty'
            WHEN last_run_status IN ('success', 'success_no_data') AND NOT breached THEN 'healthy'
            WHEN last_run_status = 'failed' THEN 'failed'
            WHEN last_successful_sync IS NULL THEN 'not_synced' ELSE 'attention' END AS executive_status
FROM x
"""

STATUS_MIX = f"""
WITH {_CONFORMED},
d AS (SELECT form_id, count(*) FILTER (WHERE review_status = 'approved') AS a,
             count(*) FILTER (WHERE review_status = 'rejected') AS r,
             count(*) FILTER (WHERE review_status NOT IN ('approved', 'rejected')) AS p
      FROM subs WHERE submission_date IS NOT NULL GROUP BY 1),
f AS (SELECT form_id FROM registered_forms WHERE active)
SELECT f.form_id, s.status, coalesce(CASE s.status WHEN 'approved' THEN d.a WHEN 'rejected' THEN d.r ELSE d.p END, 0)
       AS submissions
FROM f CROSS JOIN (VALUES ('approved'), ('rejected'), ('pending/unknown')) s(status) LEFT JOIN d USING (form_id)
"""

DATE_SPINE_FILL = f"""
WITH {_CONFORMED},
d AS (SELECT form_id, submission_date, count(*) AS n FROM subs WHERE submission_date IS NOT NULL GROUP BY ALL),
cal AS (SELECT range::DATE AS date_day FROM range(DATE '2026-03-02', DATE '2026-06-29', INTERVAL 1 DAY))
SELECT f.form_id, cal.date_day, coalesce(d.n, 0) AS total_submissions
FROM registered_forms f CROSS JOIN cal LEFT JOIN d ON d.form_id = f.form_id AND d.submission_date = cal.date_day
WHERE f.active
"""

SEQUENCE_CHECK = f"""
WITH {_CONFORMED},
d AS (SELECT DISTINCT form_id, client_schema, submission_date FROM subs WHERE submission_date IS NOT NULL),
l AS (SELECT form_id, submission_date, lag(submission_date) OVER (PARTITION BY form_id ORDER BY submission_date)
             AS previous_date FROM d)
SELECT * FROM l WHERE previous_date IS NOT NULL AND submission_date <> previous_date + 1
"""

INCREMENTAL_SLICE = """
WITH cur AS (SELECT pipeline_name, max(run_at) AS c FROM sync_runs WHERE status = 'success' GROUP BY 1),
s AS (
  SELECT 'network_appraisal' AS form_id, submission_uuid,
         try_strptime(trim(SubmissionDate), '%b %d, %Y %I:%M:%S %p')::TIMESTAMPTZ AS submitted_at, review_status
  FROM appraisal_responses
  UNION ALL SELECT 'household_census', submission_uuid, try_cast(trim(submission_date) AS TIMESTAMPTZ), review_status
  FROM census_responses
  UNION ALL SELECT 'shop_audit', submission_uuid, try_cast(trim(submitted_at) AS TIMESTAMPTZ), review_status
  FROM retail_responses)
SELECT s.form_id, s.submission_uuid, s.submitted_at
FROM s JOIN registered_forms f ON f.form_id = s.form_id AND f.active LEFT JOIN cur ON cur.pipeline_name = s.form_id
WHERE (cur.c IS NULL OR s.submitted_at >= cur.c - INTERVAL 10 MINUTE)
  AND lower(trim(s.review_status)) IN ('approved', 'pending')
"""

_REFERENCE_SQL.update({
    "conform_fields": CONFORM_FIELDS,
    "conform_dates": CONFORM_DATES,
    "decode_state_codes": DECODE_STATE_CODES,
    "union_active_forms": UNION_ACTIVE_FORMS,
    "project_daily_counts": PROJECT_DAILY_COUNTS,
    "achievements_by_state": ACHIEVEMENTS_BY_STATE,
    "duplicate_respondents": DUPLICATE_RESPONDENTS,
    "regional_performance": REGIONAL_PERFORMANCE,
    "quota_attainment": QUOTA_ATTAINMENT,
    "response_facts": RESPONSE_FACTS,
    "daily_response_stats": DAILY_RESPONSE_STATS,
    "brand_tracker_daily": BRAND_TRACKER_DAILY,
    "sync_health": SYNC_HEALTH,
    "executive_overview": EXECUTIVE_OVERVIEW,
    "status_mix": STATUS_MIX,
    "date_spine_fill": DATE_SPINE_FILL,
    "sequence_check": SEQUENCE_CHECK,
    "incremental_slice": INCREMENTAL_SLICE,
})


RANGE_OVERLAP_CHECK = """
WITH r AS (
  SELECT submission_uuid, enumerator_id, try_cast(trim(starttime) AS TIMESTAMPTZ) AS s,
         try_cast(trim(endtime) AS TIMESTAMPTZ) AS e
  FROM census_responses),
o AS (SELECT *, lead(s) OVER (PARTITION BY enumerator_id ORDER BY s, e, submission_uuid) AS nxt
      FROM r WHERE enumerator_id IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL)
SELECT submission_uuid, enumerator_id, 'inverted' AS problem FROM o WHERE e < s
UNION ALL SELECT submission_uuid, enumerator_id, 'overlap' FROM o WHERE e > nxt
"""

UNION_TABLES = """
SELECT _source, submission_uuid, review_status, region, duration_seconds, deviceid, enumerator_id, enumeratorid,
       updated_at
FROM (SELECT 'appraisal_responses' AS _source, * FROM appraisal_responses
      UNION ALL BY NAME SELECT 'census_responses' AS _source, * FROM census_responses
      UNION ALL BY NAME SELECT 'retail_responses' AS _source, * FROM retail_responses)
"""

BLANK_TO_NULL = """
SELECT submission_uuid, nullif(submitted_at, '') AS submitted_at, nullif(enumeratorid, '') AS enumeratorid,
       nullif(enumerator_name, '') AS enumerator_name, nullif(review_status, '') AS review_status,
       nullif(Reg, '') AS Reg, nullif(ward, '') AS ward, nullif(phone_number, '') AS phone_number,
       nullif(resp_name, '') AS resp_name, nullif(case_id, '') AS case_id, nullif(outlet_type, '') AS outlet_type,
       nullif(duration_seconds, '') AS duration_seconds, nullif(amount_spent, '') AS amount_spent,
       nullif(brands_seen, '') AS brands_seen, updated_at
FROM retail_responses
"""

GROWTH_ALERTS = """
WITH t AS (
  SELECT 'appraisal_responses' AS table_name, (updated_at AT TIME ZONE 'UTC')::DATE AS d FROM appraisal_responses
  UNION ALL SELECT 'census_responses', (updated_at AT TIME ZONE 'UTC')::DATE FROM census_responses
  UNION ALL SELECT 'retail_responses', (updated_at AT TIME ZONE 'UTC')::DATE FROM retail_responses),
span AS (SELECT table_name, min(d) AS lo, max(d) AS hi FROM t GROUP BY 1),
days AS (SELECT table_name, unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS reading_date FROM span),
sizes AS (SELECT days.table_name, days.reading_date,
                 (SELECT count(*) FROM t WHERE t.table_name = days.table_name AND t.d <= days.reading_date) AS size
          FROM days),
g AS (SELECT *, lag(size) OVER (PARTITION BY table_name ORDER BY reading_date) AS previous_size FROM sizes)
SELECT table_name, reading_date, previous_size, size, 100.0 * (size - previous_size) / previous_size AS growth_pct
FROM g WHERE previous_size IS NOT NULL AND previous_size <> 0 AND 100.0 * (size - previous_size) / previous_size > 10
"""

ROW_RULE_CHECKS = """
SELECT 'range_tolerance' AS rule, concat_ws('|', respondent_id, form_id, client_schema) AS row_key,
       tolerance_metres::VARCHAR AS value
FROM sample_frame WHERE tolerance_metres IS NOT NULL AND NOT (tolerance_metres BETWEEN 1 AND 1000)
UNION ALL
SELECT 'forbidden_status', run_id::VARCHAR, status FROM sync_runs WHERE status IN ('unknown', '')
UNION ALL
SELECT 'nonempty_state', submission_uuid, state FROM census_responses WHERE state IS NOT NULL AND trim(state) = ''
UNION ALL
SELECT 'range_quota', concat_ws('|', form_id, client_schema, state_name, wave_name), quota_target::VARCHAR
FROM state_quotas WHERE quota_target IS NOT NULL AND NOT (quota_target BETWEEN 1 AND 5000)
UNION ALL
SELECT 'predicate_box', region, concat_ws(',', min_lat, max_lat, min_lon, max_lon) FROM gps_boxes WHERE NOT (min_lat < max_lat AND min_lon < max_lon)
"""

GROUP_RULE_CHECKS = """
SELECT 'at_least_one' AS rule, state AS group_value, count(income)::DOUBLE AS measure
FROM census_responses GROUP BY state HAVING count(income) = 0
UNION ALL
SELECT 'not_constant', region, count(DISTINCT network_rating)::DOUBLE FROM appraisal_responses GROUP BY region
HAVING count(DISTINCT network_rating) <= 1
UNION ALL
SELECT 'null_share', deviceid, count(int_name)::DOUBLE / count(*) FROM appraisal_responses GROUP BY deviceid
HAVING count(int_name)::DOUBLE / count(*) < 0.95
UNION ALL
SELECT 'unique_combination', concat_ws('|', form_id, client_schema, state_name, wave_name), count(*)::DOUBLE
FROM state_quotas GROUP BY form_id, client_schema, state_name, wave_name HAVING count(*) > 1
"""

_REFERENCE_SQL.update({
    "range_overlap_check": RANGE_OVERLAP_CHECK,
    "union_tables": UNION_TABLES,
    "blank_to_null": BLANK_TO_NULL,
    "growth_alerts": GROWTH_ALERTS,
    "row_rule_checks": ROW_RULE_CHECKS,
    "group_rule_checks": GROUP_RULE_CHECKS,
})


# Dashboard names of the fielded forms (form id with '_' as spaces, words capitalised).
_PROJECTS = """
projects(form_id, project_name) AS (VALUES ('network_appraisal', 'Network Appraisal'),
                                           ('household_census', 'Household Census'), ('shop_audit', 'Shop Audit'))"""

_DUPS = f"""
{_CONFORMED}, {_PROJECTS},
dups AS (
  SELECT form_id, client_schema, state_name, respondent_key, count(*) AS submission_count,
         count(*) - 1 AS duplicate_count, count(DISTINCT interviewer_id) AS enumerator_count,
         string_agg(DISTINCT interviewer_id, '; ' ORDER BY interviewer_id) AS enumerator_names
  FROM subs
  WHERE respondent_key IS NOT NULL AND respondent_key NOT IN
        ('0', '00', '0000000000', '00000000000', '08000000000', 'none', 'no', 'nil', 'na', 'n/a', 'unknown')
  GROUP BY ALL HAVING count(*) > 1),
fdup AS (
  SELECT p.project_name, lower(regexp_replace(trim(d.state_name), '\\s+', ' ', 'g')) AS state_key, d.state_name,
         d.enumerator_names, d.enumerator_count,
         CASE WHEN d.respondent_key IS NULL THEN 'Unknown'
              WHEN length(d.respondent_key) <= 4 THEN repeat('*', length(d.respondent_key))
              ELSE left(d.respondent_key, 3) || repeat('*', greatest(length(d.respondent_key) - 5, 1))
                   || right(d.respondent_key, 2) END AS respondent_reference,
         d.submission_count, d.duplicate_count,
         CASE WHEN d.duplicate_count >= 5 THEN 'critical' WHEN d.duplicate_count >= 3 THEN 'high'
              ELSE 'medium' END AS duplicate_severity
  FROM dups d JOIN projects p USING (form_id))"""

FACT_DUPLICATES_MASKED = f"""
WITH {_DUPS}
SELECT * FROM fdup
"""

DUPLICATE_MEASURES = f"""
WITH {_DUPS}
SELECT project_name, sum(duplicate_count)::BIGINT AS duplicate_count,
       count(DISTINCT respondent_reference) AS duplicated_respondents,
       count(*) FILTER (WHERE duplicate_severity = 'critical') AS critical_rows,
       count(DISTINCT enumerator_names) AS enumerators_with_duplicates
FROM fdup GROUP BY 1
"""

_REGIONAL = f"""
{_CONFORMED}, {_PROJECTS},
r AS (SELECT form_id, client_schema, state_name, sum(total_submissions)::BIGINT AS t,
             sum(approved_submissions)::BIGINT AS a, sum(rejected_submissions)::BIGINT AS rj FROM ach GROUP BY ALL),
reg AS (
  SELECT p.project_name, lower(regexp_replace(trim(state_name), '\\s+', ' ', 'g')) AS state_key,
         state_name, t AS total_submissions, a AS approved_submissions, rj AS rejected_submissions,
         {_pct('a', 't')} AS approval_rate_pct,
         rank() OVER (PARTITION BY client_schema, r.form_id ORDER BY t DESC)::INTEGER AS rank_by_volume
  FROM r JOIN projects p USING (form_id)),
fr AS (SELECT *, CASE WHEN approval_rate_pct IS NULL THEN 'unknown' WHEN approval_rate_pct >= 90 THEN 'excellent'
                      WHEN approval_rate_pct >= 75 THEN 'good' WHEN approval_rate_pct >= 60 THEN 'watch'
                      ELSE 'needs_review' END AS approval_band FROM reg)"""

FACT_REGIONAL_BANDS = f"""
WITH {_REGIONAL}
SELECT * FROM fr
"""

REGIONAL_MEASURES = f"""
WITH {_REGIONAL}
SELECT project_name, count(DISTINCT state_name) AS states_with_submissions,
       avg(approval_rate_pct::DOUBLE) / 100 AS avg_approval_rate,
       count(*) FILTER (WHERE approval_band IN ('watch', 'needs_review')) AS states_needing_review
FROM fr GROUP BY 1
"""

DIM_ENUMERATOR = f"""
WITH {_PROJECTS},
k AS (
  SELECT 'network_appraisal' AS form_id, coalesce({_nb('deviceid')}, {_nb('username')}, 'Unknown') AS enumerator_key,
         coalesce({_nb('int_name')}, 'Unknown') AS enumerator_name FROM appraisal_responses
  UNION ALL SELECT 'household_census', coalesce({_nb('enumerator_id')}, 'Unknown'),
         coalesce({_nb('interviewer_name')}, 'Unknown') FROM census_responses
  UNION ALL SELECT 'shop_audit', coalesce({_nb('enumeratorid')}, 'Unknown'),
         coalesce({_nb('enumerator_name')}, 'Unknown') FROM retail_responses),
c AS (SELECT form_id, enumerator_key, enumerator_name, count(*) AS submission_count FROM k GROUP BY ALL)
SELECT p.project_name, enumerator_key, enumerator_name, submission_count
FROM c JOIN projects p USING (form_id)
QUALIFY row_number() OVER (PARTITION BY c.form_id, enumerator_key
                           ORDER BY enumerator_name = 'Unknown', submission_count DESC, enumerator_name) = 1
"""

_BOARD = f"""
{_SCORES},
board AS (
  SELECT enumerator_id, form_id, client_schema, total_submissions, total_flags, critical_flags, high_flags,
         medium_flags, quality_score,
         rank() OVER (PARTITION BY form_id, client_schema ORDER BY quality_score DESC NULLS LAST) AS rank_in_form,
         {_pct('total_flags', 'total_submissions', scale=4, factor=1, typ='DECIMAL(12,4)')} AS flag_rate
  FROM scored)"""

TOP_ENUMERATORS = f"""
WITH {_BOARD}
SELECT row_number() OVER (ORDER BY quality_score DESC NULLS LAST, total_submissions DESC, form_id, enumerator_id)::INTEGER
         AS position, form_id, enumerator_id, total_submissions, total_flags, flag_rate, quality_score, rank_in_form
FROM board
ORDER BY position LIMIT 25
"""

REVIEW_QUEUE = f"""
WITH {_BOARD}
SELECT row_number() OVER (ORDER BY critical_flags DESC, high_flags DESC, flag_rate DESC NULLS LAST, form_id,
                          enumerator_id)::INTEGER AS position,
       form_id, enumerator_id, total_submissions, total_flags, critical_flags, high_flags, flag_rate, quality_score,
       rank_in_form
FROM board WHERE total_flags > 0
ORDER BY position LIMIT 50
"""

FIELD_TEAM_SUMMARY = f"""
WITH {_BOARD}
SELECT form_id, count(DISTINCT enumerator_id) AS enumerators, sum(total_submissions)::BIGINT AS total_submissions,
       sum(total_flags)::BIGINT AS total_flags, round(avg(quality_score), 2)::DECIMAL(10,2) AS avg_quality_score,
       round(avg(flag_rate), 4)::DECIMAL(12,4) AS avg_flag_rate
FROM board GROUP BY ROLLUP (form_id)
"""

_REFERENCE_SQL.update({
    "fact_duplicates_masked": FACT_DUPLICATES_MASKED,
    "duplicate_measures": DUPLICATE_MEASURES,
    "fact_regional_bands": FACT_REGIONAL_BANDS,
    "regional_measures": REGIONAL_MEASURES,
    "dim_enumerator": DIM_ENUMERATOR,
    "top_enumerators": TOP_ENUMERATORS,
    "review_queue": REVIEW_QUEUE,
    "field_team_summary": FIELD_TEAM_SUMMARY,
})


_NEW_FINDINGS = f"""
found AS (
  SELECT submission_uuid, client_schema, form_id, flag_type, severity, NULL::VARCHAR AS field FROM ({DUPLICATE_PHONE_FLAGS})
  UNION ALL SELECT submission_uuid, client_schema, form_id, flag_type, severity, NULL FROM ({SPEEDER_FLAGS})
  UNION ALL SELECT submission_uuid, client_schema, form_id, flag_type, severity, NULL FROM ({OUT_OF_REGION_FLAGS})
  UNION ALL SELECT submission_uuid, client_schema, form_id, flag_type, severity, NULL FROM ({WRONG_LOCATION_FLAGS})
  UNION ALL SELECT submission_uuid, client_schema, form_id, flag_type, severity, NULL
    FROM ({CLUSTERED_ENUMERATOR_FLAGS})
  UNION ALL SELECT submission_uuid, client_schema, form_id, flag_type, severity, field FROM ({OUTLIER_FLAGS})
  UNION ALL SELECT submission_uuid, client_schema, form_id, flag_type, severity, NULL FROM ({REJECTION_FLAGS})),
logged AS (
  SELECT DISTINCT submission_uuid, flag_type,
         CASE WHEN flag_type = 'statistical_outlier' THEN json_extract_string(detail, '$.field') END AS lf
  FROM flag_log),
fresh AS (
  SELECT * FROM found f WHERE NOT EXISTS (
    SELECT 1 FROM logged l WHERE l.submission_uuid = f.submission_uuid AND l.flag_type = f.flag_type
      AND (f.flag_type <> 'statistical_outlier' OR l.lf = f.field)))"""

RUN_FORM_QC = f"""
WITH {_NEW_FINDINGS}
SELECT submission_uuid, client_schema, form_id, flag_type, severity, field FROM fresh
"""

APPEND_NEW_FLAGS = f"""
WITH {_NEW_FINDINGS},
a AS (SELECT form_id, flag_type, count(*) AS n FROM flag_log GROUP BY ALL),
b AS (SELECT form_id, flag_type, count(*) AS n FROM fresh GROUP BY ALL)
SELECT coalesce(a.form_id, b.form_id) AS form_id, coalesce(a.flag_type, b.flag_type) AS flag_type,
       coalesce(a.n, 0) AS existing, coalesce(b.n, 0) AS appended, coalesce(a.n, 0) + coalesce(b.n, 0) AS total
FROM a FULL JOIN b ON a.form_id = b.form_id AND a.flag_type = b.flag_type
"""

_REFERENCE_SQL.update({"run_form_qc": RUN_FORM_QC, "append_new_flags": APPEND_NEW_FLAGS})


READ_EXPORT_PAYLOADS = """
WITH b AS (SELECT request_id, decode(body) AS t FROM payload_requests),
k AS (SELECT request_id, t, json_valid(t) AS ok, CASE WHEN json_valid(t) THEN json_type(t::JSON) END AS ty FROM b),
arr AS (SELECT request_id, t, unnest(range(json_array_length(t::JSON)::BIGINT)) AS i FROM k WHERE ty = 'ARRAY'),
el AS (SELECT request_id, i, json_extract(t::JSON, '$[' || i || ']') AS e FROM arr)
SELECT request_id, i::INTEGER AS item_index,
       CASE WHEN json_type(e) = 'OBJECT' AND json_exists(e, '$.KEY') THEN
         CASE json_type(e, '$.KEY') WHEN 'VARCHAR' THEN json_extract_string(e, '$.KEY') WHEN 'NULL' THEN NULL
              ELSE json_extract(e, '$.KEY')::VARCHAR END END AS key,
       (CASE WHEN json_type(e) = 'OBJECT' THEN len(json_keys(e)) END)::INTEGER AS field_count,
       NULL::VARCHAR AS error
FROM el
UNION ALL
SELECT request_id, NULL, NULL, NULL, CASE WHEN ok THEN 'not_array' ELSE 'invalid_json' END
FROM k WHERE ty IS DISTINCT FROM 'ARRAY'
"""

_REFERENCE_SQL["read_export_payloads"] = READ_EXPORT_PAYLOADS


# Dashboard names of every registered form.
_ALL_PROJECTS = """
projects_all(form_id, project_name) AS (VALUES ('network_appraisal', 'Network Appraisal'),
    ('household_census', 'Household Census'), ('shop_audit', 'Shop Audit'),
    ('festival_intercept', 'Festival Intercept'), ('site_inspection', 'Site Inspection'))"""

_RISK = f"""
{_ALL_PROJECTS},
ov AS (SELECT * FROM ({EXECUTIVE_OVERVIEW})),
dp AS (
  SELECT p.project_name, ov.*,
         CASE WHEN last_run_status = 'failed' AND total_submissions > 0 THEN 'loaded_last_sync_failed'
              WHEN last_run_status = 'failed' THEN 'failed' WHEN last_successful_sync IS NULL THEN 'not_synced'
              WHEN is_sla_breached THEN 'stale' WHEN last_run_status IN ('success', 'success_no_data') THEN 'healthy'
              ELSE 'attention' END AS sync_status
  FROM ov LEFT JOIN projects_all p USING (form_id)),
qa AS (SELECT * FROM ({QUOTA_ATTAINMENT})),
fq AS (SELECT p.project_name, qa.* FROM qa LEFT JOIN projects_all p USING (form_id)),
fd AS (SELECT * FROM ({FACT_DUPLICATES_MASKED})),
sc AS (SELECT * FROM ({ENUMERATOR_LEADERBOARD})),
fe AS (SELECT p.project_name,
              CASE WHEN quality_score IS NULL THEN 'unscored' WHEN quality_score >= 90 THEN 'excellent'
                   WHEN quality_score >= 75 THEN 'good' WHEN quality_score >= 60 THEN 'watch'
                   ELSE 'needs_review' END AS quality_band
       FROM sc LEFT JOIN projects_all p USING (form_id)),
frb AS (SELECT * FROM ({FACT_REGIONAL_BANDS})),
sh AS (SELECT p.project_name, s.is_sla_breached FROM ({SYNC_HEALTH}) s
       LEFT JOIN projects_all p ON p.form_id = s.pipeline_name),
roll AS (
  SELECT dp.project_name, dp.sync_status, dp.critical_qc_flags, dp.high_qc_flags,
         (SELECT count(*) FROM fq WHERE fq.project_name = dp.project_name AND has_quota
                 AND achieved_submissions < quota_target) AS states_behind_quota,
         coalesce((SELECT sum(duplicate_count) FROM fd WHERE fd.project_name = dp.project_name), 0)::BIGINT
           AS duplicate_count,
         (SELECT count(DISTINCT respondent_reference) FROM fd WHERE fd.project_name = dp.project_name)
           AS duplicated_respondents,
         (SELECT count(*) FROM fe WHERE fe.project_name = dp.project_name
                 AND quality_band IN ('watch', 'needs_review')) AS enumerators_needing_review,
         (SELECT count(*) FROM frb WHERE frb.project_name = dp.project_name
                 AND approval_band IN ('watch', 'needs_review')) AS states_needing_review,
         coalesce((SELECT bool_or(is_sla_breached) FROM sh WHERE sh.project_name = dp.project_name), FALSE)
           AS is_sla_breached
  FROM dp),
risk AS (
  SELECT *, least(100,
           CASE WHEN is_sla_breached THEN 25 ELSE 0 END
         + CASE WHEN sync_status IN ('failed', 'loaded_last_sync_failed') THEN 20 WHEN sync_status = 'stale' THEN 10
                ELSE 0 END
         + CASE WHEN critical_qc_flags > 0 THEN 20 WHEN high_qc_flags > 0 THEN 10 ELSE 0 END
         + CASE WHEN states_behind_quota > 0 THEN 15 ELSE 0 END
         + CASE WHEN duplicate_count > 0 THEN 10 ELSE 0 END
         + CASE WHEN enumerators_needing_review > 0 THEN 10 ELSE 0 END)::INTEGER AS operational_risk_score
  FROM roll),
banded AS (SELECT *, CASE WHEN operational_risk_score >= 70 THEN 'critical' WHEN operational_risk_score >= 40 THEN 'high'
                          WHEN operational_risk_score > 0 THEN 'watch' ELSE 'healthy' END AS operational_risk_band
           FROM risk)"""

PROJECT_RISK_SUMMARY = f"""
WITH {_RISK}
SELECT project_name, states_behind_quota, duplicate_count, duplicated_respondents, enumerators_needing_review,
       states_needing_review, is_sla_breached, operational_risk_score, operational_risk_band
FROM banded
"""

RISK_MEASURES = f"""
WITH {_RISK}
SELECT max(operational_risk_score) AS max_risk_score,
       count(*) FILTER (WHERE operational_risk_band IN ('critical', 'high')) AS high_risk_projects,
       count(*) FILTER (WHERE operational_risk_band <> 'healthy') AS projects_needing_attention,
       CASE WHEN max(operational_risk_score) >= 70 THEN 'Critical' WHEN max(operational_risk_score) >= 40 THEN 'High'
            WHEN max(operational_risk_score) > 0 THEN 'Watch' ELSE 'Healthy' END AS risk_label
FROM banded
"""

KPI_SNAPSHOT = f"""
WITH {_RISK}
SELECT TIMESTAMPTZ '2026-06-29 00:00:00+00' AS snapshot_at,
       (SELECT coalesce(sum(quota_target), 0) FROM fq)::INTEGER AS total_quota,
       (SELECT coalesce(sum(achieved_submissions), 0) FROM fq)::INTEGER AS achieved_submissions,
       (SELECT coalesce(sum(approved_submissions), 0) FROM fq)::INTEGER AS approved_submissions,
       (SELECT coalesce(sum(rejected_submissions), 0) FROM fq)::INTEGER AS rejected_submissions,
       (SELECT coalesce(sum(pending_or_unknown_submissions), 0) FROM fq)::INTEGER AS pending_or_unknown_submissions,
       (SELECT {_pct('coalesce(sum(achieved_submissions), 0)', 'coalesce(sum(quota_target), 0)')} FROM fq)
         AS achievement_rate_pct,
       (SELECT coalesce(sum(remaining_to_quota), 0) FROM fq)::INTEGER AS remaining_to_quota,
       (SELECT count(*) FROM fq WHERE has_quota AND achieved_submissions < quota_target)::INTEGER AS states_behind_quota,
       (SELECT count(*) FROM dp)::INTEGER AS active_projects,
       (SELECT count(*) FROM dp WHERE total_submissions > 0)::INTEGER AS loaded_projects,
       (SELECT coalesce(sum(total_qc_flags), 0) FROM dp)::INTEGER AS total_qc_flags,
       (SELECT coalesce(sum(critical_qc_flags), 0) FROM dp)::INTEGER AS critical_qc_flags,
       (SELECT coalesce(sum(high_qc_flags), 0) FROM dp)::INTEGER AS high_qc_flags,
       (SELECT coalesce(sum(duplicate_count), 0) FROM banded)::INTEGER AS duplicate_count,
       (SELECT coalesce(sum(enumerators_needing_review), 0) FROM banded)::INTEGER AS enumerators_needing_review,
       (SELECT coalesce(sum(states_needing_review), 0) FROM banded)::INTEGER AS states_needing_review,
       (SELECT coalesce(max(operational_risk_score), 0) FROM banded)::INTEGER AS max_project_risk_score,
       (SELECT count(*) FROM banded WHERE operational_risk_band IN ('critical', 'high'))::INTEGER AS high_risk_projects
"""

_REFERENCE_SQL.update({
    "project_risk_summary": PROJECT_RISK_SUMMARY,
    "risk_measures": RISK_MEASURES,
    "kpi_snapshot": KPI_SNAPSHOT,
})


QUOTA_GAP_RANK = f"""
WITH {_RISK},
g AS (SELECT project_name, state_name, coalesce(sum(remaining_to_quota), 0)::BIGINT AS gap FROM fq GROUP BY ALL)
SELECT project_name, state_name, gap, dense_rank() OVER (PARTITION BY project_name ORDER BY gap DESC)::INTEGER AS gap_rank
FROM g
"""

QUOTA_MEASURES = f"""
WITH {_RISK},
g AS (SELECT project_name, coalesce(sum(quota_target), 0)::BIGINT AS total_quota,
             coalesce(sum(achieved_submissions), 0)::BIGINT AS achieved,
             coalesce(sum(approved_submissions), 0)::BIGINT AS approved,
             coalesce(sum(rejected_submissions), 0)::BIGINT AS rejected,
             coalesce(sum(pending_or_unknown_submissions), 0)::BIGINT AS pending_or_unknown,
             coalesce(sum(remaining_to_quota), 0)::BIGINT AS remaining_to_quota,
             count(*) FILTER (WHERE has_quota AND achieved_submissions < quota_target) AS states_behind,
             count(DISTINCT quota_status) AS n_status, min(quota_status) AS one_status
      FROM fq GROUP BY 1)
SELECT project_name, total_quota, achieved, approved, rejected, pending_or_unknown, remaining_to_quota,
       CASE WHEN total_quota <> 0 THEN achieved / total_quota END AS achievement_rate,
       CASE WHEN achieved <> 0 THEN approved / achieved END AS approval_rate, states_behind,
       CASE WHEN n_status = 1 THEN CASE one_status WHEN 'behind' THEN 1 WHEN 'not_started' THEN 2
            WHEN 'on_track' THEN 3 WHEN 'met' THEN 4 WHEN 'no_quota' THEN 5 ELSE 9 END ELSE 9 END AS quota_status_sort,
       coalesce(printf('%.1f%%', {_pct('achieved', 'total_quota', scale=1, typ='DECIMAL(20,1)')}), '')
         || ' of quota achieved' AS completion_label
FROM g
"""

PORTFOLIO_KPIS = f"""
WITH {_RISK}
SELECT (SELECT coalesce(sum(total_submissions), 0) FROM ov)::BIGINT AS total_submissions,
       (SELECT count(*) FROM ov WHERE total_submissions > 0) AS projects_with_data,
       (SELECT count(*) FROM ov WHERE executive_status NOT IN ('healthy', 'healthy_empty')) AS projects_needing_attention,
       (SELECT coalesce(sum(total_qc_flags), 0) FROM ov)::BIGINT AS total_qc_flags,
       (SELECT coalesce(sum(quota_target), 0) FROM qa WHERE has_quota)::BIGINT AS total_quota,
       (SELECT coalesce(sum(achieved_submissions), 0) FROM qa)::BIGINT AS quota_achieved,
       (SELECT {_pct('sum(achieved_submissions)', 'sum(quota_target)')} FROM qa WHERE has_quota) AS achievement_rate_pct,
       (SELECT count(*) FROM qa WHERE has_quota AND achieved_submissions < quota_target) AS states_behind_quota
"""

PROJECT_KPIS = f"""
WITH {_RISK},
d AS (SELECT form_id, sum(duplicate_count) AS n FROM ({DUPLICATE_RESPONDENTS}) GROUP BY 1),
q AS (SELECT form_id, sum(quota_target) AS quota, sum(achieved_submissions) AS ach, sum(remaining_to_quota) AS rem,
             count(*) FILTER (WHERE achieved_submissions < quota_target) AS behind
      FROM qa WHERE has_quota GROUP BY 1)
SELECT ov.form_id, ov.total_submissions, ov.executive_status, ov.total_qc_flags,
       coalesce(d.n, 0)::BIGINT AS duplicate_respondents, coalesce(q.quota, 0)::BIGINT AS quota_target,
       {_pct('q.ach', 'q.quota')} AS achievement_rate_pct, coalesce(q.rem, 0)::BIGINT AS remaining_to_quota,
       coalesce(q.behind, 0) AS states_behind_quota, ov.is_sla_breached
FROM ov LEFT JOIN d USING (form_id) LEFT JOIN q USING (form_id)
"""

_REFERENCE_SQL.update({
    "quota_gap_rank": QUOTA_GAP_RANK,
    "quota_measures": QUOTA_MEASURES,
    "portfolio_kpis": PORTFOLIO_KPIS,
    "project_kpis": PROJECT_KPIS,
})


DIM_PROJECT = f"""
WITH {_RISK}
SELECT project_name, total_submissions, CASE WHEN total_submissions > 0 THEN 'loaded' ELSE 'empty' END AS data_status,
       sync_status,
       CASE WHEN total_submissions > 0 AND last_run_status = 'failed' THEN 'loaded - sync needs attention'
            WHEN total_submissions > 0 AND is_sla_breached THEN 'loaded - stale sync'
            WHEN total_submissions > 0 THEN 'loaded - healthy'
            WHEN last_run_status = 'failed' THEN 'no data - sync failed'
            WHEN last_successful_sync IS NULL THEN 'no data - not synced' ELSE 'no data' END AS dashboard_status,
       last_run_status, is_sla_breached, total_qc_flags, critical_qc_flags, high_qc_flags,
       flagged_submission_rate_pct, schema_version_count
FROM dp
"""

FACT_SYNC_STATUS = f"""
WITH {_ALL_PROJECTS}
SELECT p.project_name, s.last_run_status, s.last_successful_sync, s.last_attempted_at, s.minutes_since_last_success,
       s.max_lag_minutes, s.is_sla_breached,
       CASE WHEN s.last_run_status = 'failed' THEN 'failed' WHEN s.is_sla_breached THEN 'stale'
            WHEN s.last_run_status IN ('success', 'success_no_data') THEN 'healthy'
            WHEN s.last_successful_sync IS NULL THEN 'not_synced' ELSE 'attention' END AS sync_status
FROM ({SYNC_HEALTH}) s LEFT JOIN projects_all p ON p.form_id = s.pipeline_name
"""

PROJECT_MEASURES = f"""
WITH {_RISK}
SELECT count(*) FILTER (WHERE total_submissions > 0) AS loaded_projects, count(*) AS active_projects,
       coalesce(sum(total_qc_flags), 0)::BIGINT AS total_qc_flags,
       coalesce(sum(critical_qc_flags), 0)::BIGINT AS critical_qc_flags,
       coalesce(sum(high_qc_flags), 0)::BIGINT AS high_qc_flags,
       avg(flagged_submission_rate_pct::DOUBLE) AS flagged_rate_pct
FROM dp
"""

SYNC_MEASURES = f"""
WITH f AS (SELECT * FROM ({FACT_SYNC_STATUS}))
SELECT count(*) FILTER (WHERE is_sla_breached) AS breaches, count(*) FILTER (WHERE sync_status = 'failed') AS failures,
       avg(minutes_since_last_success::DOUBLE) AS avg_minutes_since_sync
FROM f
"""

_REFERENCE_SQL.update({
    "dim_project": DIM_PROJECT,
    "fact_sync_status": FACT_SYNC_STATUS,
    "project_measures": PROJECT_MEASURES,
    "sync_measures": SYNC_MEASURES,
})


FACT_ENUMERATOR_SCORECARD = f"""
WITH {_ALL_PROJECTS},
sc AS (SELECT * FROM ({ENUMERATOR_LEADERBOARD})),
de AS (SELECT * FROM ({DIM_ENUMERATOR}))
SELECT p.project_name, sc.enumerator_id,
       CASE WHEN de.enumerator_name IS NULL OR de.enumerator_name = 'Unknown' THEN 'Unknown Enumerator'
            ELSE de.enumerator_name END AS enumerator_name,
       total_submissions, total_flags, critical_flags, high_flags, medium_flags, quality_score, rank_in_form, flag_rate,
       CASE WHEN quality_score IS NULL THEN 'unscored' WHEN quality_score >= 90 THEN 'excellent'
            WHEN quality_score >= 75 THEN 'good' WHEN quality_score >= 60 THEN 'watch' ELSE 'needs_review' END
         AS quality_band
FROM sc LEFT JOIN projects_all p USING (form_id)
LEFT JOIN de ON de.project_name = p.project_name AND de.enumerator_key = sc.enumerator_id
"""

ENUMERATOR_MEASURES = f"""
WITH f AS (SELECT * FROM ({FACT_ENUMERATOR_SCORECARD}))
SELECT project_name, count(DISTINCT enumerator_name) AS enumerator_count, avg(quality_score::DOUBLE) AS avg_quality_score,
       count(*) FILTER (WHERE quality_band IN ('watch', 'needs_review')) AS needing_review,
       avg(flag_rate::DOUBLE) AS avg_flag_rate
FROM f GROUP BY 1
"""

FACT_PROJECT_DAILY = f"""
WITH {_ALL_PROJECTS}
SELECT p.project_name, d.submission_date, d.total_submissions, d.approved_submissions, d.rejected_submissions,
       d.pending_or_unknown_submissions
FROM ({PROJECT_DAILY_COUNTS}) d LEFT JOIN projects_all p USING (form_id)
"""

DAILY_MEASURES = f"""
SELECT project_name, submission_date, sum(total_submissions)::BIGINT AS daily_submissions,
       sum(approved_submissions)::BIGINT AS daily_approved, sum(rejected_submissions)::BIGINT AS daily_rejected
FROM ({FACT_PROJECT_DAILY}) GROUP BY ALL
"""

FACT_QC_SUMMARY = f"""
WITH {_ALL_PROJECTS}
SELECT p.project_name, f.flag_date, f.flag_type, f.severity, f.flag_count, f.affected_submissions, f.rolling_7d_count
FROM ({FLAG_SUMMARY_ROLLING}) f LEFT JOIN projects_all p USING (form_id)
"""

FACT_STATE_QUOTA = f"""
WITH {_ALL_PROJECTS}
SELECT p.project_name, lower(regexp_replace(trim(q.state_name), '\\s+', ' ', 'g')) AS state_key, q.state_name,
       q.wave_name, q.quota_target, q.achieved_submissions, q.approved_submissions, q.rejected_submissions,
       q.pending_or_unknown_submissions, q.achievement_rate_pct, q.remaining_to_quota, q.quota_status, q.has_quota,
       q.latest_submission_date, q.quota_notes
FROM ({QUOTA_ATTAINMENT}) q LEFT JOIN projects_all p USING (form_id)
"""

_REFERENCE_SQL.update({
    "fact_enumerator_scorecard": FACT_ENUMERATOR_SCORECARD,
    "enumerator_measures": ENUMERATOR_MEASURES,
    "fact_project_daily": FACT_PROJECT_DAILY,
    "daily_measures": DAILY_MEASURES,
    "fact_qc_summary": FACT_QC_SUMMARY,
    "fact_state_quota": FACT_STATE_QUOTA,
})


DIM_STATE = f"""
WITH names AS (
  SELECT state_name AS s FROM ({QUOTA_ATTAINMENT}) WHERE state_name IS NOT NULL
  UNION SELECT region_name FROM ({REGIONAL_PERFORMANCE}) WHERE region_name IS NOT NULL),
t AS (SELECT regexp_replace(trim(s), '\\s+', ' ', 'g') AS t FROM names),
l AS (SELECT lower(t) AS state_key,
             array_to_string(list_transform(regexp_extract_all(lower(t), '[\\pL\\pN]+|[^\\pL\\pN]+'),
                                            lambda x: upper(x[1]) || x[2:]), '') AS label FROM t)
SELECT state_key, min(label) AS state_name,
       state_key NOT IN ('unknown', 'no quota loaded', 'no quota or submissions yet') AS is_real_state
FROM l GROUP BY state_key
"""

_REFERENCE_SQL["dim_state"] = DIM_STATE


CONSTRAINT_SPLIT = """
WITH q AS (SELECT *, concat_ws('|', coalesce(form_id, ''), coalesce(client_schema, ''), coalesce(state_name, ''),
                               coalesce(wave_name, '')) AS k,
                  count(*) OVER (PARTITION BY form_id, client_schema, state_name, wave_name) AS n FROM state_quotas),
s AS (SELECT *, concat_ws('|', coalesce(respondent_id, ''), coalesce(form_id, ''), coalesce(client_schema, '')) AS k,
             count(*) OVER (PARTITION BY respondent_id, form_id, client_schema) AS n FROM sample_frame),
b AS (SELECT *, coalesce(region, '') AS k, count(*) OVER (PARTITION BY region) AS n FROM gps_boxes)
SELECT 'state_quotas' AS table_name, k AS row_key, r AS rule FROM q, LATERAL (
  SELECT unnest([
    CASE WHEN form_id IS NULL THEN 'not_null:form_id' END, CASE WHEN client_schema IS NULL THEN 'not_null:client_schema' END,
    CASE WHEN state_name IS NULL THEN 'not_null:state_name' END, CASE WHEN wave_name IS NULL THEN 'not_null:wave_name' END,
    CASE WHEN quota_target IS NULL THEN 'not_null:quota_target' END, CASE WHEN active IS NULL THEN 'not_null:active' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END, CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN quota_target < 0 THEN 'check:quota_target>=0' END, CASE WHEN n > 1 THEN 'unique_key' END]) AS r)
WHERE r IS NOT NULL
UNION ALL
SELECT 'flag_log', coalesce(flag_id::VARCHAR, ''), r FROM flag_log, LATERAL (
  SELECT unnest([
    CASE WHEN flag_id IS NULL THEN 'not_null:flag_id' END, CASE WHEN submission_uuid IS NULL THEN 'not_null:submission_uuid' END,
    CASE WHEN client_schema IS NULL THEN 'not_null:client_schema' END, CASE WHEN form_id IS NULL THEN 'not_null:form_id' END,
    CASE WHEN flag_type IS NULL THEN 'not_null:flag_type' END, CASE WHEN severity IS NULL THEN 'not_null:severity' END,
    CASE WHEN detail IS NULL THEN 'not_null:detail' END,
    CASE WHEN severity IS NOT NULL AND severity NOT IN ('critical', 'high', 'medium', 'low') THEN 'accepted:severity' END]) AS r)
WHERE r IS NOT NULL
UNION ALL
SELECT 'sample_frame', k, r FROM s, LATERAL (
  SELECT unnest([
    CASE WHEN respondent_id IS NULL THEN 'not_null:respondent_id' END, CASE WHEN form_id IS NULL THEN 'not_null:form_id' END,
    CASE WHEN client_schema IS NULL THEN 'not_null:client_schema' END,
    CASE WHEN expected_lat IS NULL THEN 'not_null:expected_lat' END, CASE WHEN expected_lon IS NULL THEN 'not_null:expected_lon' END,
    CASE WHEN tolerance_metres IS NULL THEN 'not_null:tolerance_metres' END, CASE WHEN n > 1 THEN 'unique_key' END]) AS r)
WHERE r IS NOT NULL
UNION ALL
SELECT 'gps_boxes', k, r FROM b, LATERAL (
  SELECT unnest([
    CASE WHEN region IS NULL THEN 'not_null:region' END, CASE WHEN NOT (min_lat <= max_lat) THEN 'check:min_lat<=max_lat' END,
    CASE WHEN NOT (min_lon <= max_lon) THEN 'check:min_lon<=max_lon' END, CASE WHEN n > 1 THEN 'unique_key' END]) AS r)
WHERE r IS NOT NULL
"""

_REFERENCE_SQL["constraint_split"] = CONSTRAINT_SPLIT
