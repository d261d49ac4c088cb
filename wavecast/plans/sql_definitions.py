"""Independent SQL statements of what several jobs return, for checking the Spark jobs.

Each constant is plain SQL (DuckDB dialect) over the tables registered as views
under their own names (``wave_responses``, ``regional_responses``,
``score_archive``, ``country_codebook``, ...), written from the job's definition
rather than from its Spark code.  The parameters are the jobs' defaults: wave 96
(December 2022) for wave jobs, folder 2023-01 for QA jobs, wave 91 for archive
history and wave 90 for archive rolling.  Column lists are generated from the
questionnaire layout.
"""

from __future__ import annotations

from wavecast.spec import (
    AUDIENCE_FLAG_STEMS,
    BATTERIES,
    OPTIONAL_ITEMS,
    TOUCHPOINT_ITEMS,
    battery_items,
    rolled_score_columns,
    score_columns,
    slot2_prefix,
)

NUM = r"'[+-]?[0-9]+(\.[0-9]+)?'"
ITEMS = [i for p in BATTERIES for i in battery_items(p)]
SLOT2_ITEMS = {i: slot2_prefix(i.split("_")[0]) + "_" + i.split("_")[1] for i in ITEMS}


def _num(x: str) -> str:
    """Text read as a number when it is a plain decimal number."""
    return f"CASE WHEN regexp_full_match(trim({x}), {NUM}) THEN CAST(trim({x}) AS DOUBLE) END"


def _item(x: str) -> str:
    return f"CASE WHEN ({_num(x)}) <> 99 THEN ({_num(x)}) END"


def _int(x: str) -> str:
    return f"CAST(trunc({_num(x)}) AS INTEGER)"


def _mean(cols: list[str]) -> str:
    s = " + ".join(f"coalesce({c}, 0)" for c in cols)
    n = " + ".join(f"CASE WHEN {c} IS NULL THEN 0 ELSE 1 END" for c in cols)
    return f"CASE WHEN ({n}) > 0 THEN ({s}) / ({n}) END"


_FLAGS1 = [f"stakeholder_{s}1" for s in AUDIENCE_FLAG_STEMS]
_TP = ["q600a"] + [f"q600_{n}" for n in TOUCHPOINT_ITEMS]


def _main_slot(slot: int) -> str:
    if slot == 1:
        cols = ["company1 AS rating_text", "globalcompany1 AS company"]
        cols += [f"q305_{n}" for n in range(1, 5)]
        cols += [f"{_item(i)} AS {i}" for i in ITEMS]
        cols += [f"CAST({o} AS DOUBLE) AS {o}" for o in OPTIONAL_ITEMS]
        cols += _TP + _FLAGS1 + ["stakeholder_sum1", "new_industry1", "industry_index1"]
    else:
        cols = ["company2 AS rating_text", "globalcompany2 AS company"]
        cols += [f"q306_{n} AS q305_{n}" for n in range(1, 5)]
        cols += [f"{_item(SLOT2_ITEMS[i])} AS {i}" for i in ITEMS]
        cols += [f"CAST(NULL AS DOUBLE) AS {o}" for o in OPTIONAL_ITEMS]
        cols += ["q601a AS q600a"] + [f"q601_{n} AS q600_{n}" for n in TOUCHPOINT_ITEMS]
        cols += [f"stakeholder_{s}2 AS stakeholder_{s}1" for s in AUDIENCE_FLAG_STEMS]
        cols += ["CAST(NULL AS INTEGER) AS stakeholder_sum1", "new_industry2 AS new_industry1",
                 "industry_index2 AS industry_index1"]
    common = ["'main' AS feed", "resp_token AS response_id", f"{slot} AS ratingorder", "year", "month",
              "(year - 2015) * 12 + month AS crt", "country", "coderesp", "gender", "hsampletype",
              "q_invest", "q_employ", "q_customer", "s105fielded", "respstatus", "age AS age_text"]
    return f"SELECT {', '.join(common + cols)} FROM first_delivery"


def _regional_slot(slot: int) -> str:
    pre, sel, q = ("1", "q320_selected", "q305") if slot == 1 else ("2", "q321_selected", "q306")
    cols = [f"company{pre} AS rating", f"globalcompany{pre} AS company", f"industry{pre} AS new_industry1",
            "0 AS industry_index1"]
    cols += [f"{q}_{n} AS q305_{n}" for n in range(1, 5)]
    cols += [f"CASE WHEN {sel}_{n} <> 99 THEN CAST({sel}_{n} AS DOUBLE) END AS q320_{n}" for n in BATTERIES["q320"]]
    common = ["'regional' AS feed", "file_name || ':' || CAST(record_no AS VARCHAR) AS response_id",
              f"{slot} AS ratingorder", "CAST(regexp_extract(file_name, '(\\d{4})_(\\d{1,2})', 1) AS INTEGER) AS year",
              "month", "country", "coderesp_1 AS coderesp", "gender", "status", "age", "s105fieldeda AS s105fielded"]
    return f"SELECT {', '.join(common + cols)} FROM regional_responses"


FIRST_DELIVERY_CTE = """
first_delivery AS (
    SELECT * EXCLUDE (_rn, _copies), _copies AS copies,
           CASE WHEN month <= delivery_month THEN delivery_year ELSE delivery_year - 1 END AS year
    FROM (
        SELECT *, row_number() OVER (PARTITION BY resp_token ORDER BY delivery_year, delivery_month) AS _rn,
               count(*) OVER (PARTITION BY resp_token) AS _copies
        FROM wave_responses
    ) WHERE _rn = 1
)"""

_PULSE_FILL = ", ".join(f"coalesce(q305_{n}, 99) AS q305_{n}" for n in range(1, 5))
_PULSE_MISSING = " + ".join(f"CASE WHEN coalesce(q305_{n}, 99) = 99 THEN 1 ELSE 0 END" for n in range(1, 5))

MAIN_ROWS_CTE = FIRST_DELIVERY_CTE + f""",
main_stacked AS ({_main_slot(1)} UNION ALL {_main_slot(2)}),
main_rows AS (
    SELECT * EXCLUDE (rating_text, respstatus, age_text),
           {_int('rating_text')} AS rating,
           CASE {_int('respstatus')} WHEN 2 THEN 5 WHEN 3 THEN 2 ELSE {_int('respstatus')} END AS status,
           {_int('age_text')} AS age
    FROM main_stacked
)"""

CLEAN_ROWS_CTE = "WITH " + MAIN_ROWS_CTE + f""",
regional_rows AS ({_regional_slot(1)} UNION ALL {_regional_slot(2)}),
typed AS (
    SELECT response_id, ratingorder, feed, year, month, (year - 2015) * 12 + month AS crt, country, coderesp,
           rating, company, gender, status, age, s105fielded, {", ".join(f"q305_{n}" for n in range(1, 5))},
           {", ".join(ITEMS)}, {", ".join(_TP)}, new_industry1
    FROM main_rows
    UNION ALL BY NAME
    SELECT response_id, ratingorder, feed, year, month, (year - 2015) * 12 + month AS crt, country, coderesp,
           rating, company, gender, status, age, s105fielded, {", ".join(f"q305_{n}" for n in range(1, 5))},
           {", ".join(f"q320_{n}" for n in BATTERIES["q320"])}, new_industry1
    FROM regional_rows
),
matched AS (
    SELECT *, list_filter(s105fielded, lambda e: e.rating = rating) AS _m
    FROM typed
    WHERE rating IS NOT NULL AND country IS NOT NULL AND coderesp IS NOT NULL AND company IS NOT NULL
),
clean AS (
    SELECT * EXCLUDE (_m, q305_1, q305_2, q305_3, q305_4), _m[1].answer AS familiarity, {_PULSE_FILL},
           {_PULSE_MISSING} AS pulse_missing
    FROM matched
    WHERE len(_m) > 0 AND _m[1].answer > 3 AND status = 2 AND age BETWEEN 1 AND 5 AND ({_PULSE_MISSING}) < 2
)
"""

RECODE_STATUS_SQL = f"""
SELECT resp_token, delivery_year, delivery_month,
       CASE {_int('respstatus')} WHEN 2 THEN 5 WHEN 3 THEN 2 ELSE {_int('respstatus')} END AS status
FROM wave_responses
"""

RESPONDENT_CODE_REGIONAL_SQL = """
SELECT file_name, record_no,
       CAST(coalesce(CAST(country AS VARCHAR), '99') || CAST(record_no AS VARCHAR) AS BIGINT) AS coderesp_generated
FROM regional_responses
"""

INGEST_WAVE_DELIVERIES_SQL = "WITH " + FIRST_DELIVERY_CTE + """
SELECT resp_token, year, month, (year - 2015) * 12 + month AS crt, delivery_year, delivery_month,
       CAST(copies AS INTEGER) AS copies
FROM first_delivery
"""

REQUIRE_KEYS_SQL = "WITH " + MAIN_ROWS_CTE + """
SELECT response_id AS resp_token, ratingorder FROM main_rows
WHERE rating IS NOT NULL AND country IS NOT NULL AND coderesp IS NOT NULL AND company IS NOT NULL
"""

RATED_FAMILIARITY_SQL = "WITH " + MAIN_ROWS_CTE + """
SELECT response_id AS resp_token, ratingorder, rating,
       list_filter(s105fielded, lambda e: e.rating = rating)[1].answer AS familiarity
FROM main_rows
WHERE rating IS NOT NULL AND len(list_filter(s105fielded, lambda e: e.rating = rating)) > 0
"""

FILTER_FAMILIAR_SQL = "WITH " + MAIN_ROWS_CTE + """
SELECT resp_token, ratingorder, familiarity FROM (
    SELECT response_id AS resp_token, ratingorder,
           list_filter(s105fielded, lambda e: e.rating = rating)[1].answer AS familiarity
    FROM main_rows WHERE rating IS NOT NULL
) WHERE familiarity > 3
"""

FILTER_ELIGIBLE_SQL = "WITH " + MAIN_ROWS_CTE + """
SELECT response_id AS resp_token, ratingorder, age FROM main_rows WHERE status = 2 AND age BETWEEN 1 AND 5
"""

FILTER_PULSE_COMPLETE_SQL = "WITH " + MAIN_ROWS_CTE + f"""
SELECT response_id AS resp_token, ratingorder, {_PULSE_MISSING} AS pulse_missing, {_PULSE_FILL}
FROM main_rows WHERE ({_PULSE_MISSING}) < 2
"""

_PULSE_MEAN = _mean([f"CASE WHEN q305_{n} <> 99 THEN q305_{n} END" for n in range(1, 5)])


def _score(x: str) -> str:
    return f"((({x} - 1) / 6 * 100 - cb.cm_reb) / cb.csd_reb) * 24.1109 + 69.3488470"


STANDARDISE_SCORES_SQL = CLEAN_ROWS_CTE + f"""
SELECT c.response_id, c.ratingorder, {_score(_PULSE_MEAN.replace('q305_', 'c.q305_'))} AS pulse_g_reb,
       {", ".join(f"{_score('c.' + i)} AS {i}r_g_reb" for i in ITEMS)}
FROM clean c JOIN country_codebook cb ON cb.year = c.year AND cb.country = c.country
"""

UNCOVERED_COUNTRIES_SQL = CLEAN_ROWS_CTE + """
SELECT c.year, c.country, count(*) AS rating_rows FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM country_codebook cb WHERE cb.year = c.year AND cb.country = c.country)
GROUP BY c.year, c.country
"""

CHECK_JOIN_CARDINALITY_SQL = CLEAN_ROWS_CTE + """
SELECT cb.year, cb.country, cb.n AS codebook_rows, r.n AS rating_rows
FROM (SELECT year, country, count(*) AS n FROM country_codebook GROUP BY ALL HAVING count(*) > 1) cb
JOIN (SELECT year, country, count(*) AS n FROM clean GROUP BY ALL) r USING (year, country)
"""

EMPTY_CELLS_SQL = CLEAN_ROWS_CTE + """
SELECT g.crt, g.country, a.age, s.gender
FROM (SELECT DISTINCT crt, country FROM clean) g, range(1, 6) a(age), range(1, 3) s(gender)
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.crt = g.crt AND c.country = g.country
                  AND c.age = a.age AND c.gender = s.gender)
"""

SAMPLE_COUNTS_SQL = CLEAN_ROWS_CTE + """
SELECT 'company' AS level, crt, country, company, CAST(NULL AS INTEGER) AS answer, count(*) AS n
FROM clean GROUP BY crt, country, company
UNION ALL
SELECT 'answer', crt, country, company, CAST(q320_1 AS INTEGER), count(*)
FROM clean WHERE q320_1 IS NOT NULL GROUP BY crt, country, company, CAST(q320_1 AS INTEGER)
"""

WAVE_CALENDAR_SQL = CLEAN_ROWS_CTE + """
SELECT DISTINCT year, month, (year - 2015) * 12 + month AS crt,
       CASE WHEN month = 1 THEN year - 1 ELSE year END AS prev_year,
       CASE WHEN month = 1 THEN 12 ELSE month - 1 END AS prev_month,
       (year - 2015) * 12 + month - 1 AS prev_crt
FROM clean
"""

RESPONDENT_RANK_SQL = CLEAN_ROWS_CTE + """
SELECT response_id, ratingorder,
       CAST(dense_rank() OVER (PARTITION BY crt, country ORDER BY coderesp) AS INTEGER) AS rcoderes
FROM clean
"""

ASSIGN_GLOBAL_IDS_SQL = CLEAN_ROWS_CTE + """
SELECT response_id, ratingorder,
       CAST(5000000000000 + CAST(crt AS BIGINT) * 10000000000 + CAST(country AS BIGINT) * 1000000000
            + dense_rank() OVER (PARTITION BY crt, country ORDER BY coderesp) * 10000000
            + ratingorder * 1000000
            + (row_number() OVER (PARTITION BY crt ORDER BY country, coderesp, ratingorder, response_id) - 1)
            AS BIGINT) AS global_id
FROM clean
"""

FIRST_RESPONDENT_ROW_SQL = CLEAN_ROWS_CTE + """
SELECT response_id, ratingorder,
       CASE WHEN row_number() OVER (PARTITION BY crt, country, coderesp ORDER BY ratingorder, response_id) = 1
            THEN 1 ELSE 0 END AS unique_respondent
FROM clean
"""

PULSE_BANDS_SQL = CLEAN_ROWS_CTE + f"""
SELECT response_id, ratingorder,
       CASE WHEN p > 80 THEN 5 WHEN p > 70 THEN 4 WHEN p > 60 THEN 3 WHEN p > 40 THEN 2 ELSE 1 END AS pulse_band
FROM (SELECT c.response_id, c.ratingorder, {_score(_PULSE_MEAN.replace('q305_', 'c.q305_'))} AS p
      FROM clean c JOIN country_codebook cb ON cb.year = c.year AND cb.country = c.country)
"""


def _tp(items: list[int]) -> str:
    def item(n: int) -> str:
        if n == 0:
            return "coalesce(q600a, 0)"
        if n == 4:
            return "CASE WHEN q600_35 = 1 THEN 1 ELSE coalesce(q600_4, 0) END"
        return f"coalesce(q600_{n}, 0)"
    return "least(" + " + ".join(item(n) for n in items) + ", 1)"


TOUCHPOINTS_SQL = CLEAN_ROWS_CTE + f"""
SELECT response_id, ratingorder, direct AS tp_direct, earned AS tp_earned, owned AS tp_owned, paid AS tp_paid,
       direct + earned + owned + paid AS tp_grouped_count
FROM (SELECT response_id, ratingorder, {_tp([16, 0])} AS direct, {_tp([10, 14, 21, 22, 33])} AS earned,
             {_tp([4, 6, 18])} AS owned, {_tp([19, 20, 34])} AS paid
      FROM clean WHERE feed = 'main')
"""

GROUP_MEAN_FILL_SQL = CLEAN_ROWS_CTE + f""",
scored AS (
    SELECT c.response_id, c.ratingorder, c.crt, c.rating, {", ".join(f"{_score('c.' + i)} AS {i}" for i in ITEMS)}
    FROM clean c JOIN country_codebook cb ON cb.year = c.year AND cb.country = c.country
)
SELECT response_id, ratingorder,
       {", ".join(f"coalesce({i}, avg({i}) OVER (PARTITION BY crt, rating)) AS {i}r_g_reb_1" for i in ITEMS)}
FROM scored
"""

_FIRST_WAVE_96 = "WITH " + FIRST_DELIVERY_CTE + """,
answers AS (
    SELECT a.rating AS rating, a.answer AS code
    FROM (SELECT unnest(s105fielded) AS a FROM first_delivery WHERE (year - 2015) * 12 + month = 96)
    WHERE a.answer IN (1, 2, 3, 4, 5, 6, 7, 99) AND a.rating IS NOT NULL
)"""

_CODES = (1, 2, 3, 4, 5, 6, 7, 99)

FAMILIARITY_COUNTS_SQL = _FIRST_WAVE_96 + f"""
SELECT rating, {", ".join(f"count(*) FILTER (WHERE code = {k}) AS n_{k}" for k in _CODES)},
       {", ".join(f"CAST(100 AS DOUBLE) * count(*) FILTER (WHERE code = {k}) / count(*) AS perc_{k}" for k in _CODES)}
FROM answers GROUP BY rating
"""

FAMILIARITY_DISTRIBUTION_SQL = _FIRST_WAVE_96 + """,
totals AS (SELECT rating, count(*) AS total FROM answers GROUP BY rating),
codes AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 99]) AS code)
SELECT t.rating AS rating_id, c.code AS familiarity_id,
       (SELECT count(*) FROM answers a WHERE a.rating = t.rating AND a.code = c.code) AS user_count,
       round_even(CAST(100 AS DOUBLE) * (SELECT count(*) FROM answers a WHERE a.rating = t.rating AND a.code = c.code)
                  / t.total * 100, 0) / 100 AS familiarity_percent,
       CASE WHEN c.code BETWEEN 4 AND 7 THEN 'Familiar' ELSE 'Not Familiar' END AS familiarity_label
FROM totals t, codes c
"""

MODAL_MONTH_SQL = """
WITH counts AS (SELECT delivery_year, delivery_month, month, count(*) AS n FROM wave_responses GROUP BY ALL),
modes AS (SELECT delivery_year, delivery_month, arg_min(month, (-n, month)) AS modal_month FROM counts GROUP BY ALL)
SELECT w.resp_token, w.delivery_year, w.delivery_month, w.month, m.modal_month
FROM wave_responses w JOIN modes m USING (delivery_year, delivery_month)
"""

REPAIR_DEFAULT_AUDIENCE_SQL = """
SELECT resp_token, delivery_year, delivery_month, sum1 AS stakeholder_sum1, gp AS stakeholder_gp1,
       CASE WHEN gp = 0 OR hsampletype = 2 THEN 0 ELSE stakeholder_inv1 END AS stakeholder_inv1,
       CASE WHEN gp = 0 OR hsampletype = 2 THEN 0 ELSE stakeholder_emp1 END AS stakeholder_emp1,
       CASE WHEN gp = 0 OR hsampletype = 2 THEN 0 ELSE stakeholder_cust1 END AS stakeholder_cust1
FROM (SELECT *, coalesce(stakeholder_sum1, 1) AS sum1,
             CASE WHEN coalesce(stakeholder_sum1, 1) > 1 AND hsampletype = 2 THEN 0 ELSE stakeholder_gp1 END AS gp
      FROM wave_responses)
"""

_QA_CURRENT = "delivery_year = 2023 AND delivery_month = 1"

_ARCHIVE_SCORES = score_columns(with_optional=True)


def _wmean(x: str) -> str:
    present = f"{x} IS NOT NULL AND weight_final IS NOT NULL"
    return (f"sum(CASE WHEN {present} THEN {x} * weight_final END) / "
            f"nullif(sum(CASE WHEN {present} THEN weight_final END), 0)")


WEIGHTED_MEANS_SQL = f"""
SELECT crt, country, company, {", ".join(f"{_wmean(s)} AS {s}" for s in _ARCHIVE_SCORES)}
FROM score_archive GROUP BY crt, country, company
"""

ARCHIVE_WAVES_SQL = "SELECT crt, count(*) AS n FROM score_archive GROUP BY crt HAVING count(*) > 1"

ROLLING_MEANS_SQL = f"""
WITH m AS ({WEIGHTED_MEANS_SQL})
SELECT crt, country, company,
       {", ".join(f"avg({s}) OVER (PARTITION BY country, company ORDER BY crt RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS {s}" for s in _ARCHIVE_SCORES)}
FROM m
"""

_ROLLED = rolled_score_columns()

ROLLING_ADJUST_SQL = f"""
WITH m AS (
    SELECT crt, country, company, {", ".join(f"{_wmean(s)} AS {s}" for s in _ROLLED)}
    FROM score_archive WHERE crt BETWEEN 88 AND 90 GROUP BY crt, country, company
),
r AS (
    SELECT crt, country, company,
           {", ".join(f"avg({s}) OVER (PARTITION BY country, company ORDER BY crt RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) - {s} AS d_{s}" for s in _ROLLED)}
    FROM m
)
SELECT a.global_id, {", ".join(f"a.{s} + r.d_{s} AS orig_{s}" for s in _ROLLED)}, {", ".join(f"a.{s}" for s in _ROLLED)}
FROM score_archive a LEFT JOIN r ON r.crt = a.crt AND r.country = a.country AND r.company = a.company
WHERE a.crt = 90
"""

COMPANY_RANKING_SQL = f"""
SELECT crt, country, CAST(rank AS INTEGER) AS rank, company, pulse FROM (
    SELECT crt, country, company, pulse,
           row_number() OVER (PARTITION BY crt, country ORDER BY pulse DESC, company) AS rank
    FROM (SELECT crt, country, company, {_wmean('pulse_g_reb')} AS pulse FROM score_archive GROUP BY ALL)
    WHERE pulse IS NOT NULL
) WHERE rank <= 10
"""

PULSE_TREND_BY_COMPANY_SQL = f"""
WITH m AS (SELECT crt, country, company, {_wmean('pulse_g_reb')} AS pulse FROM score_archive GROUP BY ALL)
SELECT a.crt, a.country, a.company, a.pulse, b.pulse AS previous, a.pulse - b.pulse AS change
FROM m a LEFT JOIN m b ON b.crt = a.crt - 1 AND b.country = a.country AND b.company = a.company
"""

_ARCHIVE_OTHER = [c for c in ["year", "month"] + score_columns(with_optional=True)
                  if c not in ("pulse_g_reb",)]

ARCHIVE_HISTORY_SQL = f"""
SELECT global_id, crt, country, company, pulse_g_reb, weight_final, {", ".join(_ARCHIVE_OTHER)}
FROM score_archive WHERE crt IN (89, 90)
"""

OPEN_ANSWER_WORDS_SQL = CLEAN_ROWS_CTE + f""",
scored AS (
    SELECT c.company, CASE c.ratingorder WHEN 1 THEN f.q206oe ELSE f.q207oe END AS answer,
           {_score(_PULSE_MEAN.replace('q305_', 'c.q305_'))} AS pulse
    FROM clean c JOIN country_codebook cb ON cb.year = c.year AND cb.country = c.country
    JOIN first_delivery f ON f.resp_token = c.response_id
    WHERE c.feed = 'main'
),
answers AS (
    SELECT company, pulse <= 60 AS critic,
           list_distinct(list_transform(regexp_extract_all(answer, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'), lambda w: lower(w))) AS words
    FROM scored WHERE pulse <= 60 OR pulse > 70
),
sizes AS (
    SELECT company, count(*) FILTER (critic) AS c, count(*) FILTER (NOT critic) AS s
    FROM answers WHERE len(words) > 0 GROUP BY company
),
counts AS (
    SELECT company, word, count(*) FILTER (critic) AS critics, count(*) FILTER (NOT critic) AS supporters
    FROM (SELECT company, critic, unnest(words) AS word FROM answers) GROUP BY company, word
)
SELECT company, word, critics, supporters,
       round(ln((critics + 0.5) / (c - critics + 0.5)) - ln((supporters + 0.5) / (s - supporters + 0.5)), 6) AS log_odds
FROM counts JOIN sizes USING (company)
"""

_PLAIN = "regexp_replace(raw, '^\\s+|\\s+$', '', 'g')"

UNDECLARED_ANSWERS_SQL = f"""
WITH delivered AS (
    SELECT 'main' AS feed, 'json' AS entries, delivery_year, delivery_month, lower(variable) AS variable, raw
    FROM (UNPIVOT (SELECT delivery_year, delivery_month, CAST(COLUMNS(* EXCLUDE (delivery_year, delivery_month)) AS VARCHAR)
                   FROM wave_responses) ON COLUMNS(* EXCLUDE (delivery_year, delivery_month)) INTO NAME variable VALUE raw)
    UNION ALL
    SELECT 'main', 'json', delivery_year, delivery_month, 's105fielded_' || e.rating, CAST(e.answer AS VARCHAR)
    FROM (SELECT delivery_year, delivery_month, unnest(s105fielded) AS e FROM wave_responses)
    UNION ALL
    SELECT 'regional', 'spss', CAST(regexp_extract(file, '_(\\d{{4}})_(\\d{{2}})_', 1) AS INTEGER),
           CAST(regexp_extract(file, '_(\\d{{4}})_(\\d{{2}})_', 2) AS INTEGER), lower(variable), raw
    FROM (UNPIVOT (SELECT file_name AS file, CAST(COLUMNS(* EXCLUDE (file_name)) AS VARCHAR) FROM regional_responses)
          ON COLUMNS(* EXCLUDE (file)) INTO NAME variable VALUE raw)
),
labelled AS (
    SELECT feed AS entries, lower(variable) AS variable, list_transform(value_labels, lambda v: v.value) AS known, missing_ranges
    FROM variable_dictionary WHERE len(value_labels) > 0
),
answers AS (
    SELECT d.* EXCLUDE (raw), known, missing_ranges, {_PLAIN} AS answer,
           CASE WHEN regexp_full_match({_PLAIN}, {NUM}) THEN CAST({_PLAIN} AS DOUBLE) END AS number
    FROM delivered d JOIN labelled USING (entries, variable) WHERE {_PLAIN} <> ''
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY feed, delivery_year, delivery_month, variable) AS answers FROM answers
)
SELECT feed, delivery_year, delivery_month, variable,
       CASE WHEN number IS NULL THEN answer WHEN number = floor(number) THEN CAST(CAST(number AS BIGINT) AS VARCHAR)
            ELSE CAST(number AS VARCHAR) END AS value,
       count(*) AS n, count(*) / any_value(answers) AS share
FROM sized
WHERE number IS NULL OR NOT (list_contains(known, number)
      OR len(list_filter(coalesce(missing_ranges, []), lambda r: number BETWEEN r.low AND r.high)) > 0)
GROUP BY ALL
"""

_QUOTA_LEVELS = [("age", n, f"age4_{n}") for n in range(1, 6)] + [("gender", 1, "gender4_m"), ("gender", 2, "gender4_f")]

QUOTA_PROGRESS_SQL = "WITH " + FIRST_DELIVERY_CTE + f""",
complete AS (
    SELECT (f.year - 2015) * 12 + f.month AS crt, f.country, {_num('f.age')} AS age, f.gender, cb.* EXCLUDE (year, country)
    FROM first_delivery f JOIN country_codebook cb ON cb.year = f.year AND cb.country = f.country
    WHERE {_num('f.respstatus')} = 3
),
levels AS (
    {" UNION ALL ".join(
        f"SELECT crt, country, '{m}' AS margin, {n} AS level, count(*) FILTER ({m} = {n}) AS completes, any_value({share}) AS target "
        f"FROM complete GROUP BY crt, country" for m, n, share in _QUOTA_LEVELS)}
),
sized AS (
    SELECT *, CAST(sum(completes) OVER (PARTITION BY crt, country, margin) AS BIGINT) AS total FROM levels
)
SELECT crt, country, margin, level, completes, total, CASE WHEN total > 0 THEN completes / total END AS share, target,
       list_filter(range(0, 100 * total + 2), lambda k:
           CASE WHEN total + k > 0 THEN (completes + k) / (total + k) ELSE 0 END >= target - 0.000001)[1] AS still_needed
FROM sized
"""

SQL_BY_JOB = {
    "quota_progress": QUOTA_PROGRESS_SQL,
    "recode_status": RECODE_STATUS_SQL,
    "respondent_code_regional": RESPONDENT_CODE_REGIONAL_SQL,
    "ingest_wave_deliveries": INGEST_WAVE_DELIVERIES_SQL,
    "require_keys": REQUIRE_KEYS_SQL,
    "rated_familiarity": RATED_FAMILIARITY_SQL,
    "filter_familiar": FILTER_FAMILIAR_SQL,
    "filter_eligible": FILTER_ELIGIBLE_SQL,
    "filter_pulse_complete": FILTER_PULSE_COMPLETE_SQL,
    "standardise_scores": STANDARDISE_SCORES_SQL,
    "uncovered_countries": UNCOVERED_COUNTRIES_SQL,
    "check_join_cardinality": CHECK_JOIN_CARDINALITY_SQL,
    "empty_cells": EMPTY_CELLS_SQL,
    "sample_counts": SAMPLE_COUNTS_SQL,
    "wave_calendar": WAVE_CALENDAR_SQL,
    "respondent_rank": RESPONDENT_RANK_SQL,
    "assign_global_ids": ASSIGN_GLOBAL_IDS_SQL,
    "first_respondent_row": FIRST_RESPONDENT_ROW_SQL,
    "pulse_bands": PULSE_BANDS_SQL,
    "touchpoints": TOUCHPOINTS_SQL,
    "group_mean_fill": GROUP_MEAN_FILL_SQL,
    "familiarity_counts": FAMILIARITY_COUNTS_SQL,
    "familiarity_distribution": FAMILIARITY_DISTRIBUTION_SQL,
    "modal_month": MODAL_MONTH_SQL,
    "repair_default_audience": REPAIR_DEFAULT_AUDIENCE_SQL,
    "weighted_means": WEIGHTED_MEANS_SQL,
    "archive_waves": ARCHIVE_WAVES_SQL,
    "rolling_means": ROLLING_MEANS_SQL,
    "rolling_adjust": ROLLING_ADJUST_SQL,
    "company_ranking": COMPANY_RANKING_SQL,
    "pulse_trend_by_company": PULSE_TREND_BY_COMPANY_SQL,
    "archive_history": ARCHIVE_HISTORY_SQL,
}
