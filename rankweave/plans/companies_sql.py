"""Reference SQL for the company-document queries (DuckDB dialect, JSON extension).

Each constant is a standalone query over a view named ``company_docs``. Bodies that
are not valid JSON are guarded with ``CASE`` before any JSON function sees them.
"""

PARSED_CTE = """parsed AS (
  SELECT doc_id, url, fetched_at, body,
         CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM company_docs WHERE http_status = 200
)"""

# Per url, the latest successful fetch (fetched_at, then doc_id).
LATEST_CTE = PARSED_CTE + """,
latest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1
)"""

_REQUIRED = "['name', 'profile_url', 'homepage_url', 'funding_rounds', 'total_money_raised', 'number_of_employees', 'offices']"

CHECKED_CTE = LATEST_CTE + f""",
checked AS (
  SELECT url, doc_id, j,
         CASE WHEN j IS NULL THEN NULL
              ELSE list_concat(
                list_filter({_REQUIRED}, lambda k: NOT list_contains(json_keys(j), k)),
                CASE WHEN json_type(j, '$.offices') = 'ARRAY' AND json_array_length(j, '$.offices') > 0
                     THEN list_filter(['city', 'state_code', 'country_code'],
                                      lambda k: NOT list_contains(coalesce(json_keys(j, '$.offices[0]'), []), k))
                     ELSE [] END)
         END AS missing
  FROM latest
),
accepted AS (SELECT url, doc_id, j FROM checked WHERE j IS NOT NULL AND len(missing) = 0),
round_elems AS (
  SELECT url, doc_id, j, i,
         json_extract(j, '$.funding_rounds[' || i || ']') AS r
  FROM (
    SELECT url, doc_id, j,
           unnest(range(CAST(CASE WHEN json_type(j, '$.funding_rounds') = 'ARRAY'
                                  THEN json_array_length(j, '$.funding_rounds') ELSE 0 END AS BIGINT))) AS i
    FROM accepted
  )
),
rounds AS (
  SELECT url, CAST(i AS INTEGER) AS round_index,
         json_extract_string(j, '$.name') AS name,
         CASE WHEN json_array_length(j, '$.offices') = 0 THEN '' ELSE json_extract_string(j, '$.offices[0].city') END AS city,
         CASE WHEN json_array_length(j, '$.offices') = 0 THEN '' ELSE json_extract_string(j, '$.offices[0].state_code') END AS state_code,
         CASE WHEN json_array_length(j, '$.offices') = 0 THEN '' ELSE json_extract_string(j, '$.offices[0].country_code') END AS country_code,
         json_extract_string(j, '$.profile_url') AS profile_url,
         json_extract_string(j, '$.homepage_url') AS homepage_url,
         json_extract_string(j, '$.total_money_raised') AS total_money_raised,
         json_extract_string(r, '$.raised_amount') AS raised_amount,
         json_extract_string(r, '$.raised_currency_code') AS raised_currency_code,
         json_extract_string(r, '$.funded_year') AS funded_year,
         json_extract_string(r, '$.funded_month') AS funded_month,
         json_extract_string(r, '$.funded_day') AS funded_day
  FROM round_elems
  WHERE json_type(r) = 'OBJECT'
    AND list_has_all(json_keys(r), ['raised_amount', 'raised_currency_code', 'funded_year', 'funded_month', 'funded_day'])
)"""

FUNDING_ROUNDS = "WITH " + CHECKED_CTE + "\nSELECT * FROM rounds"

COMPANY_DOC_REJECTS = "WITH " + CHECKED_CTE + """
SELECT url, doc_id, CAST(NULL AS INTEGER) AS round_index,
       CASE WHEN j IS NULL THEN 'not_json' ELSE 'missing_key' END AS reason,
       CASE WHEN j IS NULL THEN NULL ELSE missing[1] END AS missing_key
FROM checked WHERE j IS NULL OR len(missing) > 0
UNION ALL
SELECT url, doc_id, CAST(i AS INTEGER), 'bad_round',
       CASE WHEN json_type(r) = 'OBJECT'
            THEN list_filter(['raised_amount', 'raised_currency_code', 'funded_year', 'funded_month', 'funded_day'],
                             lambda k: NOT list_contains(json_keys(r), k))[1] END
FROM round_elems
WHERE json_type(r) IS DISTINCT FROM 'OBJECT'
   OR NOT list_has_all(json_keys(r), ['raised_amount', 'raised_currency_code', 'funded_year', 'funded_month', 'funded_day'])"""

FUNDING_CSV_LINES = "WITH " + CHECKED_CTE + """
SELECT url, round_index, concat_ws(',',
  """ + ",\n  ".join(
    f"""CASE WHEN {c} IS NULL THEN '' ELSE '"' || replace({c}, '"', '""') || '"' END"""
    for c in [
        "name", "city", "state_code", "country_code", "profile_url", "homepage_url", "total_money_raised",
        "raised_amount", "raised_currency_code", "funded_year", "funded_month", "funded_day",
    ]
) + """) AS line
FROM rounds"""

COMPANY_FUNDING_TOTALS = "WITH " + CHECKED_CTE + """
SELECT url, raised_currency_code, count(*) AS round_count,
       CAST(sum(CAST(raised_amount AS DECIMAL(38, 0))) AS DECIMAL(38, 0)) AS total_raised,
       min(CAST(funded_year AS INTEGER)) AS first_year, max(CAST(funded_year AS INTEGER)) AS last_year
FROM rounds GROUP BY url, raised_currency_code"""

FUNDING_BY_YEAR_CURRENCY = "WITH " + CHECKED_CTE + """
SELECT CAST(funded_year AS INTEGER) AS funded_year, raised_currency_code, count(*) AS round_count,
       count(DISTINCT url) AS company_count,
       CAST(sum(CAST(raised_amount AS DECIMAL(38, 0))) AS DECIMAL(38, 0)) AS total_raised
FROM rounds GROUP BY 1, 2"""

_DOC_FIELDS = """
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.homepage_url') AS homepage_url,
       CASE WHEN json_type(j, '$.number_of_employees') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.number_of_employees') AS BIGINT) END AS number_of_employees,
       CASE WHEN json_type(j, '$.offices') = 'ARRAY' THEN CAST(json_array_length(j, '$.offices') AS INTEGER) END AS office_count,
       CASE WHEN json_type(j, '$.funding_rounds') = 'ARRAY' THEN CAST(json_array_length(j, '$.funding_rounds') AS INTEGER) END AS round_count"""

COMPANY_DOCS_CURRENT = "WITH " + LATEST_CTE + """
SELECT url, doc_id, fetched_at, j IS NOT NULL AS parsed,""" + _DOC_FIELDS + """
FROM latest"""

PARSE_COMPANY_DOCS = "WITH " + PARSED_CTE + """,
once AS (SELECT DISTINCT ON (doc_id) * FROM parsed)
SELECT doc_id, url, j IS NOT NULL AS parsed,
       json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.permalink') AS permalink,
       json_extract_string(j, '$.profile_url') AS profile_url,
       json_extract_string(j, '$.homepage_url') AS homepage_url,
       json_extract_string(j, '$.total_money_raised') AS total_money_raised,
       CASE WHEN json_type(j, '$.number_of_employees') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(j, '$.number_of_employees') AS BIGINT) END AS number_of_employees,
       CASE WHEN json_type(j, '$.offices') = 'ARRAY' THEN CAST(json_array_length(j, '$.offices') AS INTEGER) END AS office_count,
       CASE WHEN json_type(j, '$.funding_rounds') = 'ARRAY' THEN CAST(json_array_length(j, '$.funding_rounds') AS INTEGER) END AS round_count
FROM once"""

COMPANY_FIRST_OFFICE = "WITH " + PARSED_CTE + """,
usable AS (
  SELECT * FROM parsed WHERE j IS NOT NULL AND json_type(j, '$.offices') = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT url,
       CASE WHEN json_array_length(j, '$.offices') = 0 THEN '' ELSE json_extract_string(j, '$.offices[0].city') END AS city,
       CASE WHEN json_array_length(j, '$.offices') = 0 THEN '' ELSE json_extract_string(j, '$.offices[0].state_code') END AS state_code,
       CASE WHEN json_array_length(j, '$.offices') = 0 THEN '' ELSE json_extract_string(j, '$.offices[0].country_code') END AS country_code
FROM usable"""

ROUND_COUNT_CHANGES = "WITH " + PARSED_CTE + """,
once AS (SELECT DISTINCT ON (doc_id) * FROM parsed),
counted AS (
  SELECT url, doc_id, fetched_at, CAST(json_array_length(j, '$.funding_rounds') AS INTEGER) AS round_count
  FROM once WHERE j IS NOT NULL AND json_type(j, '$.funding_rounds') = 'ARRAY'
),
lagged AS (
  SELECT *, lag(round_count) OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS prev_round_count,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS n
  FROM counted
)
SELECT url, doc_id, fetched_at, round_count, prev_round_count, round_count - prev_round_count AS change
FROM lagged WHERE n > 1"""

CSV_ROUND_TRIP = "WITH " + CHECKED_CTE + """
SELECT url, round_index, """ + ", ".join(
    f"coalesce({c}, '') AS {c}"
    for c in [
        "name", "city", "state_code", "country_code", "profile_url", "homepage_url", "total_money_raised",
        "raised_amount", "raised_currency_code", "funded_year", "funded_month", "funded_day",
    ]
) + """
FROM rounds"""

COMPANY_HISTORY = """
WITH profiles AS (""" + PARSE_COMPANY_DOCS + """),
fetches AS (
  SELECT p.*, d.fetched_at FROM profiles p JOIN (SELECT DISTINCT doc_id, fetched_at FROM company_docs) d USING (doc_id) WHERE p.parsed
), marked AS (
  SELECT *, row(name, permalink, profile_url, homepage_url, total_money_raised, number_of_employees, office_count, round_count) AS profile,
         row_number() OVER w AS n, lag(profile) OVER w AS before
  FROM fetches WINDOW w AS (PARTITION BY url ORDER BY fetched_at, doc_id)
), numbered AS (
  SELECT *, CAST(sum(CASE WHEN n = 1 OR profile IS DISTINCT FROM before THEN 1 ELSE 0 END)
                 OVER (PARTITION BY url ORDER BY fetched_at, doc_id) AS INTEGER) AS version
  FROM marked
), versions AS (
  SELECT url, version, min(fetched_at) AS valid_from, count(*) AS fetch_count, any_value(profile) AS profile FROM numbered GROUP BY url, version
)
SELECT v.url, v.version, v.valid_from, lead(v.valid_from) OVER (PARTITION BY v.url ORDER BY v.version) AS valid_to, v.fetch_count,
       n.name, n.permalink, n.profile_url, n.homepage_url, n.total_money_raised, n.number_of_employees, n.office_count, n.round_count
FROM versions v JOIN (SELECT DISTINCT ON (url, version) * FROM numbered) n USING (url, version)"""
