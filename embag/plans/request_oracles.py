"""Reference SQL (DuckDB dialect) for the request jobs, over the view ``score_requests``."""

PARSED_CTE = """
req AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
checked AS (
  SELECT request_id, body,
    CASE WHEN body IS NULL THEN 'empty request body'
         WHEN NOT json_valid(body) THEN 'request body is not valid JSON'
         WHEN json_type(body) <> 'OBJECT' THEN 'request body is not a JSON object'
         WHEN coalesce(json_type(body, '$.param.input_sentence'), 'NULL') = 'NULL'
           THEN 'param.input_sentence is missing or null'
         WHEN json_type(body, '$.param') <> 'OBJECT' THEN 'param.input_sentence is missing or null'
         WHEN json_type(body, '$.param.input_sentence') <> 'VARCHAR' THEN 'param.input_sentence is not a string'
    END AS error
  FROM req
),
parsed AS (
  SELECT request_id,
         CASE WHEN error IS NULL THEN json_extract_string(body, '$.param.input_sentence') END AS input_sentence,
         error IS NULL AS ok, error
  FROM checked
)"""

PARSE_REQUESTS = "WITH " + PARSED_CTE + """
SELECT request_id, input_sentence, ok, error FROM parsed"""

REQUEST_ERROR_SUMMARY = "WITH " + PARSED_CTE + """
SELECT outcome, count(*)::BIGINT AS n FROM (
  SELECT CASE WHEN NOT ok THEN 'error'
              WHEN regexp_matches(input_sentence, '^[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*$')
                THEN 'blank'
              ELSE 'scored' END AS outcome
  FROM parsed
) GROUP BY outcome"""
