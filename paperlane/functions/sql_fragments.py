"""DuckDB spellings of the shared column rules, for the expected-result SQL
that sits beside each job.  Each fragment is formatted with a column."""

# Strip leading and trailing white space.
TRIM_WS = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

# Kind of a file from the last extension of its name.
FILE_KIND = (
    "CASE WHEN lower(regexp_extract({0}, '\\.([^.]*)$', 1)) = 'pdf' THEN 'pdf' "
    "WHEN lower(regexp_extract({0}, '\\.([^.]*)$', 1)) IN ('png', 'jpg', 'jpeg') THEN 'image' "
    "ELSE 'unknown' END"
)

# Text of a JSON value: strings unquoted, JSON null as NULL, others as JSON.
JSON_TEXT = ("CASE WHEN json_type({0}) = 'VARCHAR' THEN {0} ->> '$' WHEN json_type({0}) = 'NULL' THEN NULL "
             "ELSE CAST({0} AS VARCHAR) END")

# Answers of a stored extraction: the response object if present, else the object.
PAYLOAD = """CASE WHEN json_valid({0}) AND json_type({0}) = 'OBJECT' THEN
           CASE WHEN json_exists({0}, '$.response') THEN
                CASE WHEN json_type(json_extract({0}, '$.response')) = 'OBJECT'
                     THEN json_extract({0}, '$.response') END
                ELSE CAST({0} AS JSON) END END"""

# Each file's newest record, as a common table expression named ``newest``.
NEWEST_RECORDS = """newest AS (
  SELECT * FROM raw_records
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY created_at DESC, batch_id DESC) = 1)"""
