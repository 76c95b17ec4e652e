"""DuckDB SQL stating the landing-zone rules, used to check the Spark jobs.

``LANDING_SQL`` is a WITH-clause prefix over views named after the landing tables. It
defines ``files`` (every landed file with is_read, processing time and batch), ``recs``
(typed records of read order files) and ``lines`` (text lines of read note files). Times are
handled as microseconds since the epoch, so the session time zone plays no part.
"""

# Text accepted as an order date: yyyy-MM-dd, optionally a space and HH:mm:ss with a fraction.
_DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"

LANDING_SQL = rf"""
WITH lf AS (
  SELECT file_id, folder, file_name, landed_at, size_bytes, epoch_us(landed_at) AS lus
  FROM landed_files
), pt AS (
  SELECT lf.*, coalesce((SELECT max(epoch_us(o.resumed_at)) FROM job_outages o
                         WHERE lf.lus >= epoch_us(o.stopped_at) AND lf.lus < epoch_us(o.resumed_at)),
                        lf.lus) AS pus
  FROM lf
), rd AS (
  SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at, file_id) = 1 AS is_read
  FROM pt
), files AS (
  SELECT *, make_timestamp(pus) AS processing_ts,
         CASE WHEN is_read THEN (dense_rank() OVER (PARTITION BY folder, is_read ORDER BY pus // 3600000000) - 1)::BIGINT END AS batch_id,
         CASE WHEN is_read THEN make_timestamp((pus // 3600000000) * 3600000000) END AS batch_hour
  FROM rd
), raw AS (
  SELECT l.file_id, l.line_no, l.value, f.batch_id, f.pus, f.lus, f.batch_hour,
         coalesce(CASE WHEN json_valid(l.value) AND regexp_matches(l.value, '^\s*\{{')
                            AND regexp_matches(l.value, '\}}\s*$')
                       THEN json_type(l.value) = 'OBJECT' END, false) AS is_object
  FROM order_lines l JOIN files f ON l.file_id = f.file_id
  WHERE f.is_read AND f.folder = '/landing/orders/incoming' AND NOT regexp_matches(l.value, '^\s*$')
), typed AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(value, '$.order_id') END AS id_t,
    CASE WHEN is_object THEN json_type(value, '$.order_customer_id') END AS cust_t,
    CASE WHEN is_object THEN json_type(value, '$.order_date') END AS date_t,
    CASE WHEN is_object THEN json_type(value, '$.order_status') END AS status_t
  FROM raw
), recs AS (
  SELECT file_id, line_no, value, batch_id, pus, lus, batch_hour, is_object, id_t, cust_t, date_t, status_t,
    CASE WHEN id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.order_id') AS BIGINT) END AS order_id,
    CASE WHEN date_t = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.order_date'), '{_DATE_TEXT}')
         THEN try_strptime(substr(json_extract_string(value, '$.order_date'), 1, 10), '%Y-%m-%d')::DATE END AS order_date,
    CASE WHEN cust_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(value, '$.order_customer_id') AS BIGINT) END AS order_customer_id,
    CASE WHEN status_t = 'VARCHAR' THEN json_extract_string(value, '$.order_status') END AS order_status
  FROM typed
), lines AS (
  SELECT t.file_id, t.line_no, regexp_replace(t.value, '\r$', '') AS value, f.batch_id, f.pus, f.batch_hour
  FROM text_lines t JOIN files f ON t.file_id = f.file_id
  WHERE f.is_read AND f.folder = '/landing/notes/incoming'
), toks AS (
  SELECT file_id, line_no, batch_id, pus, unnest(string_split(value, ' ')) AS word FROM lines
)
"""
