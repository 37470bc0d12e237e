"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is one SELECT over the input tables registered as views
under their names (``click_log``, ``topic_messages``, ``start_offsets``,
``product_catalog``, ``referrer_catalog``, ``served_batch_counts``).  They
are written independently of the Spark code where the rules allow: a good
log line is recognised by one whole-line pattern with eight named groups
instead of a tokenizer, and payloads are decoded with DuckDB's own JSON
functions.  Tests compare each query's rows with its statement.
"""

from __future__ import annotations

# One RFC 4180 field: quoted (doubled quotes inside), or unquoted without
# commas and not starting with a quote, or empty.
_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_NAMES = ["timestamp", "referrer", "action", "previewspage", "visitor", "page", "product", "properties"]
_LINE8 = ",".join(_FIELD for _ in _NAMES)
_GROUPS = "[" + ", ".join(f"'f{i}'" for i in range(1, 9)) + "]"


def _unquote(x: str) -> str:
    return (
        f"CASE WHEN {x} = '' THEN NULL WHEN starts_with({x}, '\"') "
        f"THEN replace({x}[2:-2], '\"\"', '\"') ELSE {x} END"
    )


_FIELD_VALUES = ",\n    ".join(f"{_unquote(f'g.f{i + 1}')} AS {('\"timestamp_text\"' if n == 'timestamp' else n)}" for i, n in enumerate(_NAMES))

# Every click_log line with its parse; a good line is shaped with an integer time.
LOG_PARSE = f"""
log_match AS (
  SELECT line, source_file,
    regexp_full_match(line, '(?s){_LINE8}') AS shaped,
    regexp_extract(line, '(?s)^{_LINE8}$', {_GROUPS}) AS g
  FROM click_log
),
log_fields AS (
  SELECT line, source_file, shaped,
    {_FIELD_VALUES}
  FROM log_match
),
log_parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp_text, '[+-]?[0-9]+') THEN TRY_CAST(timestamp_text AS BIGINT) END AS ts
  FROM log_fields
),
good AS (
  SELECT source_file, ts AS "timestamp", referrer, action, previewspage, visitor, page, product, properties
  FROM log_parsed WHERE shaped AND ts IS NOT NULL
)"""

_COUNTS = """
    CAST(SUM(CASE WHEN action = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS pageviewcount,
    CAST(SUM(CASE WHEN action = 'add_to_cart' THEN 1 ELSE 0 END) AS BIGINT) AS addtocartcount,
    CAST(SUM(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchasecount"""

ACTIVITY_BY_PRODUCT = f"""WITH {LOG_PARSE}
SELECT product, "timestamp", {_COUNTS}
FROM good GROUP BY product, "timestamp"
"""

DROP_MALFORMED_ROWS = f"""WITH {LOG_PARSE}
SELECT "timestamp", referrer, action, previewspage, visitor, page, product, properties FROM good
"""

# The replay loader's rule: strip trailing commas, split at every comma, keep 8 pieces.
DROP_MALFORMED_ROWS_SPLIT_RULE = """WITH p AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS s FROM click_log
)
SELECT
  CASE WHEN regexp_full_match(s[1], '[+-]?[0-9]+') THEN TRY_CAST(s[1] AS BIGINT) END AS "timestamp",
  NULLIF(s[2], '') AS referrer, NULLIF(s[3], '') AS action, NULLIF(s[4], '') AS previewspage,
  NULLIF(s[5], '') AS visitor, NULLIF(s[6], '') AS page, NULLIF(s[7], '') AS product, NULLIF(s[8], '') AS properties
FROM p WHERE len(s) = 8
"""

_TOKEN = ',("(?:[^"]|"")*(?:"[^,]*)?|[^,]*)'
_WELL_FORMED = '(?s)(?:"(?:[^"]|"")*"|[^",][^,]*|)(?:,(?:"(?:[^"]|"")*"|[^",][^,]*|))*'

CSV_LINE_QUARANTINE = f"""WITH {LOG_PARSE},
counted AS (
  SELECT line, source_file, shaped, ts,
    regexp_full_match(line, '{_WELL_FORMED}') AS quotes_ok,
    CAST(len(regexp_extract_all(',' || line, '(?s){_TOKEN}', 1)) AS INTEGER) AS n_fields
  FROM log_parsed WHERE line <> ''
)
SELECT line, source_file,
  CASE WHEN NOT quotes_ok THEN 'quoting' WHEN n_fields <> 8 THEN 'field_count' ELSE 'timestamp' END AS reason,
  n_fields
FROM counted WHERE NOT (shaped AND ts IS NOT NULL)
"""

LOG_FILE_SUMMARY = f"""WITH {LOG_PARSE}
SELECT source_file,
  CAST(COUNT(*) AS BIGINT) AS n_rows,
  CAST(SUM(CASE WHEN shaped AND ts IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_good,
  CAST(SUM(CASE WHEN line <> '' AND NOT (shaped AND ts IS NOT NULL) THEN 1 ELSE 0 END) AS BIGINT) AS n_bad,
  CAST(SUM(CASE WHEN line = '' THEN 1 ELSE 0 END) AS BIGINT) AS n_empty,
  MIN(CASE WHEN shaped THEN ts END) AS min_timestamp,
  MAX(CASE WHEN shaped THEN ts END) AS max_timestamp
FROM log_parsed GROUP BY source_file
"""

SQL_OVER_ACTIVITY = f"""WITH {LOG_PARSE}
SELECT product, "timestamp",
  CAST(SUM(CASE WHEN action = 'add_to_cart' THEN 1 ELSE 0 END) AS BIGINT) AS addtocartcount,
  CAST(SUM(CASE WHEN action = 'page_view' THEN 1 ELSE 0 END) AS BIGINT) AS pageviewcount,
  CAST(SUM(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchasecount
FROM good GROUP BY product, "timestamp"
"""

ACTIVITY_BY_PRODUCT_PER_DAY = f"""WITH {LOG_PARSE}
SELECT product, "timestamp" - (("timestamp" % 86400000) + 86400000) % 86400000 AS day, {_COUNTS}
FROM good GROUP BY ALL
"""

PRODUCT_TOTALS_FROM_LOG = f"""WITH {LOG_PARSE}
SELECT product, CAST(COUNT(*) AS BIGINT) AS events, {_COUNTS}
FROM good GROUP BY product
"""

PRODUCT_CONVERSION_RATES = f"""WITH {LOG_PARSE},
t AS (SELECT product, {_COUNTS} FROM good WHERE product IS NOT NULL GROUP BY product)
SELECT product, pageviewcount, addtocartcount, purchasecount,
  CASE WHEN pageviewcount <> 0 THEN addtocartcount / pageviewcount END AS cart_rate,
  CASE WHEN addtocartcount <> 0 THEN purchasecount / addtocartcount END AS purchase_rate
FROM t
"""

TOP_PRODUCTS_BY_PAGE_VIEWS = f"""WITH {LOG_PARSE},
t AS (SELECT product, {_COUNTS} FROM good WHERE product IS NOT NULL GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY pageviewcount DESC, product ASC) AS INTEGER) AS rank, product, pageviewcount
FROM t ORDER BY pageviewcount DESC, product ASC LIMIT 10
"""

PREVIEW_ROWS = f"""WITH {LOG_PARSE}
SELECT product, "timestamp", {_COUNTS}
FROM good GROUP BY product, "timestamp" ORDER BY product ASC NULLS FIRST, "timestamp" ASC LIMIT 20
"""

VISITOR_ACTIVITY_COUNTS = f"""WITH {LOG_PARSE}
SELECT visitor, CAST(COUNT(*) AS BIGINT) AS events, {_COUNTS},
  CAST(COUNT(DISTINCT product) AS BIGINT) AS distinct_products
FROM good GROUP BY visitor
"""

ACTIVITY_BY_REFERRER = f"""WITH {LOG_PARSE}
SELECT referrer, CAST(COUNT(*) AS BIGINT) AS events, {_COUNTS} FROM good GROUP BY referrer
"""

ACTIVITY_BY_PAGE = f"""WITH {LOG_PARSE}
SELECT page, CAST(COUNT(*) AS BIGINT) AS events, {_COUNTS} FROM good GROUP BY page
"""

DISTINCT_VISITORS_BY_PRODUCT = f"""WITH {LOG_PARSE}
SELECT product, CAST(COUNT(*) AS BIGINT) AS events, CAST(COUNT(DISTINCT visitor) AS BIGINT) AS visitors
FROM good GROUP BY product
"""

INGEST_TIME_RESTAMP = f"""WITH {LOG_PARSE}
SELECT CAST(1772323200000 AS BIGINT) AS "timestamp", referrer, action, previewspage, visitor, page, product, properties
FROM good
"""

LOG_TO_EVENT_TABLE = f"""WITH {LOG_PARSE}
SELECT source_file, "timestamp" - (("timestamp" % 86400000) + 86400000) % 86400000 AS event_day,
  "timestamp", referrer, action, previewspage, visitor, page, product, properties
FROM good
"""

_NEW_COUNTS = f"""new_rows AS (
  SELECT product, "timestamp", {_COUNTS} FROM good WHERE product IS NOT NULL GROUP BY product, "timestamp"
)"""

BATCH_UPSERT_SINK = f"""WITH {LOG_PARSE}, {_NEW_COUNTS}
SELECT product, "timestamp", pageviewcount, addtocartcount, purchasecount FROM new_rows
UNION ALL
SELECT s.product, s."timestamp", s.pageviewcount, s.addtocartcount, s.purchasecount
FROM served_batch_counts s ANTI JOIN new_rows n ON s.product = n.product AND s."timestamp" = n."timestamp"
"""

SERVING_TABLE_CHANGE_REPORT = f"""WITH {LOG_PARSE}, {_NEW_COUNTS}
SELECT COALESCE(o.product, n.product) AS product, COALESCE(o."timestamp", n."timestamp") AS "timestamp",
  CASE WHEN o.product IS NULL THEN 'added' WHEN n.product IS NULL THEN 'kept'
       WHEN o.pageviewcount = n.pageviewcount AND o.addtocartcount = n.addtocartcount
            AND o.purchasecount = n.purchasecount THEN 'unchanged'
       ELSE 'replaced' END AS status
FROM served_batch_counts o FULL OUTER JOIN new_rows n ON o.product = n.product AND o."timestamp" = n."timestamp"
"""

# Each key ends with the counts of the last file (by name) that has it.
DAILY_BATCH_UPSERT_RUNS = f"""WITH {LOG_PARSE},
per_file AS (
  SELECT source_file, product, "timestamp", {_COUNTS}
  FROM good WHERE product IS NOT NULL GROUP BY source_file, product, "timestamp"
),
last_file AS (
  SELECT * FROM per_file
  QUALIFY row_number() OVER (PARTITION BY product, "timestamp" ORDER BY source_file DESC) = 1
)
SELECT product, "timestamp", pageviewcount, addtocartcount, purchasecount FROM last_file
UNION ALL
SELECT s.product, s."timestamp", s.pageviewcount, s.addtocartcount, s.purchasecount
FROM served_batch_counts s ANTI JOIN last_file n ON s.product = n.product AND s."timestamp" = n."timestamp"
"""

SERVED_AS_IS = """SELECT product, "timestamp", pageviewcount, addtocartcount, purchasecount FROM served_batch_counts"""

SERVING_PRODUCT_HISTORY = """SELECT product, "timestamp", pageviewcount, addtocartcount, purchasecount
FROM served_batch_counts WHERE product = 'Kestrel Provisions' ORDER BY "timestamp"
"""

# ---------------------------------------------------------------- topic

_TEXT = ["referrer", "action", "previewspage", "visitor", "page", "product", "properties"]
_KEYS = "[" + ", ".join(f"'{n}'" for n in _NAMES) + "]"
_TEXT_TYPES = ",\n    ".join(f"CASE WHEN is_obj THEN json_type(txt, '$.\"{n}\"') END AS t_{n}" for n in _TEXT)
_TEXT_VALUES = ",\n    ".join(f"CASE WHEN is_obj THEN json_extract_string(txt, '$.\"{n}\"') END AS {n}" for n in _TEXT)
_NESTED = " OR ".join(f"t_{n} IN ('OBJECT', 'ARRAY')" for n in _TEXT)

# Every message with its decode: reason is null for a good payload.
TOPIC_DECODE = f"""
src AS (
  SELECT topic, "partition", "offset", "key", "value", "timestamp" AS append_time,
    CASE WHEN "value" IS NOT NULL THEN decode("value") END AS txt
  FROM topic_messages
),
valid AS (
  SELECT * REPLACE (CASE WHEN json_valid(txt) THEN txt END AS txt),
    COALESCE(json_valid(txt), false) AS is_json FROM src
),
typed AS (
  SELECT * REPLACE (CASE WHEN json_type(txt) = 'OBJECT' THEN txt END AS txt),
    COALESCE(json_type(txt) = 'OBJECT', false) AS is_obj FROM valid
),
fields AS (
  SELECT *,
    CASE WHEN is_obj THEN list_has_all({_KEYS}, json_keys(txt)) END AS keys_ok,
    CASE WHEN is_obj THEN json_type(txt, '$."timestamp"') END AS t_ts,
    CASE WHEN is_obj THEN json_extract_string(txt, '$."timestamp"') END AS s_ts,
    {_TEXT_TYPES},
    {_TEXT_VALUES}
  FROM typed
),
decoded AS (
  SELECT *,
    CASE WHEN t_ts IS NULL OR t_ts = 'NULL' THEN CAST(0 AS BIGINT)
         WHEN t_ts IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_ts AS BIGINT)
         WHEN t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '-?[0-9]+') THEN TRY_CAST(s_ts AS BIGINT) END AS ts
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN "value" IS NULL THEN 'null_value' WHEN NOT is_json THEN 'not_json'
         WHEN NOT is_obj THEN 'not_object' WHEN NOT keys_ok THEN 'unknown_key'
         WHEN ts IS NULL THEN 'bad_timestamp' WHEN {_NESTED} THEN 'bad_field' END AS reason
  FROM decoded
),
topic_good AS (
  SELECT topic, "partition", "offset", append_time, ts AS "timestamp", {", ".join(_TEXT)}
  FROM classified WHERE reason IS NULL
)"""

ACTIVITY_BY_PRODUCT_FROM_MESSAGES = f"""WITH {TOPIC_DECODE}
SELECT product, "timestamp", {_COUNTS} FROM topic_good GROUP BY product, "timestamp"
"""

MESSAGE_QUARANTINE = f"""WITH {TOPIC_DECODE}
SELECT topic, "partition", "offset", "value",
  COALESCE(reason, CASE WHEN product IS NULL THEN 'null_product' END) AS reason
FROM classified WHERE reason IS NOT NULL OR product IS NULL
"""

QUARANTINE_REASONS_BY_HOUR = f"""WITH {TOPIC_DECODE},
q AS (
  SELECT date_trunc('hour', append_time) AS hour,
    COALESCE(reason, CASE WHEN product IS NULL THEN 'null_product' END) AS reason
  FROM classified
)
SELECT hour, reason, CAST(COUNT(*) AS BIGINT) AS n_messages FROM q WHERE reason IS NOT NULL GROUP BY hour, reason
"""

# First-seen payload time per product by (broker time, partition, offset).
_FIRST_SEEN = """first_seen AS (
  SELECT product, "timestamp" AS first_ts FROM counted
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY append_time, "partition", "offset") = 1
)"""

STREAM_TABLE = f"""WITH {TOPIC_DECODE},
counted AS (SELECT * FROM topic_good WHERE product IS NOT NULL),
{_FIRST_SEEN}
SELECT c.product, f.first_ts AS "timestamp", {_COUNTS}
FROM counted c JOIN first_seen f ON c.product = f.product
GROUP BY c.product, f.first_ts
"""

RUNNING_TOTALS_BY_PRODUCT = f"""WITH {TOPIC_DECODE},
counted AS (SELECT * FROM topic_good),
first_seen AS (
  SELECT product, "timestamp" AS first_ts FROM counted
  QUALIFY row_number() OVER (PARTITION BY product ORDER BY append_time, "partition", "offset") = 1
)
SELECT c.product, f.first_ts AS "timestamp", {_COUNTS}
FROM counted c JOIN first_seen f ON c.product IS NOT DISTINCT FROM f.product
GROUP BY c.product, f.first_ts
"""

STREAM_JOB_FROM_START_OFFSETS = f"""WITH {TOPIC_DECODE},
starts AS (SELECT DISTINCT topic, "partition", "offset" AS start FROM start_offsets),
counted AS (
  SELECT g.* FROM topic_good g JOIN starts s ON g.topic = s.topic AND g."partition" = s."partition"
  WHERE g."offset" >= s.start AND g.product IS NOT NULL
),
{_FIRST_SEEN}
SELECT c.product, f.first_ts AS "timestamp", {_COUNTS}
FROM counted c JOIN first_seen f ON c.product = f.product
GROUP BY c.product, f.first_ts
"""

TOPIC_STREAM_SOURCE = """SELECT m.topic, m."partition", m."offset", m."key", m."value", m."timestamp", m."timestampType"
FROM topic_messages m
JOIN (SELECT DISTINCT topic, "partition", "offset" AS start FROM start_offsets) s
  ON m.topic = s.topic AND m."partition" = s."partition"
WHERE m."offset" >= s.start
"""

LATE_EVENT_REPORT = f"""WITH {TOPIC_DECODE},
counted AS (SELECT * FROM topic_good WHERE product IS NOT NULL),
{_FIRST_SEEN}
SELECT c.product, f.first_ts AS first_seen, CAST(COUNT(*) AS BIGINT) AS late_events, MIN(c."timestamp") AS earliest
FROM counted c JOIN first_seen f ON c.product = f.product
WHERE c."timestamp" < f.first_ts
GROUP BY c.product, f.first_ts
"""

MESSAGE_VALUE_PROJECTION = """SELECT topic, "partition", "offset", "timestamp",
  CASE WHEN "value" IS NOT NULL THEN decode("value") END AS value_text
FROM topic_messages
"""

KEY_MODULO_ROUTING = """WITH k AS (
  SELECT topic, "partition", "offset", "key",
    CASE WHEN octet_length("key") = 8 THEN
      CAST(('0x' || hex("key"))::UBIGINT::HUGEINT AS HUGEINT) END AS u
  FROM topic_messages
), s AS (
  SELECT *, CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS v FROM k
)
SELECT topic, "partition", "offset", "key",
  CASE WHEN v BETWEEN -2147483648 AND 2147483647 THEN CAST(((v % 50) + 50) % 50 AS INTEGER) END AS target_partition
FROM s
"""

REPEATED_PAYLOAD_REPORT = """WITH r AS (
  SELECT "value", "partition", "offset",
    COUNT(*) OVER (PARTITION BY "value") AS n,
    row_number() OVER (PARTITION BY "value" ORDER BY "timestamp", "partition", "offset") AS rn
  FROM topic_messages WHERE "value" IS NOT NULL
)
SELECT "value", CAST(n AS BIGINT) AS n_messages, "partition" AS first_partition, "offset" AS first_offset
FROM r WHERE rn = 1 AND n >= 2
"""

TOPIC_OFFSET_SUMMARY = """SELECT topic, "partition", CAST(COUNT(*) AS BIGINT) AS n_messages,
  MIN("offset") AS min_offset, MAX("offset") AS max_offset,
  CAST(MAX("offset") - MIN("offset") + 1 - COUNT(*) AS BIGINT) AS missing_offsets,
  MIN("timestamp") AS first_append, MAX("timestamp") AS last_append,
  CAST(SUM(CASE WHEN "key" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_keys,
  CAST(SUM(CASE WHEN "value" IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_values
FROM topic_messages GROUP BY topic, "partition"
"""

TOPIC_TO_EVENT_TABLE = f"""WITH {TOPIC_DECODE}
SELECT topic, "partition", "offset", append_time,
  "timestamp" - (("timestamp" % 86400000) + 86400000) % 86400000 AS event_day,
  "timestamp", {", ".join(_TEXT)}
FROM topic_good
"""

UNKNOWN_ACTION_REPORT = f"""WITH {LOG_PARSE}, {TOPIC_DECODE},
l AS (SELECT action, COUNT(*) AS n FROM good
      WHERE action IS NULL OR action NOT IN ('page_view', 'add_to_cart', 'purchase') GROUP BY action),
m AS (SELECT action, COUNT(*) AS n FROM topic_good
      WHERE action IS NULL OR action NOT IN ('page_view', 'add_to_cart', 'purchase') GROUP BY action)
SELECT COALESCE(l.action, m.action) AS action,
  CAST(COALESCE(l.n, 0) AS BIGINT) AS n_lines, CAST(COALESCE(m.n, 0) AS BIGINT) AS n_messages
FROM l FULL OUTER JOIN m ON l.action IS NOT DISTINCT FROM m.action
"""

BATCH_STREAM_RECONCILIATION = f"""WITH {LOG_PARSE}, {TOPIC_DECODE},
l AS (SELECT product, {_COUNTS} FROM good GROUP BY product),
m AS (SELECT product, {_COUNTS} FROM topic_good GROUP BY product)
SELECT COALESCE(l.product, m.product) AS product,
  CAST(COALESCE(l.pageviewcount, 0) AS BIGINT) AS log_pageviews,
  CAST(COALESCE(l.addtocartcount, 0) AS BIGINT) AS log_addtocarts,
  CAST(COALESCE(l.purchasecount, 0) AS BIGINT) AS log_purchases,
  CAST(COALESCE(m.pageviewcount, 0) AS BIGINT) AS topic_pageviews,
  CAST(COALESCE(m.addtocartcount, 0) AS BIGINT) AS topic_addtocarts,
  CAST(COALESCE(m.purchasecount, 0) AS BIGINT) AS topic_purchases
FROM l FULL OUTER JOIN m ON l.product IS NOT DISTINCT FROM m.product
"""

REFERRER_CATALOG_COVERAGE = f"""WITH {LOG_PARSE}, {TOPIC_DECODE},
c AS (SELECT DISTINCT line AS referrer FROM referrer_catalog),
l AS (SELECT referrer, COUNT(*) AS n FROM good GROUP BY referrer),
m AS (SELECT referrer, COUNT(*) AS n FROM topic_good GROUP BY referrer)
SELECT c.referrer, CAST(COALESCE(l.n, 0) AS BIGINT) AS n_lines, CAST(COALESCE(m.n, 0) AS BIGINT) AS n_messages
FROM c LEFT JOIN l ON c.referrer = l.referrer LEFT JOIN m ON c.referrer = m.referrer
"""

_CATALOG_BRANDS = f"""brands AS (
  SELECT {_unquote("regexp_extract(',' || line, '(?s)" + _TOKEN + "', 1)")} AS brand FROM product_catalog
)"""

PRODUCTS_MISSING_FROM_CATALOG = f"""WITH {LOG_PARSE}, {TOPIC_DECODE}, {_CATALOG_BRANDS},
l AS (SELECT product, COUNT(*) AS n FROM good WHERE product IS NOT NULL GROUP BY product),
m AS (SELECT product, COUNT(*) AS n FROM topic_good WHERE product IS NOT NULL GROUP BY product),
b AS (SELECT COALESCE(l.product, m.product) AS product, COALESCE(l.n, 0) AS n_lines, COALESCE(m.n, 0) AS n_messages
      FROM l FULL OUTER JOIN m ON l.product = m.product)
SELECT product, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_messages AS BIGINT) AS n_messages
FROM b WHERE product NOT IN (SELECT brand FROM brands WHERE brand IS NOT NULL)
"""

CATALOG_BRAND_CASE_VARIANTS = f"""WITH {_CATALOG_BRANDS}
SELECT lower(brand) AS brand_lower, list_sort(list_distinct(list(brand))) AS spellings,
  CAST(COUNT(*) AS BIGINT) AS n_lines
FROM brands WHERE brand IS NOT NULL GROUP BY lower(brand) HAVING COUNT(DISTINCT brand) >= 2
"""

REFERRER_CATALOG_SCAN = """SELECT CAST(row_number() OVER (ORDER BY line) - 1 AS BIGINT) AS idx, line AS referrer
FROM referrer_catalog
"""

JSON_DECODE_LENIENT = f"""WITH {TOPIC_DECODE}
SELECT topic, "partition", "offset",
  CASE WHEN reason IS NULL THEN struct_pack("timestamp" := ts, {", ".join(f"{n} := {n}" for n in _TEXT)}) END AS event
FROM classified
"""

PRODUCT_CATALOG_SCAN = f"""WITH t AS (
  SELECT line, regexp_extract_all(',' || line, '(?s){_TOKEN}', 1) AS toks FROM product_catalog
)
SELECT CAST(row_number() OVER (ORDER BY line) - 1 AS BIGINT) AS idx,
  {_unquote("toks[1]")} AS product,
  {_unquote("toks[2]")} AS properties
FROM t
"""

# The lenient scan: tokens of every non-empty line, unclosed quotes run to
# the end, text after a closing quote stays in the field, 8 columns.
_LENIENT = (
    "CASE WHEN {x} IS NULL OR {x} = '' THEN NULL WHEN NOT starts_with({x}, '\"') THEN {x} "
    "ELSE replace(regexp_extract({x}, '(?s)^\"((?:[^\"]|\"\")*)(\")?(.*)$', 1), '\"\"', '\"') "
    "|| regexp_extract({x}, '(?s)^\"((?:[^\"]|\"\")*)(\")?(.*)$', 3) END"
)
CSV_ACTIVITY_SCAN = f"""WITH t AS (
  SELECT regexp_extract_all(',' || line, '(?s){_TOKEN}', 1) AS toks FROM click_log WHERE line <> ''
)
SELECT {", ".join(_LENIENT.format(x=f"toks[{i + 1}]") + f" AS {n}" for i, n in enumerate(_NAMES))}
FROM t
"""

# A visit begins where no event lies in the 30 minutes before.
_VISITS = """
marked AS (
  SELECT *, COALESCE("timestamp" - lag("timestamp") OVER w > 1800000, true) AS begins
  FROM good WHERE visitor IS NOT NULL WINDOW w AS (PARTITION BY visitor ORDER BY "timestamp")
),
numbered AS (
  SELECT *, SUM(CAST(begins AS INTEGER)) OVER (PARTITION BY visitor ORDER BY "timestamp") AS visit FROM marked
)"""

VISITOR_SESSIONS = f"""WITH {LOG_PARSE}, {_VISITS}
SELECT visitor, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, CAST(COUNT(*) AS BIGINT) AS events, {_COUNTS}
FROM numbered GROUP BY visitor, visit
"""

REFERRER_PURCHASE_CREDIT = f"""WITH {LOG_PARSE}, {_VISITS},
visits AS (
  SELECT COUNT(*) FILTER (action = 'purchase') AS bought,
    first(referrer ORDER BY "timestamp", referrer NULLS LAST) AS referrer
  FROM numbered GROUP BY visitor, visit
)
SELECT referrer, CAST(COUNT(*) AS BIGINT) AS visits, CAST(COUNT(*) FILTER (bought > 0) AS BIGINT) AS buying_visits,
  CAST(SUM(bought) AS BIGINT) AS purchases, COUNT(*) FILTER (bought > 0) / COUNT(*) AS purchase_rate
FROM visits GROUP BY referrer
"""

PAGE_TRANSITIONS = f"""WITH {LOG_PARSE}, {_VISITS},
steps AS (
  SELECT page, lag(page) OVER w AS before, lead(page) OVER w AS after
  FROM numbered WHERE page IS NOT NULL WINDOW w AS (PARTITION BY visitor, visit ORDER BY "timestamp", page)
),
moves AS (
  SELECT before AS from_page, page AS to_page FROM steps WHERE before IS DISTINCT FROM page
  UNION ALL
  SELECT page, NULL FROM steps WHERE after IS NULL
)
SELECT from_page, to_page, CAST(COUNT(*) AS BIGINT) AS moves FROM moves GROUP BY ALL
"""

# 5 January 1970 was a Monday.
VISITOR_RETENTION_BY_WEEK = f"""WITH {LOG_PARSE},
weeks AS (
  SELECT DISTINCT visitor, CAST(floor(("timestamp" - 345600000) / 604800000) AS BIGINT) AS week FROM good WHERE visitor IS NOT NULL
),
firsts AS (SELECT visitor, MIN(week) AS cohort FROM weeks GROUP BY visitor),
sizes AS (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY cohort)
SELECT cohort * 604800000 + 345600000 AS cohort_week, week - cohort AS weeks_later, CAST(n AS BIGINT) AS cohort_size,
  CAST(COUNT(*) AS BIGINT) AS active_visitors, COUNT(*) / n AS retention
FROM weeks JOIN firsts USING (visitor) JOIN sizes USING (cohort) GROUP BY cohort, week, n
"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH {LOG_PARSE},
bought AS (SELECT DISTINCT visitor, product FROM good WHERE action = 'purchase' AND visitor IS NOT NULL AND product IS NOT NULL),
pairs AS (
  SELECT a.product, b.product AS other_product, CAST(COUNT(*) AS BIGINT) AS shared_buyers
  FROM bought a JOIN bought b ON a.visitor = b.visitor AND a.product <> b.product GROUP BY ALL
)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY shared_buyers DESC, other_product) AS INTEGER) AS rank, other_product, shared_buyers
FROM pairs QUALIFY rank <= 10
"""

ABANDONED_CARTS = f"""WITH {LOG_PARSE},
carts AS (
  SELECT visitor, product, MAX("timestamp") AS last_cart FROM good
  WHERE action = 'add_to_cart' AND visitor IS NOT NULL AND product IS NOT NULL GROUP BY visitor, product
)
SELECT * FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM good g
  WHERE g.visitor = c.visitor AND g.product = c.product AND g.action = 'purchase' AND g."timestamp" >= c.last_cart
)
"""

MERGED_PRODUCT_TOTALS = f"""WITH {LOG_PARSE}, {_NEW_COUNTS}, {TOPIC_DECODE},
parts AS (
  SELECT product, pageviewcount, addtocartcount, purchasecount FROM new_rows WHERE "timestamp" < 1771113600000
  UNION ALL
  SELECT s.product, s.pageviewcount, s.addtocartcount, s.purchasecount
  FROM served_batch_counts s ANTI JOIN new_rows n ON s.product = n.product AND s."timestamp" = n."timestamp"
  WHERE s."timestamp" < 1771113600000
  UNION ALL
  SELECT product, {_COUNTS} FROM topic_good WHERE product IS NOT NULL AND "timestamp" >= 1771113600000 GROUP BY product
)
SELECT product, CAST(COALESCE(SUM(pageviewcount), 0) AS BIGINT) AS pageviewcount,
  CAST(COALESCE(SUM(addtocartcount), 0) AS BIGINT) AS addtocartcount,
  CAST(COALESCE(SUM(purchasecount), 0) AS BIGINT) AS purchasecount
FROM parts GROUP BY product
"""

STREAM_PREVIEW_ROWS = f"{RUNNING_TOTALS_BY_PRODUCT} ORDER BY product ASC NULLS FIRST LIMIT 100"

# The stream table as it would be had unknown keys been passed over from the start.
QUARANTINE_REPLAY = STREAM_TABLE.replace("WHEN NOT keys_ok THEN 'unknown_key'", "")

TRENDING_PRODUCTS_BY_HOUR = f"""WITH {TOPIC_DECODE},
views AS (
  SELECT "timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000 AS hour, product, CAST(COUNT(*) AS BIGINT) AS pageviewcount
  FROM topic_good WHERE action = 'page_view' AND product IS NOT NULL AND "timestamp" <> 0 GROUP BY ALL
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY pageviewcount DESC, product) AS INTEGER) AS rank, product, pageviewcount
FROM views QUALIFY rank <= 10
"""

SERVING_TABLE_LOOKUP_MANY = f"""{SERVED_AS_IS}
WHERE product IN ('Kestrel Provisions', 'Fen, Hollow & Co', 'O''Leary''s Larder', 'Café Noé', 'No Such Brand')
"""

ALL: dict[str, str] = {
    "activity_by_product": ACTIVITY_BY_PRODUCT,
    "drop_malformed_rows": DROP_MALFORMED_ROWS,
    "drop_malformed_rows_split_rule": DROP_MALFORMED_ROWS_SPLIT_RULE,
    "csv_line_quarantine": CSV_LINE_QUARANTINE,
    "log_file_summary": LOG_FILE_SUMMARY,
    "sql_over_activity": SQL_OVER_ACTIVITY,
    "activity_by_product_per_day": ACTIVITY_BY_PRODUCT_PER_DAY,
    "product_totals_from_log": PRODUCT_TOTALS_FROM_LOG,
    "product_conversion_rates": PRODUCT_CONVERSION_RATES,
    "top_products_by_page_views": TOP_PRODUCTS_BY_PAGE_VIEWS,
    "preview_rows": PREVIEW_ROWS,
    "visitor_activity_counts": VISITOR_ACTIVITY_COUNTS,
    "activity_by_referrer": ACTIVITY_BY_REFERRER,
    "activity_by_page": ACTIVITY_BY_PAGE,
    "distinct_visitors_by_product": DISTINCT_VISITORS_BY_PRODUCT,
    "ingest_time_restamp": INGEST_TIME_RESTAMP,
    "log_to_event_table": LOG_TO_EVENT_TABLE,
    "csv_activity_sink": DROP_MALFORMED_ROWS,
    "batch_upsert_sink": BATCH_UPSERT_SINK,
    "batch_job_with_quarantine": BATCH_UPSERT_SINK,
    "log_file_stream_counts": BATCH_UPSERT_SINK,
    "batch_job_strict": SERVED_AS_IS,
    "serving_table_read_back": SERVED_AS_IS,
    "serving_product_history": SERVING_PRODUCT_HISTORY,
    "serving_table_change_report": SERVING_TABLE_CHANGE_REPORT,
    "daily_batch_upsert_runs": DAILY_BATCH_UPSERT_RUNS,
    "activity_by_product_from_messages": ACTIVITY_BY_PRODUCT_FROM_MESSAGES,
    "message_quarantine": MESSAGE_QUARANTINE,
    "stream_table_batch_rebuild": STREAM_TABLE,
    "stream_job_lenient": STREAM_TABLE,
    "stream_upsert_sink": STREAM_TABLE,
    "stream_job_restart_from_checkpoint": STREAM_TABLE,
    "stream_job_recount_fresh_checkpoint": STREAM_TABLE,
    "running_totals_by_product": RUNNING_TOTALS_BY_PRODUCT,
    "stream_job_from_start_offsets": STREAM_JOB_FROM_START_OFFSETS,
    "topic_stream_source": TOPIC_STREAM_SOURCE,
    "late_event_report": LATE_EVENT_REPORT,
    "message_value_projection": MESSAGE_VALUE_PROJECTION,
    "key_modulo_routing": KEY_MODULO_ROUTING,
    "repeated_payload_report": REPEATED_PAYLOAD_REPORT,
    "topic_offset_summary": TOPIC_OFFSET_SUMMARY,
    "topic_to_event_table": TOPIC_TO_EVENT_TABLE,
    "unknown_action_report": UNKNOWN_ACTION_REPORT,
    "batch_stream_reconciliation": BATCH_STREAM_RECONCILIATION,
    "referrer_catalog_coverage": REFERRER_CATALOG_COVERAGE,
    "json_decode_lenient": JSON_DECODE_LENIENT,
    "csv_activity_scan": CSV_ACTIVITY_SCAN,
    "quarantine_reasons_by_hour": QUARANTINE_REASONS_BY_HOUR,
    "topic_to_event_table_stream": TOPIC_TO_EVENT_TABLE,
    "sql_over_microbatches": ACTIVITY_BY_PRODUCT_FROM_MESSAGES,
    "batch_job_external_store": BATCH_UPSERT_SINK,
    "stream_preview_rows": STREAM_PREVIEW_ROWS,
    "quarantine_replay": QUARANTINE_REPLAY,
    "trending_products_by_hour": TRENDING_PRODUCTS_BY_HOUR,
    "visitor_sessions": VISITOR_SESSIONS,
    "referrer_purchase_credit": REFERRER_PURCHASE_CREDIT,
    "page_transitions": PAGE_TRANSITIONS,
    "visitor_retention_by_week": VISITOR_RETENTION_BY_WEEK,
    "merged_product_totals": MERGED_PRODUCT_TOTALS,
    "abandoned_carts": ABANDONED_CARTS,
    "serving_table_lookup_many": SERVING_TABLE_LOOKUP_MANY,
}
