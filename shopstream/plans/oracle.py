"""Reference SQL for DuckDB stating what some jobs return.

The SQL runs over the input tables registered as views under their names
(``customer_topic``, ``purchase_topic``, ``order_lines``, ``price_bands``,
``label_weights``, ``id_lookups``). It decodes the topics with DuckDB's own
JSON functions, independently of the Spark code, so the tests can compare the
two. Times are emitted as zone-less UTC timestamps, whatever the session zone.
"""

from __future__ import annotations

# An ISO-8601 date-time (the only timestamp text that decodes), a zone suffix,
# and an 8-4-4-4-12 hexadecimal UUID.
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def _text(path: str) -> str:
    return (
        f"CASE WHEN json_type(v, '{path}') = 'VARCHAR' THEN json_extract_string(v, '{path}') "
        f"WHEN json_type(v, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v, '{path}')::VARCHAR END"
    )


def _money(path: str) -> str:
    return (
        f"CASE WHEN json_type(v, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
        f"THEN TRY_CAST(json_extract_string(v, '{path}') AS DECIMAL(10,2)) END"
    )


def _int(path: str) -> str:
    return f"CASE WHEN json_type(v, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '{path}') AS INTEGER) END"


def _ts(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{_ISO}') THEN "
        f"TRY_CAST(CASE WHEN regexp_matches({expr}, '{_ZONE}') THEN {expr} ELSE {expr} || '+00:00' END AS TIMESTAMPTZ) "
        f"AT TIME ZONE 'UTC' END"
    )


_PURCHASE_FIELDS = {
    "purchase_id": _text("$.data.purchase_id"),
    "customer_id": _text("$.data.customer_id"),
    "product_name": _text("$.data.product_name"),
    "product_category": _text("$.data.product_category"),
    "product_price": _money("$.data.product_price"),
    "quantity": _int("$.data.quantity"),
    "total_amount": _money("$.data.total_amount"),
    "purchase_date": _ts(_text("$.data.purchase_date")),
    "payment_method": _text("$.data.payment_method"),
    "store_location": _text("$.data.store_location"),
    "discount_amount": _money("$.data.discount_amount"),
    "tax_amount": _money("$.data.tax_amount"),
    "created_at": _ts(_text("$.data.created_at")),
}

_CUSTOMER_TEXT = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "country",
    "zip_code",
    "gender",
]


def _fields(fields: dict[str, str]) -> str:
    return ",\n        ".join(f"CASE WHEN ok THEN {expr} END AS {name}" for name, expr in fields.items())


_CUSTOMER_FIELDS = {name: _text(f"$.data.{name}") for name in _CUSTOMER_TEXT}
_CUSTOMER_FIELDS["date_of_birth"] = (
    "CASE WHEN regexp_matches(json_extract_string(v, '$.data.date_of_birth'), '^\\d{4}-\\d{2}-\\d{2}$') "
    "THEN TRY_CAST(json_extract_string(v, '$.data.date_of_birth') AS DATE) END"
)
_CUSTOMER_FIELDS["created_at"] = _ts(_text("$.data.created_at"))
_CUSTOMER_FIELDS["updated_at"] = _ts(_text("$.data.updated_at"))

# The envelope's event type and send time: as decoded (null unless data is an
# object), and as the envelope states them.
_ENVELOPE = ",\n        ".join(
    [
        f"CASE WHEN ok THEN {_text('$.event_type')} END AS event_type",
        f"CASE WHEN ok THEN {_ts(_text('$.timestamp'))} END AS sent_at",
        f"CASE WHEN json_type(v) = 'OBJECT' THEN {_text('$.event_type')} END AS envelope_event_type",
        f"CASE WHEN json_type(v) = 'OBJECT' THEN {_ts(_text('$.timestamp'))} END AS envelope_sent_at",
    ]
)

_RAW = """
{name}_raw AS (
    SELECT {distinct} topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS broker_time,
           CASE WHEN key IS NOT NULL THEN decode(key) END AS record_key,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS raw
    FROM {table}
),
{name}_json AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v FROM {name}_raw
),
{name}_ok AS (
    SELECT *, COALESCE(json_type(v) = 'OBJECT' AND json_type(v, '$.data') = 'OBJECT', FALSE) AS ok
    FROM {name}_json
)"""

# Distinct purchase records, decoded, with their reject reason (NULL = accepted),
# and the current purchases (last write wins per key).
PURCHASE_CTES = (
    _RAW.format(name="p", table="purchase_topic", distinct="DISTINCT")
    + f""",
p_dec AS (
    SELECT topic, "partition", "offset", broker_time, record_key, raw, v, ok,
        {_ENVELOPE},
        {_fields(_PURCHASE_FIELDS)}
    FROM p_ok
),
p_chk AS (
    SELECT *, CASE
        WHEN NOT ok THEN 'malformed_json'
        WHEN purchase_id IS NULL THEN 'null_id'
        WHEN NOT regexp_full_match(purchase_id, '{_UUID}')
             OR (customer_id IS NOT NULL AND NOT regexp_full_match(customer_id, '{_UUID}')) THEN 'invalid_uuid'
        WHEN customer_id IS NULL OR purchase_date IS NULL OR product_category IS NULL THEN 'null_key'
    END AS reject_reason
    FROM p_dec
),
p_acc AS (
    SELECT * REPLACE (lower(customer_id) AS customer_id, lower(purchase_id) AS purchase_id)
    FROM p_chk WHERE reject_reason IS NULL
),
purchases AS (
    SELECT * FROM p_acc
    QUALIFY row_number() OVER (PARTITION BY customer_id, purchase_id ORDER BY "offset" DESC, "partition" DESC) = 1
)"""
)

CUSTOMER_CTES = (
    _RAW.format(name="c", table="customer_topic", distinct="DISTINCT")
    + f""",
c_dec AS (
    SELECT topic, "partition", "offset", broker_time, record_key, raw, v, ok,
        {_ENVELOPE},
        {_fields(_CUSTOMER_FIELDS)}
    FROM c_ok
),
c_chk AS (
    SELECT *, CASE
        WHEN NOT ok THEN 'malformed_json'
        WHEN customer_id IS NULL THEN 'null_id'
        WHEN NOT regexp_full_match(customer_id, '{_UUID}') THEN 'invalid_uuid'
    END AS reject_reason
    FROM c_dec
),
c_acc AS (
    SELECT * REPLACE (lower(customer_id) AS customer_id) FROM c_chk WHERE reject_reason IS NULL
),
customers AS (
    SELECT * FROM c_acc
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY "offset" DESC, "partition" DESC) = 1
)"""
)


def _avg(total: str, count: str, target: str = "DECIMAL(10,2)") -> str:
    """total / count rounded half up to cents, in integer cents (no floating point)."""
    return f"((((({total}) * 100)::HUGEINT * 2 + ({count})) // (2 * ({count})))::DECIMAL(38,0) * 0.01)::{target}"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


CATEGORY_STATS_SQL = _with(PURCHASE_CTES) + """
SELECT product_category, count(*)::BIGINT AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM purchases GROUP BY product_category
"""

TOP_CATEGORIES_SQL = _with(PURCHASE_CTES) + """
SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category ASC NULLS LAST))::INTEGER AS rank,
       product_category, purchases, revenue
FROM (SELECT product_category, count(*)::BIGINT AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue
      FROM purchases GROUP BY product_category)
"""

PURCHASE_TOTALS_SQL = _with(PURCHASE_CTES) + """
SELECT count(*)::BIGINT AS total_purchases, sum(total_amount)::DECIMAL(20,2) AS total_revenue,
       """ + _avg("sum(total_amount)", "count(*)") + """ AS average_order_value
FROM purchases HAVING count(*) > 0
"""

PAYMENT_DISTRIBUTION_SQL = _with(PURCHASE_CTES) + """
SELECT payment_method, count(*)::BIGINT AS purchases FROM purchases GROUP BY payment_method
"""

DAILY_REVENUE_SQL = _with(PURCHASE_CTES) + """
SELECT purchase_date::DATE AS day, count(*)::BIGINT AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM purchases GROUP BY 1
"""

HOURLY_PURCHASE_PROFILE_SQL = _with(PURCHASE_CTES) + """
SELECT hour(purchase_date)::INTEGER AS hour, count(*)::BIGINT AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM purchases GROUP BY 1
"""

SPLIT_REJECTS_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT topic, "partition", "offset", broker_time, reject_reason, raw AS raw_value FROM p_chk WHERE reject_reason IS NOT NULL
UNION ALL
SELECT topic, "partition", "offset", broker_time, reject_reason, raw AS raw_value FROM c_chk WHERE reject_reason IS NOT NULL
"""

CUSTOMER_TOTALS_SQL = _with(CUSTOMER_CTES) + """
SELECT count(*)::BIGINT AS total_customers,
       (count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_cities,
       (count(DISTINCT state) + max(CASE WHEN state IS NULL THEN 1 ELSE 0 END))::BIGINT AS unique_states
FROM customers HAVING count(*) > 0
"""

GENDER_DISTRIBUTION_SQL = _with(CUSTOMER_CTES) + """
SELECT gender, count(*)::BIGINT AS customers FROM customers GROUP BY gender
"""

KNOWN_CUSTOMERS_SQL = _with(CUSTOMER_CTES) + """
SELECT DISTINCT customer_id FROM c_acc
"""

# Per-customer summary over the current purchases, as of 2026-04-01.
SUMMARY_CTE = """
fav AS (
    SELECT customer_id, arg_min(product_category, (-n, product_category)) AS favorite_category
    FROM (SELECT customer_id, product_category, count(*) AS n FROM purchases
          WHERE product_category IS NOT NULL GROUP BY ALL) GROUP BY customer_id
),
pay AS (
    SELECT customer_id, arg_min(payment_method, (-n, payment_method)) AS preferred_payment_method
    FROM (SELECT customer_id, payment_method, count(*) AS n FROM purchases
          WHERE payment_method IS NOT NULL GROUP BY ALL) GROUP BY customer_id
),
summary AS (
    SELECT s.customer_id, s.total_purchases, s.total_spent,
           """ + _avg("s.total_spent", "s.total_purchases") + """ AS average_order_value,
           s.first_purchase_date, s.last_purchase_date, fav.favorite_category, pay.preferred_payment_method,
           TIMESTAMP '2026-04-01 00:00:00' AS last_updated
    FROM (SELECT customer_id, count(*)::INTEGER AS total_purchases, sum(total_amount)::DECIMAL(20,2) AS total_spent,
                 min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date
          FROM purchases GROUP BY customer_id) s
    LEFT JOIN fav USING (customer_id) LEFT JOIN pay USING (customer_id)
)"""

CUSTOMER_SUMMARY_SQL = _with(PURCHASE_CTES, SUMMARY_CTE) + """
SELECT * FROM summary
"""

REVENUE_BY_STATE_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT c.state, count(*)::BIGINT AS purchases, sum(p.total_amount)::DECIMAL(20,2) AS revenue,
       count(DISTINCT p.customer_id)::BIGINT AS customers
FROM purchases p JOIN customers c USING (customer_id) GROUP BY c.state
"""

ORPHAN_PURCHASES_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT customer_id, purchase_id, purchase_date, total_amount FROM purchases
WHERE customer_id NOT IN (SELECT customer_id FROM customers)
"""

INACTIVE_CUSTOMERS_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT customer_id, email, created_at FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM purchases)
"""

LATE_ARRIVALS_SQL = _with(PURCHASE_CTES) + """
SELECT lateness_days, count(*)::BIGINT AS records, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT floor((epoch_us(broker_time) - epoch_us(purchase_date)) / 86400000000.0)::INTEGER AS lateness_days
      FROM p_acc) GROUP BY lateness_days
"""

REJECT_SUMMARY_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT topic, reject_reason, rejects, rejects / total AS share
FROM (SELECT topic, reject_reason, count(*)::BIGINT AS rejects, sum(count(*)) OVER (PARTITION BY topic) AS total
      FROM (SELECT topic, reject_reason FROM p_chk UNION ALL SELECT topic, reject_reason FROM c_chk)
      GROUP BY topic, reject_reason)
WHERE reject_reason IS NOT NULL
"""

NORMALIZE_PRICES_SQL = """
WITH banded AS (
    SELECT l.line_id, l.product_category, l.list_price,
           least(greatest(l.list_price::DECIMAL(30,10), COALESCE(b.min_price, 10.00)), COALESCE(b.max_price, 100.00))::DECIMAL(30,10) AS p
    FROM order_lines l LEFT JOIN price_bands b USING (product_category)
)
SELECT line_id, product_category, list_price,
       CASE WHEN list_price IS NULL THEN NULL
            WHEN p < 10 THEN round_even(p, 2)
            WHEN p < 100 THEN round_even(p * 2, 0) / 2
            ELSE round_even(p, 0) END::DECIMAL(10,2) AS product_price
FROM banded
"""

PRICE_PURCHASES_SQL = """
WITH banded AS (
    SELECT l.line_id, l.quantity, l.discount_rate::DECIMAL(6,4) AS rate,
           least(greatest(l.list_price::DECIMAL(30,10), COALESCE(b.min_price, 10.00)), COALESCE(b.max_price, 100.00))::DECIMAL(30,10) AS p,
           l.list_price
    FROM order_lines l LEFT JOIN price_bands b USING (product_category)
),
priced AS (
    SELECT line_id, quantity, rate,
           CASE WHEN list_price IS NULL THEN NULL
                WHEN p < 10 THEN round_even(p, 2)
                WHEN p < 100 THEN round_even(p * 2, 0) / 2
                ELSE round_even(p, 0) END::DECIMAL(10,2) AS product_price
    FROM banded
)
SELECT line_id, product_price, quantity,
       round(product_price * quantity * rate, 2)::DECIMAL(10,2) AS discount_amount,
       round((product_price * quantity - product_price * quantity * rate) * 0.08, 2)::DECIMAL(10,2) AS tax_amount,
       round((product_price * quantity - product_price * quantity * rate) * 1.08, 2)::DECIMAL(10,2) AS total_amount
FROM priced
"""

ASSIGN_WEIGHTED_SQL = """
WITH w AS (
    SELECT DISTINCT attribute, COALESCE(group_key, '') AS group_key, position, label, weight FROM label_weights
),
iv AS (
    SELECT attribute, group_key, label,
           (sum(weight) OVER (PARTITION BY attribute, group_key ORDER BY position) - weight)
             / sum(weight) OVER (PARTITION BY attribute, group_key) AS lo,
           CASE WHEN position = max(position) OVER (PARTITION BY attribute, group_key) THEN 'infinity'::DOUBLE
                ELSE sum(weight) OVER (PARTITION BY attribute, group_key ORDER BY position)
                     / sum(weight) OVER (PARTITION BY attribute, group_key) END AS hi
    FROM w
),
u AS (
    SELECT line_id, month(purchase_date AT TIME ZONE 'UTC')::VARCHAR AS m,
           ('0x' || substr(md5('42:payment_method:' || line_id), 1, 8))::UBIGINT / 4294967296.0 AS u_pay,
           ('0x' || substr(md5('42:product_category:' || line_id), 1, 8))::UBIGINT / 4294967296.0 AS u_cat
    FROM order_lines
)
SELECT u.line_id, p.label AS payment_method, c.label AS season_category
FROM u
LEFT JOIN iv p ON p.attribute = 'payment_method' AND p.group_key = '' AND u.u_pay >= p.lo AND u.u_pay < p.hi
LEFT JOIN iv c ON c.attribute = 'product_category' AND c.group_key = u.m AND u.u_cat >= c.lo AND u.u_cat < c.hi
"""

_CUSTOMER_OUT = ", ".join(
    ["customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state", "country", "zip_code",
     "date_of_birth", "gender", "created_at", "updated_at"]
)
_PURCHASE_OUT = ", ".join(
    ["customer_id", "purchase_id", "product_name", "product_category", "product_price", "quantity", "total_amount",
     "purchase_date", "payment_method", "store_location", "discount_amount", "tax_amount", "created_at"]
)
_ALL_RECORDS = "SELECT ALL topic"

DECODE_PURCHASES_SQL = _with(PURCHASE_CTES.replace("SELECT DISTINCT topic", _ALL_RECORDS)) + f"""
SELECT topic, "partition", "offset", record_key, broker_time, ok AS payload_ok, event_type, sent_at, {_PURCHASE_OUT}
FROM p_dec
"""

DECODE_CUSTOMERS_SQL = _with(CUSTOMER_CTES.replace("SELECT DISTINCT topic", _ALL_RECORDS)) + f"""
SELECT topic, "partition", "offset", record_key, broker_time, ok AS payload_ok, event_type, sent_at, {_CUSTOMER_OUT}
FROM c_dec
"""

CURRENT_CUSTOMERS_SQL = _with(CUSTOMER_CTES) + f"SELECT {_CUSTOMER_OUT} FROM customers"
CURRENT_PURCHASES_SQL = _with(PURCHASE_CTES) + f"SELECT {_PURCHASE_OUT} FROM purchases"

# The day- and category-keyed query tables: latest change per their own keys.
QUERY_TABLE_CTES = """
by_date AS (
    SELECT strftime(purchase_date, '%Y-%m-%d') AS date_bucket, purchase_date AS purchase_time, purchase_id, customer_id,
           product_name, product_category, product_price, quantity, total_amount, payment_method, store_location
    FROM p_acc
    QUALIFY row_number() OVER (PARTITION BY strftime(purchase_date, '%Y-%m-%d'), purchase_date, purchase_id
                               ORDER BY "offset" DESC, "partition" DESC) = 1
),
by_category AS (
    SELECT product_category, purchase_date, purchase_id, customer_id, product_name, product_price, quantity,
           total_amount, payment_method, store_location
    FROM p_acc
    QUALIFY row_number() OVER (PARTITION BY product_category, purchase_date, purchase_id
                               ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

PROJECT_BY_DATE_SQL = _with(PURCHASE_CTES, QUERY_TABLE_CTES) + "SELECT * FROM by_date"
PROJECT_BY_CATEGORY_SQL = _with(PURCHASE_CTES, QUERY_TABLE_CTES) + "SELECT * FROM by_category"

PURCHASES_IN_RANGE_SQL = _with(PURCHASE_CTES, QUERY_TABLE_CTES) + """
SELECT * FROM by_date
WHERE purchase_time >= TIMESTAMP '2025-12-01 00:00:00' AND purchase_time < TIMESTAMP '2025-12-08 00:00:00'
"""

CATEGORY_TIMELINE_SQL = _with(PURCHASE_CTES, QUERY_TABLE_CTES) + """
SELECT * FROM by_category
WHERE product_category = 'Electronics'
  AND purchase_date >= TIMESTAMP '2025-10-01 00:00:00' AND purchase_date < TIMESTAMP '2026-01-01 00:00:00'
"""

# The event log: every distinct record of both topics.
EVENT_LOG_CTE = """
events AS (
    SELECT lower(md5(topic || ':' || "partition" || ':' || "offset")) AS h,
           COALESCE(envelope_event_type, 'unknown') AS event_type,
           COALESCE(envelope_sent_at, broker_time) AS event_timestamp,
           lower(customer_id) AS customer_id, raw AS event_data, reject_reason IS NULL AS processed,
           broker_time AS created_at
    FROM (SELECT topic, "partition", "offset", broker_time, envelope_event_type, envelope_sent_at, customer_id, raw, reject_reason FROM p_chk
          UNION ALL
          SELECT topic, "partition", "offset", broker_time, envelope_event_type, envelope_sent_at, customer_id, raw, reject_reason FROM c_chk)
),
event_log AS (
    SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS event_id,
           event_type, event_timestamp, customer_id, event_data, processed, created_at
    FROM events
)"""

BUILD_EVENT_LOG_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES, EVENT_LOG_CTE) + "SELECT * FROM event_log"

EVENTS_BY_TYPE_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES, EVENT_LOG_CTE) + """
SELECT * FROM event_log
WHERE event_type = 'purchase_made'
  AND event_timestamp >= TIMESTAMP '2026-02-01 00:00:00' AND event_timestamp < TIMESTAMP '2026-02-02 00:00:00'
"""

CUSTOMER_VERSIONS_SQL = _with(CUSTOMER_CTES) + f"""
SELECT {_CUSTOMER_OUT},
       row_number() OVER w::INTEGER AS version,
       broker_time AS valid_from,
       lead(broker_time) OVER w AS valid_to,
       lead("offset") OVER w IS NULL AS is_current
FROM c_acc
WINDOW w AS (PARTITION BY customer_id ORDER BY "offset", "partition")
"""

DUPLICATE_MESSAGES_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT topic, records, distinct_records, records - distinct_records AS replayed_rows, distinct_keys,
       accepted - distinct_keys AS resent_messages
FROM (
    SELECT r.topic, r.records, d.distinct_records, d.accepted, d.distinct_keys
    FROM (SELECT topic, count(*)::BIGINT AS records FROM purchase_topic GROUP BY topic) r
    JOIN (SELECT topic, count(*)::BIGINT AS distinct_records,
                 count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS accepted,
                 count(DISTINCT CASE WHEN reject_reason IS NULL THEN lower(customer_id) || '|' || lower(purchase_id) END)::BIGINT AS distinct_keys
          FROM p_chk GROUP BY topic) d USING (topic)
    UNION ALL
    SELECT r.topic, r.records, d.distinct_records, d.accepted, d.distinct_keys
    FROM (SELECT topic, count(*)::BIGINT AS records FROM customer_topic GROUP BY topic) r
    JOIN (SELECT topic, count(*)::BIGINT AS distinct_records,
                 count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS accepted,
                 count(DISTINCT CASE WHEN reject_reason IS NULL THEN lower(customer_id) END)::BIGINT AS distinct_keys
          FROM c_chk GROUP BY topic) d USING (topic)
)
"""

PRICING_AUDIT_SQL = _with(PURCHASE_CTES) + """
SELECT customer_id, purchase_id, total_amount, expected_total, (total_amount - expected_total)::DECIMAL(20,2) AS difference
FROM (SELECT customer_id, purchase_id, total_amount,
             (product_price * quantity - discount_amount + tax_amount)::DECIMAL(20,2) AS expected_total
      FROM purchases
      WHERE product_price IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL
        AND discount_amount IS NOT NULL AND tax_amount IS NOT NULL)
WHERE abs(total_amount - expected_total) > 0.01
"""

SHARED_EMAILS_SQL = _with(CUSTOMER_CTES) + r"""
SELECT email, count(*)::BIGINT AS customers, list(customer_id ORDER BY customer_id) AS customer_ids
FROM (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, customer_id FROM customers WHERE email IS NOT NULL)
GROUP BY email HAVING count(*) >= 2
"""

PAYMENT_BY_CATEGORY_SQL = _with(PURCHASE_CTES) + """
SELECT product_category, payment_method, purchases,
       purchases / sum(purchases) OVER (PARTITION BY product_category) AS share
FROM (SELECT product_category, payment_method, count(*)::BIGINT AS purchases FROM purchases GROUP BY ALL)
"""

QUANTITY_DISTRIBUTION_SQL = _with(PURCHASE_CTES) + """
SELECT product_category, quantity, count(*)::BIGINT AS purchases, (quantity::BIGINT * count(*))::BIGINT AS units
FROM purchases GROUP BY product_category, quantity
"""

DISCOUNT_USAGE_SQL = _with(PURCHASE_CTES) + """
SELECT product_category, count(*)::BIGINT AS purchases,
       count(*) FILTER (WHERE discount_amount > 0)::BIGINT AS discounted,
       (count(*) FILTER (WHERE discount_amount > 0))::DOUBLE / count(*) AS discount_share,
       sum(discount_amount)::DECIMAL(20,2) AS total_discount, sum(tax_amount)::DECIMAL(20,2) AS total_tax
FROM purchases GROUP BY product_category
"""

PURCHASES_WITH_CATEGORY_SQL = _with(PURCHASE_CTES) + f"SELECT {_PURCHASE_OUT} FROM purchases WHERE product_category = 'Home & Garden'"

PURCHASES_AT_SQL = _with(PURCHASE_CTES) + f"""
SELECT {_PURCHASE_OUT} FROM purchases
WHERE purchase_date = (SELECT arg_min(purchase_date, (purchase_id, customer_id)) FROM purchases)
"""

CUSTOMER_PURCHASES_SQL = _with(PURCHASE_CTES) + f"""
SELECT {_PURCHASE_OUT} FROM purchases WHERE customer_id = '3c9f00c6-1b72-45ca-acd6-022c97a27077'
"""

CUSTOMERS_BY_CITY_SQL = _with(CUSTOMER_CTES) + f"SELECT {_CUSTOMER_OUT} FROM customers WHERE city = 'Marquibar Falls'"

CUSTOMERS_BY_EMAIL_SQL = _with(CUSTOMER_CTES) + f"""
SELECT {_CUSTOMER_OUT} FROM customers WHERE email = (SELECT min(email) FROM customers)
"""

CUSTOMERS_BY_ID_SQL = _with(CUSTOMER_CTES) + f"""
SELECT {_CUSTOMER_OUT} FROM customers
WHERE customer_id IN (SELECT lower(customer_id) FROM id_lookups WHERE customer_id IS NOT NULL)
"""

SUMMARIES_BY_ID_SQL = _with(PURCHASE_CTES, SUMMARY_CTE) + """
SELECT * FROM summary WHERE customer_id IN (SELECT lower(customer_id) FROM id_lookups WHERE customer_id IS NOT NULL)
"""

TOP_CUSTOMERS_BY_SPEND_SQL = _with(PURCHASE_CTES, SUMMARY_CTE) + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id)::INTEGER AS rank,
           customer_id, total_purchases, total_spent, average_order_value FROM summary)
WHERE rank <= 10
"""

CUSTOMER_PURCHASE_FREQUENCY_SQL = _with(PURCHASE_CTES, SUMMARY_CTE) + """
SELECT total_purchases AS purchases_per_customer, count(*)::BIGINT AS customers, sum(total_spent)::DECIMAL(20,2) AS revenue
FROM summary GROUP BY total_purchases
"""

CUSTOMER_PROFILES_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES, SUMMARY_CTE) + """
SELECT c.customer_id, c.city, c.state, c.gender, c.date_of_birth,
       COALESCE(s.total_purchases, 0)::INTEGER AS total_purchases, COALESCE(s.total_spent, 0)::DECIMAL(20,2) AS total_spent,
       s.average_order_value, s.last_purchase_date, s.favorite_category
FROM customers c LEFT JOIN summary s USING (customer_id)
"""

TOP_LOCATIONS_SQL = _with(CUSTOMER_CTES) + """
SELECT 'city' AS kind, rank, location, customers FROM (
    SELECT city AS location, count(*)::BIGINT AS customers,
           row_number() OVER (ORDER BY count(*) DESC, city ASC NULLS LAST)::INTEGER AS rank
    FROM customers GROUP BY city) WHERE rank <= 10
UNION ALL
SELECT 'state' AS kind, rank, location, customers FROM (
    SELECT state AS location, count(*)::BIGINT AS customers,
           row_number() OVER (ORDER BY count(*) DESC, state ASC NULLS LAST)::INTEGER AS rank
    FROM customers GROUP BY state) WHERE rank <= 10
"""

NEW_CUSTOMERS_PER_DAY_SQL = _with(CUSTOMER_CTES) + """
SELECT day, customers,
       CASE WHEN day IS NOT NULL THEN sum(customers) OVER (ORDER BY day NULLS LAST ROWS UNBOUNDED PRECEDING) END::BIGINT
         AS cumulative_customers
FROM (SELECT created_at::DATE AS day, count(*)::BIGINT AS customers FROM customers GROUP BY 1)
"""

CATEGORY_DAILY_REVENUE_SQL = _with(PURCHASE_CTES) + """
SELECT product_category, purchase_date::DATE AS day, count(*)::BIGINT AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM purchases GROUP BY 1, 2
"""

MONTHLY_CATEGORY_SHARE_SQL = _with(PURCHASE_CTES) + """
SELECT month, product_category, purchases, purchases / sum(purchases) OVER (PARTITION BY month) AS share
FROM (SELECT month(purchase_date)::INTEGER AS month, product_category, count(*)::BIGINT AS purchases FROM purchases GROUP BY 1, 2)
"""

STORE_REVENUE_SQL = _with(PURCHASE_CTES) + """
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_location ASC NULLS LAST)::INTEGER AS rank,
       store_location, purchases, revenue, customers
FROM (SELECT store_location, count(*)::BIGINT AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue,
             count(DISTINCT customer_id)::BIGINT AS customers FROM purchases GROUP BY store_location)
"""

REVENUE_BY_GENDER_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT gender, purchases, revenue, """ + _avg("revenue", "purchases") + """ AS average_order_value
FROM (SELECT c.gender, count(*)::BIGINT AS purchases, sum(p.total_amount)::DECIMAL(20,2) AS revenue
      FROM purchases p JOIN customers c USING (customer_id) GROUP BY c.gender)
"""

REVENUE_BY_AGE_BAND_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT age_band, count(*)::BIGINT AS purchases, sum(total_amount)::DECIMAL(20,2) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM (
    SELECT p.customer_id, p.total_amount,
           CASE WHEN c.date_of_birth IS NULL THEN NULL
                WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
                WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24'
                ELSE 'under 18' END AS age_band
    FROM purchases p
    JOIN (SELECT *, 2026 - year(date_of_birth)
                    - CASE WHEN strftime(date_of_birth, '%m%d') > '0401' THEN 1 ELSE 0 END AS age
          FROM customers) c USING (customer_id))
GROUP BY age_band
"""

RECENT_PURCHASES_PER_CUSTOMER_SQL = _with(PURCHASE_CTES) + """
SELECT customer_id, rank, purchase_id, purchase_date, product_category, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY purchase_date DESC, purchase_id)::INTEGER AS rank
    FROM purchases) WHERE rank <= 3
"""

RUNNING_CATEGORY_REVENUE_SQL = _with(PURCHASE_CTES) + """
SELECT product_category, day, revenue,
       sum(revenue) OVER (PARTITION BY product_category ORDER BY day ROWS UNBOUNDED PRECEDING)::DECIMAL(20,2) AS cumulative_revenue
FROM (SELECT product_category, purchase_date::DATE AS day, sum(total_amount)::DECIMAL(20,2) AS revenue FROM purchases GROUP BY 1, 2)
"""

MOVING_AVERAGE_REVENUE_SQL = _with(PURCHASE_CTES) + """,
daily AS (SELECT purchase_date::DATE AS day, sum(total_amount)::DECIMAL(20,2) AS revenue FROM purchases GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM daily),
dense AS (SELECT calendar.day, COALESCE(daily.revenue, 0)::DECIMAL(20,2) AS revenue FROM calendar LEFT JOIN daily USING (day))
SELECT day, revenue, """ + _avg("sum(revenue) OVER w", "count(*) OVER w", "DECIMAL(20,2)") + """ AS avg_7d
FROM dense WINDOW w AS (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

TOP_PRODUCTS_SQL = _with(PURCHASE_CTES) + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY units DESC, revenue DESC NULLS LAST, product_name ASC NULLS LAST)::INTEGER AS rank,
           product_name, units, purchases, revenue
    FROM (SELECT product_name, COALESCE(sum(quantity), 0)::BIGINT AS units, count(*)::BIGINT AS purchases,
                 sum(total_amount)::DECIMAL(20,2) AS revenue FROM purchases GROUP BY product_name))
WHERE rank <= 20
"""

INGEST_THROUGHPUT_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """,
counts AS (
    SELECT topic, date_trunc('minute', broker_time) AS minute, count(*)::BIGINT AS events,
           count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS errors
    FROM (SELECT topic, broker_time, reject_reason FROM p_chk UNION ALL SELECT topic, broker_time, reject_reason FROM c_chk)
    GROUP BY 1, 2
)
SELECT topic, minute, events, errors,
       sum(events) OVER w::BIGINT AS running_events, sum(errors) OVER w::BIGINT AS running_errors,
       sum(events) OVER w / ((epoch(minute) - epoch(min(minute) OVER (PARTITION BY topic))) / 60 + 1) AS events_per_minute
FROM counts WINDOW w AS (PARTITION BY topic ORDER BY minute ROWS UNBOUNDED PRECEDING)
"""

INGEST_THROUGHPUT_STREAM_SQL = _with(PURCHASE_CTES, CUSTOMER_CTES) + """
SELECT topic, date_trunc('minute', broker_time) AS minute, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE reject_reason IS NOT NULL)::BIGINT AS errors
FROM (SELECT topic, broker_time, reject_reason FROM p_chk UNION ALL SELECT topic, broker_time, reject_reason FROM c_chk)
GROUP BY 1, 2
"""

DEDUPE_TOPIC_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", "timestampType"
FROM purchase_topic
"""

TOPIC_FROM_OFFSETS_SQL = """
SELECT t.key, t.value, t.topic, t."partition", t."offset", t."timestamp" AT TIME ZONE 'UTC' AS "timestamp", t."timestampType"
FROM purchase_topic t
JOIN (SELECT "partition", quantile_disc("offset", 0.5) AS start_offset
      FROM (SELECT DISTINCT "partition", "offset" FROM purchase_topic) GROUP BY "partition") s USING ("partition")
WHERE t."offset" >= s.start_offset
"""

ASSIGN_CUSTOMERS_SQL = _with(CUSTOMER_CTES) + """,
ids AS (SELECT customer_id, (row_number() OVER (ORDER BY customer_id) - 1)::BIGINT AS position FROM customers),
n AS (SELECT count(*) AS n FROM customers),
drawn AS (
    SELECT l.line_id,
           floor(('0x' || substr(md5('42:customer_id:' || l.line_id), 1, 8))::UBIGINT / 4294967296.0 * n.n)::BIGINT AS position,
           md5('42:new_customer:' || l.line_id) AS h
    FROM order_lines l, n WHERE l.customer_id IS NULL
)
SELECT line_id, customer_id, FALSE AS assigned FROM order_lines WHERE customer_id IS NOT NULL
UNION ALL
SELECT d.line_id,
       COALESCE(ids.customer_id, substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-'
                                 || substr(h, 17, 4) || '-' || substr(h, 21, 12)) AS customer_id,
       TRUE AS assigned
FROM drawn d LEFT JOIN ids USING (position)
"""

EXPORT_CUSTOMERS_JSON_SQL = CURRENT_CUSTOMERS_SQL
EXPORT_CATEGORY_CSV_SQL = TOP_CATEGORIES_SQL
INGEST_CUSTOMERS_SQL = CURRENT_CUSTOMERS_SQL
INGEST_PURCHASES_SQL = CURRENT_PURCHASES_SQL
LIVE_CATEGORY_REVENUE_SQL = CATEGORY_STATS_SQL

ORACLE_SQL = {
    "decode_purchases": DECODE_PURCHASES_SQL,
    "decode_customers": DECODE_CUSTOMERS_SQL,
    "current_customers": CURRENT_CUSTOMERS_SQL,
    "current_purchases": CURRENT_PURCHASES_SQL,
    "project_by_date": PROJECT_BY_DATE_SQL,
    "project_by_category": PROJECT_BY_CATEGORY_SQL,
    "purchases_in_range": PURCHASES_IN_RANGE_SQL,
    "category_timeline": CATEGORY_TIMELINE_SQL,
    "build_event_log": BUILD_EVENT_LOG_SQL,
    "events_by_type": EVENTS_BY_TYPE_SQL,
    "customer_versions": CUSTOMER_VERSIONS_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
    "pricing_audit": PRICING_AUDIT_SQL,
    "shared_emails": SHARED_EMAILS_SQL,
    "payment_by_category": PAYMENT_BY_CATEGORY_SQL,
    "quantity_distribution": QUANTITY_DISTRIBUTION_SQL,
    "discount_usage": DISCOUNT_USAGE_SQL,
    "purchases_with_category": PURCHASES_WITH_CATEGORY_SQL,
    "purchases_at": PURCHASES_AT_SQL,
    "customer_purchases": CUSTOMER_PURCHASES_SQL,
    "customers_by_city": CUSTOMERS_BY_CITY_SQL,
    "customers_by_email": CUSTOMERS_BY_EMAIL_SQL,
    "customers_by_id": CUSTOMERS_BY_ID_SQL,
    "summaries_by_id": SUMMARIES_BY_ID_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "customer_purchase_frequency": CUSTOMER_PURCHASE_FREQUENCY_SQL,
    "customer_profiles": CUSTOMER_PROFILES_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "new_customers_per_day": NEW_CUSTOMERS_PER_DAY_SQL,
    "category_daily_revenue": CATEGORY_DAILY_REVENUE_SQL,
    "monthly_category_share": MONTHLY_CATEGORY_SHARE_SQL,
    "store_revenue": STORE_REVENUE_SQL,
    "revenue_by_gender": REVENUE_BY_GENDER_SQL,
    "revenue_by_age_band": REVENUE_BY_AGE_BAND_SQL,
    "recent_purchases_per_customer": RECENT_PURCHASES_PER_CUSTOMER_SQL,
    "running_category_revenue": RUNNING_CATEGORY_REVENUE_SQL,
    "moving_average_revenue": MOVING_AVERAGE_REVENUE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "ingest_throughput": INGEST_THROUGHPUT_SQL,
    "topic_from_offsets": TOPIC_FROM_OFFSETS_SQL,
    "assign_customers": ASSIGN_CUSTOMERS_SQL,
    "export_customers_json": EXPORT_CUSTOMERS_JSON_SQL,
    "export_category_csv": EXPORT_CATEGORY_CSV_SQL,
    "category_stats": CATEGORY_STATS_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "purchase_totals": PURCHASE_TOTALS_SQL,
    "payment_distribution": PAYMENT_DISTRIBUTION_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "hourly_purchase_profile": HOURLY_PURCHASE_PROFILE_SQL,
    "split_rejects": SPLIT_REJECTS_SQL,
    "customer_totals": CUSTOMER_TOTALS_SQL,
    "gender_distribution": GENDER_DISTRIBUTION_SQL,
    "known_customers": KNOWN_CUSTOMERS_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "revenue_by_state": REVENUE_BY_STATE_SQL,
    "orphan_purchases": ORPHAN_PURCHASES_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "normalize_prices": NORMALIZE_PRICES_SQL,
    "price_purchases": PRICE_PURCHASES_SQL,
    "assign_weighted": ASSIGN_WEIGHTED_SQL,
}
