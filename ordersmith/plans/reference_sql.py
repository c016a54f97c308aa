"""DuckDB statements that state what each query returns.

They read the landing tables as views named ``customer_rows``, ``order_rows``,
``product_rows`` and ``landing_files`` and spell out every rule in plain SQL,
independently of the Spark code, so tests can compare the two on the same
tables.  Shared steps are common table expressions built from the fragments
below; each public constant is one complete statement.
"""

from __future__ import annotations

from ordersmith.functions.status import CANONICAL_STATUSES, STATUS_ALIASES
from ordersmith.functions.text import NULL_TOKENS, WHITE_SPACE_CLASS


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_TOKENS = _quote(NULL_TOKENS)
_EDGE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '{_EDGE}', '', 'g')"


def _order_date(c: str) -> str:
    return (f"COALESCE("
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END, "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END, "
            f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({c}, '%m-%d-%Y') AS DATE) END)")


def _iso_date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END")


def _status(c: str) -> str:
    s = _strip(c)
    whens = " ".join(f"WHEN {s} IN ({_quote(v)}) THEN '{k}'" for k, v in STATUS_ALIASES.items())
    return (f"CASE WHEN {c} IS NULL THEN 'pending' {whens} "
            f"WHEN lower({s}) IN ({_quote(CANONICAL_STATUSES)}) THEN lower({s}) ELSE {s} END")


def _known(c: str) -> str:
    return f"COALESCE({c} IN ({_quote(CANONICAL_STATUSES)}), false)"


def _plain_number(c: str) -> str:
    return f"regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]+)?')"


def _email(c: str) -> str:
    e = f"lower({_strip(c)})"
    return f"CASE WHEN {e} IN ('', 'nan') THEN NULL ELSE {e} END"


def _valid_email(c: str) -> str:
    return f"COALESCE(regexp_matches({c}, '@[^@]*[.][^@]*$'), false)"


def _half_even_cents(milli_sum: str, count: str) -> str:
    """Exact sum (in thousandths) divided by count, rounded half to even, in
    cents as a double; NULL when count is 0."""
    a = f"abs({milli_sum})"
    d = f"(10 * CAST({count} AS HUGEINT))"
    q = f"({a} // {d})"
    r = f"({a} - {q} * {d})"
    rounded = (f"({q} + CASE WHEN 2 * {r} > {d} THEN 1 WHEN 2 * {r} = {d} "
               f"THEN {q} % 2 ELSE 0 END)")
    return (f"CASE WHEN {count} = 0 THEN NULL ELSE "
            f"CAST(sign({milli_sum}) * {rounded} AS DOUBLE) / 100 END")


TEXT_ORDERS_CTE = f"""text_orders AS (
  SELECT {_tok('order_id')} AS order_id, {_tok('customer_id')} AS customer_id,
         {_tok('product')} AS product, {_tok('amount')} AS amount,
         {_tok('order_date')} AS order_date, {_tok('status')} AS status,
         {_tok('source_file')} AS source_file, received_at
  FROM order_rows)"""

TYPED_ORDERS_CTE = f"""{TEXT_ORDERS_CTE},
typed_orders AS (
  SELECT order_id, customer_id, product,
         CASE WHEN {_plain_number('amount')} THEN TRY_CAST(amount AS DECIMAL(18,3)) END AS amount,
         order_date, status, source_file, received_at
  FROM text_orders)"""

PARSED_ORDERS_CTE = f"""{TYPED_ORDERS_CTE},
parsed_orders AS (
  SELECT order_id, customer_id, product, amount, {_order_date('order_date')} AS order_date,
         {_status('status')} AS status, source_file, received_at
  FROM typed_orders WHERE order_id IS NOT NULL OR customer_id IS NOT NULL),
parsed_orders_m AS (
  SELECT *, strftime(order_date, '%Y-%m') AS order_year_month FROM parsed_orders)"""

CLEAN_ORDERS_CTE = f"""{PARSED_ORDERS_CTE},
product_medians AS (
  SELECT product, CAST(median(CAST(amount AS DOUBLE)) AS DECIMAL(18,3)) AS median_amount,
         count(amount) AS known_count
  FROM parsed_orders_m WHERE product IS NOT NULL AND amount IS NOT NULL GROUP BY product),
clean_orders AS (
  SELECT o.order_id, o.customer_id, o.product, COALESCE(o.amount, m.median_amount) AS amount,
         o.order_date, o.status, o.source_file, o.received_at, o.order_year_month
  FROM parsed_orders_m o LEFT JOIN product_medians m ON o.product = m.product)"""

TYPED_CUSTOMERS_CTE = f"""typed_customers AS (
  SELECT {_tok('customer_id')} AS customer_id, {_tok('name')} AS name, {_tok('email')} AS email,
         {_tok('region')} AS region, {_tok('signup_date')} AS signup_date,
         {_tok('source_file')} AS source_file, received_at
  FROM customer_rows)"""

CLEAN_CUSTOMERS_CTE = f"""{TYPED_CUSTOMERS_CTE},
customer_values AS (
  SELECT customer_id, {_strip('name')} AS name, {_email('email')} AS email,
         COALESCE(CASE WHEN {_strip('region')} IN ('', 'nan') THEN NULL ELSE {_strip('region')} END,
                  'Unknown') AS region,
         {_iso_date('signup_date')} AS signup_date, source_file, received_at
  FROM typed_customers),
clean_customers AS (
  SELECT customer_id, name, email, region, signup_date, source_file, received_at,
         {_valid_email('email')} AS is_valid_email
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
               received_at DESC, source_file DESC, name ASC NULLS FIRST, email ASC NULLS FIRST,
               region ASC NULLS FIRST) AS rn FROM customer_values) WHERE rn = 1)"""

#: Reports use the catalog as stored; only the null profile applies null tokens.
PRODUCTS_CTE = "products AS (SELECT * FROM product_rows)"

TYPED_PRODUCTS_CTE = f"""products AS (
  SELECT {_tok('product_id')} AS product_id, {_tok('product_name')} AS product_name,
         {_tok('category')} AS category, unit_price,
         {_tok('source_file')} AS source_file
  FROM product_rows)"""

FULL_DATA_CTE = f"""{CLEAN_ORDERS_CTE},
{CLEAN_CUSTOMERS_CTE},
{PRODUCTS_CTE},
full_data AS (
  SELECT o.order_id, o.customer_id, o.product, o.amount, o.order_date, o.status,
         o.order_year_month, c.name, c.email, c.region, c.signup_date, c.is_valid_email,
         p.product_id, p.product_name, p.category, p.unit_price
  FROM clean_orders o
  LEFT JOIN clean_customers c ON o.customer_id = c.customer_id
  LEFT JOIN products p ON o.product = p.product_name),
done AS (SELECT * FROM full_data WHERE status = 'completed'),
ref AS (SELECT max(order_date) AS reference_date FROM parsed_orders),
spend AS (
  SELECT customer_id, max(name) AS name, max(region) AS region,
         COALESCE(sum(amount), 0) AS spend, count(order_id) AS order_count,
         max(order_date) AS last_order_date
  FROM done WHERE customer_id IS NOT NULL GROUP BY customer_id),
churn AS (
  SELECT s.*, r.reference_date,
         COALESCE(s.last_order_date < r.reference_date - INTERVAL 90 DAY, false) AS churned
  FROM spend s, ref r),
top10 AS (
  SELECT customer_id, name, region, CAST(spend AS DOUBLE) AS total_spend, last_order_date, churned
  FROM churn ORDER BY spend DESC, customer_id ASC LIMIT 10),
monthly AS (
  SELECT order_year_month, COALESCE(sum(amount), 0) AS revenue FROM done GROUP BY order_year_month)"""

TYPED_ORDER_SCAN_SQL = f"WITH {TYPED_ORDERS_CTE} SELECT * FROM typed_orders"
TYPED_CUSTOMER_SCAN_SQL = f"WITH {TYPED_CUSTOMERS_CTE} SELECT * FROM typed_customers"
CLEAN_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE} SELECT * FROM clean_orders"
CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"
FULL_DATA_SQL = f"WITH {FULL_DATA_CTE} SELECT * FROM full_data"

MONTHLY_REVENUE_SQL = f"""WITH {FULL_DATA_CTE}
SELECT order_year_month, CAST(revenue AS DOUBLE) AS total_revenue FROM monthly"""

TOP_CUSTOMERS_SQL = f"WITH {FULL_DATA_CTE} SELECT * FROM top10"

CATEGORY_PERFORMANCE_SQL = f"""WITH {FULL_DATA_CTE}
SELECT category, CAST(round_even(COALESCE(sum(amount), 0), 2) AS DOUBLE) AS total_revenue,
       {_half_even_cents('CAST(sum(amount) * 1000 AS HUGEINT)', 'count(amount)')} AS avg_order_value,
       count(order_id) AS order_count
FROM done WHERE category IS NOT NULL GROUP BY category"""

REGIONAL_ANALYSIS_SQL = f"""WITH {FULL_DATA_CTE},
cust AS (SELECT region, count(customer_id) AS customer_count FROM clean_customers GROUP BY region),
sales AS (SELECT region, count(order_id) AS n, sum(amount) AS rev FROM done
          WHERE region IS NOT NULL GROUP BY region)
SELECT c.region, c.customer_count, COALESCE(s.n, 0) AS order_count,
       CAST(COALESCE(s.rev, 0) AS DOUBLE) AS total_revenue,
       {_half_even_cents('CAST(COALESCE(s.rev, 0) * 1000 AS HUGEINT)', 'c.customer_count')}
         AS avg_revenue_per_customer
FROM cust c LEFT JOIN sales s ON c.region = s.region"""

CUSTOMER_SPEND_SQL = f"""WITH {FULL_DATA_CTE}
SELECT customer_id, name, region, CAST(spend AS DOUBLE) AS total_spend, order_count,
       last_order_date FROM spend"""

CHURN_ALL_CUSTOMERS_SQL = f"""WITH {FULL_DATA_CTE}
SELECT customer_id, last_order_date, reference_date,
       CAST(reference_date - last_order_date AS INTEGER) AS days_since_last, churned FROM churn"""

CHURNED_CUSTOMERS_BY_REGION_SQL = f"""WITH {FULL_DATA_CTE}
SELECT region, count(*) AS buyers, count(*) FILTER (WHERE churned) AS churned_count,
       CAST(count(*) FILTER (WHERE churned) AS DOUBLE) / count(*) AS churned_share
FROM churn WHERE region IS NOT NULL GROUP BY region"""

TOP_CUSTOMERS_BY_REGION_SQL = f"""WITH {FULL_DATA_CTE}
SELECT region, CAST(rk AS INTEGER) AS rank, customer_id, name, CAST(spend AS DOUBLE) AS total_spend,
       churned
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY spend DESC, customer_id) AS rk
      FROM churn WHERE region IS NOT NULL) WHERE rk <= 10"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""WITH {FULL_DATA_CTE}
SELECT order_year_month, category, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS total_revenue,
       count(order_id) AS order_count
FROM done WHERE category IS NOT NULL GROUP BY order_year_month, category"""

MONTHLY_REVENUE_BY_REGION_SQL = f"""WITH {FULL_DATA_CTE}
SELECT order_year_month, region, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS total_revenue,
       count(order_id) AS order_count, count(DISTINCT customer_id) AS buyers
FROM done WHERE region IS NOT NULL GROUP BY order_year_month, region"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {FULL_DATA_CTE}
SELECT product_id, product_name, category, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS total_revenue,
       count(order_id) AS order_count
FROM done WHERE product_id IS NOT NULL GROUP BY product_id, product_name, category"""

STATUS_MIX_BY_MONTH_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_year_month, status, count(*) AS row_count,
       CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS total_amount
FROM clean_orders GROUP BY order_year_month, status"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT customer_id, count(*) AS total_orders,
       count(*) FILTER (WHERE status = 'completed') AS completed_orders,
       count(*) FILTER (WHERE status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE status = 'refunded') AS refunded_orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM parsed_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

MONTH_RANGE_FILTER_SQL = f"""WITH {FULL_DATA_CTE}
SELECT order_year_month, CAST(revenue AS DOUBLE) AS total_revenue FROM monthly
WHERE order_year_month >= '2023-06' AND order_year_month <= '2024-03'"""

CUSTOMER_SEARCH_SQL = f"""WITH {FULL_DATA_CTE}
SELECT * FROM top10
WHERE contains(lower(COALESCE(name, '')), 'north') OR contains(lower(COALESCE(region, '')), 'north')"""

DASHBOARD_KPIS_SQL = f"""WITH {FULL_DATA_CTE},
first_row AS (SELECT name, total_spend FROM top10 ORDER BY total_spend DESC, customer_id LIMIT 1)
SELECT (SELECT CAST(COALESCE(sum(revenue), 0) AS DOUBLE) FROM monthly) AS total_revenue,
       (SELECT count(*) FROM monthly) AS revenue_months,
       (SELECT name FROM first_row) AS top_spender_name,
       (SELECT total_spend FROM first_row) AS top_spend,
       (SELECT count(*) FILTER (WHERE churned) FROM top10) AS churned_count"""

NULL_PROFILE_SQL = f"""WITH {TEXT_ORDERS_CTE}, {TYPED_CUSTOMERS_CTE}, {TYPED_PRODUCTS_CTE}
SELECT 'order_rows' AS table_name, column_name, null_count, (SELECT count(*) FROM text_orders) AS row_count
FROM (UNPIVOT (SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
                      count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                      count(*) FILTER (WHERE product IS NULL) AS product,
                      count(*) FILTER (WHERE amount IS NULL) AS amount,
                      count(*) FILTER (WHERE order_date IS NULL) AS order_date,
                      count(*) FILTER (WHERE status IS NULL) AS status,
                      count(*) FILTER (WHERE source_file IS NULL) AS source_file,
                      count(*) FILTER (WHERE received_at IS NULL) AS received_at FROM text_orders)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'customer_rows', column_name, null_count, (SELECT count(*) FROM typed_customers)
FROM (UNPIVOT (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                      count(*) FILTER (WHERE name IS NULL) AS name,
                      count(*) FILTER (WHERE email IS NULL) AS email,
                      count(*) FILTER (WHERE region IS NULL) AS region,
                      count(*) FILTER (WHERE signup_date IS NULL) AS signup_date,
                      count(*) FILTER (WHERE source_file IS NULL) AS source_file,
                      count(*) FILTER (WHERE received_at IS NULL) AS received_at FROM typed_customers)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'product_rows', column_name, null_count, (SELECT count(*) FROM products)
FROM (UNPIVOT (SELECT count(*) FILTER (WHERE product_id IS NULL) AS product_id,
                      count(*) FILTER (WHERE product_name IS NULL) AS product_name,
                      count(*) FILTER (WHERE category IS NULL) AS category,
                      count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
                      count(*) FILTER (WHERE source_file IS NULL) AS source_file FROM products)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""

REJECTED_VALUES_SQL = f"""WITH {TEXT_ORDERS_CTE},
kept AS (SELECT * FROM text_orders WHERE order_id IS NOT NULL OR customer_id IS NOT NULL)
SELECT 'order_date' AS column_name, order_date AS raw_value, count(*) AS row_count FROM kept
WHERE order_date IS NOT NULL AND {_order_date('order_date')} IS NULL GROUP BY order_date
UNION ALL
SELECT 'status', {_strip('status')}, count(*) FROM kept
WHERE NOT {_known(_status('status'))} GROUP BY {_strip('status')}"""

FILE_QUALITY_SCORECARD_SQL = f"""WITH {TEXT_ORDERS_CTE}
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE order_id IS NULL AND customer_id IS NULL) AS unrecoverable,
       count(*) FILTER (WHERE amount IS NULL OR NOT {_plain_number('amount')}
                        OR TRY_CAST(amount AS DECIMAL(18,3)) IS NULL) AS null_amount,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT {_plain_number('amount')}) AS bad_amount,
       count(*) FILTER (WHERE order_date IS NOT NULL AND {_order_date('order_date')} IS NULL) AS bad_date,
       count(*) FILTER (WHERE order_date IS NULL) AS null_date,
       count(*) FILTER (WHERE NOT {_known(_status('status'))}) AS unknown_status
FROM text_orders GROUP BY source_file"""

UNMATCHED_CUSTOMERS_SQL = f"""WITH {PARSED_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE}
SELECT customer_id, count(*) AS order_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count
FROM parsed_orders o
WHERE NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id"""

UNMATCHED_PRODUCT_NAMES_SQL = f"""WITH {PARSED_ORDERS_CTE}, {PRODUCTS_CTE}
SELECT product, count(*) AS order_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count
FROM parsed_orders o
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_name = o.product)
GROUP BY product"""

DUPLICATE_PRODUCT_NAMES_SQL = f"""WITH {PRODUCTS_CTE}
SELECT product_name, count(*) AS row_count, count(DISTINCT product_id) AS distinct_ids,
       count(DISTINCT category) AS categories
FROM products WHERE product_name IS NOT NULL GROUP BY product_name HAVING count(*) >= 2"""

CUSTOMER_DUPLICATES_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE}
SELECT t.customer_id, count(*) AS row_count, count(DISTINCT {_email('t.email')}) AS distinct_emails,
       any_value(c.signup_date) AS kept_signup_date
FROM typed_customers t JOIN clean_customers c ON t.customer_id = c.customer_id
GROUP BY t.customer_id HAVING count(*) >= 2"""

EMAIL_VALIDATION_SQL = f"""WITH {TYPED_CUSTOMERS_CTE}
SELECT raw_email, {_email('raw_email')} AS email, {_valid_email(_email('raw_email'))} AS is_valid_email
FROM (SELECT DISTINCT email AS raw_email FROM typed_customers WHERE email IS NOT NULL)"""

ORDER_DATE_PARSING_SQL = f"""WITH {TEXT_ORDERS_CTE}
SELECT raw_value, {_order_date('raw_value')} AS order_date,
       strftime({_order_date('raw_value')}, '%Y-%m') AS order_year_month, row_count
FROM (SELECT order_date AS raw_value, count(*) AS row_count FROM text_orders GROUP BY order_date)"""

SIGNUP_DATE_PARSING_SQL = f"""WITH {TYPED_CUSTOMERS_CTE}
SELECT raw_value, {_iso_date('raw_value')} AS signup_date, row_count
FROM (SELECT signup_date AS raw_value, count(*) AS row_count FROM typed_customers GROUP BY signup_date)"""

STATUS_NORMALIZATION_SQL = f"""WITH {TEXT_ORDERS_CTE}
SELECT raw_status, {_status('raw_status')} AS status, {_known(_status('raw_status'))} AS known, row_count
FROM (SELECT status AS raw_status, count(*) AS row_count FROM text_orders GROUP BY status)"""

PRODUCT_AMOUNT_MEDIANS_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT o.product, count(o.amount) AS known_count, count(*) FILTER (WHERE o.amount IS NULL) AS filled_count,
       any_value(m.median_amount) AS median_amount
FROM parsed_orders o LEFT JOIN product_medians m ON o.product = m.product
WHERE o.product IS NOT NULL GROUP BY o.product"""

LANDING_FILE_GUARD_SQL = """WITH files AS (
  SELECT file_name, max(dataset) AS dataset, max(byte_size) AS byte_size FROM landing_files
  GROUP BY file_name),
delivered AS (
  SELECT 'customers' AS dataset, source_file, count(*) AS n FROM customer_rows GROUP BY source_file
  UNION ALL SELECT 'orders', source_file, count(*) FROM order_rows GROUP BY source_file
  UNION ALL SELECT 'products', source_file, count(*) FROM product_rows GROUP BY source_file)
SELECT f.file_name, f.dataset,
       CASE WHEN f.byte_size IS NULL THEN 'missing' WHEN f.byte_size = 0 THEN 'empty'
            WHEN COALESCE(d.n, 0) = 0 THEN 'no_rows' ELSE 'ok' END AS outcome,
       COALESCE(d.n, 0) AS row_count
FROM files f LEFT JOIN delivered d ON f.dataset = d.dataset AND f.file_name = d.source_file"""

QUARANTINE_BAD_ORDERS_SQL = f"""WITH judged AS (
  SELECT *, {_tok('order_id')} AS t_id, {_tok('customer_id')} AS t_cust, {_tok('amount')} AS t_amount,
         {_tok('order_date')} AS t_date, {_tok('status')} AS t_status
  FROM order_rows)
SELECT order_id, customer_id, product, amount, order_date, status, source_file, received_at,
       'unrecoverable' AS reason FROM judged WHERE t_id IS NULL AND t_cust IS NULL
UNION ALL
SELECT order_id, customer_id, product, amount, order_date, status, source_file, received_at, 'bad_date'
FROM judged WHERE t_date IS NOT NULL AND {_order_date('t_date')} IS NULL
UNION ALL
SELECT order_id, customer_id, product, amount, order_date, status, source_file, received_at, 'bad_amount'
FROM judged WHERE t_amount IS NOT NULL AND NOT {_plain_number('t_amount')}
UNION ALL
SELECT order_id, customer_id, product, amount, order_date, status, source_file, received_at, 'unknown_status'
FROM judged WHERE NOT {_known(_status('t_status'))}"""

ANALYSIS_JOB_SQL = f"""WITH {FULL_DATA_CTE}
SELECT (SELECT reference_date FROM ref) AS reference_date,
       (SELECT count(*) FROM clean_orders o WHERE NOT EXISTS
          (SELECT 1 FROM clean_customers c WHERE c.customer_id = o.customer_id)) AS unmatched_customer_orders,
       (SELECT count(*) FROM clean_orders o WHERE NOT EXISTS
          (SELECT 1 FROM products p WHERE p.product_name = o.product)) AS unmatched_product_orders"""

LATE_ORDER_ARRIVALS_SQL = f"""WITH {PARSED_ORDERS_CTE},
d AS (SELECT order_year_month,
             CAST(CAST(timezone('UTC', received_at) AS DATE) - order_date AS INTEGER) AS delay
      FROM parsed_orders_m WHERE order_date IS NOT NULL)
SELECT order_year_month, count(*) AS row_count, count(*) FILTER (WHERE delay > 2) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY order_year_month"""

ORDER_REDELIVERY_DEDUP_SQL = """SELECT order_id, customer_id, product, amount, order_date, status,
       min(struct_pack(r := received_at, f := source_file)).f AS source_file,
       min(received_at) AS received_at, count(*) AS copies
FROM order_rows GROUP BY order_id, customer_id, product, amount, order_date, status"""

FIRST_ARRIVALS_SQL = """SELECT order_id, customer_id, product, amount, order_date, status,
       min(struct_pack(r := received_at, f := source_file)).f AS source_file,
       min(received_at) AS received_at
FROM order_rows GROUP BY order_id, customer_id, product, amount, order_date, status"""

CUSTOMER_HISTORY_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE},
ordered AS (
  SELECT customer_id, name, email, region, signup_date, received_at,
         row_number() OVER w AS rn,
         lag(struct_pack(name, email, region, signup_date)) OVER w AS prev
  FROM customer_values WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY received_at, source_file, name NULLS FIRST,
               email NULLS FIRST, region NULLS FIRST, signup_date NULLS FIRST)),
flagged AS (
  SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM struct_pack(name, email, region, signup_date)
                     THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY rn) AS version
  FROM ordered),
versions AS (
  SELECT customer_id, version, arg_min(name, rn) AS name, arg_min(email, rn) AS email,
         arg_min(region, rn) AS region, arg_min(signup_date, rn) AS signup_date,
         min(received_at) AS valid_from
  FROM flagged GROUP BY customer_id, version)
SELECT customer_id, name, email, region, signup_date, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, version) IS NULL
         AS is_current
FROM versions"""

ORDER_STATUS_UPSERT_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT order_id, customer_id, product, amount, order_date, status, source_file, received_at,
       order_year_month
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC,
             source_file DESC, customer_id DESC NULLS LAST, product DESC NULLS LAST,
             amount DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
      FROM parsed_orders_m WHERE order_id IS NOT NULL) WHERE rn = 1"""

STREAM_CLEAN_ORDERS_SQL = f"""WITH {PARSED_ORDERS_CTE} SELECT * FROM parsed_orders_m"""

STREAM_MONTHLY_REVENUE_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT order_year_month, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS total_revenue
FROM parsed_orders_m WHERE status = 'completed' GROUP BY order_year_month"""

STREAM_CATEGORY_REVENUE_SQL = f"""WITH {PARSED_ORDERS_CTE}, {PRODUCTS_CTE}
SELECT p.category, CAST(COALESCE(sum(o.amount), 0) AS DOUBLE) AS total_revenue,
       count(o.order_id) AS order_count
FROM parsed_orders_m o JOIN products p ON o.product = p.product_name
WHERE o.status = 'completed' AND p.category IS NOT NULL GROUP BY p.category"""
