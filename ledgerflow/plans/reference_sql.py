"""Reference SQL (DuckDB dialect) stating what the core datasets return.

Each ``*_SQL`` constant is a standalone query over the feed tables registered as views
under their own names (customer_feed, account_feed, transaction_feed).  The test-suite
runs them in DuckDB and compares with the Spark plans; they are never executed by the
job itself.  The run clock is the default 2026-01-01 00:00:00 UTC.
"""

AS_OF_TS = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
AS_OF_DATE = "DATE '2026-01-01'"


def utc_date(expr: str) -> str:
    return f"CAST(({expr}) AT TIME ZONE 'UTC' AS DATE)"


def exact_mean(total: str, count: str) -> str:
    """Half-up mean to 6 decimals from a DECIMAL(*,2) sum and a count, in integers."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({count}) > 0 THEN CAST(sign({cents}) * ((abs({cents}) * 20000 + ({count})) "
            f"// (2 * ({count}))) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) END")


OP_RANK = "CASE op_type WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END"

CUSTOMER_NORM_CTE = """customer_norm AS (
  SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', ' ', 'g') AS phone,
         address, date_of_birth, created_date, updated_date, op_type, op_ts, source_ts
  FROM customer_feed WHERE op_type IN ('I', 'U', 'D'))"""

CUSTOMER_CLEAN_CTE = """customer_clean AS (
  SELECT * FROM customer_norm WHERE coalesce(email IS NOT NULL AND email LIKE '%@%', false))"""

ACCOUNT_NORM_CTE = """account_norm AS (
  SELECT account_id, customer_id, upper(trim(account_type, ' ')) AS account_type,
         trim(account_number, ' ') AS account_number, balance, upper(trim(status, ' ')) AS status,
         opened_date, closed_date, op_type, op_ts, source_ts, _rescued_data
  FROM account_feed WHERE op_type IN ('I', 'U', 'D'))"""

ACCOUNT_CLEAN_CTE = """account_clean AS (
  SELECT * FROM account_norm WHERE coalesce(balance >= 0, false))"""

TRANSACTION_NORM_CTE = """transaction_norm AS (
  SELECT transaction_id, account_id, upper(trim(transaction_type, ' ')) AS transaction_type, amount,
         transaction_date, trim(description, ' ') AS description, trim(merchant, ' ') AS merchant,
         upper(trim(status, ' ')) AS status, op_type, op_ts, source_ts, _rescued_data
  FROM transaction_feed WHERE op_type IN ('I', 'U'))"""

TRANSACTION_CLEAN_CTE = """transaction_clean AS (
  SELECT * FROM transaction_norm WHERE coalesce(amount IS NOT NULL AND amount <> 0, false))"""

CUSTOMER_VERSIONS_CTE = f"""customer_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, op_ts ORDER BY source_ts DESC NULLS LAST,
      {OP_RANK} DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
      phone DESC NULLS LAST, address DESC NULLS LAST, date_of_birth DESC NULLS LAST,
        created_date DESC NULLS LAST, updated_date DESC NULLS LAST) AS rn
    FROM customer_clean WHERE customer_id IS NOT NULL AND op_ts IS NOT NULL) WHERE rn = 1),
customer_versions AS (
  SELECT * EXCLUDE (next_ts), op_ts AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_active
  FROM (SELECT *, lead(op_ts) OVER (PARTITION BY customer_id ORDER BY op_ts) AS next_ts FROM customer_one)
  WHERE op_type <> 'D')"""

CUSTOMER_HISTORY_CTE = f"""customer_history AS (
  SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth, created_date,
         updated_date, op_ts, source_ts, valid_from, valid_to, is_active, {AS_OF_TS} AS cdc_timestamp
  FROM customer_versions WHERE coalesce(date_of_birth <= {AS_OF_DATE}, false))"""

ACTIVE_CUSTOMERS_CTE = """active_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, date_of_birth, created_date
  FROM customer_history WHERE is_active)"""

ACCOUNT_CURRENT_CTE = f"""account_current AS (
  SELECT account_id, customer_id, account_type, account_number, balance, status, opened_date,
         closed_date, op_ts, source_ts, _rescued_data, {AS_OF_TS} AS cdc_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY op_ts DESC,
          source_ts DESC NULLS LAST, {OP_RANK} DESC, customer_id DESC NULLS LAST,
          account_type DESC NULLS LAST, account_number DESC NULLS LAST, balance DESC NULLS LAST,
          status DESC NULLS LAST, opened_date DESC NULLS LAST, closed_date DESC NULLS LAST,
          _rescued_data DESC NULLS LAST) AS rn
        FROM account_clean WHERE account_id IS NOT NULL AND op_ts IS NOT NULL)
  WHERE rn = 1 AND op_type <> 'D')"""

TRANSACTION_SILVER_CTE = f"""transaction_silver AS (
  SELECT transaction_id, account_id, transaction_type, amount, transaction_date, description,
         merchant, status, op_ts, source_ts, _rescued_data,
         CAST(year({utc_date('transaction_date')}) AS INTEGER) AS year,
         CAST(month({utc_date('transaction_date')}) AS INTEGER) AS month,
         CAST(day({utc_date('transaction_date')}) AS INTEGER) AS day,
         {AS_OF_TS} AS cdc_timestamp
  FROM transaction_clean WHERE op_type = 'I')"""

TRANSACTION_ENRICHED_CTE = """transaction_enriched AS (
  SELECT t.transaction_id, t.account_id, a.customer_id, c.first_name, c.last_name,
         t.transaction_type, t.amount, t.transaction_date, a.account_type
  FROM transaction_silver t JOIN account_current a ON t.account_id = a.account_id
  JOIN active_customers c ON a.customer_id = c.customer_id)"""

CUSTOMER_SUMMARY_CTE = f"""customer_summary AS (
  SELECT c.customer_id, c.first_name, c.last_name, c.email,
         count(a.account_id) AS total_accounts, sum(a.balance) AS total_balance,
         max(a.opened_date) AS latest_account_open_date,
         coalesce(list_sort(list_distinct(list(a.account_type) FILTER (WHERE a.account_type IS NOT NULL))),
                  CAST([] AS VARCHAR[])) AS account_types,
         CASE WHEN sum(a.balance) >= 100000 THEN 'PREMIUM' WHEN sum(a.balance) >= 50000 THEN 'GOLD'
              WHEN sum(a.balance) >= 10000 THEN 'SILVER' ELSE 'STANDARD' END AS customer_tier,
         {AS_OF_TS} AS last_updated
  FROM active_customers c LEFT JOIN (SELECT * FROM account_current WHERE status = 'ACTIVE') a
    ON c.customer_id = a.customer_id
  GROUP BY c.customer_id, c.first_name, c.last_name, c.email)"""

SILVER_CTES = [
    CUSTOMER_NORM_CTE, CUSTOMER_CLEAN_CTE, ACCOUNT_NORM_CTE, ACCOUNT_CLEAN_CTE, TRANSACTION_NORM_CTE,
    TRANSACTION_CLEAN_CTE, CUSTOMER_VERSIONS_CTE, CUSTOMER_HISTORY_CTE, ACTIVE_CUSTOMERS_CTE,
    ACCOUNT_CURRENT_CTE, TRANSACTION_SILVER_CTE, TRANSACTION_ENRICHED_CTE, CUSTOMER_SUMMARY_CTE,
]


def over_silver(select: str) -> str:
    """A query preceded by every bronze, silver and summary CTE (DuckDB drops unused ones)."""
    return "WITH " + ",\n".join(SILVER_CTES) + "\n" + select


CUSTOMER_CLEAN_SQL = over_silver("SELECT * FROM customer_clean")
ACCOUNT_CLEAN_SQL = over_silver("SELECT * FROM account_clean")
TRANSACTION_CLEAN_SQL = over_silver("SELECT * FROM transaction_clean")
CUSTOMER_HISTORY_SQL = over_silver("SELECT * FROM customer_history")
ACTIVE_CUSTOMERS_SQL = over_silver("SELECT * FROM active_customers")
ACCOUNT_CURRENT_SQL = over_silver("SELECT * FROM account_current")
TRANSACTION_SILVER_SQL = over_silver("SELECT * FROM transaction_silver")
TRANSACTION_ENRICHED_SQL = over_silver("SELECT * FROM transaction_enriched")
CUSTOMER_SUMMARY_SQL = over_silver("SELECT * FROM customer_summary")

DAILY_TRANSACTION_SUMMARY_SQL = over_silver(f"""
SELECT {utc_date('transaction_date')} AS transaction_date, account_type, transaction_type,
       count(transaction_id) AS transaction_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       {exact_mean('sum(amount)', 'count(amount)')} AS average_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, {AS_OF_TS} AS last_updated
FROM transaction_enriched GROUP BY ALL""")

CUSTOMER_BEHAVIOR_SQL = over_silver(f"""
, stats AS (
  SELECT customer_id, count(transaction_id) AS total_transactions,
         CAST(sum(amount) AS DECIMAL(25,2)) AS total_transaction_amount,
         {exact_mean('sum(amount)', 'count(amount)')} AS avg_transaction_amount,
         count(DISTINCT transaction_type) AS unique_transaction_types,
         max(transaction_date) AS last_transaction_date
  FROM transaction_enriched GROUP BY customer_id)
SELECT s.*, t.total_transactions, t.total_transaction_amount, t.avg_transaction_amount,
       t.unique_transaction_types, t.last_transaction_date,
       CASE WHEN t.total_transactions / nullif({AS_OF_DATE} - {utc_date('t.last_transaction_date')}, 0) > 1 THEN 'HIGH'
            WHEN t.total_transactions / nullif({AS_OF_DATE} - {utc_date('t.last_transaction_date')}, 0) > 0.5 THEN 'MEDIUM'
            ELSE 'LOW' END AS transaction_frequency
FROM customer_summary s LEFT JOIN stats t ON s.customer_id = t.customer_id""")


# analytic reports
ACCOUNT_MONTHLY_FLOWS_SQL = over_silver(f"""
SELECT account_id, CAST(date_trunc('month', {utc_date('transaction_date')}) AS DATE) AS month, count(*) AS txn_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(25,2)) AS inflow,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(25,2)) AS outflow,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(25,2)) AS net
FROM transaction_silver WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL""")

CUSTOMER_MONTHLY_ACTIVITY_SQL = over_silver(f"""
SELECT customer_id, CAST(date_trunc('month', {utc_date('transaction_date')}) AS DATE) AS month, count(*) AS transactions,
       count(DISTINCT account_id) AS accounts_used, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount,
       count(DISTINCT transaction_type) AS transaction_types
FROM transaction_enriched WHERE transaction_date IS NOT NULL GROUP BY ALL""")

MERCHANT_SUMMARY_SQL = over_silver("""
SELECT upper(merchant) AS merchant, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, count(DISTINCT account_id) AS distinct_accounts,
       min(transaction_date) AS first_seen, max(transaction_date) AS last_seen
FROM transaction_silver WHERE merchant IS NOT NULL GROUP BY upper(merchant)""")

TIER_DISTRIBUTION_SQL = over_silver("""
SELECT t.customer_tier, count(s.customer_id) AS customers,
       CAST(sum(s.total_balance) AS DECIMAL(25,2)) AS total_balance,
       CAST(coalesce(sum(s.total_accounts), 0) AS BIGINT) AS accounts
FROM (VALUES ('PREMIUM'), ('GOLD'), ('SILVER'), ('STANDARD')) AS t(customer_tier)
LEFT JOIN customer_summary s ON s.customer_tier = t.customer_tier GROUP BY t.customer_tier""")

TOP_CUSTOMERS_BY_BALANCE_SQL = over_silver("""
SELECT CAST(row_number() OVER (ORDER BY total_balance DESC, customer_id) AS INTEGER) AS rank,
       customer_id, first_name, last_name, total_balance, customer_tier
FROM customer_summary WHERE total_balance IS NOT NULL
ORDER BY total_balance DESC, customer_id LIMIT 100""")

DORMANT_ACCOUNTS_SQL = over_silver("""
SELECT a.account_id, a.customer_id, a.balance, l.last_transaction_date
FROM account_current a
LEFT JOIN (SELECT account_id, max(transaction_date) AS last_transaction_date FROM transaction_silver
           GROUP BY account_id) l ON a.account_id = l.account_id
WHERE a.status = 'ACTIVE' AND NOT EXISTS (
  SELECT 1 FROM transaction_silver t WHERE t.account_id = a.account_id
    AND t.transaction_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 90 DAY)""")

SHARED_EMAIL_CUSTOMERS_SQL = over_silver("""
SELECT email, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM active_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2""")

DAILY_SUMMARY_ROLLUP_SQL = over_silver(f"""
SELECT CAST(3 - (grouping(d) + grouping(account_type) + grouping(transaction_type)) AS INTEGER) AS level,
       d AS transaction_date, account_type, transaction_type, count(transaction_id) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT *, {utc_date('transaction_date')} AS d FROM transaction_enriched)
GROUP BY ROLLUP (d, account_type, transaction_type)""")

CLOSED_ACCOUNT_ACTIVITY_SQL = over_silver(f"""
SELECT t.transaction_id, t.account_id, t.transaction_date, t.amount, t.transaction_type, a.closed_date
FROM transaction_silver t JOIN account_current a ON t.account_id = a.account_id
WHERE a.status = 'CLOSED' AND a.closed_date IS NOT NULL AND {utc_date('t.transaction_date')} > a.closed_date""")

AMOUNT_OUTLIERS_SQL = over_silver("""
, rows_ AS (SELECT transaction_id, account_id, amount FROM transaction_silver
            WHERE account_id IS NOT NULL AND amount IS NOT NULL),
stats AS (SELECT account_id, avg(CAST(amount AS DOUBLE)) AS m, stddev_pop(CAST(amount AS DOUBLE)) AS sd
          FROM rows_ GROUP BY account_id HAVING count(*) >= 20)
SELECT r.transaction_id, r.account_id, r.amount, s.m AS account_mean, s.sd AS account_stddev,
       (CAST(r.amount AS DOUBLE) - s.m) / s.sd AS z
FROM rows_ r JOIN stats s ON r.account_id = s.account_id
WHERE s.sd > 0 AND abs(CAST(r.amount AS DOUBLE) - s.m) > 4 * s.sd""")

LARGE_TRANSACTIONS_SQL = over_silver("""
SELECT transaction_id, account_id, customer_id, first_name, last_name, transaction_type, amount, transaction_date
FROM transaction_enriched WHERE abs(amount) >= 10000.00""")


# history and audit reports
ACCOUNT_VERSIONS_CTE = f"""account_one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, op_ts ORDER BY source_ts DESC NULLS LAST,
      {OP_RANK} DESC, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
      account_number DESC NULLS LAST, balance DESC NULLS LAST, status DESC NULLS LAST,
        opened_date DESC NULLS LAST, closed_date DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
    FROM account_clean WHERE account_id IS NOT NULL AND op_ts IS NOT NULL) WHERE rn = 1),
account_history AS (
  SELECT account_id, customer_id, account_type, account_number, balance, status, opened_date, closed_date,
         op_ts AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_active
  FROM (SELECT *, lead(op_ts) OVER (PARTITION BY account_id ORDER BY op_ts) AS next_ts FROM account_one)
  WHERE op_type <> 'D'),
month_ends AS (
  SELECT CAST(e AS DATE) AS e_date, CAST(e AS DATE) - 1 AS month_end,
         CAST(strftime(CAST(e AS DATE), '%Y-%m-%d 00:00:00+00') AS TIMESTAMPTZ) AS e_ts
  FROM range(DATE '2024-02-01', DATE '2026-01-02', INTERVAL 1 MONTH) AS r(e)),
account_month_end AS (
  SELECT h.account_id, m.month_end, h.account_type, h.balance, h.status
  FROM account_history h JOIN month_ends m
    ON h.valid_from < m.e_ts AND (h.valid_to IS NULL OR h.valid_to >= m.e_ts))"""


def over_history(select: str) -> str:
    return "WITH " + ",\n".join(SILVER_CTES + [ACCOUNT_VERSIONS_CTE]) + "\n" + select


CUSTOMER_CURRENT_SCD1_SQL = over_silver(f"""
SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth, created_date, updated_date,
       op_ts, source_ts
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY op_ts DESC, source_ts DESC NULLS LAST,
        {OP_RANK} DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
        phone DESC NULLS LAST, address DESC NULLS LAST, date_of_birth DESC NULLS LAST,
        created_date DESC NULLS LAST, updated_date DESC NULLS LAST) AS rn
      FROM customer_clean WHERE customer_id IS NOT NULL AND op_ts IS NOT NULL)
WHERE rn = 1 AND op_type <> 'D'""")

CUSTOMER_AS_OF_SQL = over_silver("""
SELECT customer_id, first_name, last_name, email, phone, address, date_of_birth, valid_from
FROM customer_history WHERE valid_from <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND (valid_to IS NULL OR TIMESTAMPTZ '2025-01-01 00:00:00+00' < valid_to)""")

ACCOUNT_BALANCE_AS_OF_SQL = over_silver(f"""
SELECT account_id, customer_id, account_type, status, balance, op_ts
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY op_ts DESC, source_ts DESC NULLS LAST,
        {OP_RANK} DESC, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
        account_number DESC NULLS LAST, balance DESC NULLS LAST, status DESC NULLS LAST,
        opened_date DESC NULLS LAST, closed_date DESC NULLS LAST, _rescued_data DESC NULLS LAST) AS rn
      FROM account_clean WHERE account_id IS NOT NULL AND op_ts <= TIMESTAMPTZ '2025-01-01 00:00:00+00')
WHERE rn = 1 AND op_type <> 'D'""")

ACCOUNT_HISTORY_SQL = over_history("SELECT * FROM account_history")

ACCOUNT_MONTH_END_BALANCE_SQL = over_history(
    "SELECT account_id, month_end, balance, status FROM account_month_end")

MONTH_END_BALANCE_BY_TYPE_SQL = over_history("""
SELECT month_end, account_type, count(*) AS accounts, CAST(sum(balance) AS DECIMAL(25,2)) AS total_balance,
       count(*) FILTER (WHERE status = 'ACTIVE') AS active_accounts,
       CAST(sum(balance) FILTER (WHERE status = 'ACTIVE') AS DECIMAL(25,2)) AS active_balance
FROM account_month_end GROUP BY month_end, account_type""")

ACCOUNT_STATUS_TRANSITIONS_SQL = over_history("""
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
       count(DISTINCT a.account_id) AS accounts
FROM account_history a JOIN account_history b ON a.account_id = b.account_id AND b.valid_from = a.valid_to
WHERE a.status IS DISTINCT FROM b.status GROUP BY ALL""")

ORPHAN_REPORT_SQL = over_silver("""
SELECT 'account_without_customer' AS kind, account_id AS entity_id, customer_id AS ref_id
FROM account_current a WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM active_customers c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT DISTINCT 'transaction_without_account', transaction_id, account_id
FROM transaction_silver t WHERE transaction_id IS NOT NULL AND (account_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM account_current a WHERE a.account_id = t.account_id))""")


def _duplicates(feed: str, key: str) -> str:
    return f"""SELECT '{feed}' AS feed, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       count(DISTINCT {key}) FILTER (WHERE n > 1) AS keys_with_repeats
FROM (SELECT {key}, count(*) AS n FROM {feed} GROUP BY ALL COLUMNS) g"""


DUPLICATE_EVENT_REPORT_SQL = "\nUNION ALL\n".join([
    _duplicates("customer_feed", "customer_id").replace("GROUP BY ALL COLUMNS",
        "GROUP BY customer_id, first_name, last_name, email, phone, address, date_of_birth, created_date, "
        "updated_date, op_type, op_ts, source_ts, _rescued_data"),
    _duplicates("account_feed", "account_id").replace("GROUP BY ALL COLUMNS",
        "GROUP BY account_id, customer_id, account_type, account_number, balance, status, opened_date, "
        "closed_date, op_type, op_ts, source_ts, _rescued_data"),
    _duplicates("transaction_feed", "transaction_id").replace("GROUP BY ALL COLUMNS",
        "GROUP BY transaction_id, account_id, transaction_type, amount, transaction_date, description, "
        "merchant, status, op_type, op_ts, source_ts, _rescued_data"),
])


def _late(feed: str, key: str) -> str:
    return f"""SELECT '{feed}' AS feed, count(*) AS rows,
       count(*) FILTER (WHERE late) AS late_rows, count(DISTINCT {key}) FILTER (WHERE late) AS late_keys,
       max(CAST(floor((epoch_us(source_ts) - epoch_us(op_ts)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM (SELECT f.*, {key} IS NOT NULL AND EXISTS (
        SELECT 1 FROM {feed} g WHERE g.{key} = f.{key} AND g.op_ts > f.op_ts AND g.source_ts < f.source_ts) AS late
      FROM {feed} f)"""


LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join([
    _late("customer_feed", "customer_id"), _late("account_feed", "account_id"),
    _late("transaction_feed", "transaction_id")])

LOST_DELETE_REPORT_SQL = over_silver("""
SELECT DISTINCT 'customers' AS feed, customer_id AS key_id, op_ts,
       customer_id IN (SELECT customer_id FROM active_customers) AS still_live
FROM customer_norm WHERE op_type = 'D' AND customer_id IS NOT NULL
  AND NOT coalesce(email IS NOT NULL AND email LIKE '%@%', false)
UNION ALL
SELECT DISTINCT 'accounts', account_id, op_ts, account_id IN (SELECT account_id FROM account_current)
FROM account_norm WHERE op_type = 'D' AND account_id IS NOT NULL AND NOT coalesce(balance >= 0, false)""")

OVERDRAFT_ATTEMPTS_SQL = over_silver("""
SELECT f.account_id, count(*) AS attempts, min(f.balance) AS lowest_balance, max(f.op_ts) AS last_attempt_ts,
       any_value(a.balance) AS current_balance
FROM account_feed f LEFT JOIN account_current a ON f.account_id = a.account_id
WHERE f.account_id IS NOT NULL AND f.op_type IN ('I', 'U', 'D') AND f.balance < 0
GROUP BY f.account_id""")

EXPECTATION_REPORT_SQL = over_silver("""
, dob AS (SELECT * FROM customer_versions)
SELECT 'customer_clean' AS dataset, 'valid_customer_id' AS rule, 'warn' AS action, count(*) AS checked_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customer_norm
UNION ALL SELECT 'customer_clean', 'valid_email', 'drop', count(*),
       count(*) FILTER (WHERE NOT coalesce(email IS NOT NULL AND email LIKE '%@%', false)) FROM customer_norm
UNION ALL SELECT 'customer_clean', 'valid_timestamp', 'fail', count(*),
       count(*) FILTER (WHERE op_ts IS NULL) FROM customer_norm
UNION ALL SELECT 'account_clean', 'valid_account_id', 'warn', count(*),
       count(*) FILTER (WHERE account_id IS NULL) FROM account_norm
UNION ALL SELECT 'account_clean', 'valid_customer_reference', 'warn', count(*),
       count(*) FILTER (WHERE customer_id IS NULL) FROM account_norm
UNION ALL SELECT 'account_clean', 'valid_balance', 'drop', count(*),
       count(*) FILTER (WHERE NOT coalesce(balance >= 0, false)) FROM account_norm
UNION ALL SELECT 'transaction_clean', 'valid_transaction_id', 'warn', count(*),
       count(*) FILTER (WHERE transaction_id IS NULL) FROM transaction_norm
UNION ALL SELECT 'transaction_clean', 'valid_account_reference', 'warn', count(*),
       count(*) FILTER (WHERE account_id IS NULL) FROM transaction_norm
UNION ALL SELECT 'transaction_clean', 'valid_amount', 'drop', count(*),
       count(*) FILTER (WHERE NOT coalesce(amount IS NOT NULL AND amount <> 0, false)) FROM transaction_norm
UNION ALL SELECT 'transaction_clean', 'valid_transaction_type', 'warn', count(*),
       count(*) FILTER (WHERE NOT coalesce(transaction_type IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER'), false))
       FROM transaction_norm
UNION ALL SELECT 'customer_history', 'valid_dob', 'drop', count(*),
       count(*) FILTER (WHERE NOT coalesce(date_of_birth <= DATE '2026-01-01', false)) FROM dob
UNION ALL SELECT 'customer_history', 'adult_customers', 'fail', count(*),
       count(*) FILTER (WHERE NOT coalesce(date_of_birth <= DATE '2026-01-01' - 6570, false))
       FROM dob WHERE coalesce(date_of_birth <= DATE '2026-01-01', false)""")


def _conflicts(clean: str, key: str, feed: str) -> str:
    return f"""SELECT '{feed}' AS feed, {key} AS key_id, op_ts, count(*) AS versions,
       max(source_ts) AS winner_source_ts,
       arg_max(op_type, (source_ts, {OP_RANK})) AS winner_op_type
FROM (SELECT DISTINCT * FROM {clean} WHERE {key} IS NOT NULL AND op_ts IS NOT NULL)
GROUP BY {key}, op_ts HAVING count(*) > 1"""


CDC_SEQUENCE_CONFLICTS_SQL = over_silver(
    _conflicts("customer_clean", "customer_id", "customers") + "\nUNION ALL\n"
    + _conflicts("account_clean", "account_id", "accounts"))

EVENTS_CHANGE_HISTORY_SQL = """
WITH ev AS (
  SELECT *, CASE event_type WHEN 'signup' THEN 'I' WHEN 'error' THEN 'D' ELSE 'U' END AS op
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id DESC,
          CASE op WHEN 'D' THEN 3 WHEN 'U' THEN 2 ELSE 1 END DESC, event_type DESC, value DESC NULLS LAST,
          props DESC NULLS LAST) AS rn FROM ev) WHERE rn = 1),
seq AS (SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next_ts FROM one)
SELECT user_id, ts AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_active, event_id, event_type,
       value, props
FROM seq WHERE op <> 'D'"""


# stored, appended and streamed tables equal their batch datasets
CUSTOMER_SUMMARY_APPEND_SQL = ACTIVE_CUSTOMERS_SQL
COMPACT_TRANSACTIONS_SQL = TRANSACTION_SILVER_SQL
TRANSACTION_PARTITIONED_WRITE_SQL = TRANSACTION_SILVER_SQL
TRANSACTION_SILVER_STREAM_SQL = TRANSACTION_SILVER_SQL
CUSTOMER_HISTORY_STREAM_SQL = CUSTOMER_HISTORY_SQL
ACCOUNT_CURRENT_STREAM_SQL = ACCOUNT_CURRENT_SQL
DAILY_SUMMARY_STREAM_SQL = DAILY_TRANSACTION_SUMMARY_SQL

TRANSACTION_SUMMARY_APPEND_SQL = over_silver(f"""
SELECT transaction_id, account_id, customer_id, first_name, last_name, transaction_type, amount,
       {utc_date('transaction_date')} AS transaction_date, account_type
FROM transaction_enriched""")

EXPECTATION_METRICS_STREAM_SQL = (
    "SELECT * FROM (" + EXPECTATION_REPORT_SQL + ") WHERE dataset <> 'customer_history'")

LARGE_TRANSACTION_ALERTS_STREAM_SQL = over_silver("""
SELECT transaction_id, account_id, amount, transaction_type, transaction_date, source_ts
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_ts NULLS FIRST,
        account_id NULLS FIRST, amount NULLS FIRST, transaction_type NULLS FIRST,
        transaction_date NULLS FIRST) AS rn
      FROM transaction_clean
      WHERE op_type = 'I' AND transaction_id IS NOT NULL AND abs(amount) >= 10000.00)
WHERE rn = 1""")

HOURLY_TRANSACTION_WINDOWS_SQL = over_silver("""
SELECT date_trunc('hour', transaction_date AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', transaction_date AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount
FROM transaction_silver WHERE transaction_date IS NOT NULL GROUP BY ALL""")

BANKING_CDC_FLOW_SQL = over_silver("""
SELECT 'customer_history' AS target, count(*) AS row_count FROM customer_history
UNION ALL SELECT 'account_current', count(*) FROM account_current
UNION ALL SELECT 'transaction_silver', count(*) FROM transaction_silver""")

_REFRESH_COUNTS = """
SELECT 'customer_clean' AS table_name, count(*) AS row_count FROM customer_clean
UNION ALL SELECT 'account_clean', count(*) FROM account_clean
UNION ALL SELECT 'transaction_clean', count(*) FROM transaction_clean
UNION ALL SELECT 'customer_history', count(*) FROM customer_history
{active}
UNION ALL SELECT 'account_current', count(*) FROM account_current
UNION ALL SELECT 'transaction_silver', count(*) FROM transaction_silver
UNION ALL SELECT 'customer_summary', count(*) FROM customer_summary
UNION ALL SELECT 'daily_transaction_summary', count(*) FROM daily
UNION ALL SELECT 'customer_behavior', count(*) FROM customer_summary"""

_DAILY_CTE = f""", daily AS (
  SELECT DISTINCT {utc_date('transaction_date')}, account_type, transaction_type FROM transaction_enriched)"""

BANKING_BATCH_REFRESH_SQL = over_silver(_DAILY_CTE + _REFRESH_COUNTS.format(
    active="UNION ALL SELECT 'active_customers', count(*) FROM active_customers"))
BANKING_INCREMENTAL_REFRESH_SQL = BANKING_BATCH_REFRESH_SQL
BANKING_FULL_REFRESH_SQL = over_silver(_DAILY_CTE + _REFRESH_COUNTS.format(active=""))

SHARED_CONTACT_GROUPS_SQL = "WITH RECURSIVE " + ",\n".join(SILVER_CTES) + """,
links AS (SELECT DISTINCT customer_id, email FROM customer_history WHERE email IS NOT NULL),
adjacent AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b ON a.email = b.email),
reach(src, dst) AS (
  SELECT DISTINCT customer_id, customer_id FROM customer_history
  UNION
  SELECT r.src, j.dst FROM reach r JOIN adjacent j ON r.dst = j.src)
SELECT src AS customer_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size FROM reach GROUP BY src"""

BALANCE_FLOW_RECONCILIATION_SQL = over_history(f"""
, ends AS (SELECT account_id, CAST(date_trunc('month', month_end) AS DATE) AS month, balance AS closing_balance
           FROM account_month_end),
flows AS (SELECT account_id, CAST(date_trunc('month', {utc_date('transaction_date')}) AS DATE) AS month,
                 sum(amount) AS net_flow
          FROM transaction_silver WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL)
SELECT e.account_id, e.month, p.closing_balance AS opening_balance, e.closing_balance,
       CAST(e.closing_balance - coalesce(p.closing_balance, 0) AS DECIMAL(25,2)) AS balance_change,
       CAST(coalesce(f.net_flow, 0) AS DECIMAL(25,2)) AS net_flow,
       CAST(e.closing_balance - coalesce(p.closing_balance, 0) - coalesce(f.net_flow, 0) AS DECIMAL(25,2)) AS difference
FROM ends e
LEFT JOIN ends p ON p.account_id = e.account_id AND p.month = CAST(e.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN flows f ON f.account_id = e.account_id AND f.month = e.month""")

CUSTOMER_HISTORY_GAPS_SQL = over_silver("""
SELECT customer_id, valid_to AS closed_at, next_from AS reopened_at,
       CAST((epoch_us(next_from) - epoch_us(valid_to)) // 1000000 AS BIGINT) AS gap_seconds
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS next_from
      FROM customer_versions)
WHERE valid_to IS NOT NULL AND next_from > valid_to""")

STALE_CUSTOMER_CONTACTS_SQL = over_silver("""
, last_state AS (
  SELECT customer_id, bool_or(is_active) AS live, arg_max(email, valid_from) AS last_email
  FROM customer_versions GROUP BY customer_id),
deleted AS (SELECT last_email AS email, count(*) AS deleted_customers FROM last_state
            WHERE NOT live AND last_email IS NOT NULL GROUP BY last_email)
SELECT h.customer_id, h.email, d.deleted_customers
FROM customer_versions h JOIN deleted d ON h.email = d.email
WHERE h.is_active""")

TRANSACTION_POINT_IN_TIME_SQL = over_history("""
SELECT t.transaction_id, t.account_id, t.transaction_type, t.amount, t.transaction_date, a.account_type,
       a.status AS account_status, a.customer_id, c.first_name, c.last_name
FROM transaction_silver t
LEFT JOIN account_history a ON t.account_id = a.account_id AND a.valid_from <= t.transaction_date
  AND (a.valid_to IS NULL OR t.transaction_date < a.valid_to)
LEFT JOIN customer_history c ON a.customer_id = c.customer_id AND c.valid_from <= t.transaction_date
  AND (c.valid_to IS NULL OR t.transaction_date < c.valid_to)""")

_EARLIER_ACCOUNTS = ACCOUNT_CURRENT_CTE.replace("account_current AS", ", earlier AS", 1).replace(
    "FROM account_clean WHERE", "FROM account_clean WHERE source_ts < TIMESTAMPTZ '2025-07-01 00:00:00+00' AND")
_EXPORTED = ["customer_id", "account_type", "account_number", "balance", "status", "opened_date", "closed_date"]
ACCOUNT_CHANGE_EXPORT_SQL = over_silver(_EARLIER_ACCOUNTS + f"""
SELECT coalesce(n.account_id, o.account_id) AS account_id,
       CASE WHEN o.account_id IS NULL THEN 'added' WHEN n.account_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {", ".join("n." + c for c in _EXPORTED)}
FROM account_current n FULL JOIN earlier o ON n.account_id = o.account_id
WHERE n.account_id IS NULL OR o.account_id IS NULL OR {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _EXPORTED)}""")

CUSTOMER_FIELD_CHANGES_SQL = over_silver(", pairs AS (" + " UNION ALL ".join(f"""
  SELECT b.customer_id, b.valid_from AS changed_at, '{c}' AS field, CAST(a.{c} AS VARCHAR) AS old_value,
         CAST(b.{c} AS VARCHAR) AS new_value
  FROM customer_versions a JOIN customer_versions b ON a.customer_id = b.customer_id AND a.valid_to = b.valid_from"""
    for c in ("first_name", "last_name", "email", "phone", "address", "date_of_birth"))
    + ") SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value")


def _rejected(feed: str, key: str, ops: str, rule: str, broken: str) -> str:
    table = {"customers": "customer", "accounts": "account", "transactions": "transaction"}[feed]
    return f"""
SELECT '{feed}' AS feed, f.{key} AS key_id, op_type, op_ts, source_ts,
       CASE WHEN coalesce(op_type NOT IN ({ops}), true) THEN 'op_type' ELSE '{rule}' END AS reason,
       coalesce(c.last > f.op_ts, false) AS superseded
FROM {table}_feed f LEFT JOIN (SELECT {key}, max(op_ts) AS last FROM {table}_clean GROUP BY {key}) c ON f.{key} = c.{key}
WHERE coalesce(op_type NOT IN ({ops}), true) OR ({broken})"""


REJECTED_CHANGES_SQL = over_silver(" UNION ALL ".join([
    _rejected("customers", "customer_id", "'I', 'U', 'D'", "valid_email", "email IS NULL OR email NOT LIKE '%@%'"),
    _rejected("accounts", "account_id", "'I', 'U', 'D'", "valid_balance", "balance IS NULL OR balance < 0"),
    _rejected("transactions", "transaction_id", "'I', 'U', 'D'", "valid_amount",
              "op_type <> 'D' AND (amount IS NULL OR amount = 0)")]))


def _known(table: str, key: str, payload: list[str]) -> str:
    """The last change of each key, deletes left out, among what had arrived by each month's end."""
    return f"""
  SELECT * FROM (SELECT e, c.*, row_number() OVER (PARTITION BY e, {key} ORDER BY op_ts DESC, source_ts DESC,
      {OP_RANK} DESC, {", ".join(c + " DESC NULLS LAST" for c in payload)}) AS rn
    FROM {table}_clean c JOIN ends ON source_ts < e WHERE {key} IS NOT NULL) WHERE rn = 1 AND op_type <> 'D'"""


CUSTOMER_SUMMARY_SNAPSHOTS_SQL = over_silver(f""", arrivals AS (
  SELECT source_ts FROM customer_feed UNION ALL SELECT source_ts FROM account_feed),
ends AS (
  SELECT CAST(strftime(m + INTERVAL 1 MONTH, '%Y-%m-%d 00:00:00+00') AS TIMESTAMPTZ) AS e, CAST(m + INTERVAL 1 MONTH AS DATE) AS day
  FROM (SELECT unnest(generate_series(date_trunc('month', min(source_ts AT TIME ZONE 'UTC')),
    date_trunc('month', max(source_ts AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS m FROM arrivals)),
live AS ({_known("customer", "customer_id", ["first_name", "last_name", "email", "phone", "address", "date_of_birth", "created_date", "updated_date"])}),
held AS ({_known("account", "account_id", [*_EXPORTED, "_rescued_data"])})
SELECT ends.day - 1 AS month_end, c.customer_id, c.first_name, c.last_name, c.email,
       count(a.account_id) AS total_accounts, sum(a.balance) AS total_balance, max(a.opened_date) AS latest_account_open_date,
       coalesce(list_sort(list_distinct(list(a.account_type) FILTER (WHERE a.account_type IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS account_types,
       CASE WHEN sum(a.balance) >= 100000 THEN 'PREMIUM' WHEN sum(a.balance) >= 50000 THEN 'GOLD'
            WHEN sum(a.balance) >= 10000 THEN 'SILVER' ELSE 'STANDARD' END AS customer_tier, c.e AS last_updated
FROM live c JOIN ends ON c.e = ends.e
LEFT JOIN (SELECT * FROM held WHERE status = 'ACTIVE') a ON c.customer_id = a.customer_id AND c.e = a.e
WHERE c.date_of_birth <= ends.day
GROUP BY ends.day, c.e, c.customer_id, c.first_name, c.last_name, c.email""")

_LAYERS = " ".join(f"WHEN '{name}' THEN '{layer}'" for layer, names in {
    "bronze_clean": ["customer_clean", "account_clean", "transaction_clean"],
    "gold": ["customer_summary", "daily_transaction_summary", "customer_behavior"]}.items() for name in names)
CATALOG_TABLES = f"""
SELECT table_name, CASE table_name {_LAYERS} ELSE 'silver' END AS quality, row_count FROM ({BANKING_BATCH_REFRESH_SQL})"""


def _past(hours: int) -> str:
    return (f"OVER (PARTITION BY account_id ORDER BY transaction_date RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING "
            "AND INTERVAL 1 MICROSECOND PRECEDING)")


TRANSACTION_FRAUD_FEATURES_SQL = over_silver(f"""
SELECT transaction_id, account_id, transaction_date, amount, count(*) {_past(1)} AS count_1h,
       count(*) {_past(24)} AS count_24h, count(*) {_past(720)} AS count_30d,
       CAST(coalesce(sum(abs(amount)) {_past(24)}, 0) AS DECIMAL(25,2)) AS amount_24h,
       CAST(coalesce(sum(abs(amount)) {_past(720)}, 0) AS DECIMAL(25,2)) AS amount_30d,
       (epoch_us(transaction_date) - epoch_us(max(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date
         RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))) / 1e6 AS seconds_since_previous,
       merchant IS NOT NULL AND transaction_date = min(transaction_date) OVER (PARTITION BY account_id, upper(merchant)) AS new_merchant
FROM transaction_silver WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL""")

TRANSACTION_RESTATEMENT_SQL = over_silver(f""", changes AS (
  SELECT transaction_id, op_type, op_ts, source_ts, amount, transaction_date, status FROM transaction_clean
  UNION ALL SELECT transaction_id, op_type, op_ts, source_ts, amount, transaction_date, status FROM transaction_feed WHERE op_type = 'D'),
corrected AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY op_ts DESC, source_ts DESC, {OP_RANK} DESC,
      amount DESC NULLS LAST, transaction_date DESC NULLS LAST, status DESC NULLS LAST) AS rn
    FROM changes WHERE transaction_id IS NOT NULL) WHERE rn = 1 AND op_type <> 'D'),
both_sides AS (
  SELECT {utc_date('transaction_date')} AS d, status, amount AS r, NULL AS c, 1 AS rn, 0 AS cn FROM transaction_silver WHERE transaction_id IS NOT NULL
  UNION ALL SELECT {utc_date('transaction_date')}, status, NULL, amount, 0, 1 FROM corrected)
SELECT d AS transaction_date, status, CAST(sum(rn) AS BIGINT) AS reported_count, CAST(coalesce(sum(r), 0) AS DECIMAL(25,2)) AS reported_amount,
       CAST(sum(cn) AS BIGINT) AS corrected_count, CAST(coalesce(sum(c), 0) AS DECIMAL(25,2)) AS corrected_amount
FROM both_sides GROUP BY d, status""")


CAPTURE_CTES = ",\n".join([CUSTOMER_NORM_CTE, CUSTOMER_CLEAN_CTE, CUSTOMER_VERSIONS_CTE, CUSTOMER_HISTORY_CTE, ACCOUNT_NORM_CTE,
            ACCOUNT_CLEAN_CTE, ACCOUNT_CURRENT_CTE, TRANSACTION_NORM_CTE, TRANSACTION_CLEAN_CTE, TRANSACTION_SILVER_CTE])


def _differing(feed: str, table: str, key: str, instants: str) -> str:
    """Keys whose rows in ``table`` and ``new_<table>`` differ."""
    return f"""
SELECT '{feed}' AS feed, {key} AS key_id, CASE WHEN sum(b) = 0 THEN 'added' WHEN sum(a) = 0 THEN 'removed' ELSE 'changed' END AS change,
       CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after
FROM (SELECT {key}, {instants}, sum(b) AS b, sum(a) AS a
      FROM (SELECT {key}, {instants}, 1 AS b, 0 AS a FROM {table} UNION ALL SELECT {key}, {instants}, 0, 1 FROM new_{table})
      WHERE {key} IS NOT NULL GROUP BY ALL)
GROUP BY {key} HAVING bool_or(a <> b)"""


def changed_by(new_capture: str) -> str:
    """Keys whose silver rows change when the tables are built by the CTEs in ``new_capture`` instead."""
    for name in ("customer_norm", "customer_clean", "customer_one", "customer_versions", "customer_history", "account_norm",
                 "account_clean", "account_current", "transaction_norm", "transaction_clean", "transaction_silver"):
        new_capture = new_capture.replace(name, f"new_{name}")
    return over_silver(", " + new_capture + " UNION ALL ".join([
        _differing("customers", "customer_history", "customer_id", "op_ts, source_ts, valid_to"),
        _differing("accounts", "account_current", "account_id", "op_ts, source_ts"),
        _differing("transactions", "transaction_silver", "transaction_id", "op_ts, source_ts")]))


_REPAIRED = "(SELECT * REPLACE (upper(trim(op_type, ' ')) AS op_type) FROM {}_feed)"
_repaired_capture = CAPTURE_CTES
for _name in ("customer", "account", "transaction"):
    _repaired_capture = _repaired_capture.replace(f"{_name}_feed", _REPAIRED.format(_name))
REJECTED_CHANGE_REPLAY_SQL = changed_by(
    _repaired_capture.replace("LIKE '%@%', false)", "LIKE '%@%', false) OR (op_type = 'D' AND customer_id IS NOT NULL)")
    .replace("(balance >= 0, false)", "(balance >= 0, false) OR (op_type = 'D' AND account_id IS NOT NULL)"))

CUSTOMER_ERASURE_SQL = f"""
WITH erased AS (
  SELECT customer_id AS gone FROM (
    SELECT customer_id, op_type, row_number() OVER (PARTITION BY customer_id ORDER BY op_ts DESC, source_ts DESC, {OP_RANK} DESC) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL AND op_type IN ('I', 'U', 'D')) WHERE rn = 1 AND op_type = 'D')
SELECT customer_id, {", ".join(f"CASE WHEN gone IS NULL THEN {c} END AS {c}" for c in ("first_name", "last_name", "email", "phone", "address", "date_of_birth"))},
       created_date, updated_date, op_type, op_ts, source_ts, CASE WHEN gone IS NULL THEN _rescued_data END AS _rescued_data
FROM customer_feed LEFT JOIN erased ON customer_id = gone"""
