"""SQL statements of what the jobs return, for cross-checking in DuckDB.

Each constant states one job's result over the extracts registered as
views under their table names (``ledger``, ``products``, ...).  They are
written independently of the Spark plans, from the business rules, and
the test suite compares the two.  Parameters are the jobs' defaults.
"""

from __future__ import annotations

# Sale statuses, return status, and the Portuguese weekday names (Monday first).
SALE_STATUSES = "('VENDA SEPD', 'PEDIDO DE VENDA', 'VDA HOMOLOG')"
WEEKDAY_CASE = """CASE isodow({d}) WHEN 1 THEN 'Segunda-feira' WHEN 2 THEN 'Terça-feira'
  WHEN 3 THEN 'Quarta-feira' WHEN 4 THEN 'Quinta-feira' WHEN 5 THEN 'Sexta-feira'
  WHEN 6 THEN 'Sábado' WHEN 7 THEN 'Domingo' END"""


def _r2(x: str) -> str:
    """Half-to-even rounding at 2 decimals on the scaled double."""
    return f"(round_even(({x}) * 100, 0) / 100)"


# ---------------------------------------------------------------- ledger blocks

FLAGGED = r"""
flagged AS (
  SELECT *,
    coalesce(contains(upper(history), 'BALAN'), false) AS is_stocktake,
    coalesce(contains(upper(history), 'INCLUSÃO DE PRODUTO') OR contains(upper(history), 'INCLUSAO DE PRODUTO'), false) AS is_pi,
    coalesce(contains(upper(history), 'INCLUSÃO DE GRADE') OR contains(upper(history), 'INCLUSAO DE GRADE'), false) AS is_vi,
    coalesce(contains(upper(history), 'VENDA PDV'), false) AS is_pos,
    coalesce(contains(upper(history), 'RETIRADA'), false) AS is_pickup,
    coalesce(contains(upper(history), 'DEVOLUÇÃO'), false) AS is_return,
    coalesce(contains(upper(history), 'CANC'), false) AS is_cancel,
    CASE WHEN regexp_matches(coalesce(variant_code, ''), '\S') THEN variant_code
         ELSE coalesce(product_code, '') || '_UNICO' END AS variant
  FROM {source}
)"""

CLEANED = """
kept AS (SELECT * FROM flagged WHERE NOT is_stocktake AND (qty_in > 0 OR qty_out > 0)),
graded AS (SELECT DISTINCT product_code FROM kept WHERE is_vi AND product_code IS NOT NULL),
cleaned AS (
  SELECT k.* FROM kept k
  WHERE NOT (k.is_pi AND k.product_code IS NOT NULL AND k.product_code IN (SELECT product_code FROM graded))
)"""

VARIANTS = """
variants AS (
  SELECT variant AS variant_code,
    coalesce(sum(qty_in), 0) - coalesce(sum(qty_out), 0) AS raw,
    max(movement_date) AS last_date,
    arg_min(store, seq) FILTER (WHERE store IS NOT NULL) AS store,
    arg_min(product_code, seq) FILTER (WHERE product_code IS NOT NULL) AS product_code,
    arg_min(description, seq) FILTER (WHERE description IS NOT NULL) AS description,
    arg_min(color, seq) FILTER (WHERE color IS NOT NULL) AS color,
    arg_min(size, seq) FILTER (WHERE size IS NOT NULL) AS size,
    arg_max(user_name, seq) FILTER (WHERE user_name IS NOT NULL) AS last_user,
    arg_max(movement_time, seq) FILTER (WHERE movement_time IS NOT NULL) AS last_time
  FROM cleaned GROUP BY variant
),
balances AS (
  SELECT *, CAST(raw AS DOUBLE) AS raw_balance, greatest(CAST(raw AS DOUBLE), 0.0) AS balance FROM variants
),
stock_rows AS (SELECT * FROM balances WHERE NOT (contains(variant_code, '_UNICO') AND balance = 0))"""

DIM = """
dim AS (
  SELECT p.product_id, p.product_code, p.name, p.unit, CAST(p.cost AS DOUBLE) AS cost,
    CAST(p.price AS DOUBLE) AS price, g.group_name, b.brand_name, s.subgroup_name
  FROM products p
  LEFT JOIN product_groups g ON p.group_code = g.group_code
  LEFT JOIN brands b ON p.brand_code = b.brand_code
  LEFT JOIN product_subgroups s ON p.subgroup_code = s.subgroup_code
)"""

STOCK_SELECT = """
SELECT v.store, v.product_code, v.variant_code, v.description, d.unit, d.group_name, d.subgroup_name,
  d.brand_name, d.cost, d.price, v.balance, v.balance * coalesce(d.cost, 0) AS cost_value,
  v.balance * coalesce(d.price, 0) AS retail_value, v.color, v.size, v.last_user, v.last_date, v.last_time
FROM stock_rows v LEFT JOIN dim d ON v.product_code = d.product_code"""

MOVES = """
cancelled AS (SELECT DISTINCT order_no FROM flagged WHERE is_cancel),
moves AS (
  SELECT f.*, 'VENDA' AS movement_type, f.qty_out AS qty FROM flagged f
  WHERE f.is_pos OR (f.is_pickup AND NOT f.is_cancel
    AND NOT EXISTS (SELECT 1 FROM cancelled c WHERE c.order_no IS NOT DISTINCT FROM f.order_no))
  UNION ALL
  SELECT f.*, 'DEVOLUCAO' AS movement_type, f.qty_in AS qty FROM flagged f
  WHERE f.is_return AND NOT f.is_cancel
    AND NOT EXISTS (SELECT 1 FROM cancelled c WHERE c.order_no IS NOT DISTINCT FROM f.order_no)
)"""

GROUPS = """
groups AS (
  SELECT variant AS variant_code, movement_date, user_name, movement_type,
    CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty,
    arg_min(store, seq) FILTER (WHERE store IS NOT NULL) AS store,
    arg_min(product_code, seq) FILTER (WHERE product_code IS NOT NULL) AS product_code,
    arg_min(description, seq) FILTER (WHERE description IS NOT NULL) AS description,
    arg_min(color, seq) FILTER (WHERE color IS NOT NULL) AS color,
    arg_min(size, seq) FILTER (WHERE size IS NOT NULL) AS size,
    arg_min(movement_time, seq) FILTER (WHERE movement_time IS NOT NULL) AS movement_time
  FROM moves WHERE movement_date IS NOT NULL AND user_name IS NOT NULL
  GROUP BY variant, movement_date, user_name, movement_type
)"""

OUTFLOW_ROWS = f"""
priced AS (
  SELECT g.*, d.unit, d.group_name, d.subgroup_name, d.brand_name, d.cost, d.price
  FROM groups g LEFT JOIN dim d ON g.product_code = d.product_code
),
money AS (
  SELECT *,
    CASE WHEN cost > 0 THEN {_r2('price / cost')} ELSE 0.0 END AS markup,
    {_r2('qty * coalesce(price, 0.0)')} AS revenue,
    {_r2('qty * coalesce(cost, 0.0)')} AS total_cost
  FROM priced
),
outflow AS (
  SELECT store, movement_date, movement_time, user_name, product_code, variant_code, description, color, size,
    unit, group_name, subgroup_name, brand_name, qty, cost, price, markup, revenue, total_cost,
    {_r2('revenue - total_cost')} AS gross_profit,
    CASE WHEN total_cost > 0 THEN {_r2('revenue / total_cost')} ELSE 0.0 END AS margin,
    movement_type
  FROM money
)"""


def _with(*blocks: str, source: str = "ledger") -> str:
    return "WITH " + ",".join(b.format(source=source) if "{source}" in b else b for b in blocks)


STOCK_BY_VARIANT = _with(FLAGGED, CLEANED, VARIANTS, DIM) + STOCK_SELECT

# Default as-of day of the point-in-time stock: the last month-end before the ledger's latest month.
STOCK_AS_OF_DAY = "(SELECT CAST(date_trunc('month', max(movement_date)) AS DATE) - 1 FROM ledger)"
LAST_MOVEMENT_DAY = "(SELECT max(movement_date) FROM ledger)"

STOCK_AS_OF = (
    f"WITH cut AS (SELECT * FROM ledger WHERE movement_date <= {STOCK_AS_OF_DAY}),"
    + _with(FLAGGED, CLEANED, VARIANTS, DIM, source="cut")[len("WITH ") :]
    + STOCK_SELECT
)

STOCK_MOVEMENTS_CLEANED = _with(FLAGGED, CLEANED) + """
SELECT seq, variant AS variant_code, product_code, CAST(qty_in AS DOUBLE) AS qty_in,
  CAST(qty_out AS DOUBLE) AS qty_out, movement_date, history FROM cleaned"""

STOCK_SUMMARY_STATS = _with(FLAGGED, CLEANED, VARIANTS) + """
SELECT count(*) AS variants,
  count(*) FILTER (WHERE NOT contains(variant_code, '_UNICO')) AS real_variants,
  count(*) FILTER (WHERE contains(variant_code, '_UNICO')) AS placeholder_variants,
  count(*) FILTER (WHERE balance > 0) AS in_stock,
  count(*) FILTER (WHERE balance = 0) AS at_zero,
  coalesce(sum(balance), 0.0) AS total_units
FROM stock_rows"""

NEGATIVE_STOCK_VARIANTS = _with(FLAGGED, CLEANED, VARIANTS) + """
SELECT variant_code, product_code, raw_balance, last_date FROM balances WHERE raw_balance < 0"""

STOCK_BY_STORE_VARIANT = _with(FLAGGED, CLEANED) + """,
per AS (
  SELECT store, variant AS variant_code,
    arg_min(product_code, seq) FILTER (WHERE product_code IS NOT NULL) AS product_code,
    greatest(CAST(coalesce(sum(qty_in), 0) - coalesce(sum(qty_out), 0) AS DOUBLE), 0.0) AS balance,
    max(movement_date) AS last_date
  FROM cleaned GROUP BY store, variant
)
SELECT store, variant_code, product_code, balance, last_date FROM per
WHERE NOT (contains(variant_code, '_UNICO') AND balance = 0)"""

STOCK_VALUE_BY_GROUP = _with(FLAGGED, CLEANED, VARIANTS, DIM) + ", stock AS (" + STOCK_SELECT + """)
SELECT group_name, count(*) AS variants, sum(balance) AS units, sum(cost_value) AS cost_value,
  sum(retail_value) AS retail_value FROM stock GROUP BY group_name"""

STOCK_VALUE_BY_BRAND = _with(FLAGGED, CLEANED, VARIANTS, DIM) + ", stock AS (" + STOCK_SELECT + """)
SELECT brand_name, count(*) AS variants, sum(balance) AS units, sum(cost_value) AS cost_value,
  sum(retail_value) AS retail_value FROM stock GROUP BY brand_name"""

RUNNING_BALANCE_BY_VARIANT = _with(FLAGGED, CLEANED) + """
SELECT seq, variant AS variant_code, movement_date,
  sum(coalesce(CAST(qty_in AS DOUBLE), 0.0) - coalesce(CAST(qty_out AS DOUBLE), 0.0))
    OVER (PARTITION BY variant ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
FROM cleaned"""

STOCKOUT_INTERVALS = _with(FLAGGED, CLEANED) + """,
rb AS (
  SELECT seq, variant AS variant_code, movement_date,
    sum(coalesce(CAST(qty_in AS DOUBLE), 0.0) - coalesce(CAST(qty_out AS DOUBLE), 0.0))
      OVER (PARTITION BY variant ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rb
  FROM cleaned
),
runs AS (
  SELECT *, sum(CASE WHEN rb <= 0 THEN 0 ELSE 1 END)
    OVER (PARTITION BY variant_code ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM rb
)
SELECT variant_code, min(seq) AS start_seq, max(seq) AS end_seq,
  (array_agg(movement_date ORDER BY seq))[1] AS start_date,
  (array_agg(movement_date ORDER BY seq DESC))[1] AS end_date,
  count(*) AS movements, min(rb) AS min_balance
FROM runs WHERE rb <= 0 GROUP BY variant_code, run"""

MONTH_ENDS = """
dated AS (
  SELECT variant AS variant_code, CAST(date_trunc('month', movement_date) AS DATE) AS m,
    coalesce(qty_in, 0) - coalesce(qty_out, 0) AS d
  FROM cleaned WHERE movement_date IS NOT NULL
),
monthly AS (SELECT variant_code, m, count(*) AS n, sum(d) AS net FROM dated GROUP BY variant_code, m),
firsts AS (SELECT variant_code, min(m) AS f FROM monthly GROUP BY variant_code),
grid AS (
  SELECT variant_code, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), (SELECT CAST(max(m) AS TIMESTAMP) FROM monthly), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM firsts
),
filled AS (
  SELECT g.variant_code, g.month_start, coalesce(mo.n, 0) AS movements,
    CAST(sum(coalesce(mo.net, 0)) OVER (PARTITION BY g.variant_code ORDER BY g.month_start
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS raw_balance
  FROM grid g LEFT JOIN monthly mo ON g.variant_code = mo.variant_code AND g.month_start = mo.m
),
month_ends AS (SELECT variant_code, month_start, movements, raw_balance, greatest(raw_balance, 0.0) AS balance FROM filled)"""

MONTH_END_STOCK_BY_VARIANT = _with(FLAGGED, CLEANED, MONTH_ENDS) + " SELECT * FROM month_ends"

STOCK_AGE_LAYERS = _with(FLAGGED, CLEANED) + """,
stock AS (
  SELECT variant, coalesce(sum(qty_in), 0) - coalesce(sum(qty_out), 0) AS on_hand,
    coalesce(sum(qty_in) FILTER (WHERE qty_in > 0), 0) AS received
  FROM cleaned GROUP BY variant HAVING on_hand > 0
),
receipts AS (
  SELECT c.variant, c.seq, c.movement_date, c.qty_in, s.on_hand,
    coalesce(sum(c.qty_in) OVER (PARTITION BY c.variant ORDER BY c.seq DESC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
  FROM cleaned c JOIN stock s USING (variant) WHERE c.qty_in > 0
),
layers AS (
  SELECT variant, seq, movement_date, least(qty_in, on_hand - later) AS units FROM receipts WHERE on_hand > later
  UNION ALL
  SELECT variant, NULL, NULL, on_hand - received FROM stock WHERE on_hand > received
)
SELECT variant AS variant_code, seq, movement_date AS received_on, CAST(units AS DOUBLE) AS units,
  date_diff('day', movement_date, (SELECT max(movement_date) FROM ledger)) AS age_days
FROM layers"""

PRODUCTS_BOUGHT_TOGETHER = _with(FLAGGED, MOVES) + """,
items AS (
  SELECT DISTINCT order_no, product_code FROM moves
  WHERE movement_type = 'VENDA' AND order_no IS NOT NULL AND product_code IS NOT NULL
),
pairs AS (
  SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS baskets
  FROM items a JOIN items b ON a.order_no = b.order_no AND a.product_code < b.product_code GROUP BY ALL
),
counts AS (SELECT product_code, count(*) AS n FROM items GROUP BY product_code)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
  CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT order_no) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN counts a ON a.product_code = product_a JOIN counts b ON b.product_code = product_b"""

STOCK_TURNOVER_BY_GROUP_MONTH = _with(FLAGGED, CLEANED, MONTH_ENDS, MOVES, GROUPS, DIM, OUTFLOW_ROWS) + """,
codes AS (SELECT variant AS variant_code, arg_min(product_code, seq) FILTER (WHERE product_code IS NOT NULL) AS product_code FROM cleaned GROUP BY variant),
closing AS (
  SELECT m.month_start, d.group_name, sum(m.balance * coalesce(d.cost, 0)) AS v
  FROM month_ends m JOIN codes USING (variant_code) LEFT JOIN dim d ON codes.product_code = d.product_code GROUP BY ALL
),
cogs AS (
  SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month_start, group_name,
    sum(CASE movement_type WHEN 'VENDA' THEN total_cost ELSE -total_cost END) AS c
  FROM outflow GROUP BY ALL
),
keys AS (SELECT month_start, group_name FROM closing UNION SELECT month_start, group_name FROM cogs),
valued AS (
  SELECT k.month_start, k.group_name, coalesce(c, 0.0) AS cogs, coalesce(o.v, 0.0) AS opening_value, coalesce(e.v, 0.0) AS closing_value
  FROM keys k
  LEFT JOIN cogs s ON s.month_start = k.month_start AND s.group_name IS NOT DISTINCT FROM k.group_name
  LEFT JOIN closing e ON e.month_start = k.month_start AND e.group_name IS NOT DISTINCT FROM k.group_name
  LEFT JOIN closing o ON o.month_start = k.month_start - INTERVAL 1 MONTH AND o.group_name IS NOT DISTINCT FROM k.group_name
)
SELECT *, (opening_value + closing_value) / 2 AS average_value,
  CASE WHEN opening_value + closing_value > 0 THEN cogs / ((opening_value + closing_value) / 2) END AS turnover
FROM valued"""

CANCELLED_ORDERS = _with(FLAGGED) + """
SELECT order_no, count(*) AS cancel_rows FROM flagged WHERE is_cancel GROUP BY order_no"""

PURCHASE = "coalesce(regexp_matches(upper(history), 'ENTRADA NF.*COMPRA', 's'), false)"

STOCK_BRIDGE_BY_GROUP_MONTH = _with(FLAGGED, CLEANED, DIM) + f""",
names AS (SELECT product_code, arg_min(struct_pack(g := group_name), product_id).g AS group_name FROM dim WHERE product_code IS NOT NULL GROUP BY 1),
rows_ AS (
  SELECT n.group_name, CAST(date_trunc('month', movement_date) AS DATE) AS month_start, coalesce(qty_in, 0) - coalesce(qty_out, 0) AS units,
    CASE WHEN is_cancel THEN 'cancelled' WHEN is_return THEN 'returned' WHEN is_pos OR is_pickup THEN 'sold' WHEN {PURCHASE} THEN 'purchased'
      WHEN contains(upper(history), 'TRANSFERENCIA') THEN 'transferred' ELSE 'other' END AS kind
  FROM cleaned c LEFT JOIN names n ON c.product_code = n.product_code WHERE movement_date IS NOT NULL
),
grid AS (
  SELECT group_name, CAST(unnest(generate_series(min(month_start), date_trunc('month', {LAST_MOVEMENT_DAY}), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM rows_ GROUP BY group_name
)
SELECT g.group_name, g.month_start,
  CAST(coalesce(sum(units) FILTER (WHERE r.month_start < g.month_start), 0) AS DOUBLE) AS opening_units,
""" + "\n".join(
    f"  CAST(coalesce(sum(units) FILTER (WHERE r.month_start = g.month_start AND kind = '{kind}'), 0) AS DOUBLE) AS {kind},"
    for kind in ("cancelled", "returned", "sold", "purchased", "transferred", "other")
) + """
  CAST(sum(units) AS DOUBLE) AS closing_units
FROM grid g JOIN rows_ r ON r.group_name IS NOT DISTINCT FROM g.group_name AND r.month_start <= g.month_start GROUP BY ALL"""

SELL_THROUGH_BY_ARRIVAL_MONTH = _with(FLAGGED, MOVES) + f""",
receipts AS (
  SELECT product_code, CAST(date_trunc('month', movement_date) AS DATE) AS month_start, qty_in FROM ledger
  WHERE {PURCHASE} AND product_code IS NOT NULL AND movement_date IS NOT NULL
),
arrivals AS (SELECT product_code, min(month_start) AS arrival_month FROM receipts GROUP BY 1),
cohorts AS (SELECT arrival_month, count(*) AS products FROM arrivals GROUP BY 1),
grid AS (
  SELECT *, CAST(unnest(generate_series(arrival_month, date_trunc('month', {LAST_MOVEMENT_DAY}), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM cohorts
),
flows AS (
  SELECT arrival_month, month_start, qty_in AS received, 0 AS sold FROM receipts JOIN arrivals USING (product_code)
  UNION ALL
  SELECT arrival_month, CAST(date_trunc('month', movement_date) AS DATE), 0, CASE movement_type WHEN 'VENDA' THEN qty ELSE -qty END
  FROM moves JOIN arrivals USING (product_code) WHERE movement_date >= arrival_month
),
summed AS (
  SELECT g.arrival_month, CAST(date_diff('month', g.arrival_month, g.month_start) AS INTEGER) AS months_after, g.products,
    CAST(coalesce(sum(received), 0) AS DOUBLE) AS received_units, CAST(coalesce(sum(sold), 0) AS DOUBLE) AS sold_units
  FROM grid g JOIN flows f ON f.arrival_month = g.arrival_month AND f.month_start <= g.month_start GROUP BY ALL
)
SELECT *, CASE WHEN received_units > 0 THEN sold_units / received_units END AS sell_through FROM summed"""

SALE_AND_RETURN_MOVEMENTS = _with(FLAGGED, MOVES) + """
SELECT seq, movement_type, variant AS variant_code, product_code, CAST(qty AS DOUBLE) AS qty,
  movement_date, user_name, order_no FROM moves"""

OUTFLOW_BY_VARIANT = _with(FLAGGED, MOVES, GROUPS, DIM, OUTFLOW_ROWS) + " SELECT * FROM outflow"

OUTFLOW_SUMMARY_STATS = _with(FLAGGED, MOVES, GROUPS, DIM, OUTFLOW_ROWS) + """
SELECT count(*) AS row_count, count(DISTINCT variant_code) AS variants, count(DISTINCT movement_date) AS dates,
  count(DISTINCT user_name) AS users, coalesce(sum(qty), 0.0) AS units,
  count(*) FILTER (WHERE movement_type = 'VENDA') AS sale_rows,
  count(*) FILTER (WHERE movement_type = 'DEVOLUCAO') AS return_rows,
  coalesce(sum(revenue), 0.0) AS revenue, coalesce(sum(total_cost), 0.0) AS total_cost,
  coalesce(sum(gross_profit), 0.0) AS gross_profit, avg(markup) AS mean_markup, avg(margin) AS mean_margin
FROM outflow"""

OUTFLOW_MARGIN_BY_GROUP_MONTH = _with(FLAGGED, MOVES, GROUPS, DIM, OUTFLOW_ROWS) + """
SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month_start, group_name, movement_type,
  sum(qty) AS qty, sum(revenue) AS revenue, sum(total_cost) AS total_cost, sum(gross_profit) AS gross_profit,
  CASE WHEN sum(total_cost) > 0 THEN sum(revenue) / sum(total_cost) ELSE 0.0 END AS margin
FROM outflow GROUP BY ALL"""

OUTFLOW_BY_USER_MONTH = _with(FLAGGED, MOVES, GROUPS, DIM, OUTFLOW_ROWS) + """
SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month_start, user_name, movement_type,
  count(*) AS group_count, sum(qty) AS qty, sum(revenue) AS revenue
FROM outflow GROUP BY ALL"""

BRAND_NET_SALES_MONTH = _with(FLAGGED, MOVES, GROUPS, DIM, OUTFLOW_ROWS) + """,
per AS (
  SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month_start, brand_name,
    coalesce(sum(qty) FILTER (WHERE movement_type = 'VENDA'), 0.0) AS sold_units,
    coalesce(sum(qty) FILTER (WHERE movement_type = 'DEVOLUCAO'), 0.0) AS returned_units,
    coalesce(sum(revenue) FILTER (WHERE movement_type = 'VENDA'), 0.0)
      - coalesce(sum(revenue) FILTER (WHERE movement_type = 'DEVOLUCAO'), 0.0) AS net_revenue,
    coalesce(sum(gross_profit) FILTER (WHERE movement_type = 'VENDA'), 0.0)
      - coalesce(sum(gross_profit) FILTER (WHERE movement_type = 'DEVOLUCAO'), 0.0) AS net_gross_profit
  FROM outflow GROUP BY 1, 2
)
SELECT month_start, brand_name, sold_units, returned_units, sold_units - returned_units AS net_units,
  net_revenue, net_gross_profit FROM per"""

TOP_VARIANTS_BY_UNITS_MONTH = _with(FLAGGED, MOVES, GROUPS) + """,
units AS (
  SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month_start, variant_code, sum(qty) AS units
  FROM groups WHERE movement_type = 'VENDA' GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY units DESC, variant_code) AS INTEGER) AS rank_no
  FROM units
)
SELECT month_start, rank_no, variant_code, units FROM ranked WHERE rank_no <= 10"""

VARIANT_RETURN_RATE = _with(FLAGGED, MOVES, GROUPS) + """
SELECT variant_code,
  coalesce(sum(qty) FILTER (WHERE movement_type = 'VENDA'), 0.0) AS sold,
  coalesce(sum(qty) FILTER (WHERE movement_type = 'DEVOLUCAO'), 0.0) AS returned,
  CASE WHEN coalesce(sum(qty) FILTER (WHERE movement_type = 'VENDA'), 0.0) <> 0
    THEN coalesce(sum(qty) FILTER (WHERE movement_type = 'DEVOLUCAO'), 0.0)
         / sum(qty) FILTER (WHERE movement_type = 'VENDA') END AS return_rate
FROM groups GROUP BY variant_code"""

SIZE_SALES_CURVE = _with(FLAGGED, MOVES, GROUPS) + """,
per AS (
  SELECT product_code, size, sum(qty) AS units FROM groups
  WHERE movement_type = 'VENDA' AND product_code IS NOT NULL GROUP BY product_code, size
)
SELECT product_code, size, units,
  CASE WHEN sum(units) OVER (PARTITION BY product_code) > 0
    THEN units / sum(units) OVER (PARTITION BY product_code) END AS share
FROM per"""

ABC_REVENUE_CLASSES = _with(FLAGGED, MOVES, GROUPS, DIM, OUTFLOW_ROWS) + """,
rev AS (
  SELECT product_code, sum(revenue) AS revenue FROM outflow
  WHERE movement_type = 'VENDA' AND product_code IS NOT NULL GROUP BY product_code
),
ranked AS (
  SELECT product_code, revenue,
    row_number() OVER (ORDER BY revenue DESC, product_code) AS rank_no,
    sum(revenue) OVER (ORDER BY revenue DESC, product_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
    sum(revenue) OVER () AS total
  FROM rev
)
SELECT product_code, revenue, rank_no,
  CASE WHEN total > 0 THEN running / total END AS cumulative_share,
  CASE WHEN total > 0 AND running / total <= 0.80 THEN 'A'
       WHEN total > 0 AND running / total <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

STORE_DAILY_OUTFLOW = _with(FLAGGED, MOVES) + """
SELECT store, movement_date, movement_type, count(*) AS movements, CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty
FROM moves WHERE movement_date IS NOT NULL GROUP BY ALL"""

CANCELLATION_RATE_BY_USER = _with(FLAGGED) + """,
per AS (
  SELECT user_name, count(*) FILTER (WHERE is_pickup AND NOT is_cancel) AS pickups,
    count(*) FILTER (WHERE is_cancel) AS cancellations
  FROM flagged GROUP BY user_name
)
SELECT user_name, pickups, cancellations,
  CASE WHEN pickups <> 0 THEN CAST(cancellations AS DOUBLE) / pickups END AS rate
FROM per WHERE pickups + cancellations > 0"""

DAYS_OF_COVER = _with(FLAGGED, CLEANED, VARIANTS, MOVES, GROUPS) + """,
sold AS (
  SELECT variant_code, sum(qty) AS sold FROM groups
  WHERE movement_type = 'VENDA' AND movement_date > """ + LAST_MOVEMENT_DAY + """ - 30
    AND movement_date <= """ + LAST_MOVEMENT_DAY + """
  GROUP BY variant_code
)
SELECT s.variant_code, s.balance, coalesce(d.sold, 0.0) AS sold, coalesce(d.sold, 0.0) / 30.0 AS daily_rate,
  CASE WHEN coalesce(d.sold, 0.0) / 30.0 > 0 THEN s.balance / (coalesce(d.sold, 0.0) / 30.0) END AS days_of_cover
FROM stock_rows s LEFT JOIN sold d ON s.variant_code = d.variant_code"""

DEAD_STOCK_VARIANTS = _with(FLAGGED, CLEANED, VARIANTS, MOVES, GROUPS) + """,
sales AS (
  SELECT variant_code, movement_date FROM groups
  WHERE movement_type = 'VENDA' AND qty > 0 AND movement_date <= """ + LAST_MOVEMENT_DAY + """
)
SELECT s.variant_code, s.product_code, s.balance,
  (SELECT max(movement_date) FROM sales x WHERE x.variant_code = s.variant_code) AS last_sale_date
FROM stock_rows s
WHERE s.balance > 0 AND NOT EXISTS (
  SELECT 1 FROM sales x WHERE x.variant_code = s.variant_code
    AND x.movement_date > """ + LAST_MOVEMENT_DAY + """ - 90)"""

LEDGER_CLEANING_AUDIT = _with(FLAGGED, CLEANED, VARIANTS, MOVES) + """
SELECT * FROM (VALUES
  ('stocktakes', 1, (SELECT count(*) FROM flagged WHERE is_stocktake)),
  ('empty_rows', 2, (SELECT count(*) FROM flagged WHERE NOT is_stocktake AND NOT coalesce(qty_in > 0 OR qty_out > 0, false))),
  ('blank_variants', 3, (SELECT count(*) FROM kept WHERE variant_code IS NULL OR variant_code = '')),
  ('superseded_inclusions', 4, (SELECT (SELECT count(*) FROM kept) - (SELECT count(*) FROM cleaned))),
  ('empty_placeholders', 5, (SELECT count(*) FROM balances WHERE contains(variant_code, '_UNICO') AND balance = 0)),
  ('cancelled_orders', 6, (SELECT count(*) FROM cancelled)),
  ('sale_rows', 7, (SELECT count(*) FROM moves WHERE movement_type = 'VENDA')),
  ('return_rows', 8, (SELECT count(*) FROM moves WHERE movement_type = 'DEVOLUCAO'))
) t(rule, rule_no, row_count)"""

# ---------------------------------------------------------------- sales blocks

ORDERS = f"""
o AS (
  SELECT *, CAST(sold_at AS DATE) AS day, upper(trim(status)) AS st,
    CASE WHEN trim(seller) IS NULL OR trim(seller) = '' THEN 'Sem Vendedor' ELSE trim(seller) END AS seller_clean,
    upper(trim(status)) IN {SALE_STATUSES} AS is_sale,
    upper(trim(status)) = 'TROCA_MERC' AS is_ret
  FROM sales_orders
)"""

DAILY = """
agg AS (
  SELECT day,
    CAST(coalesce(sum(final_amount) FILTER (WHERE is_sale), 0) AS DOUBLE) AS net,
    CAST(coalesce(sum(CASE WHEN st = 'VENDA SEPD' THEN shipped_qty WHEN is_sale THEN item_count END), 0) AS DOUBLE) AS items,
    count(*) FILTER (WHERE is_sale) AS orders,
    CAST(coalesce(sum(discount), 0) AS DOUBLE) AS discount,
    CAST(coalesce(sum(surcharge), 0) AS DOUBLE) AS surcharge,
    CAST(coalesce(sum(final_amount) FILTER (WHERE is_ret), 0) AS DOUBLE) AS returns,
    count(*) FILTER (WHERE is_ret) AS return_orders,
    coalesce(sum(gross_amount) FILTER (WHERE is_ret), 0) AS return_gross,
    coalesce(sum(discount) FILTER (WHERE is_ret), 0) AS return_discount,
    coalesce(sum(surcharge) FILTER (WHERE st = 'PEDIDO DE VENDA'), 0) AS return_surcharge
  FROM o GROUP BY day
),
credit AS (
  SELECT CAST(moved_at AS DATE) AS day, CAST(coalesce(sum(on_account_amount), 0) AS DOUBLE) AS credit,
    count(*) AS entries
  FROM cash_movements WHERE upper(trim(document)) = 'VENDA' GROUP BY 1
),
detail AS (
  SELECT a.day, """ + WEEKDAY_CASE.format(d="a.day") + """ AS weekday, a.net, a.items, a.orders,
    CASE WHEN a.items = 0 THEN 0.0 ELSE a.net / a.items END AS avg_item,
    CASE WHEN a.orders = 0 THEN 0.0 ELSE a.net / a.orders END AS avg_order,
    a.discount, a.surcharge, a.net + a.discount - a.surcharge AS gross, a.returns,
    coalesce(c.credit, 0.0) AS credit,
    a.return_orders, a.return_gross, a.return_discount, a.return_surcharge
  FROM agg a LEFT JOIN credit c ON a.day IS NOT DISTINCT FROM c.day
)"""

DAILY_SALES_DETAIL = _with(ORDERS, DAILY) + """
SELECT day, weekday, net, items, orders, avg_item, avg_order, discount, surcharge, gross, returns, credit FROM detail"""


def _period_summary(key: str, name: str) -> str:
    return _with(ORDERS, DAILY) + f"""
SELECT {key} AS {name}, count(*) AS days, sum(net) AS net, sum(items) AS items, sum(orders) AS orders,
  sum(discount) AS discount, sum(surcharge) AS surcharge, sum(returns) AS returns, sum(credit) AS credit,
  CASE WHEN sum(items) = 0 THEN 0.0 ELSE sum(net) / sum(items) END AS avg_item,
  CASE WHEN sum(orders) = 0 THEN 0.0 ELSE sum(net) / sum(orders) END AS avg_order,
  sum(net) + sum(discount) - sum(surcharge) AS gross
FROM detail WHERE day IS NOT NULL GROUP BY 1"""


WEEKLY_SALES_SUMMARY = _period_summary("CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE)", "week_start")
MONTHLY_SALES_SUMMARY = _period_summary("CAST(date_trunc('month', day) AS DATE)", "month_start")

WEEKDAY_SALES_SUMMARY = _with(ORDERS, DAILY) + """,
w AS (
  SELECT isodow(day) - 1 AS wd, sum(net) AS net, sum(items) AS items, sum(orders) AS orders,
    sum(discount) AS discount, sum(surcharge) AS surcharge, sum(returns) AS returns, sum(credit) AS credit
  FROM detail WHERE day IS NOT NULL GROUP BY 1
),
k AS (SELECT * FROM range(7) t(wd))
SELECT CAST(k.wd AS INTEGER) AS weekday_no,
  CASE k.wd WHEN 0 THEN 'Segunda-feira' WHEN 1 THEN 'Terça-feira' WHEN 2 THEN 'Quarta-feira'
    WHEN 3 THEN 'Quinta-feira' WHEN 4 THEN 'Sexta-feira' WHEN 5 THEN 'Sábado' ELSE 'Domingo' END AS weekday,
  coalesce(net, 0.0) AS net, coalesce(items, 0.0) AS items, coalesce(orders, 0) AS orders,
  coalesce(discount, 0.0) AS discount, coalesce(surcharge, 0.0) AS surcharge, coalesce(returns, 0.0) AS returns,
  coalesce(credit, 0.0) AS credit,
  CASE WHEN coalesce(items, 0) = 0 THEN 0.0 ELSE net / items END AS avg_item,
  CASE WHEN coalesce(orders, 0) = 0 THEN 0.0 ELSE net / orders END AS avg_order,
  coalesce(net, 0.0) + coalesce(discount, 0.0) - coalesce(surcharge, 0.0) AS gross
FROM k LEFT JOIN w ON k.wd = w.wd"""

TOTALS = """,
t AS (
  SELECT coalesce(sum(net), 0.0) AS n, coalesce(sum(discount), 0.0) AS dsc, coalesce(sum(surcharge), 0.0) AS sur,
    coalesce(sum(credit), 0.0) AS k,
    CAST(coalesce(sum(return_gross), 0) AS DOUBLE) AS rg, CAST(coalesce(sum(return_discount), 0) AS DOUBLE) AS rd,
    CAST(coalesce(sum(return_surcharge), 0) AS DOUBLE) AS rs
  FROM detail
)"""

PERIOD_SALES_MATRIX = _with(ORDERS, DAILY) + TOTALS + """
SELECT 'gross' AS measure, n + dsc - sur AS sales, rg AS returns, (n + dsc - sur) - rg AS net_sales FROM t
UNION ALL SELECT 'discount', dsc, rd, dsc - rd FROM t
UNION ALL SELECT 'surcharge', sur, rs, sur - rs FROM t
UNION ALL SELECT 'net', n, rg - rd + rs, n - (rg - rd + rs) FROM t"""

PAYMENT_TYPE_SPLIT = _with(ORDERS, DAILY) + TOTALS + """
SELECT 'cash' AS payment_type, n - k AS sales, rg - rd + rs AS returns, (n - k) - (rg - rd + rs) AS net_sales FROM t
UNION ALL SELECT 'term', 0.0, 0.0, 0.0 FROM t
UNION ALL SELECT 'credit', k, 0.0, k FROM t"""

PERIOD_ORDER_COUNTERS = _with(ORDERS) + """
SELECT 'orders' AS metric, count(*) FILTER (WHERE is_sale) AS order_count FROM o
UNION ALL SELECT 'returns', count(*) FILTER (WHERE is_ret) FROM o"""

SELLERS = """,
sellers AS (
  SELECT seller_clean AS seller,
    CAST(coalesce(sum(final_amount) FILTER (WHERE is_sale), 0) AS DOUBLE) AS sales,
    CAST(coalesce(sum(final_amount) FILTER (WHERE is_ret), 0) AS DOUBLE) AS returns,
    count(*) FILTER (WHERE is_sale) AS sale_orders, count(*) FILTER (WHERE is_ret) AS return_orders
  FROM o GROUP BY seller_clean
)"""

SELLER_NET_RANKING = _with(ORDERS) + SELLERS + """
SELECT seller, sales - returns AS net_sales,
  row_number() OVER (ORDER BY sales - returns DESC, seller COLLATE "binary") AS rank_no
FROM sellers WHERE sale_orders > 0"""

DROPPED_SELLER_RETURNS = _with(ORDERS) + SELLERS + """
SELECT seller, return_orders, returns FROM sellers WHERE sale_orders = 0 AND return_orders > 0"""

MONTHLY_SELLER_NET_SALES = _with(ORDERS) + """
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, seller_clean AS seller,
  CAST(coalesce(sum(final_amount) FILTER (WHERE is_sale), 0) AS DOUBLE) AS sales,
  CAST(coalesce(sum(final_amount) FILTER (WHERE is_ret), 0) AS DOUBLE) AS returns,
  CAST(coalesce(sum(final_amount) FILTER (WHERE is_sale), 0) - coalesce(sum(final_amount) FILTER (WHERE is_ret), 0) AS DOUBLE) AS net_sales
FROM o WHERE day IS NOT NULL GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_sale) > 0"""

NORMALIZED_SALES_ORDERS = f"""
SELECT order_id, CAST(sold_at AS DATE) AS day, upper(trim(status)) AS status_norm,
  CASE WHEN upper(trim(status)) IN {SALE_STATUSES} THEN 'sale'
       WHEN upper(trim(status)) = 'TROCA_MERC' THEN 'return' ELSE 'other' END AS role,
  CASE WHEN trim(seller) IS NULL OR trim(seller) = '' THEN 'Sem Vendedor' ELSE trim(seller) END AS seller_clean,
  CAST(final_amount AS DOUBLE) AS final_amount, CAST(gross_amount AS DOUBLE) AS gross_amount,
  CAST(discount AS DOUBLE) AS discount, CAST(surcharge AS DOUBLE) AS surcharge
FROM sales_orders"""

DAILY_ON_ACCOUNT_CREDIT = """
SELECT CAST(moved_at AS DATE) AS day, CAST(coalesce(sum(on_account_amount), 0) AS DOUBLE) AS credit, count(*) AS entries
FROM cash_movements WHERE upper(trim(document)) = 'VENDA' GROUP BY 1"""

LOST_CREDIT_DAYS = """
WITH c AS (""" + DAILY_ON_ACCOUNT_CREDIT + """)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM sales_orders s WHERE CAST(s.sold_at AS DATE) IS NOT DISTINCT FROM c.day)"""

ORDER_TOTAL_MISMATCHES = """
WITH e AS (
  SELECT *, gross_amount - coalesce(discount, 0) + coalesce(surcharge, 0) AS exp
  FROM sales_orders WHERE final_amount IS NOT NULL AND gross_amount IS NOT NULL
)
SELECT order_id, status, CAST(final_amount AS DOUBLE) AS final_amount, CAST(exp AS DOUBLE) AS expected,
  CAST(final_amount - exp AS DOUBLE) AS difference
FROM e WHERE final_amount <> exp"""

STATUS_NORMALIZATION_REPORT = f"""
SELECT status, upper(trim(status)) AS normalised,
  CASE WHEN upper(trim(status)) IN {SALE_STATUSES} THEN 'sale'
       WHEN upper(trim(status)) = 'TROCA_MERC' THEN 'return' ELSE 'other' END AS role,
  count(*) AS orders
FROM sales_orders GROUP BY status"""

SELLER_SPELLING_VARIANTS = _with(ORDERS) + """,
per AS (SELECT seller_clean AS seller, upper(seller_clean) AS folded, count(*) AS orders FROM o GROUP BY seller_clean)
SELECT folded, seller, orders FROM per
WHERE folded IN (SELECT folded FROM per GROUP BY folded HAVING count(*) >= 2)"""

HOURLY_SALES_PROFILE = _with(ORDERS) + """
SELECT CAST(isodow(sold_at) - 1 AS INTEGER) AS weekday_no, CAST(hour(sold_at) AS INTEGER) AS hour_of_day,
  count(*) AS orders, CAST(coalesce(sum(final_amount), 0) AS DOUBLE) AS net
FROM o WHERE is_sale AND sold_at IS NOT NULL GROUP BY 1, 2"""

# ---------------------------------------------------------------- catalog

VALUATION = """
v AS (
  SELECT *, upper(trim(name)) AS n,
    CASE WHEN cost IS NULL OR cost = 0 THEN NULL ELSE CAST(stock_value AS DOUBLE) / CAST(cost AS DOUBLE) END AS q
  FROM products
),
valuation AS (
  SELECT product_id, product_code, name, unit,
    round_even(q * 1000, 0) / 1000 AS qty,
    CAST(cost AS DOUBLE) AS cost, CAST(price AS DOUBLE) AS price,
    round_even(CAST(stock_value AS DOUBLE) * 100, 0) / 100 AS stock_value,
    round_even(CAST(price AS DOUBLE) * q * 100, 0) / 100 AS retail_value,
    registered_on,
    CASE WHEN n = 'ESTOQUE' OR ends_with(n, ' ESTOQUE') THEN 'ESTOQUE'
         WHEN length(n) >= 4 AND regexp_full_match(right(n, 4), '[0-9X]{4}') THEN 'COMPRA' END AS status,
    CASE WHEN NOT (n = 'ESTOQUE' OR ends_with(n, ' ESTOQUE')) AND length(n) >= 4
              AND regexp_full_match(right(n, 4), '[0-9X]{4}') THEN 'PEDIDO ' || right(n, 4) END AS level
  FROM v
)"""

PRODUCT_VALUATION = _with(VALUATION) + " SELECT * FROM valuation"

PRODUCT_VALUATION_BY_STATUS = _with(VALUATION) + """
SELECT status, level, count(*) AS products, sum(qty) AS qty, sum(stock_value) AS stock_value,
  sum(retail_value) AS retail_value
FROM valuation GROUP BY status, level"""

PRODUCT_DIMENSION = _with(DIM) + """
SELECT product_id, product_code, name, unit, cost, price, group_name, brand_name, subgroup_name FROM dim"""

DUPLICATE_PRODUCT_CODES = """
SELECT product_code, count(*) AS products, list_sort(list(product_id)) AS product_ids
FROM products WHERE product_code IS NOT NULL GROUP BY product_code HAVING count(*) >= 2"""

UNKNOWN_PRODUCT_MOVEMENTS = """
SELECT product_code, count(*) AS movements, CAST(coalesce(sum(qty_in), 0) AS DOUBLE) AS qty_in,
  CAST(coalesce(sum(qty_out), 0) AS DOUBLE) AS qty_out, min(movement_date) AS first_date,
  max(movement_date) AS last_date
FROM ledger l
WHERE product_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_code = l.product_code)
GROUP BY product_code"""

CATALOG_VS_LEDGER_STOCK_GAP = _with(FLAGGED, CLEANED, VARIANTS) + """,
units AS (SELECT product_code, sum(balance) AS u FROM stock_rows GROUP BY product_code)
SELECT p.product_id, p.product_code,
  CASE WHEN p.cost IS NULL OR p.cost = 0 THEN NULL ELSE CAST(p.stock_value AS DOUBLE) / CAST(p.cost AS DOUBLE) END AS catalog_qty,
  coalesce(u.u, 0.0) AS ledger_units,
  coalesce(u.u, 0.0) - CASE WHEN p.cost IS NULL OR p.cost = 0 THEN NULL
    ELSE CAST(p.stock_value AS DOUBLE) / CAST(p.cost AS DOUBLE) END AS gap
FROM products p LEFT JOIN units u ON p.product_code = u.product_code
WHERE p.product_code IS NOT NULL"""

# ---------------------------------------------------------------- ledger checks

LEDGER_COLUMNS = """seq, store, product_code, variant_code, description, CAST(qty_in AS DOUBLE) AS qty_in,
  CAST(qty_out AS DOUBLE) AS qty_out, color, size, history, user_name, movement_date, movement_time, order_no"""

DOUBLE_ENTERED_MOVEMENTS = """
SELECT min(seq) AS first_seq, count(*) AS copies, product_code, variant_code, history, movement_date,
  CAST(qty_in AS DOUBLE) AS qty_in, CAST(qty_out AS DOUBLE) AS qty_out
FROM ledger
GROUP BY store, product_code, variant_code, description, qty_in, qty_out, color, size, history, user_name,
  movement_date, movement_time, order_no
HAVING count(*) >= 2"""

LATE_ARRIVING_MOVEMENTS = """
WITH d AS (
  SELECT seq, movement_date,
    max(movement_date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM ledger WHERE movement_date IS NOT NULL
)
SELECT movement_date, count(*) AS date_rows, count(*) FILTER (WHERE before > movement_date) AS late_rows,
  CAST(max(CASE WHEN before > movement_date THEN before - movement_date END) AS INTEGER) AS max_lag_days
FROM d GROUP BY movement_date HAVING count(*) FILTER (WHERE before > movement_date) > 0"""

LEDGER_PREVIEW = "SELECT " + LEDGER_COLUMNS + " FROM ledger ORDER BY seq LIMIT 5"

# Default load window: the previous run at 01:00 thirty days before the last movement day,
# minus the two-hour overlap, starts the day before that run.
LOAD_WINDOW_MOVEMENTS = "SELECT " + LEDGER_COLUMNS + " FROM ledger WHERE movement_date >= " + LAST_MOVEMENT_DAY + " - 31"

LEDGER_STREAM_ARCHIVE = (
    "SELECT " + LEDGER_COLUMNS + ", CAST(date_trunc('month', movement_date) AS DATE) AS month_start FROM ledger"
)

TABLE_MANIFEST = """
SELECT 'sales_orders' AS table_name, (SELECT count(*) FROM sales_orders) AS row_count, 10 AS column_count
UNION ALL SELECT 'cash_movements', (SELECT count(*) FROM cash_movements), 4
UNION ALL SELECT 'ledger', (SELECT count(*) FROM ledger), 14
UNION ALL SELECT 'products', (SELECT count(*) FROM products), 11
UNION ALL SELECT 'product_name_bytes', (SELECT count(*) FROM product_name_bytes), 2
UNION ALL SELECT 'product_groups', (SELECT count(*) FROM product_groups), 2
UNION ALL SELECT 'brands', (SELECT count(*) FROM brands), 2
UNION ALL SELECT 'product_subgroups', (SELECT count(*) FROM product_subgroups), 2"""

HOURLY_SALES_WINDOWS = _with(ORDERS) + """
SELECT date_trunc('hour', sold_at) AS window_start, count(*) AS orders,
  CAST(coalesce(sum(final_amount), 0) AS DOUBLE) AS net
FROM o WHERE is_sale AND sold_at IS NOT NULL GROUP BY 1"""

LATE_CANCELLATION_WATCH = _with(FLAGGED) + """,
p AS (SELECT seq, order_no, movement_date FROM flagged WHERE is_pickup AND NOT is_cancel AND order_no IS NOT NULL),
c AS (SELECT seq, order_no, movement_date FROM flagged WHERE is_cancel AND order_no IS NOT NULL)
SELECT p.seq, p.order_no, p.movement_date AS pickup_date, min(c.seq) AS cancel_seq,
  arg_min(c.movement_date, c.seq) AS cancel_date
FROM p JOIN c ON p.order_no = c.order_no AND c.seq > p.seq
GROUP BY p.seq, p.order_no, p.movement_date"""


# Jobs whose result equals another job's by definition share its statement.
STATEMENTS: dict[str, str] = {
    "stock_by_variant": STOCK_BY_VARIANT,
    "stock_as_of": STOCK_AS_OF,
    "stock_movements_cleaned": STOCK_MOVEMENTS_CLEANED,
    "stock_summary_stats": STOCK_SUMMARY_STATS,
    "negative_stock_variants": NEGATIVE_STOCK_VARIANTS,
    "stock_by_store_variant": STOCK_BY_STORE_VARIANT,
    "stock_value_by_group": STOCK_VALUE_BY_GROUP,
    "stock_value_by_brand": STOCK_VALUE_BY_BRAND,
    "running_balance_by_variant": RUNNING_BALANCE_BY_VARIANT,
    "stockout_intervals": STOCKOUT_INTERVALS,
    "month_end_stock_by_variant": MONTH_END_STOCK_BY_VARIANT,
    "stock_age_layers": STOCK_AGE_LAYERS,
    "stock_turnover_by_group_month": STOCK_TURNOVER_BY_GROUP_MONTH,
    "stock_bridge_by_group_month": STOCK_BRIDGE_BY_GROUP_MONTH,
    "sell_through_by_arrival_month": SELL_THROUGH_BY_ARRIVAL_MONTH,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "ledger_cleaning_audit": LEDGER_CLEANING_AUDIT,
    "cancelled_orders": CANCELLED_ORDERS,
    "sale_and_return_movements": SALE_AND_RETURN_MOVEMENTS,
    "outflow_by_variant": OUTFLOW_BY_VARIANT,
    "outflow_refresh_full": OUTFLOW_BY_VARIANT,
    "outflow_stream_upsert": OUTFLOW_BY_VARIANT,
    "outflow_summary_stats": OUTFLOW_SUMMARY_STATS,
    "outflow_margin_by_group_month": OUTFLOW_MARGIN_BY_GROUP_MONTH,
    "outflow_by_user_month": OUTFLOW_BY_USER_MONTH,
    "brand_net_sales_month": BRAND_NET_SALES_MONTH,
    "top_variants_by_units_month": TOP_VARIANTS_BY_UNITS_MONTH,
    "variant_return_rate": VARIANT_RETURN_RATE,
    "size_sales_curve": SIZE_SALES_CURVE,
    "abc_revenue_classes": ABC_REVENUE_CLASSES,
    "store_daily_outflow": STORE_DAILY_OUTFLOW,
    "cancellation_rate_by_user": CANCELLATION_RATE_BY_USER,
    "days_of_cover": DAYS_OF_COVER,
    "dead_stock_variants": DEAD_STOCK_VARIANTS,
    "daily_sales_detail": DAILY_SALES_DETAIL,
    "daily_sales_stream": DAILY_SALES_DETAIL,
    "weekday_sales_summary": WEEKDAY_SALES_SUMMARY,
    "weekly_sales_summary": WEEKLY_SALES_SUMMARY,
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY,
    "period_sales_matrix": PERIOD_SALES_MATRIX,
    "payment_type_split": PAYMENT_TYPE_SPLIT,
    "period_order_counters": PERIOD_ORDER_COUNTERS,
    "seller_net_ranking": SELLER_NET_RANKING,
    "dropped_seller_returns": DROPPED_SELLER_RETURNS,
    "monthly_seller_net_sales": MONTHLY_SELLER_NET_SALES,
    "normalized_sales_orders": NORMALIZED_SALES_ORDERS,
    "daily_on_account_credit": DAILY_ON_ACCOUNT_CREDIT,
    "lost_credit_days": LOST_CREDIT_DAYS,
    "order_total_mismatches": ORDER_TOTAL_MISMATCHES,
    "status_normalization_report": STATUS_NORMALIZATION_REPORT,
    "seller_spelling_variants": SELLER_SPELLING_VARIANTS,
    "hourly_sales_profile": HOURLY_SALES_PROFILE,
    "hourly_sales_windows": HOURLY_SALES_WINDOWS,
    "product_valuation": PRODUCT_VALUATION,
    "product_valuation_by_status": PRODUCT_VALUATION_BY_STATUS,
    "product_dimension": PRODUCT_DIMENSION,
    "duplicate_product_codes": DUPLICATE_PRODUCT_CODES,
    "unknown_product_movements": UNKNOWN_PRODUCT_MOVEMENTS,
    "catalog_vs_ledger_stock_gap": CATALOG_VS_LEDGER_STOCK_GAP,
    "double_entered_movements": DOUBLE_ENTERED_MOVEMENTS,
    "late_arriving_movements": LATE_ARRIVING_MOVEMENTS,
    "ledger_preview": LEDGER_PREVIEW,
    "load_window_movements": LOAD_WINDOW_MOVEMENTS,
    "ledger_stream_archive": LEDGER_STREAM_ARCHIVE,
    "table_manifest": TABLE_MANIFEST,
    "stock_balance_stream": STOCK_BY_VARIANT,
    "late_cancellation_watch": LATE_CANCELLATION_WATCH,
}


def all_statements() -> dict[str, str]:
    return dict(STATEMENTS)
