"""Independent DuckDB statements of what the batch jobs return, used to test them.

Each ``*_SQL`` constant is a standalone DuckDB query over the landed tables registered as
views under their table names (``catalog_pages``, ``sales_sheet_rows``, ``stock_counts``,
``product_lookups``, ``run_history``). They restate every cleaning rule in DuckDB's own
dialect, so comparing them with the Spark jobs checks the rules, not just the plumbing.
Texts in these statements are matched with RE2, whose ``\\s`` is ASCII only, so Unicode
white space is spelled out as a character class.
"""

from __future__ import annotations

from skuflow.functions.text import MISSING_VALUE_TOKENS

# Unicode white space for RE2: ASCII controls, NEL and every separator (Z) code point.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)
_DEC = "DECIMAL(38,10)"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _norm(c: str) -> str:
    hyph = f"regexp_replace(upper({_strip(c)}), '[_.\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+', '-', 'g')"
    return f"regexp_replace({hyph}, '[^A-Z0-9-]', '', 'g')"


def _dirty(c: str) -> str:
    kept = f"regexp_replace({c}, '[^0-9.-]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({kept}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({kept} AS DOUBLE) END)"


def _strict(c: str) -> str:
    t = _strip(c)
    pattern = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (f"(CASE WHEN regexp_full_match({t}, '{pattern}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(TRY_STRPTIME({c}, '%Y-%m-%d %H:%M:%S') AS DATE) END)"
    )


def _flag(c: str) -> str:
    return f"coalesce(lower({c}) IN ('true', '1', 'yes'), false)"


def _round(x: str, places: int = 2) -> str:
    scale = 10 ** places
    v = f"(round_even(({x}) * {scale}, 0) / {scale})"
    return f"(CASE WHEN {v} = 0 THEN 0.0 ELSE {v} END)"


def _money(c: str, zero: bool = True) -> str:
    s = f"sum(CAST({c} AS {_DEC}))"
    if zero:
        s = f"coalesce({s}, 0)"
    return f"CAST(round_even({s}, 2) AS DOUBLE)"


def _mean(c: str) -> str:
    return f"(CAST(sum(CAST({c} AS {_DEC})) AS DOUBLE) / nullif(count({c}), 0))"


SALES_TEXT = ("transaction_id", "product_code", "sale_date", "region", "sales_rep", "units_sold",
              "unit_price", "discount_pct", "gross_revenue", "net_revenue", "currency")
STOCK_TEXT = ("product_code", "warehouse", "stock_on_hand", "reserved_stock", "reorder_point",
              "reorder_qty", "last_counted_date", "unit_weight_kg", "storage_zone", "below_reorder",
              "stock_value_usd")

# --- shared common table expressions ----------------------------------------------------

OBJECTS_CTE = f"""
latest_pages AS (
  SELECT * FROM catalog_pages
  QUALIFY row_number() OVER (PARTITION BY req_offset ORDER BY fetched_at DESC, page_id DESC) = 1
),
objects AS (
  SELECT req_offset, CAST(i AS INTEGER) AS position,
         json_extract(body, '$.result[' || i || ']') AS o
  FROM latest_pages, range(CAST(coalesce(json_array_length(body, '$.result'), 0) AS BIGINT)) t(i)
),
catalog_objects AS (
  SELECT req_offset, position,
         o->>'product_code' AS product_code, o->>'product_name' AS product_name,
         o->>'category' AS category, o->>'subcategory' AS subcategory,
         o->>'unit_cost' AS unit_cost, o->>'supplier' AS supplier,
         o->>'launch_date' AS launch_date, o->>'is_active' AS is_active
  FROM objects
)"""

CATALOG_CTE = OBJECTS_CTE + f""",
catalog_typed AS (
  SELECT req_offset, position, {_norm('product_code')} AS product_code, product_name, category,
         subcategory, {_strict('unit_cost')} AS unit_cost, supplier,
         {_date('launch_date')} AS launch_date, {_flag('is_active')} AS is_active
  FROM catalog_objects
),
catalog AS (
  SELECT product_code, product_name, category, subcategory, unit_cost, supplier, launch_date, is_active
  FROM catalog_typed
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY req_offset, position) = 1
)"""

SALES_CTE = f"""
sales_cells AS (
  SELECT source_file, sheet_row, {", ".join(f"{_tok(c)} AS {c}" for c in SALES_TEXT)}
  FROM sales_sheet_rows
),
sales_typed AS (
  SELECT source_file, sheet_row, transaction_id, {_norm('product_code')} AS product_code,
         {_date('sale_date')} AS sale_date, {_strip("coalesce(region, 'Unknown')")} AS region,
         sales_rep, {_dirty('units_sold')} AS units_sold, {_dirty('unit_price')} AS unit_price,
         {_dirty('discount_pct')} AS discount_pct, {_dirty('gross_revenue')} AS gross_revenue,
         {_dirty('net_revenue')} AS net_revenue, currency
  FROM sales_cells
),
sales_kept AS (
  SELECT * FROM sales_typed WHERE units_sold IS NULL OR units_sold >= 0
),
sales_gross AS (
  SELECT * REPLACE (coalesce(gross_revenue, {_round('units_sold * unit_price')}) AS gross_revenue)
  FROM sales_kept
),
sales_repaired AS (
  SELECT * REPLACE (
    coalesce(net_revenue, {_round('gross_revenue * (1 - coalesce(discount_pct, 0))')}) AS net_revenue)
  FROM sales_gross
),
sales_positioned AS (
  SELECT transaction_id, product_code, sale_date, region, sales_rep, units_sold, unit_price,
         discount_pct, gross_revenue, net_revenue, currency,
         strftime(sale_date, '%Y-%m') AS sale_year_month, CAST(year(sale_date) AS INTEGER) AS sale_year,
         'Q' || CAST(quarter(sale_date) AS VARCHAR) || ' ' || CAST(year(sale_date) AS VARCHAR) AS sale_quarter,
         source_file, sheet_row
  FROM sales_repaired
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, sheet_row) = 1
),
sales_clean AS (
  SELECT * EXCLUDE (source_file, sheet_row) FROM sales_positioned
)"""

INVENTORY_CTE = f"""
stock_cells AS (
  SELECT source_file, line_no, {", ".join(f"{_tok(c)} AS {c}" for c in STOCK_TEXT)}
  FROM stock_counts
),
stock_typed AS (
  SELECT source_file, line_no, {_norm('product_code')} AS product_code, warehouse,
         coalesce({_dirty('stock_on_hand')}, 0) AS stock_on_hand,
         coalesce({_dirty('reserved_stock')}, 0) AS reserved_stock,
         {_dirty('reorder_point')} AS reorder_point, {_dirty('reorder_qty')} AS reorder_qty,
         {_date('last_counted_date')} AS last_counted_date, {_dirty('unit_weight_kg')} AS unit_weight_kg,
         storage_zone, {_dirty('stock_value_usd')} AS stock_value_usd
  FROM stock_cells
),
inventory_positioned AS (
  SELECT product_code, warehouse, stock_on_hand, reserved_stock, reorder_point, reorder_qty,
         last_counted_date, unit_weight_kg, storage_zone,
         coalesce(stock_on_hand < reorder_point, false) AS below_reorder, stock_value_usd,
         greatest(stock_on_hand - reserved_stock, 0) AS available_stock,
         stock_on_hand = 0 AS stock_out, source_file, line_no
  FROM stock_typed
),
inventory_clean AS (
  SELECT * EXCLUDE (source_file, line_no) FROM inventory_positioned
)"""

ROLLUP_CTE = f"""
region_first AS (
  SELECT product_code, region, count(*) AS n_rows,
         min(source_file) AS _f
  FROM sales_positioned GROUP BY ALL
),
region_seen AS (
  SELECT product_code, region, source_file, sheet_row
  FROM sales_positioned
  QUALIFY row_number() OVER (PARTITION BY product_code, region ORDER BY source_file, sheet_row) = 1
),
region_rank AS (
  SELECT f.product_code, f.region
  FROM region_first f JOIN region_seen s
    ON f.product_code IS NOT DISTINCT FROM s.product_code AND f.region = s.region
  QUALIFY row_number() OVER (PARTITION BY f.product_code ORDER BY f.n_rows DESC, s.source_file, s.sheet_row) = 1
),
sales_measures AS (
  SELECT product_code,
         CAST(count(transaction_id) AS BIGINT) AS total_transactions,
         CAST(coalesce(sum(CAST(units_sold AS {_DEC})), 0) AS DOUBLE) AS total_units_sold,
         {_money('gross_revenue')} AS total_gross_revenue,
         {_money('net_revenue')} AS total_net_revenue,
         {_round(_mean('unit_price'))} AS avg_unit_price,
         {_round(_mean('discount_pct'), 4)} AS avg_discount_pct,
         min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
         string_agg(DISTINCT region, '|' ORDER BY region) AS regions_sold_in
  FROM sales_positioned GROUP BY product_code
),
sales_agg AS (
  SELECT m.*, r.region AS top_region
  FROM sales_measures m LEFT JOIN region_rank r ON m.product_code IS NOT DISTINCT FROM r.product_code
),
inventory_agg AS (
  SELECT product_code,
         CAST(sum(CAST(stock_on_hand AS {_DEC})) AS DOUBLE) AS total_stock_on_hand,
         CAST(sum(CAST(reserved_stock AS {_DEC})) AS DOUBLE) AS total_reserved_stock,
         CAST(sum(CAST(available_stock AS {_DEC})) AS DOUBLE) AS total_available_stock,
         {_money('stock_value_usd')} AS total_stock_value_usd,
         CAST(count(DISTINCT warehouse) AS BIGINT) AS warehouse_count,
         coalesce(string_agg(DISTINCT warehouse, '|' ORDER BY warehouse), '') AS warehouses,
         bool_or(below_reorder) AS any_below_reorder, bool_or(stock_out) AS any_stock_out
  FROM inventory_clean GROUP BY product_code
)"""

MERGE_CTE = f"""
joined AS (
  SELECT c.*, {", ".join("s." + m for m in ("total_transactions", "total_units_sold", "total_gross_revenue", "total_net_revenue", "avg_unit_price", "avg_discount_pct", "first_sale_date", "last_sale_date", "regions_sold_in", "top_region"))},
         {", ".join("i." + m for m in ("total_stock_on_hand", "total_reserved_stock", "total_available_stock", "total_stock_value_usd", "warehouse_count", "warehouses", "any_below_reorder", "any_stock_out"))}
  FROM catalog c
  LEFT JOIN sales_agg s ON c.product_code = s.product_code
  LEFT JOIN inventory_agg i ON c.product_code = i.product_code
),
with_margin AS (
  SELECT *, {_round('total_net_revenue - unit_cost * total_units_sold')} AS gross_margin_usd FROM joined
),
unified_products AS (
  SELECT * EXCLUDE (gross_margin_usd),
         {_round('total_net_revenue / nullif(total_units_sold, 0)')} AS revenue_per_unit,
         gross_margin_usd,
         {_round('gross_margin_usd / nullif(total_net_revenue, 0) * 100')} AS gross_margin_pct,
         {_round('total_units_sold / nullif(total_stock_on_hand, 0)')} AS inventory_turnover,
         total_transactions IS NOT NULL AS has_sales,
         total_stock_on_hand IS NOT NULL AS has_inventory
  FROM with_margin
),
unified_transactions AS (
  SELECT t.*, c.product_name, c.category, c.subcategory, c.supplier, c.unit_cost, c.is_active
  FROM sales_clean t LEFT JOIN catalog c ON t.product_code = c.product_code
)"""

ALL_CTE = "WITH " + ",".join([CATALOG_CTE, SALES_CTE, INVENTORY_CTE, ROLLUP_CTE, MERGE_CTE])


def _with_all(select: str) -> str:
    return ALL_CTE + "\n" + select


# --- statements, one per job -------------------------------------------------------------

SCAN_RPC_RESPONSES_SQL = "WITH " + OBJECTS_CTE + "\nSELECT * FROM catalog_objects"
CLEAN_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM catalog"
CLEAN_SALES_SQL = "WITH " + SALES_CTE + "\nSELECT * FROM sales_clean"
CLEAN_INVENTORY_SQL = "WITH " + INVENTORY_CTE + "\nSELECT * FROM inventory_clean"
AGGREGATE_SALES_SQL = _with_all("SELECT * FROM sales_agg")
AGGREGATE_INVENTORY_SQL = _with_all("SELECT * FROM inventory_agg")
MERGE_ALL_SQL = _with_all("SELECT * FROM unified_products")
ENRICH_TRANSACTIONS_SQL = _with_all("SELECT * FROM unified_transactions")
SALES_TOTALS_SQL = _with_all(
    "SELECT product_code, total_transactions, total_units_sold, total_gross_revenue, total_net_revenue FROM sales_agg")
SALES_AVERAGES_SQL = _with_all("SELECT product_code, avg_unit_price, avg_discount_pct FROM sales_agg")
SALES_DATE_RANGE_SQL = _with_all("SELECT product_code, first_sale_date, last_sale_date FROM sales_agg")
DISTINCT_LABELS_SQL = _with_all("SELECT product_code, regions_sold_in FROM sales_agg")
TOP_REGION_SQL = _with_all("SELECT product_code, top_region FROM sales_agg")
INVENTORY_TOTALS_SQL = _with_all(
    "SELECT product_code, total_stock_on_hand, total_reserved_stock, total_available_stock, "
    "total_stock_value_usd FROM inventory_agg")
WAREHOUSE_COUNT_SQL = _with_all("SELECT product_code, warehouse_count, warehouses FROM inventory_agg")
INVENTORY_ALERTS_SQL = _with_all("SELECT product_code, any_below_reorder, any_stock_out FROM inventory_agg")
JOIN_CATALOG_SALES_SQL = _with_all(
    "SELECT * EXCLUDE (total_stock_on_hand, total_reserved_stock, total_available_stock, "
    "total_stock_value_usd, warehouse_count, warehouses, any_below_reorder, any_stock_out) FROM joined")
JOIN_CATALOG_INVENTORY_SQL = _with_all("SELECT * FROM joined")
REVENUE_PER_UNIT_SQL = _with_all("SELECT product_code, revenue_per_unit FROM unified_products")
GROSS_MARGIN_USD_SQL = _with_all("SELECT product_code, gross_margin_usd FROM unified_products")
GROSS_MARGIN_PCT_SQL = _with_all("SELECT product_code, gross_margin_pct FROM unified_products")
INVENTORY_TURNOVER_SQL = _with_all("SELECT product_code, inventory_turnover FROM unified_products")
PRESENCE_FLAGS_SQL = _with_all("SELECT product_code, has_sales, has_inventory FROM unified_products")

REVENUE_BY_CATEGORY_SQL = _with_all(f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, net_revenue
FROM (SELECT category, {_money('total_net_revenue', zero=False)} AS net_revenue
      FROM unified_products GROUP BY category)
ORDER BY rank""")

TOP_PRODUCTS_SQL = _with_all(f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, net_revenue
FROM (SELECT product_name, {_money('total_net_revenue')} AS net_revenue
      FROM unified_products WHERE total_net_revenue IS NOT NULL GROUP BY product_name)
ORDER BY rank LIMIT 10""")

MARGIN_BY_SUBCATEGORY_SQL = _with_all(f"""
SELECT subcategory, {_mean('gross_margin_pct')} AS avg_gross_margin_pct
FROM unified_products GROUP BY subcategory""")

MONTHLY_REVENUE_SQL = _with_all(f"""
SELECT sale_year_month, {_money('net_revenue')} AS net_revenue
FROM unified_transactions GROUP BY sale_year_month ORDER BY sale_year_month NULLS LAST""")

REVENUE_BY_REGION_SQL = _with_all(f"""
SELECT region, {_money('net_revenue')} AS net_revenue
FROM unified_transactions GROUP BY region ORDER BY net_revenue DESC, region""")

INVENTORY_HEALTH_SQL = _with_all("""
SELECT product_code, product_name, category, total_stock_on_hand, total_available_stock,
       any_below_reorder, any_stock_out, inventory_turnover
FROM unified_products ORDER BY any_stock_out DESC NULLS LAST, product_code""")

_SCORECARDS = f"""
SELECT CAST(count(DISTINCT product_code) AS BIGINT) AS total_products,
       {_money('total_net_revenue')} AS total_revenue,
       {_mean('gross_margin_pct')} AS avg_gross_margin_pct,
       CAST(count(*) FILTER (WHERE any_below_reorder) AS BIGINT) AS products_below_reorder
FROM unified_products"""

KPI_SCORECARDS_SQL = _with_all(_SCORECARDS)
DASHBOARD_FILTERS_SQL = _with_all(
    _SCORECARDS + " WHERE category IN ('Hardware', 'Tools') AND is_active = true")

MATCH_COVERAGE_SQL = _with_all("""
SELECT CAST(count(*) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE has_sales) AS BIGINT) AS with_sales,
       CAST(count(*) FILTER (WHERE NOT has_sales) AS BIGINT) AS catalog_only
FROM unified_products""")

_ORPHANS = """
orphans AS (
  SELECT * FROM sales_clean s
  WHERE NOT EXISTS (SELECT 1 FROM catalog c WHERE c.product_code = s.product_code)
)"""

ORPHAN_SALES_SQL = ALL_CTE + "," + _ORPHANS + f"""
SELECT product_code, CAST(count(*) AS BIGINT) AS sales_rows, {_money('net_revenue')} AS net_revenue
FROM orphans GROUP BY product_code"""

REVENUE_RECONCILIATION_SQL = ALL_CTE + "," + _ORPHANS + f""",
orphan_totals AS (
  SELECT round_even(coalesce(sum(CAST(net_revenue AS {_DEC})), 0), 2) AS n FROM orphans GROUP BY product_code
),
sides AS (
  SELECT (SELECT coalesce(sum(CAST(total_net_revenue AS {_DEC})), 0) FROM unified_products) AS p,
         (SELECT coalesce(sum(n), 0) FROM orphan_totals) AS o,
         (SELECT round_even(coalesce(sum(CAST(net_revenue AS {_DEC})), 0), 2) FROM sales_clean) AS t
)
SELECT CAST(round_even(p, 2) AS DOUBLE) AS product_net_revenue,
       CAST(round_even(o, 2) AS DOUBLE) AS orphan_net_revenue,
       CAST(t AS DOUBLE) AS transaction_net_revenue,
       CAST(round_even(p + o - t, 2) AS DOUBLE) + 0.0 AS difference
FROM sides"""

REORDER_ALERTS_SQL = "WITH " + INVENTORY_CTE + """
SELECT product_code, warehouse, stock_on_hand, available_stock, reorder_point, reorder_qty
FROM inventory_clean WHERE below_reorder"""

RUN_LOG_DAILY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM run_history)
SELECT CAST(timezone('UTC', run_timestamp) AS DATE) AS run_date,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS failures,
       arg_max(status, run_timestamp) AS last_status,
       CAST(arg_max(sales_rows, run_timestamp) AS BIGINT) AS last_sales_rows
FROM runs GROUP BY 1 ORDER BY 1"""

LOOKUP_PRODUCT_SQL = "WITH " + OBJECTS_CTE + """,
first_raw AS (
  SELECT * FROM catalog_objects
  QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY req_offset, position) = 1
)
SELECT l.request_id, l.code, f.product_code IS NOT NULL AS found,
       f.product_code, f.product_name, f.category, f.subcategory, f.unit_cost, f.supplier,
       f.launch_date, f.is_active
FROM product_lookups l LEFT JOIN first_raw f ON l.code = f.product_code"""

DEDUP_CATALOG_SQL = "WITH " + OBJECTS_CTE + f"""
SELECT {_norm('product_code')} AS product_code, req_offset, position, product_code AS raw_code, product_name
FROM catalog_objects
QUALIFY row_number() OVER (PARTITION BY {_norm('product_code')} ORDER BY req_offset, position) = 1"""

DROP_RETURNS_SQL = "WITH " + SALES_CTE + """
SELECT source_file, sheet_row, transaction_id, units_sold FROM sales_kept"""

DEDUP_SALES_SQL = "WITH " + SALES_CTE + """
SELECT transaction_id, source_file, sheet_row FROM sales_kept
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, sheet_row) = 1"""

REPAIR_GROSS_REVENUE_SQL = "WITH " + SALES_CTE + """
SELECT source_file, sheet_row, gross_revenue FROM sales_gross"""

REPAIR_NET_REVENUE_SQL = "WITH " + SALES_CTE + """
SELECT source_file, sheet_row, net_revenue FROM sales_repaired"""

FILL_ZERO_SQL = "WITH " + INVENTORY_CTE + """
SELECT source_file, line_no, stock_on_hand, reserved_stock FROM inventory_positioned"""

AVAILABLE_STOCK_SQL = "WITH " + INVENTORY_CTE + """
SELECT source_file, line_no, available_stock FROM inventory_positioned"""

BELOW_REORDER_SQL = "WITH " + INVENTORY_CTE + """
SELECT source_file, line_no, below_reorder FROM inventory_positioned"""

STOCK_OUT_SQL = "WITH " + INVENTORY_CTE + """
SELECT source_file, line_no, stock_out FROM inventory_positioned"""

NORMALISE_CODE_SQL = f"""
WITH texts AS (
  SELECT {_tok('product_code')} AS raw_code FROM sales_sheet_rows
  UNION SELECT {_tok('product_code')} FROM stock_counts
)
SELECT raw_code, {_norm('raw_code')} AS product_code FROM texts"""

_SALES_NUMBERS = ("units_sold", "unit_price", "discount_pct", "gross_revenue", "net_revenue")
_STOCK_NUMBERS = ("stock_on_hand", "reserved_stock", "reorder_point", "reorder_qty", "unit_weight_kg",
                  "stock_value_usd")

PARSE_DIRTY_NUMBER_SQL = "WITH texts AS (" + " UNION ".join(
    [f"SELECT {_tok(c)} AS raw_text FROM sales_sheet_rows" for c in _SALES_NUMBERS]
    + [f"SELECT {_tok(c)} AS raw_text FROM stock_counts" for c in _STOCK_NUMBERS]
) + f")\nSELECT raw_text, {_dirty('raw_text')} AS value FROM texts"

PARSE_NUMBER_SQL = "WITH " + OBJECTS_CTE + f"""
SELECT DISTINCT unit_cost AS raw_text, {_strict('unit_cost')} AS value FROM catalog_objects"""

PARSE_FLAG_SQL = "WITH " + OBJECTS_CTE + f"""
SELECT DISTINCT is_active AS raw_text, {_flag('is_active')} AS value FROM catalog_objects"""

PARSE_DATE_SQL = f"""
WITH texts AS (
  SELECT {_tok('sale_date')} AS raw_text FROM sales_sheet_rows
  UNION SELECT {_tok('last_counted_date')} FROM stock_counts
)
SELECT raw_text, {_date('raw_text')} AS value FROM texts"""

FILL_LABEL_SQL = f"""
WITH texts AS (SELECT DISTINCT {_tok('region')} AS raw_text FROM sales_sheet_rows)
SELECT raw_text, {_strip("coalesce(raw_text, 'Unknown')")} AS region FROM texts"""

CALENDAR_COLUMNS_SQL = f"""
WITH dates AS (SELECT DISTINCT {_date(_tok('sale_date'))} AS sale_date FROM sales_sheet_rows)
SELECT sale_date, strftime(sale_date, '%Y-%m') AS sale_year_month,
       CAST(year(sale_date) AS INTEGER) AS sale_year,
       'Q' || CAST(quarter(sale_date) AS VARCHAR) || ' ' || CAST(year(sale_date) AS VARCHAR) AS sale_quarter
FROM dates"""

ROUND_HALF_EVEN_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT {_dirty(_tok('unit_price'))} AS unit_price, {_dirty(_tok('discount_pct'))} AS discount_pct
  FROM sales_sheet_rows
)
SELECT unit_price, discount_pct, {_round('unit_price * (1 - discount_pct)')} AS rounded
FROM pairs WHERE unit_price IS NOT NULL AND discount_pct IS NOT NULL"""

MISSING_VALUE_TOKENS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'sales_sheet_rows' AS table_name, '{c}' AS column_name, "
     f"CAST(count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS BIGINT) AS nulled, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS})) AS BIGINT) AS null_after "
     f"FROM sales_sheet_rows" for c in SALES_TEXT]
    + [f"SELECT 'stock_counts', '{c}', "
       f"CAST(count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS BIGINT), "
       f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({_TOKENS})) AS BIGINT) "
       f"FROM stock_counts" for c in STOCK_TEXT]
)

EXTRACT_ALL_SQL = "WITH " + OBJECTS_CTE + """
SELECT 'catalog' AS source, CAST(count(*) AS BIGINT) AS row_count FROM catalog_objects
UNION ALL SELECT 'sales', CAST(count(*) AS BIGINT) FROM sales_sheet_rows
UNION ALL SELECT 'inventory', CAST(count(*) AS BIGINT) FROM stock_counts"""

_OUTPUT_COUNTS = """
SELECT 'catalog' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM catalog
UNION ALL SELECT 'sales_clean', CAST(count(*) AS BIGINT) FROM sales_clean
UNION ALL SELECT 'inventory_clean', CAST(count(*) AS BIGINT) FROM inventory_clean
UNION ALL SELECT 'unified_products', CAST(count(*) AS BIGINT) FROM unified_products
UNION ALL SELECT 'unified_transactions', CAST(count(*) AS BIGINT) FROM unified_transactions"""

CLEAN_AND_MERGE_SQL = _with_all(_OUTPUT_COUNTS)

DATASET_ROW_COUNTS_SQL = _with_all("""
SELECT 'catalog_raw' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM catalog_objects
UNION ALL SELECT 'sales_raw', CAST(count(*) AS BIGINT) FROM sales_sheet_rows
UNION ALL SELECT 'inventory_raw', CAST(count(*) AS BIGINT) FROM stock_counts
UNION ALL""" + _OUTPUT_COUNTS)

CLEANING_REPORT_SQL = _with_all("""
SELECT 'catalog' AS source, (SELECT CAST(count(*) AS BIGINT) FROM catalog_objects) AS rows_before,
       (SELECT CAST(count(*) AS BIGINT) FROM catalog) AS rows_after, CAST(0 AS BIGINT) AS returns_dropped
UNION ALL
SELECT 'sales', (SELECT count(*) FROM sales_sheet_rows), (SELECT count(*) FROM sales_clean),
       (SELECT count(*) FROM sales_typed WHERE units_sold < 0)
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM stock_counts), (SELECT count(*) FROM inventory_clean), 0""")

RESENT_TRANSACTIONS_SQL = "WITH " + SALES_CTE + """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS export_files,
       CAST(count(DISTINCT units_sold) AS BIGINT) AS unit_versions,
       arg_min(source_file, (source_file, sheet_row)) AS kept_source_file,
       arg_min(sheet_row, (source_file, sheet_row)) AS kept_sheet_row
FROM sales_kept WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

# Query name -> DuckDB statement of its result.
_FILE_DATE = "CAST(TRY_STRPTIME(nullif(regexp_extract(source_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''), '%Y%m%d') AS DATE)"

MONTHLY_CATEGORY_MARGIN_SQL = _with_all(f"""
, priced AS (
  SELECT *, CASE WHEN units_sold IS NOT NULL AND unit_cost IS NOT NULL THEN net_revenue END AS costed
  FROM unified_transactions
),
months AS (
  SELECT sale_year_month, category, {_money('net_revenue')} AS net_revenue, {_money('costed')} AS costed_revenue,
         {_money('CASE WHEN costed IS NOT NULL THEN unit_cost * units_sold END')} AS cost_usd,
         CAST(round_even(coalesce(sum(CAST(costed AS {_DEC})), 0)
           - coalesce(sum(CAST(CASE WHEN costed IS NOT NULL THEN unit_cost * units_sold END AS {_DEC})), 0), 2) AS DOUBLE) AS gross_margin_usd
  FROM priced GROUP BY ALL
)
SELECT *, gross_margin_usd / nullif(costed_revenue, 0) * 100 AS gross_margin_pct FROM months""")

SALES_REP_PERFORMANCE_SQL = "WITH " + SALES_CTE + f""",
reps AS (
  SELECT sales_rep, {_money('net_revenue')} AS net_revenue, count(transaction_id) AS transactions,
         {_mean('discount_pct')} AS avg_discount_pct
  FROM sales_clean GROUP BY sales_rep
)
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, sales_rep NULLS LAST) AS INTEGER) AS rank,
       sales_rep, net_revenue, transactions, avg_discount_pct
FROM reps ORDER BY rank"""

LATE_SALES_BY_EXPORT_SQL = "WITH " + SALES_CTE + f""",
dated AS (
  SELECT *, strftime({_FILE_DATE}, '%Y-%m') AS export_month FROM sales_positioned
),
late AS (SELECT * FROM dated WHERE sale_year_month < export_month)
SELECT d.export_month, count(*) AS sales_rows,
       (SELECT count(*) FROM late l WHERE l.export_month = d.export_month) AS late_rows,
       (SELECT {_money('net_revenue')} FROM late l WHERE l.export_month = d.export_month) AS late_net_revenue,
       (SELECT count(DISTINCT sale_year_month) FROM late l WHERE l.export_month = d.export_month) AS restated_months,
       (SELECT min(sale_year_month) FROM late l WHERE l.export_month = d.export_month) AS earliest_month
FROM dated d GROUP BY d.export_month"""

RETURNS_BY_PRODUCT_SQL = "WITH " + SALES_CTE + f""",
returns_priced AS (
  SELECT *, coalesce(gross_revenue, {_round('units_sold * unit_price')}) AS gross FROM sales_typed WHERE units_sold < 0
),
first_returns AS (
  SELECT product_code, -units_sold AS units,
         abs(coalesce(net_revenue, {_round('gross * (1 - coalesce(discount_pct, 0))')})) AS refund
  FROM returns_priced QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY source_file, sheet_row) = 1
),
returned AS (
  SELECT product_code, count(*) AS return_rows, sum(units) AS returned_units, coalesce(sum(CAST(refund AS {_DEC})), 0) AS refunded
  FROM first_returns GROUP BY product_code
),
sold AS (
  SELECT product_code, sum(units_sold) AS units, coalesce(sum(CAST(net_revenue AS {_DEC})), 0) AS net FROM sales_clean GROUP BY product_code
)
SELECT r.product_code, return_rows, returned_units, CAST(round_even(refunded, 2) AS DOUBLE) AS refunded_revenue,
       returned_units / nullif(units, 0) AS return_rate,
       CAST(round_even(coalesce(net, 0) - refunded, 2) AS DOUBLE) AS revenue_after_returns
FROM returned r LEFT JOIN sold s ON r.product_code IS NOT DISTINCT FROM s.product_code"""

_LATEST_COUNTS = """
latest_counts AS (
  SELECT * FROM inventory_positioned
  QUALIFY row_number() OVER (PARTITION BY product_code, warehouse ORDER BY source_file DESC, line_no DESC) = 1
)"""

PURCHASE_PLAN_SQL = ALL_CTE + "," + _LATEST_COUNTS + f""",
needed AS (
  SELECT product_code, count(*) AS sites, coalesce(sum(reorder_qty), 0) AS order_qty
  FROM latest_counts WHERE below_reorder GROUP BY product_code
)
SELECT product_code, supplier, product_name, is_active, sites, order_qty, {_round('order_qty * unit_cost')} AS order_cost
FROM needed JOIN catalog USING (product_code)"""

_BAD_NUMBERS = " OR ".join(f"({_tok(c)} IS NOT NULL AND {_dirty(_tok(c))} IS NULL)" for c in _SALES_NUMBERS)

QUARANTINE_SALES_SQL = ALL_CTE + f""",
unreadable AS (SELECT DISTINCT source_file, sheet_row FROM sales_sheet_rows WHERE {_BAD_NUMBERS}),
checked AS (
  SELECT DISTINCT source_file, sheet_row, transaction_id, concat_ws('|',
    CASE WHEN product_code IS NULL OR product_code NOT IN (SELECT product_code FROM catalog WHERE product_code IS NOT NULL) THEN 'product' END,
    CASE WHEN sale_date IS NULL THEN 'date' END,
    CASE WHEN (source_file, sheet_row) IN (SELECT (source_file, sheet_row) FROM unreadable) THEN 'number' END,
    CASE WHEN discount_pct < 0 OR discount_pct > 1 THEN 'discount' END,
    CASE WHEN abs(gross_revenue - {_round('units_sold * unit_price')}) > 0.015
           OR abs(net_revenue - {_round('gross_revenue * (1 - discount_pct)')}) > 0.015 THEN 'revenue' END) AS reasons
  FROM sales_kept
)
SELECT * FROM checked WHERE reasons <> ''"""


DUCKDB_SQL = {
    "scan_rpc_responses": SCAN_RPC_RESPONSES_SQL,
    "extract_all": EXTRACT_ALL_SQL,
    "missing_value_tokens": MISSING_VALUE_TOKENS_SQL,
    "normalise_code": NORMALISE_CODE_SQL,
    "parse_dirty_number": PARSE_DIRTY_NUMBER_SQL,
    "parse_number": PARSE_NUMBER_SQL,
    "parse_date": PARSE_DATE_SQL,
    "parse_flag": PARSE_FLAG_SQL,
    "fill_label": FILL_LABEL_SQL,
    "calendar_columns": CALENDAR_COLUMNS_SQL,
    "round_half_even": ROUND_HALF_EVEN_SQL,
    "drop_returns": DROP_RETURNS_SQL,
    "repair_gross_revenue": REPAIR_GROSS_REVENUE_SQL,
    "repair_net_revenue": REPAIR_NET_REVENUE_SQL,
    "dedup_sales": DEDUP_SALES_SQL,
    "dedup_catalog": DEDUP_CATALOG_SQL,
    "fill_zero": FILL_ZERO_SQL,
    "available_stock": AVAILABLE_STOCK_SQL,
    "below_reorder": BELOW_REORDER_SQL,
    "stock_out": STOCK_OUT_SQL,
    "lookup_product": LOOKUP_PRODUCT_SQL,
    "clean_catalog": CLEAN_CATALOG_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "clean_inventory": CLEAN_INVENTORY_SQL,
    "aggregate_sales": AGGREGATE_SALES_SQL,
    "aggregate_inventory": AGGREGATE_INVENTORY_SQL,
    "sales_totals": SALES_TOTALS_SQL,
    "sales_averages": SALES_AVERAGES_SQL,
    "sales_date_range": SALES_DATE_RANGE_SQL,
    "distinct_labels": DISTINCT_LABELS_SQL,
    "top_region": TOP_REGION_SQL,
    "inventory_totals": INVENTORY_TOTALS_SQL,
    "warehouse_count": WAREHOUSE_COUNT_SQL,
    "inventory_alerts": INVENTORY_ALERTS_SQL,
    "merge_all": MERGE_ALL_SQL,
    "enrich_transactions": ENRICH_TRANSACTIONS_SQL,
    "join_catalog_sales": JOIN_CATALOG_SALES_SQL,
    "join_catalog_inventory": JOIN_CATALOG_INVENTORY_SQL,
    "revenue_per_unit": REVENUE_PER_UNIT_SQL,
    "gross_margin_usd": GROSS_MARGIN_USD_SQL,
    "gross_margin_pct": GROSS_MARGIN_PCT_SQL,
    "inventory_turnover": INVENTORY_TURNOVER_SQL,
    "presence_flags": PRESENCE_FLAGS_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "margin_by_subcategory": MARGIN_BY_SUBCATEGORY_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "inventory_health": INVENTORY_HEALTH_SQL,
    "kpi_scorecards": KPI_SCORECARDS_SQL,
    "dashboard_filters": DASHBOARD_FILTERS_SQL,
    "match_coverage": MATCH_COVERAGE_SQL,
    "orphan_sales": ORPHAN_SALES_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "reorder_alerts": REORDER_ALERTS_SQL,
    "run_log_daily": RUN_LOG_DAILY_SQL,
    "dataset_row_counts": DATASET_ROW_COUNTS_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "resent_transactions": RESENT_TRANSACTIONS_SQL,
    "monthly_category_margin": MONTHLY_CATEGORY_MARGIN_SQL,
    "sales_rep_performance": SALES_REP_PERFORMANCE_SQL,
    "late_sales_by_export": LATE_SALES_BY_EXPORT_SQL,
    "returns_by_product": RETURNS_BY_PRODUCT_SQL,
    "purchase_plan": PURCHASE_PLAN_SQL,
}
