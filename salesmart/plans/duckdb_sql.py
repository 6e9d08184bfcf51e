"""Independent DuckDB statements of what the jobs compute.

Each constant is a complete DuckDB query over the input tables registered as
views under their own names (``invoice_lines``, ``invoice_updates``,
``category_rules``, ``segment_codes``).  They restate the definitions from
scratch, without Spark, and the test suite compares every job that has one
with its result.  Shared steps are written once as common table expressions
and combined below.

Engine differences handled here: DuckDB numbers Sunday 0 (Spark 1), sums
integers into HUGEINT, sorts NULL last by default, and prints doubles in
their shortest form, which is how a price is read as a decimal.
"""

# Bronze: valid lines, parsed time, int customer, unrounded total.
BRONZE_CTE = """
bronze AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
         UnitPrice,
         CAST(trunc(CustomerID) AS INTEGER) AS CustomerID,
         Country,
         Quantity * UnitPrice AS TotalPrice
  FROM invoice_lines
  WHERE Quantity > 0
    AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
    AND CustomerID IS NOT NULL AND NOT isnan(CustomerID)
    AND trunc(CustomerID) BETWEEN -2147483648 AND 2147483647
)"""

# Silver: category by first matching rule, exact cent total, calendar parts,
# keep-latest per (InvoiceNo, StockCode, CustomerID).
SILVER_CTE = BRONZE_CTE + """,
codes AS (SELECT DISTINCT StockCode FROM bronze),
code_category AS (
  SELECT c.StockCode, arg_min(r.category, r.rule_order) AS ProductCategory
  FROM codes c JOIN category_rules r
    ON (r.match_kind = 'prefix' AND starts_with(c.StockCode, r.pattern))
    OR (r.match_kind = 'contains' AND contains(c.StockCode, r.pattern))
    OR r.match_kind = 'otherwise'
  GROUP BY c.StockCode
),
enriched AS (
  SELECT b.InvoiceNo, b.StockCode, b.Description, b.Quantity, b.InvoiceDate, b.UnitPrice, b.CustomerID, b.Country,
         CAST(round(CAST(b.Quantity AS DECIMAL(10,0)) * CAST(CAST(b.UnitPrice AS VARCHAR) AS DECIMAL(27,17)), 2) AS DOUBLE) AS TotalPrice,
         CAST(year(b.InvoiceDate) AS INTEGER) AS Year,
         CAST(month(b.InvoiceDate) AS INTEGER) AS Month,
         CAST(quarter(b.InvoiceDate) AS INTEGER) AS Quarter,
         CAST(dayofweek(b.InvoiceDate) + 1 AS INTEGER) AS DayOfWeek,
         CAST(hour(b.InvoiceDate) AS INTEGER) AS Hour,
         dayname(b.InvoiceDate) AS DayName,
         CASE WHEN dayofweek(b.InvoiceDate) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend,
         coalesce(cc.ProductCategory, 'Product') AS ProductCategory
  FROM bronze b LEFT JOIN code_category cc ON b.StockCode IS NOT DISTINCT FROM cc.StockCode
),
ranked_lines AS (
  SELECT *, row_number() OVER (
      PARTITION BY InvoiceNo, StockCode, CustomerID
      ORDER BY InvoiceDate DESC NULLS LAST, Quantity DESC NULLS LAST, UnitPrice DESC NULLS LAST,
               Description ASC NULLS LAST, Country ASC NULLS LAST) AS line_rank
  FROM enriched
),
silver AS (
  SELECT * EXCLUDE (line_rank), CAST(round(TotalPrice * 100) AS BIGINT) AS cents
  FROM ranked_lines WHERE line_rank = 1
)"""

# Customers: measures per (CustomerID, Country), validation, quintiles, segment.
CUSTOMERS_CTE = SILVER_CTE + """,
customer_metrics AS (
  SELECT CustomerID, Country,
         CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE),
                        CAST((SELECT max(InvoiceDate) FROM silver) AS DATE)) AS INTEGER) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency,
         CAST(sum(cents) AS BIGINT) AS cents,
         count(*) AS TotalItems,
         count(DISTINCT StockCode) AS UniqueProducts,
         min(InvoiceDate) AS FirstPurchase,
         max(InvoiceDate) AS LastPurchase
  FROM silver WHERE CustomerID IS NOT NULL AND TotalPrice > 0
  GROUP BY CustomerID, Country
),
customer_measures AS (
  SELECT CustomerID, Country, Recency, Frequency, cents / 100.0 AS Monetary, TotalItems, UniqueProducts,
         FirstPurchase, LastPurchase,
         ((2 * cents + TotalItems) // (2 * TotalItems)) / 100.0 AS AvgOrderValue,
         ((2 * cents + Frequency) // (2 * Frequency)) / 100.0 AS AvgBasketValue,
         cents
  FROM customer_metrics
),
valid_customers AS (
  SELECT * FROM customer_measures WHERE cents > 0 AND Frequency > 0 AND Recency >= 0
),
buckets AS (
  SELECT *,
    ntile(5) OVER (ORDER BY Recency ASC, CustomerID ASC NULLS LAST, Country ASC NULLS LAST) AS r_bucket,
    ntile(5) OVER (ORDER BY Frequency DESC, CustomerID ASC NULLS LAST, Country ASC NULLS LAST) AS f_bucket,
    ntile(5) OVER (ORDER BY cents DESC, CustomerID ASC NULLS LAST, Country ASC NULLS LAST) AS m_bucket
  FROM valid_customers
),
scored AS (
  SELECT * EXCLUDE (r_bucket, f_bucket, m_bucket),
         CAST(6 - r_bucket AS INTEGER) AS R_Score,
         CAST(f_bucket AS INTEGER) AS F_Score,
         CAST(m_bucket AS INTEGER) AS M_Score,
         CAST(6 - r_bucket AS VARCHAR) || CAST(f_bucket AS VARCHAR) || CAST(m_bucket AS VARCHAR) AS RFM_Score
  FROM buckets
),
gold_customers AS (
  SELECT s.*, coalesce(sc.segment, 'Others') AS CustomerSegment
  FROM scored s LEFT JOIN segment_codes sc ON sc.rfm_code = s.RFM_Score
)"""

# Products of category Product with their measures and dense ranks.
PRODUCTS_CTE = SILVER_CTE + """,
product_sums AS (
  SELECT StockCode, Description, ProductCategory,
         CAST(sum(Quantity) AS BIGINT) AS TotalQuantitySold,
         CAST(sum(cents) AS BIGINT) AS cents,
         count(DISTINCT InvoiceNo) AS UniqueOrders,
         count(DISTINCT CustomerID) AS UniqueCustomers,
         count(*) AS TotalTransactions,
         CAST(sum(CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(22,12))) * 1000000000000 AS HUGEINT) AS price_units,
         count(UnitPrice) AS price_n,
         count(Quantity) AS qty_n
  FROM silver WHERE ProductCategory = 'Product'
  GROUP BY StockCode, Description, ProductCategory
),
gold_products AS (
  SELECT StockCode, Description, ProductCategory, TotalQuantitySold, cents / 100.0 AS TotalRevenue,
         UniqueOrders, UniqueCustomers, TotalTransactions,
         CAST((200 * price_units + price_n * 1000000000000) // (2 * price_n * 1000000000000) AS BIGINT) / 100.0 AS AvgUnitPrice,
         ((200 * TotalQuantitySold + qty_n) // (2 * qty_n)) / 100.0 AS AvgQuantityPerOrder,
         ((2 * cents + UniqueOrders) // (2 * UniqueOrders)) / 100.0 AS AvgRevenuePerOrder,
         CAST(dense_rank() OVER (ORDER BY cents DESC) AS INTEGER) AS RevenueRank,
         CAST(dense_rank() OVER (ORDER BY TotalQuantitySold DESC) AS INTEGER) AS QuantityRank,
         CAST(dense_rank() OVER (ORDER BY UniqueCustomers DESC) AS INTEGER) AS PopularityRank
  FROM product_sums
)"""

TIMESERIES_CTE = SILVER_CTE + """,
ts_buckets AS (
  SELECT Year, Month, Quarter, DayName, IsWeekend, Hour,
         CAST(sum(cents) AS BIGINT) AS cents,
         CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
         count(DISTINCT InvoiceNo) AS TotalOrders,
         count(DISTINCT CustomerID) AS UniqueCustomers,
         count(DISTINCT StockCode) AS UniqueProducts,
         count(*) AS lines
  FROM silver GROUP BY Year, Month, Quarter, DayName, IsWeekend, Hour
),
gold_timeseries AS (
  SELECT Year, Month, Quarter, DayName, IsWeekend, Hour, cents / 100.0 AS TotalRevenue, TotalQuantity,
         TotalOrders, UniqueCustomers, UniqueProducts,
         ((2 * cents + lines) // (2 * lines)) / 100.0 AS AvgOrderValue,
         ((2 * cents + TotalOrders) // (2 * TotalOrders)) / 100.0 AS AvgBasketValue,
         (cents - lag(cents) OVER (ORDER BY Year NULLS FIRST, Month NULLS FIRST, Quarter NULLS FIRST,
                                            Hour NULLS FIRST, DayName NULLS FIRST)) / 100.0 AS RevenueGrowth,
         cents
  FROM ts_buckets
)"""

GEOGRAPHY_CTE = SILVER_CTE + """,
geo_groups AS (
  SELECT Country, Year, Month,
         CAST(sum(cents) AS BIGINT) AS cents,
         CAST(sum(Quantity) AS BIGINT) AS TotalQuantity,
         count(DISTINCT InvoiceNo) AS TotalOrders,
         count(DISTINCT CustomerID) AS UniqueCustomers,
         count(DISTINCT StockCode) AS UniqueProducts,
         count(*) AS lines
  FROM silver GROUP BY Country, Year, Month
),
gold_geography AS (
  SELECT Country, Year, Month, cents / 100.0 AS TotalRevenue, TotalQuantity, TotalOrders, UniqueCustomers,
         UniqueProducts, ((2 * cents + lines) // (2 * lines)) / 100.0 AS AvgOrderValue,
         CAST(dense_rank() OVER (PARTITION BY Year, Month ORDER BY cents DESC) AS INTEGER) AS RevenueRank,
         CAST(dense_rank() OVER (PARTITION BY Year, Month ORDER BY UniqueCustomers DESC) AS INTEGER) AS CustomerRank,
         cents
  FROM geo_groups
)"""

DAILY_CTE = SILVER_CTE + """,
day_groups AS (
  SELECT CAST(InvoiceDate AS DATE) AS Date,
         CAST(sum(cents) AS BIGINT) AS cents,
         CAST(sum(Quantity) AS BIGINT) AS DailyQuantity,
         count(DISTINCT InvoiceNo) AS DailyOrders,
         count(DISTINCT CustomerID) AS DailyCustomers,
         count(DISTINCT StockCode) AS DailyProducts,
         count(*) AS lines
  FROM silver GROUP BY 1
),
day_frames AS (
  SELECT *,
         sum(cents) OVER w7 AS c7, count(*) OVER w7 AS n7,
         sum(cents) OVER w30 AS c30, count(*) OVER w30 AS n30
  FROM day_groups
  WINDOW w7 AS (ORDER BY Date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (ORDER BY Date ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
gold_daily AS (
  SELECT Date, cents / 100.0 AS DailyRevenue, DailyQuantity, DailyOrders, DailyCustomers, DailyProducts,
         ((2 * cents + lines) // (2 * lines)) / 100.0 AS AvgOrderValue,
         CASE WHEN DailyCustomers > 0 THEN ((2 * cents + DailyCustomers) // (2 * DailyCustomers)) / 100.0 END AS RevenuePerCustomer,
         CAST(year(Date) AS INTEGER) AS Year, CAST(month(Date) AS INTEGER) AS Month,
         CAST(dayofweek(Date) + 1 AS INTEGER) AS DayOfWeek,
         CASE WHEN dayofweek(Date) IN (0, 6) THEN 1 ELSE 0 END AS IsWeekend,
         ((2 * c7 + n7) // (2 * n7)) / 100.0 AS MovingAvg7Days,
         ((2 * c30 + n30) // (2 * n30)) / 100.0 AS MovingAvg30Days,
         cents
  FROM day_frames
)"""

CUSTOMER_COLUMNS = """CustomerID, Country, Recency, Frequency, Monetary, TotalItems, UniqueProducts,
  FirstPurchase, LastPurchase, AvgOrderValue, AvgBasketValue"""

INGEST_BRONZE = "WITH " + BRONZE_CTE + " SELECT * FROM bronze"

CLEANING_PROFILE = "WITH " + BRONZE_CTE + """
SELECT count(*) AS BronzeRows, count(DISTINCT CustomerID) AS UniqueCustomers,
       min(InvoiceDate) AS FirstInvoiceDate, max(InvoiceDate) AS LastInvoiceDate,
       count(*) FILTER (WHERE InvoiceDate IS NULL) AS NullDateRows
FROM bronze"""

RFM_VALIDATION = "WITH " + CUSTOMERS_CTE + """
SELECT count(*) FILTER (WHERE Monetary <= 0) AS InvalidMonetary,
       count(*) FILTER (WHERE Frequency <= 0) AS InvalidFrequency,
       count(*) FILTER (WHERE Recency < 0) AS InvalidRecency
FROM customer_measures"""

CUSTOMER_METRICS_AS_OF = "WITH " + SILVER_CTE + """,
as_of_metrics AS (
  SELECT CustomerID, Country,
         CAST(date_diff('day', CAST(max(InvoiceDate) AS DATE), DATE '2023-07-01') AS INTEGER) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency, CAST(sum(cents) AS BIGINT) AS cents, count(*) AS TotalItems,
         count(DISTINCT StockCode) AS UniqueProducts, min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase
  FROM silver WHERE CustomerID IS NOT NULL AND TotalPrice > 0 AND InvoiceDate < TIMESTAMP '2023-07-01 00:00:00'
  GROUP BY CustomerID, Country
)
SELECT CustomerID, Country, Recency, Frequency, cents / 100.0 AS Monetary, TotalItems, UniqueProducts,
       FirstPurchase, LastPurchase,
       ((2 * cents + TotalItems) // (2 * TotalItems)) / 100.0 AS AvgOrderValue,
       ((2 * cents + Frequency) // (2 * Frequency)) / 100.0 AS AvgBasketValue
FROM as_of_metrics"""

RFM_SEGMENTS_HIGH_IS_BEST = "WITH " + CUSTOMERS_CTE + """,
flipped AS (
  SELECT CustomerID, Country, Recency, Frequency, Monetary,
         CAST(6 - r_bucket AS INTEGER) AS R_Score, CAST(6 - f_bucket AS INTEGER) AS F_Score,
         CAST(6 - m_bucket AS INTEGER) AS M_Score,
         CAST(6 - r_bucket AS VARCHAR) || CAST(6 - f_bucket AS VARCHAR) || CAST(6 - m_bucket AS VARCHAR) AS RFM_Score
  FROM buckets
)
SELECT f.*, coalesce(sc.segment, 'Others') AS CustomerSegment
FROM flipped f LEFT JOIN segment_codes sc ON sc.rfm_code = f.RFM_Score"""

SCORE_DISTRIBUTION = "WITH " + CUSTOMERS_CTE + """
SELECT score_name, score, count(*) AS customers FROM (
  SELECT 'R' AS score_name, R_Score AS score FROM gold_customers
  UNION ALL SELECT 'F', F_Score FROM gold_customers
  UNION ALL SELECT 'M', M_Score FROM gold_customers)
GROUP BY score_name, score ORDER BY score_name, score"""

RFM_SCORE_THRESHOLDS = "WITH " + CUSTOMERS_CTE + """
SELECT score_name, score, count(*) AS customers, min(v) AS min_value, max(v) AS max_value FROM (
  SELECT 'R' AS score_name, R_Score AS score, CAST(Recency AS DOUBLE) AS v FROM gold_customers
  UNION ALL SELECT 'F', F_Score, CAST(Frequency AS DOUBLE) FROM gold_customers
  UNION ALL SELECT 'M', M_Score, Monetary FROM gold_customers)
GROUP BY score_name, score ORDER BY score_name, score"""

SEGMENT_DISTRIBUTION = "WITH " + CUSTOMERS_CTE + """
SELECT CustomerSegment, count(*) AS count FROM gold_customers
GROUP BY CustomerSegment ORDER BY count DESC, CustomerSegment"""

CUSTOMER_SAMPLE = "WITH " + CUSTOMERS_CTE + """
SELECT CustomerID, Country, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, RFM_Score, CustomerSegment
FROM gold_customers ORDER BY CustomerID ASC NULLS LAST, Country ASC NULLS LAST LIMIT 10"""

TOP_CUSTOMERS = "WITH " + CUSTOMERS_CTE + """
SELECT CustomerID, Country, Monetary, Frequency, Recency, CustomerSegment
FROM gold_customers ORDER BY cents DESC, CustomerID ASC NULLS LAST, Country ASC NULLS LAST LIMIT 20"""

EXECUTIVE_SUMMARY = "WITH " + CUSTOMERS_CTE + """,
totals AS (SELECT CAST(sum(cents) AS BIGINT) AS cents, count(*) AS n, CAST(sum(Frequency) AS BIGINT) AS f,
                  CAST(sum(Recency) AS BIGINT) AS r FROM gold_customers)
SELECT cents / 100.0 AS TotalRevenue, n AS TotalCustomers,
       CASE WHEN n > 0 THEN ((2 * cents + n) // (2 * n)) / 100.0 END AS AvgCustomerValue,
       CASE WHEN n > 0 THEN ((20 * f + n) // (2 * n)) / 10.0 END AS AvgPurchaseFrequency,
       CASE WHEN n > 0 THEN ((20 * r + n) // (2 * n)) / 10.0 END AS AvgDaysSinceLastPurchase
FROM totals"""

SEGMENT_INSIGHTS = "WITH " + CUSTOMERS_CTE + """,
seg AS (SELECT CustomerSegment, count(*) AS n, CAST(sum(cents) AS BIGINT) AS cents,
               CAST(sum(Frequency) AS BIGINT) AS f, CAST(sum(Recency) AS BIGINT) AS r
        FROM gold_customers GROUP BY CustomerSegment),
total AS (SELECT CAST(sum(cents) AS BIGINT) AS all_cents FROM gold_customers)
SELECT CustomerSegment, n AS CustomerCount, ((2 * cents + n) // (2 * n)) / 100.0 AS AvgSpending,
       ((20 * f + n) // (2 * n)) / 10.0 AS AvgFrequency, ((20 * r + n) // (2 * n)) / 10.0 AS AvgRecency,
       cents / 100.0 AS TotalRevenue,
       CASE WHEN all_cents > 0 THEN ((2 * cents * 10000 + all_cents) // (2 * all_cents)) / 100.0 END AS RevenueShare
FROM seg, total ORDER BY cents DESC, CustomerSegment"""

SEGMENT_REVENUE = "WITH " + CUSTOMERS_CTE + """
SELECT CustomerSegment, count(*) AS CustomerCount, CAST(sum(cents) AS BIGINT) / 100.0 AS TotalRevenue
FROM gold_customers GROUP BY CustomerSegment ORDER BY CustomerCount DESC, CustomerSegment"""

SEGMENT_BY_COUNTRY = "WITH " + CUSTOMERS_CTE + """,
g AS (SELECT Country, CustomerSegment, count(*) AS Customers, CAST(sum(cents) AS BIGINT) AS cents
      FROM gold_customers GROUP BY Country, CustomerSegment)
SELECT Country, CustomerSegment, Customers, cents / 100.0 AS Revenue,
       ((2 * Customers * 10000 + sum(Customers) OVER (PARTITION BY Country))
         // (2 * sum(Customers) OVER (PARTITION BY Country))) / 100.0 AS ShareOfCountry
FROM g"""

RFM_GROUPS_CTE = CUSTOMERS_CTE + """,
rfm_groups AS (
  SELECT R_Score, F_Score, M_Score, count(*) AS CustomerCount, CAST(sum(cents) AS BIGINT) AS cents,
         ((2 * CAST(sum(cents) AS BIGINT) + count(*)) // (2 * count(*))) AS avg_cents,
         'R:' || CAST(R_Score AS VARCHAR) || ' F:' || CAST(F_Score AS VARCHAR) || ' M:' || CAST(M_Score AS VARCHAR) AS label
  FROM gold_customers GROUP BY R_Score, F_Score, M_Score
)"""

TOP_RFM_COMBINATIONS = "WITH " + RFM_GROUPS_CTE + """
SELECT label AS RFM_Combination, R_Score, F_Score, M_Score, CustomerCount, avg_cents / 100.0 AS AvgSpending,
       (CustomerCount * avg_cents) / 100.0 AS Revenue_Potential
FROM rfm_groups ORDER BY CustomerCount DESC, R_Score, F_Score, M_Score LIMIT 10"""

RFM_GRID = "WITH " + RFM_GROUPS_CTE + """
SELECT R_Score, F_Score, M_Score, CustomerCount, avg_cents / 100.0 AS AvgSpending, label AS RFM_Label
FROM rfm_groups ORDER BY R_Score, F_Score, M_Score"""

TOP_PRODUCTS = "WITH " + PRODUCTS_CTE + """
SELECT StockCode, Description, TotalRevenue, TotalQuantitySold, UniqueCustomers
FROM gold_products ORDER BY TotalRevenue DESC, StockCode ASC NULLS LAST, Description ASC NULLS LAST LIMIT 10"""

TOP_PRODUCT_LABELS = "WITH " + PRODUCTS_CTE + """
SELECT StockCode,
       CASE WHEN length(Description) > 30 THEN substring(Description, 1, 30) || '...' ELSE Description END AS ProductName,
       TotalRevenue, TotalQuantitySold, UniqueCustomers
FROM gold_products ORDER BY TotalRevenue DESC, StockCode ASC NULLS LAST, Description ASC NULLS LAST LIMIT 15"""

MONTHLY_SUMMARY = "WITH " + TIMESERIES_CTE + """
SELECT Year, Month, CAST(sum(cents) AS BIGINT) / 100.0 AS MonthlyRevenue, CAST(sum(TotalOrders) AS BIGINT) AS MonthlyOrders
FROM gold_timeseries GROUP BY Year, Month ORDER BY Year NULLS FIRST, Month NULLS FIRST"""

MONTHLY_TRENDS = "WITH " + TIMESERIES_CTE + """
SELECT CAST(Year AS VARCHAR) || '-' || lpad(CAST(Month AS VARCHAR), 2, '0') AS YearMonth,
       CAST(sum(cents) AS BIGINT) / 100.0 AS MonthlyRevenue, CAST(sum(TotalOrders) AS BIGINT) AS MonthlyOrders
FROM gold_timeseries GROUP BY Year, Month ORDER BY Year NULLS FIRST, Month NULLS FIRST"""

COUNTRY_TOTALS = "WITH " + GEOGRAPHY_CTE + """
SELECT Country, CAST(sum(cents) AS BIGINT) / 100.0 AS TotalRevenue, CAST(sum(UniqueCustomers) AS BIGINT) AS TotalCustomers
FROM gold_geography GROUP BY Country ORDER BY sum(cents) DESC, Country ASC NULLS LAST LIMIT 10"""

RECENT_DAYS = "WITH " + DAILY_CTE + """
SELECT Date, DailyRevenue, DailyOrders, DailyCustomers, MovingAvg7Days
FROM gold_daily ORDER BY Date DESC NULLS LAST LIMIT 10"""

STOCK_CODE_CATEGORIES = """
WITH codes AS (SELECT StockCode, count(*) AS lines FROM invoice_lines GROUP BY StockCode),
matched AS (
  SELECT c.StockCode, arg_min(r.category, r.rule_order) AS ProductCategory
  FROM codes c JOIN category_rules r
    ON (r.match_kind = 'prefix' AND starts_with(c.StockCode, r.pattern))
    OR (r.match_kind = 'contains' AND contains(c.StockCode, r.pattern))
    OR r.match_kind = 'otherwise'
  GROUP BY c.StockCode
)
SELECT c.StockCode, coalesce(m.ProductCategory, 'Product') AS ProductCategory, c.lines
FROM codes c LEFT JOIN matched m ON c.StockCode IS NOT DISTINCT FROM m.StockCode"""

DUPLICATE_RAW_LINES = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS copies
FROM invoice_lines
GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
HAVING count(*) > 1"""

STOCK_CODE_DESCRIPTION_CONFLICTS = """
WITH spellings AS (
  SELECT StockCode, count(DISTINCT Description) AS description_count,
         list_sort(list(DISTINCT Description) FILTER (WHERE Description IS NOT NULL)) AS descriptions,
         count(*) AS lines
  FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY StockCode
)
SELECT * FROM spellings WHERE description_count >= 2"""

CUSTOMERS_MULTIPLE_COUNTRIES = "WITH " + BRONZE_CTE + """,
c AS (
  SELECT CustomerID, count(DISTINCT Country) AS country_count,
         list_sort(list(DISTINCT Country) FILTER (WHERE Country IS NOT NULL)) AS countries, count(*) AS lines
  FROM bronze GROUP BY CustomerID
)
SELECT * FROM c WHERE country_count >= 2"""

QUARANTINE_INVALID_LINES = """
SELECT *, CASE
    WHEN Quantity IS NULL OR Quantity <= 0 THEN 'quantity'
    WHEN UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0 THEN 'price'
    WHEN CustomerID IS NULL OR isnan(CustomerID) OR NOT (trunc(CustomerID) BETWEEN -2147483648 AND 2147483647) THEN 'customer'
  END AS reason
FROM invoice_lines
WHERE Quantity IS NULL OR Quantity <= 0
   OR UnitPrice IS NULL OR isnan(UnitPrice) OR UnitPrice <= 0
   OR CustomerID IS NULL OR isnan(CustomerID) OR NOT (trunc(CustomerID) BETWEEN -2147483648 AND 2147483647)"""


# Layer tables without their run time stamp (tests drop ``created_at``).
BUILD_SILVER = "WITH " + SILVER_CTE + " SELECT * EXCLUDE (cents) FROM silver"

BUILD_GOLD_CUSTOMERS = "WITH " + CUSTOMERS_CTE + """
SELECT CustomerID, Country, Recency, Frequency, Monetary, TotalItems, UniqueProducts, FirstPurchase, LastPurchase,
       AvgOrderValue, AvgBasketValue, R_Score, F_Score, M_Score, RFM_Score, CustomerSegment
FROM gold_customers"""

BUILD_GOLD_PRODUCTS = "WITH " + PRODUCTS_CTE + " SELECT * FROM gold_products"

BUILD_GOLD_TIMESERIES = "WITH " + TIMESERIES_CTE + " SELECT * EXCLUDE (cents) FROM gold_timeseries"

BUILD_GOLD_GEOGRAPHY = "WITH " + GEOGRAPHY_CTE + " SELECT * EXCLUDE (cents) FROM gold_geography"

BUILD_GOLD_DAILY = "WITH " + DAILY_CTE + " SELECT * EXCLUDE (cents) FROM gold_daily"

LAYER_COUNTS = "WITH " + CUSTOMERS_CTE + """,
products AS (SELECT DISTINCT StockCode, Description FROM silver WHERE ProductCategory = 'Product'),
days AS (SELECT DISTINCT CAST(InvoiceDate AS DATE) FROM silver)
SELECT * FROM (VALUES
  ('raw', (SELECT count(*) FROM invoice_lines)),
  ('bronze', (SELECT count(*) FROM bronze)),
  ('silver_before_dedup', (SELECT count(*) FROM enriched)),
  ('silver', (SELECT count(*) FROM silver)),
  ('customers_before_validation', (SELECT count(*) FROM customer_measures)),
  ('customers', (SELECT count(*) FROM gold_customers)),
  ('products', (SELECT count(*) FROM products)),
  ('days', (SELECT count(*) FROM days))
) AS t(stage, row_count)"""

REVENUE_RECONCILIATION = "WITH " + CUSTOMERS_CTE + """,
products AS (SELECT cents FROM silver WHERE ProductCategory = 'Product'),
ts AS (SELECT Year, Month, Quarter, DayName, IsWeekend, Hour FROM silver GROUP BY ALL),
geo AS (SELECT Country, Year, Month FROM silver GROUP BY ALL),
days AS (SELECT CAST(InvoiceDate AS DATE) FROM silver GROUP BY ALL),
product_rows AS (SELECT StockCode, Description FROM silver WHERE ProductCategory = 'Product' GROUP BY ALL)
SELECT * FROM (VALUES
  ('silver', (SELECT coalesce(CAST(sum(cents) AS BIGINT), 0) FROM silver) / 100.0, (SELECT count(*) FROM silver)),
  ('gold_customers', (SELECT coalesce(CAST(sum(cents) AS BIGINT), 0) FROM gold_customers) / 100.0, (SELECT count(*) FROM gold_customers)),
  ('gold_products', (SELECT coalesce(CAST(sum(cents) AS BIGINT), 0) FROM products) / 100.0, (SELECT count(*) FROM product_rows)),
  ('gold_timeseries', (SELECT coalesce(CAST(sum(cents) AS BIGINT), 0) FROM silver) / 100.0, (SELECT count(*) FROM ts)),
  ('gold_geography', (SELECT coalesce(CAST(sum(cents) AS BIGINT), 0) FROM silver) / 100.0, (SELECT count(*) FROM geo)),
  ('gold_daily', (SELECT coalesce(CAST(sum(cents) AS BIGINT), 0) FROM silver) / 100.0, (SELECT count(*) FROM days))
) AS t(source, revenue, row_count)"""

DEDUP_DISCARDED_LINES = "WITH " + SILVER_CTE + """,
winners AS (SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate AS kept_InvoiceDate, Quantity AS kept_Quantity
            FROM ranked_lines WHERE line_rank = 1)
SELECT r.InvoiceNo, r.StockCode, r.Description, r.Quantity, r.InvoiceDate, r.UnitPrice, r.CustomerID, r.Country,
       r.TotalPrice, w.kept_InvoiceDate, w.kept_Quantity
FROM ranked_lines r JOIN winners w
  ON r.InvoiceNo IS NOT DISTINCT FROM w.InvoiceNo AND r.StockCode IS NOT DISTINCT FROM w.StockCode
 AND r.CustomerID IS NOT DISTINCT FROM w.CustomerID
WHERE r.line_rank > 1"""

INVOICE_TOTALS = "WITH " + SILVER_CTE + """
SELECT InvoiceNo, CustomerID, Country, count(*) AS Lines, count(DISTINCT StockCode) AS Products,
       CAST(sum(Quantity) AS BIGINT) AS TotalQuantity, CAST(sum(cents) AS BIGINT) / 100.0 AS InvoiceRevenue,
       min(InvoiceDate) AS InvoiceTime, max(InvoiceDate) AS LastLineTime
FROM silver GROUP BY InvoiceNo, CustomerID, Country"""

PRODUCT_CATEGORY_SUMMARY = "WITH " + SILVER_CTE + """,
total AS (SELECT CAST(sum(cents) AS BIGINT) AS all_cents FROM silver),
g AS (SELECT ProductCategory, count(*) AS Lines, CAST(sum(Quantity) AS BIGINT) AS Quantity,
             CAST(sum(cents) AS BIGINT) AS cents, count(DISTINCT InvoiceNo) AS Orders,
             count(DISTINCT CustomerID) AS Customers
      FROM silver GROUP BY ProductCategory)
SELECT ProductCategory, Lines, Quantity, cents / 100.0 AS Revenue, Orders, Customers,
       CASE WHEN all_cents > 0 THEN ((2 * cents * 10000 + all_cents) // (2 * all_cents)) / 100.0 END AS RevenueShare
FROM g, total"""

PAYING_CTE = SILVER_CTE + """,
paying AS (SELECT * FROM silver WHERE TotalPrice > 0 AND InvoiceDate IS NOT NULL),
cust_month AS (SELECT DISTINCT CustomerID, Year * 12 + Month - 1 AS m FROM paying),
first_month AS (SELECT CustomerID, min(m) AS fm FROM cust_month GROUP BY CustomerID)"""

MONTHLY_ACTIVE_CUSTOMERS = "WITH " + PAYING_CTE + """
SELECT Year, Month, count(DISTINCT CustomerID) AS ActiveCustomers, count(DISTINCT InvoiceNo) AS Orders,
       CAST(sum(cents) AS BIGINT) / 100.0 AS Revenue
FROM paying GROUP BY Year, Month"""

NEW_VS_RETURNING_MONTHLY = "WITH " + PAYING_CTE + """
SELECT CAST(m // 12 AS INTEGER) AS Year, CAST(m % 12 + 1 AS INTEGER) AS Month,
       count(*) FILTER (WHERE m = fm) AS NewCustomers, count(*) FILTER (WHERE m > fm) AS ReturningCustomers
FROM cust_month JOIN first_month USING (CustomerID) GROUP BY m"""

COHORT_RETENTION = "WITH " + PAYING_CTE + """,
last_month AS (SELECT max(m) AS lm FROM cust_month),
sizes AS (SELECT fm, count(*) AS CohortSize FROM first_month GROUP BY fm),
active AS (SELECT fm, m - fm AS since, count(*) AS n FROM cust_month JOIN first_month USING (CustomerID) GROUP BY fm, m),
grid AS (SELECT fm, CohortSize, unnest(range(0, lm - fm + 1)) AS since FROM sizes, last_month)
SELECT CAST(fm // 12 AS VARCHAR) || '-' || lpad(CAST(fm % 12 + 1 AS VARCHAR), 2, '0') AS CohortMonth,
       CAST(g.since AS INTEGER) AS MonthsSince, CohortSize, CAST(coalesce(a.n, 0) AS BIGINT) AS ActiveCustomers,
       coalesce(a.n, 0) / CohortSize AS Retention
FROM grid g LEFT JOIN active a USING (fm, since)"""

CUSTOMER_INTERPURCHASE_GAP = "WITH " + PAYING_CTE + """,
days AS (SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS d FROM paying),
gaps AS (SELECT CustomerID, d, date_diff('day', lag(d) OVER (PARTITION BY CustomerID ORDER BY d), d) AS gap FROM days)
SELECT CustomerID, count(*) AS PurchaseDays, min(d) AS FirstDay, max(d) AS LastDay,
       CASE WHEN count(*) > 1 THEN date_diff('day', min(d), max(d)) / (count(*) - 1) END AS MeanGapDays,
       CAST(max(gap) AS INTEGER) AS MaxGapDays
FROM gaps GROUP BY CustomerID"""

MONTHLY_REVENUE_GROWTH = "WITH " + SILVER_CTE + """,
months AS (SELECT Year, Month, Year * 12 + Month - 1 AS m, CAST(sum(cents) AS BIGINT) AS cents
           FROM silver WHERE InvoiceDate IS NOT NULL GROUP BY Year, Month),
withprev AS (SELECT a.Year, a.Month, a.cents, b.cents AS prev FROM months a LEFT JOIN months b ON b.m = a.m - 1)
SELECT Year, Month, cents / 100.0 AS Revenue, prev / 100.0 AS PrevRevenue,
       CASE WHEN prev > 0 THEN sign(cents - prev) * ((2 * abs(cents - prev) * 10000 + prev) // (2 * prev)) / 100.0 END AS GrowthPct
FROM withprev"""

WEEKDAY_HOUR_REVENUE = "WITH " + SILVER_CTE + """
SELECT DayOfWeek, DayName, Hour, CAST(sum(cents) AS BIGINT) / 100.0 AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
       count(*) AS Lines
FROM silver WHERE InvoiceDate IS NOT NULL GROUP BY DayOfWeek, DayName, Hour"""

DAILY_REVENUE_CALENDAR = "WITH " + SILVER_CTE + """,
daily AS (SELECT CAST(InvoiceDate AS DATE) AS Date, CAST(sum(cents) AS BIGINT) AS cents
          FROM silver WHERE InvoiceDate IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY)) AS DATE) AS Date FROM daily),
days AS (SELECT cal.Date, coalesce(daily.cents, 0) AS cents, daily.cents IS NOT NULL AS HasSales
         FROM cal LEFT JOIN daily USING (Date)),
framed AS (SELECT *, sum(cents) OVER w AS c7, count(*) OVER w AS n7 FROM days
           WINDOW w AS (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT Date, cents / 100.0 AS DailyRevenue, HasSales, ((2 * c7 + n7) // (2 * n7)) / 100.0 AS MovingAvg7CalendarDays
FROM framed"""

PRODUCT_MONTHLY_SALES = "WITH " + SILVER_CTE + """
SELECT StockCode, Description, Year, Month, CAST(sum(Quantity) AS BIGINT) AS Quantity,
       CAST(sum(cents) AS BIGINT) / 100.0 AS Revenue, count(DISTINCT InvoiceNo) AS Orders,
       count(DISTINCT CustomerID) AS Customers
FROM silver WHERE ProductCategory = 'Product' AND InvoiceDate IS NOT NULL
GROUP BY StockCode, Description, Year, Month"""

INVOICES_SPANNING_HOURS = "WITH " + SILVER_CTE + """
SELECT InvoiceNo, count(DISTINCT date_trunc('hour', InvoiceDate)) AS hour_buckets, min(InvoiceDate) AS first_time,
       max(InvoiceDate) AS last_time, count(*) AS lines
FROM silver WHERE InvoiceDate IS NOT NULL GROUP BY InvoiceNo HAVING count(DISTINCT date_trunc('hour', InvoiceDate)) >= 2"""

UPDATE_ARRIVAL_DELAYS = """
WITH f AS (
  SELECT batch_id, msg_id, received_at,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS t
  FROM invoice_updates
)
SELECT batch_id, count(*) AS rows, count(DISTINCT msg_id) AS messages, count(*) - count(DISTINCT msg_id) AS resent,
       count(DISTINCT msg_id) FILTER (WHERE t IS NULL) AS bad_dates,
       count(DISTINCT msg_id) FILTER (WHERE epoch_us(received_at) - epoch_us(t) > 24 * 3600000000) AS late_lines,
       max(epoch_us(received_at) - epoch_us(t)) / 3600000000.0 AS max_delay_hours
FROM f GROUP BY batch_id"""


def _snapshot_segments(name: str, as_of: str) -> str:
    """A CTE scoring customers as they stood at ``as_of``."""
    return f"""
{name}_metrics AS (
  SELECT CustomerID, Country,
         date_diff('day', CAST(max(InvoiceDate) AS DATE), CAST(TIMESTAMP '{as_of}' AS DATE)) AS Recency,
         count(DISTINCT InvoiceNo) AS Frequency, CAST(sum(cents) AS BIGINT) AS cents
  FROM silver WHERE CustomerID IS NOT NULL AND TotalPrice > 0 AND InvoiceDate < TIMESTAMP '{as_of}'
  GROUP BY CustomerID, Country
),
{name}_scored AS (
  SELECT CustomerID, Country,
    CAST(6 - ntile(5) OVER (ORDER BY Recency, CustomerID NULLS LAST, Country NULLS LAST) AS VARCHAR)
    || CAST(ntile(5) OVER (ORDER BY Frequency DESC, CustomerID NULLS LAST, Country NULLS LAST) AS VARCHAR)
    || CAST(ntile(5) OVER (ORDER BY cents DESC, CustomerID NULLS LAST, Country NULLS LAST) AS VARCHAR) AS code
  FROM {name}_metrics WHERE cents > 0 AND Frequency > 0 AND Recency >= 0
),
{name} AS (
  SELECT s.CustomerID, s.Country, coalesce(sc.segment, 'Others') AS segment
  FROM {name}_scored s LEFT JOIN segment_codes sc ON sc.rfm_code = s.code
)"""


SEGMENT_MIGRATION = (
    "WITH "
    + SILVER_CTE
    + ","
    + _snapshot_segments("seg_before", "2023-01-01 00:00:00")
    + ","
    + _snapshot_segments("seg_after", "2024-01-01 00:00:00")
    + """
SELECT coalesce(b.segment, 'None') AS segment_before, coalesce(a.segment, 'None') AS segment_after,
       count(*) AS customers
FROM seg_before b FULL OUTER JOIN seg_after a
  ON b.CustomerID = a.CustomerID AND b.Country IS NOT DISTINCT FROM a.Country
GROUP BY ALL"""
)

PRODUCT_PAIR_AFFINITY = "WITH " + SILVER_CTE + """,
basket_items AS (SELECT DISTINCT InvoiceNo, StockCode FROM silver
                 WHERE ProductCategory = 'Product' AND StockCode IS NOT NULL),
n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM silver WHERE ProductCategory = 'Product'),
item_counts AS (SELECT StockCode, count(*) AS c FROM basket_items GROUP BY StockCode),
pairs AS (SELECT a.StockCode AS item_a, b.StockCode AS item_b, count(*) AS together
          FROM basket_items a JOIN basket_items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
          GROUP BY 1, 2)
SELECT item_a, item_b, together, together / n AS support, together / ca.c AS confidence_a_b,
       together / cb.c AS confidence_b_a, (together / n) * n * n / (ca.c * cb.c) AS lift
FROM pairs JOIN item_counts ca ON ca.StockCode = item_a JOIN item_counts cb ON cb.StockCode = item_b, n
WHERE together >= greatest(2, (n + 999) // 1000)"""

# The feed: each message once, cleaned as bronze.
FEED_BRONZE_CTE = """
feed_once AS (SELECT * FROM invoice_updates QUALIFY row_number() OVER (PARTITION BY msg_id) = 1),
feed_bronze AS (
  SELECT InvoiceNo, StockCode, Description, Quantity,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
         UnitPrice, CAST(trunc(CustomerID) AS INTEGER) AS CustomerID, Country,
         Quantity * UnitPrice AS TotalPrice, msg_id, batch_id, received_at,
         CAST(round(CAST(Quantity AS DECIMAL(10,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(27,17)), 2) * 100 AS BIGINT) AS cents
  FROM feed_once
  WHERE Quantity > 0
    AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
    AND CustomerID IS NOT NULL AND NOT isnan(CustomerID)
    AND trunc(CustomerID) BETWEEN -2147483648 AND 2147483647
)"""

INCREMENTAL_BRONZE_APPEND = "WITH " + BRONZE_CTE + "," + FEED_BRONZE_CTE + """
SELECT *, CAST(NULL AS BIGINT) AS msg_id, CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMP) AS received_at
FROM bronze
UNION ALL
SELECT * EXCLUDE (cents) FROM feed_bronze"""

STREAMING_BRONZE_INGEST = "WITH " + FEED_BRONZE_CTE + " SELECT * EXCLUDE (cents) FROM feed_bronze"

STREAMING_DAILY_REVENUE = "WITH " + FEED_BRONZE_CTE + """
SELECT CAST(InvoiceDate AS DATE) AS Date, CAST(sum(cents) AS BIGINT) / 100.0 AS DailyRevenue, count(*) AS DailyLines,
       count(DISTINCT InvoiceNo) AS DailyOrders, count(DISTINCT CustomerID) AS DailyCustomers
FROM feed_bronze WHERE InvoiceDate IS NOT NULL GROUP BY 1"""

STREAMING_COUNTRY_MONTH_REVENUE = "WITH " + FEED_BRONZE_CTE + """
SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(sum(cents) AS BIGINT) / 100.0 AS Revenue, count(*) AS Lines, count(DISTINCT InvoiceNo) AS Orders,
       count(DISTINCT CustomerID) AS Customers
FROM feed_bronze WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2, 3"""

STREAMING_CUSTOMER_METRICS = "WITH " + FEED_BRONZE_CTE + """
SELECT CustomerID, Country, count(DISTINCT InvoiceNo) AS Frequency, CAST(sum(cents) AS BIGINT) / 100.0 AS Monetary,
       count(*) AS Lines, max(InvoiceDate) AS LastPurchase
FROM feed_bronze WHERE cents > 0 GROUP BY CustomerID, Country"""

CANCELLATION_RATES = """
WITH priced AS (
  SELECT StockCode, InvoiceNo, Quantity,
         CAST(round(CAST(abs(Quantity) AS DECIMAL(10,0)) * CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(27,17)) * 100, 0) AS BIGINT) AS cents,
         starts_with(InvoiceNo, 'C') AND Quantity < 0 AS cancelled,
         NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AS sold
  FROM invoice_lines
  WHERE StockCode IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0 AND Quantity IS NOT NULL
),
g AS (
  SELECT StockCode,
         CAST(coalesce(sum(Quantity) FILTER (WHERE sold), 0) AS BIGINT) AS UnitsSold,
         CAST(coalesce(sum(cents) FILTER (WHERE sold), 0) AS BIGINT) AS sold_cents,
         CAST(coalesce(sum(-Quantity) FILTER (WHERE cancelled), 0) AS BIGINT) AS UnitsCancelled,
         CAST(coalesce(sum(cents) FILTER (WHERE cancelled), 0) AS BIGINT) AS cancel_cents,
         count(*) FILTER (WHERE cancelled) AS CancelledLines
  FROM priced GROUP BY StockCode
)
SELECT StockCode, UnitsSold, sold_cents / 100.0 AS ValueSold, UnitsCancelled, cancel_cents / 100.0 AS ValueCancelled,
       CancelledLines,
       CASE WHEN UnitsSold > 0 THEN ((2 * UnitsCancelled * 10000 + UnitsSold) // (2 * UnitsSold)) / 100.0 END AS CancelledPct
FROM g WHERE UnitsSold > 0 OR UnitsCancelled > 0"""

BASKET_SIZE_DISTRIBUTION = "WITH " + SILVER_CTE + """,
inv AS (SELECT InvoiceNo, CustomerID, Country, count(DISTINCT StockCode) AS Products, CAST(sum(cents) AS BIGINT) AS cents
        FROM silver GROUP BY InvoiceNo, CustomerID, Country)
SELECT Products, count(*) AS Invoices, CAST(sum(cents) AS BIGINT) / 100.0 AS Revenue,
       ((2 * CAST(sum(cents) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0 AS MeanInvoiceRevenue
FROM inv GROUP BY Products"""

# Silver over bronze lines with one spelling per code, description and country.
STANDARDIZE_SILVER = "WITH " + BRONZE_CTE.replace("bronze AS", "as_typed AS", 1) + """,
spaced AS (
  SELECT * REPLACE (
    translate(trim(StockCode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS StockCode,
    regexp_replace(trim(Description, ' '), ' +', ' ', 'g') AS Description,
    regexp_replace(trim(Country, ' '), ' +', ' ', 'g') AS Country)
  FROM as_typed
),
names AS (
  SELECT StockCode, Description,
         row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, Description) AS place
  FROM spaced WHERE Description IS NOT NULL GROUP BY StockCode, Description
),
countries AS (
  SELECT lower(Country) AS any_case, Country,
         row_number() OVER (PARTITION BY lower(Country) ORDER BY count(*) DESC, Country) AS place
  FROM spaced WHERE Country IS NOT NULL GROUP BY Country
),
bronze AS (
  SELECT s.* REPLACE (CASE WHEN s.StockCode IS NULL THEN s.Description ELSE n.Description END AS Description, c.Country AS Country)
  FROM spaced s
  LEFT JOIN names n ON n.StockCode = s.StockCode AND n.place = 1
  LEFT JOIN countries c ON c.any_case = lower(s.Country) AND c.place = 1
)""" + SILVER_CTE.removeprefix(BRONZE_CTE) + """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, TotalPrice, ProductCategory
FROM silver"""
