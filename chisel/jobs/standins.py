"""City, fleet and retail analyses bound to the order and catalogue tables.

The questions were posed over points of interest, bicycles, robots, books,
car models, apps and shop items; the stored order tables play those parts:

* points of interest: ``part`` rows with ``p_size <= 25``; city ``p_name``;
  museum and taxi ``p_type = 'PROMO'``; bus stop ``p_type = 'SMALL'``;
* bicycles: customers' 1998 orders, city ``o_custkey``, maker ``o_orderpriority``;
  or ``part`` rows whose wheel failures are returned line items;
* cities and plants: nations; bicycles and robots: customers or suppliers;
* books, models, apps and items: parts or suppliers; sales: line items.

Thresholds are scaled to the stored data where the original ones select nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chisel.functions import in_period
from chisel.plans import fleet, places, reach, retail
from chisel.sources.tables import Tables
from chisel.workspace import Scratch


def _lines(t: Tables, first: int | None = None, last: int | None = None) -> DataFrame:
    """Line items, optionally of years ``first..last`` by ship date, with ``day``."""
    lines = t.lineitem
    if first is not None:
        lines = lines.where(
            in_period("l_shipdate", dt.date(first, 1, 1), dt.date((last or first) + 1, 1, 1), "timestamp_ntz")
        )
    return lines.withColumn("day", F.to_date("l_shipdate"))


def _orders(t: Tables, first: int | None = None, last: int | None = None) -> DataFrame:
    orders = t.orders
    if first is not None:
        orders = orders.where(
            in_period("o_orderdate", dt.date(first, 1, 1), dt.date((last or first) + 1, 1, 1), "timestamp_ntz")
        )
    return orders.withColumn("day", F.to_date("o_orderdate"))


def _pois(t: Tables) -> DataFrame:
    return t.part.where(F.col("p_size") <= 25).select(
        F.col("p_name").alias("city"),
        F.coalesce(F.col("p_type") == "PROMO", F.lit(False)).alias("is_museum"),
        F.coalesce(F.col("p_type") == "PROMO", F.lit(False)).alias("is_taxi"),
        F.coalesce(F.col("p_type") == "SMALL", F.lit(False)).alias("is_bus"),
    )


def tourist_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with at least 15 points of interest, 3 of them museums."""
    return places.tourist_cities(_pois(Tables(spark, tables_dir)), 15, 3)


TOURIST_CITIES_SQL = """
SELECT p_name AS city, count(*) AS n, count(*) FILTER (WHERE p_type = 'PROMO') AS n_museums
FROM part WHERE p_size <= 25 GROUP BY p_name
HAVING count(*) >= 15 AND count(*) FILTER (WHERE p_type = 'PROMO') >= 3
"""


def taxi_without_bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with a taxi point and no bus stop."""
    return places.taxi_without_bus(_pois(Tables(spark, tables_dir)))


TAXI_WITHOUT_BUS_SQL = """
SELECT p_name AS city FROM part WHERE p_size <= 25 GROUP BY p_name
HAVING count(*) FILTER (WHERE p_type = 'PROMO') > 0 AND count(*) FILTER (WHERE p_type = 'SMALL') = 0
"""


def museum_rich_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with more museums than the mean per city."""
    return places.museum_rich_cities(_pois(Tables(spark, tables_dir)))


MUSEUM_RICH_CITIES_SQL = """
WITH c AS (SELECT p_name AS city, count(*) FILTER (WHERE p_type = 'PROMO') AS n_museums
           FROM part WHERE p_size <= 25 GROUP BY p_name)
SELECT city, n_museums FROM c WHERE n_museums > (SELECT avg(n_museums) FROM c)
"""


def single_maker_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose 1998 orders all carry one priority, with it."""
    orders = _orders(Tables(spark, tables_dir), 1998)
    return fleet.single_maker_cities(orders.select(F.col("o_custkey").alias("city"), F.col("o_orderpriority").alias("maker")))


SINGLE_MAKER_CITIES_SQL = """
SELECT o_custkey AS city, min(o_orderpriority) AS maker FROM orders WHERE year(o_orderdate) = 1998
GROUP BY o_custkey HAVING min(o_orderpriority) = max(o_orderpriority)
"""


def repeat_wheel_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts with more than two returned lines in some month of 1998."""
    lines = _lines(Tables(spark, tables_dir), 1998)
    return fleet.repeat_wheel_failures(
        lines.select(F.col("l_partkey").alias("bicycle"), "day", (F.col("l_returnflag") == "R").alias("is_wheel")), 2
    )


REPEAT_WHEEL_FAILURES_SQL = """
SELECT DISTINCT l_partkey AS bicycle FROM lineitem WHERE l_returnflag = 'R' AND year(l_shipdate) = 1998
GROUP BY l_partkey, month(l_shipdate) HAVING count(*) > 2
"""


def reliable_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nations all of whose customers placed at most five orders in 1998."""
    t = Tables(spark, tables_dir)
    bikes = t.customer.select(F.col("c_nationkey").alias("city"), F.col("c_custkey").alias("bicycle"))
    failures = _orders(t, 1998).select(F.col("o_custkey").alias("bicycle"))
    return fleet.reliable_cities(bikes, failures, 5)


RELIABLE_CITIES_SQL = """
SELECT c.c_nationkey AS city FROM customer c
LEFT JOIN (SELECT o_custkey, count(*) AS n FROM orders WHERE year(o_orderdate) = 1998 GROUP BY o_custkey) o
  ON o.o_custkey = c.c_custkey
GROUP BY c.c_nationkey HAVING max(coalesce(o.n, 0)) <= 5
"""


def repeat_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and part pairs bought at least twice in 1998."""
    t = Tables(spark, tables_dir)
    sales = _lines(t, 1998).join(t.orders, F.col("l_orderkey") == F.col("o_orderkey"))
    return retail.repeat_purchases(sales.select(F.col("o_custkey").alias("customer"), F.col("l_partkey").alias("book")), 2)


REPEAT_PURCHASES_SQL = """
SELECT o.o_custkey AS customer, l.l_partkey AS book, count(*) AS n FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey WHERE year(l.l_shipdate) = 1998
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def peak_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part's busiest day of 1998."""
    lines = _lines(Tables(spark, tables_dir), 1998)
    return retail.peak_daily_sales(lines.select(F.col("l_partkey").alias("book"), "day"))


PEAK_DAILY_SALES_SQL = """
SELECT book, max(n) AS max_daily FROM (
  SELECT l_partkey AS book, CAST(l_shipdate AS DATE) AS d, count(*) AS n FROM lineitem
  WHERE year(l_shipdate) = 1998 GROUP BY 1, 2) GROUP BY book
"""


def sales_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' three-day stretches with more than 4 % of their events each day."""
    events = Tables(spark, tables_dir).events
    return retail.sales_bursts(events.select(F.col("user_id").alias("book"), F.to_date("ts").alias("day")), 0.04, 3)


SALES_BURSTS_SQL = """
WITH d AS (SELECT user_id AS book, CAST(ts AS DATE) AS day, count(*) AS n FROM events GROUP BY 1, 2),
t AS (SELECT user_id AS book, count(*) AS total FROM events GROUP BY 1),
q AS (SELECT d.book, d.day FROM d JOIN t ON d.book IS NOT DISTINCT FROM t.book WHERE d.n > 0.04 * t.total)
SELECT a.book, a.day AS start_day FROM q a
JOIN q b ON b.book IS NOT DISTINCT FROM a.book AND b.day = a.day + 1
JOIN q c ON c.book IS NOT DISTINCT FROM a.book AND c.day = a.day + 2
"""


def robots_with_failure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of customers with an urgent order."""
    orders = Tables(spark, tables_dir).orders
    return fleet.robots_with_failure(
        orders.select(F.col("o_custkey").alias("robot"), F.col("o_orderpriority").alias("code")), "1-URGENT"
    )


ROBOTS_WITH_FAILURE_SQL = """
SELECT count(DISTINCT o_custkey) AS n FROM orders WHERE o_orderpriority = '1-URGENT'
"""


def plants_with_faulty_robot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nations with a customer placing six or more orders in 2000."""
    t = Tables(spark, tables_dir)
    robots = t.customer.select(F.col("c_custkey").alias("robot"), F.col("c_nationkey").alias("plant"))
    failures = _orders(t, 2000).select(F.col("o_custkey").alias("robot"))
    return fleet.plants_with_faulty_robot(robots, failures, 6)


PLANTS_WITH_FAULTY_ROBOT_SQL = """
SELECT DISTINCT c.c_nationkey AS plant FROM customer c JOIN (
  SELECT o_custkey FROM orders WHERE year(o_orderdate) = 2000 GROUP BY o_custkey HAVING count(*) >= 6) o
ON o.o_custkey = c.c_custkey
"""


def failed_robots_per_plant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nation, suppliers with a returned 50-unit line shipped in 2000."""
    t = Tables(spark, tables_dir)
    plants = t.nation.select(F.col("n_nationkey").alias("plant")).distinct()
    robots = t.supplier.select(F.col("s_suppkey").alias("robot"), F.col("s_nationkey").alias("plant"))
    failures = (
        _lines(t, 2000)
        .where((F.col("l_returnflag") == "R") & (F.col("l_quantity") == 50))
        .select(F.col("l_suppkey").alias("robot"))
    )
    return fleet.failed_robots_per_plant(plants, robots, failures)


FAILED_ROBOTS_PER_PLANT_SQL = """
SELECT n.plant, coalesce(f.n, 0) AS n_failed FROM (SELECT DISTINCT n_nationkey AS plant FROM nation) n
LEFT JOIN (SELECT s.s_nationkey AS plant, count(DISTINCT s.s_suppkey) AS n FROM supplier s
           WHERE s.s_suppkey IN (SELECT l_suppkey FROM lineitem WHERE l_returnflag = 'R' AND l_quantity = 50
                                 AND year(l_shipdate) = 2000)
           GROUP BY 1) f ON f.plant = n.plant
"""


def dual_market_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts with at least three open and three filled lines in 2000."""
    lines = _lines(Tables(spark, tables_dir), 2000)
    return retail.dual_market_models(
        lines.select(
            F.col("l_partkey").alias("model"),
            (F.col("l_linestatus") == "O").alias("is_eu"),
            (F.col("l_linestatus") == "F").alias("is_outside"),
        ),
        3,
    )


DUAL_MARKET_MODELS_SQL = """
SELECT l_partkey AS model FROM lineitem WHERE year(l_shipdate) = 2000 GROUP BY l_partkey
HAVING count(*) FILTER (WHERE l_linestatus = 'O') >= 3 AND count(*) FILTER (WHERE l_linestatus = 'F') >= 3
"""


def wide_price_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts whose open-line prices in 2000 span at least 5000."""
    lines = _lines(Tables(spark, tables_dir), 2000)
    return retail.wide_price_models(
        lines.select(
            F.col("l_partkey").alias("model"),
            F.col("l_extendedprice").alias("price"),
            F.coalesce(F.col("l_linestatus") == "O", F.lit(False)).alias("is_eu"),
        ),
        5000.0,
    )


WIDE_PRICE_MODELS_SQL = """
SELECT l_partkey AS model, max(l_extendedprice) - min(l_extendedprice) AS span FROM lineitem
WHERE year(l_shipdate) = 2000 AND l_linestatus = 'O' GROUP BY l_partkey
HAVING max(l_extendedprice) - min(l_extendedprice) >= 5000
"""


def slow_selling_makers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands with 15 or more parts sold at most twice in 2000."""
    t = Tables(spark, tables_dir)
    models = t.part.select(F.col("p_partkey").alias("model"), F.col("p_brand").alias("maker"))
    sales = _lines(t, 2000).select(F.col("l_partkey").alias("model"))
    return retail.slow_selling_makers(models, sales, 2, 15)


SLOW_SELLING_MAKERS_SQL = """
SELECT p.p_brand AS maker, count(*) AS n_slow FROM part p
LEFT JOIN (SELECT l_partkey, count(*) AS n FROM lineitem WHERE year(l_shipdate) = 2000 GROUP BY 1) s
  ON s.l_partkey = p.p_partkey
WHERE coalesce(s.n, 0) <= 2 GROUP BY p.p_brand HAVING count(*) >= 15
"""


def mostly_free_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands with more small than large promotional parts, and their number."""
    part = Tables(spark, tables_dir).part
    games = part.where(F.col("p_type") == "PROMO").select(
        F.col("p_brand").alias("company"), F.coalesce(F.col("p_size") <= 25, F.lit(False)).alias("is_free")
    )
    return retail.mostly_free_companies(games)


MOSTLY_FREE_COMPANIES_SQL = """
SELECT p_brand AS company, count(*) AS n_games FROM part WHERE p_type = 'PROMO' GROUP BY p_brand
HAVING count(*) FILTER (WHERE p_size <= 25) > count(*) FILTER (WHERE p_size > 25 OR p_size IS NULL)
"""


def always_growing_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers with more non-returned than returned lines in every month of 2000."""
    t = Tables(spark, tables_dir)
    removal = F.coalesce(F.col("l_returnflag") == "R", F.lit(False))
    actions = _lines(t, 2000).select(F.col("l_suppkey").alias("app"), "day", (~removal).alias("is_install"), removal.alias("is_removal"))
    apps = t.supplier.select(F.col("s_suppkey").alias("app_id"), F.col("s_name").alias("name"))
    return retail.always_growing_apps(actions, apps, 12)


ALWAYS_GROWING_APPS_SQL = """
SELECT s_suppkey AS app_id, s_name AS name FROM supplier WHERE s_suppkey IN (
  SELECT app FROM (
    SELECT l_suppkey AS app, month(l_shipdate) AS m FROM lineitem WHERE year(l_shipdate) = 2000
    GROUP BY 1, 2 HAVING count(*) FILTER (WHERE l_returnflag IS DISTINCT FROM 'R') > count(*) FILTER (WHERE l_returnflag = 'R'))
  GROUP BY app HAVING count(*) = 12)
"""


def most_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts with the most customers whose first non-returned purchase came after 2000-12-31."""
    t = Tables(spark, tables_dir)
    installs = (
        _lines(t)
        .where(~F.coalesce(F.col("l_returnflag") == "R", F.lit(False)))
        .join(t.orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(F.col("l_partkey").alias("app"), F.col("o_custkey").alias("user"), "day")
    )
    return retail.most_new_users(installs, dt.date(2000, 12, 31))


MOST_NEW_USERS_SQL = """
WITH f AS (SELECT l.l_partkey AS app, o.o_custkey AS u, min(CAST(l.l_shipdate AS DATE)) AS first
           FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
           WHERE l.l_returnflag IS DISTINCT FROM 'R' GROUP BY 1, 2),
c AS (SELECT app, count(*) AS n_new FROM f WHERE first > DATE '2000-12-31' GROUP BY app)
SELECT app, n_new FROM c WHERE n_new = (SELECT max(n_new) FROM c)
"""


def busiest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year with most orders, earliest on a tie."""
    orders = _orders(Tables(spark, tables_dir)).where(F.col("day").isNotNull())
    return retail.busiest_year(orders.select("day"))


BUSIEST_YEAR_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, count(*) AS n FROM orders WHERE o_orderdate IS NOT NULL
GROUP BY 1 ORDER BY n DESC, year LIMIT 1
"""


def two_year_bestsellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts with at least six lines in each of 1999 and 2000."""
    lines = _lines(Tables(spark, tables_dir), 1999, 2000)
    return retail.two_year_bestsellers(lines.select(F.col("l_partkey").alias("item"), "day"), 1999, 2000, 6)


TWO_YEAR_BESTSELLERS_SQL = """
SELECT l_partkey AS item FROM lineitem GROUP BY l_partkey
HAVING count(*) FILTER (WHERE year(l_shipdate) = 1999) >= 6 AND count(*) FILTER (WHERE year(l_shipdate) = 2000) >= 6
"""


def low_reach_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers with two or more months of 2000 reaching fewer than five customers."""
    t = Tables(spark, tables_dir)
    purchases = (
        _lines(t, 2000)
        .join(t.orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .where(F.col("o_custkey").isNotNull())
        .select(F.col("l_suppkey").alias("item"), F.col("o_custkey").alias("customer"), "day")
    )
    items = t.supplier.select(F.col("s_suppkey").alias("item"))
    return retail.low_reach_items(items, purchases, 5, 2)


LOW_REACH_ITEMS_SQL = """
SELECT s.s_suppkey AS item, CAST(12 - coalesce(g.good, 0) AS INTEGER) AS n_low_months FROM supplier s
LEFT JOIN (SELECT item, count(*) AS good FROM (
    SELECT l.l_suppkey AS item, month(l.l_shipdate) AS m FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
    WHERE year(l.l_shipdate) = 2000 GROUP BY 1, 2 HAVING count(DISTINCT o.o_custkey) >= 5) GROUP BY item) g
  ON g.item = s.s_suppkey
WHERE 12 - coalesce(g.good, 0) >= 2
"""


def _income(t: Tables) -> DataFrame:
    return _orders(t).where(F.col("day").isNotNull()).select("day", F.col("o_totalprice").alias("amount"))


def monthly_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value per year and month."""
    return retail.monthly_income(_income(Tables(spark, tables_dir)))


MONTHLY_INCOME_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, CAST(month(o_orderdate) AS INTEGER) AS month, sum(o_totalprice) AS total
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2
"""


def yearly_mean_monthly_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the mean of the positive monthly order totals."""
    return retail.yearly_mean_monthly_income(_income(Tables(spark, tables_dir)))


YEARLY_MEAN_MONTHLY_INCOME_SQL = """
SELECT year, avg(total) AS mean_monthly FROM (""" + MONTHLY_INCOME_SQL + """) WHERE total > 0 GROUP BY year
"""


def best_income_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date with the highest order value."""
    return retail.best_income_date(_income(Tables(spark, tables_dir)))


BEST_INCOME_DATE_SQL = """
SELECT CAST(o_orderdate AS DATE) AS day, sum(o_totalprice) AS income FROM orders WHERE o_orderdate IS NOT NULL
GROUP BY 1 ORDER BY income DESC NULLS LAST, day LIMIT 1
"""


def customer_reach_by_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of each brand over every span of months, within a few percent."""
    t = Tables(spark, tables_dir)
    lines = t.lineitem.join(t.orders, F.col("l_orderkey") == F.col("o_orderkey")).join(t.part, F.col("l_partkey") == F.col("p_partkey"))
    purchases = lines.select(F.col("p_brand").alias("brand"), F.to_date("l_shipdate").alias("day"), F.col("o_custkey").alias("customer"))
    daily = Scratch(spark, "customer_reach").store(reach.daily_customers(purchases), "daily")
    return reach.customers_by_span(daily).withColumnRenamed("brand", "p_brand")
