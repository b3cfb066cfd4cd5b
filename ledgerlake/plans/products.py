"""Product record list: sort, render, append and update.

``product_records`` keeps insertion order in ``seq``; ``id`` is not a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.records import tab_line
from ledgerlake.functions.sales import line_total
from ledgerlake.operators.ranking import with_position
from ledgerlake.sinks import write_table

PRODUCT_COLUMNS = ["seq", "id", "name", "quantity", "price"]

PRODUCT_SORT_BY_PRICE_SQL = """
SELECT seq, id, name, quantity, price,
       ROW_NUMBER() OVER (ORDER BY price DESC NULLS LAST, seq) AS position
FROM product_records
ORDER BY position
"""

PRODUCT_LISTING_TEXT_SQL = """
SELECT seq, concat_ws(chr(9), COALESCE(CAST(id AS VARCHAR), 'None'), COALESCE(name, 'None'),
                      COALESCE(CAST(quantity AS VARCHAR), 'None'),
                      COALESCE(CAST(price AS VARCHAR), 'None')) AS line
FROM product_records
"""

APPEND_PRODUCT_RECORDS_SQL = """
WITH new_ids AS (
  SELECT DISTINCT ProductID FROM order_lines
  WHERE ProductID NOT IN (SELECT id FROM product_records WHERE id IS NOT NULL)
)
SELECT seq, id, name, quantity, price FROM product_records
UNION ALL
SELECT (SELECT MAX(seq) FROM product_records) + ROW_NUMBER() OVER (ORDER BY ProductID),
       ProductID, NULL, NULL, NULL
FROM new_ids
"""

UPDATE_PRODUCT_FIELD_SQL = """
SELECT seq, id, CASE WHEN id = 777 THEN 'Renamed product' ELSE name END AS name, quantity, price
FROM product_records
"""

PRODUCT_SALES_REPORT_SQL = """
WITH listed AS (
  SELECT id, arg_max({'n': name, 'q': quantity, 'p': price}, seq) AS latest, COUNT(*) AS records
  FROM product_records WHERE id IS NOT NULL GROUP BY id),
sold AS (
  SELECT ProductID, COUNT(*) AS lines, COUNT(DISTINCT OrderID) AS orders,
         COALESCE(SUM(CASE WHEN isnan(UnitPrice) OR isnan(Discount) THEN NULL
                           ELSE UnitPrice * Quantity * (1 - Discount) END), 0.0) AS Total
  FROM order_lines GROUP BY ProductID)
SELECT COALESCE(id, ProductID) AS ProductID, latest.n AS name, latest.q AS quantity,
       latest.p AS price, COALESCE(records, 0) AS records, COALESCE(lines, 0) AS lines,
       COALESCE(orders, 0) AS orders, COALESCE(Total, 0.0) AS Total
FROM listed FULL JOIN sold ON id = ProductID
"""


def sales_report(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Every product, listed or sold: its latest record, number of lines and orders, and revenue.

    Unsold products have zero lines, orders and Total; unlisted ones have zero records and no
    name, quantity or price. Both tables are reduced to a row per product before they meet.
    """
    listed = (products.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("ProductID"))
              .agg(F.max_by(F.struct("name", "quantity", "price"), "seq").alias("latest"),
                   F.count("*").alias("records")))
    sold = lines.groupBy("ProductID").agg(
        F.count("*").alias("lines"), F.countDistinct("OrderID").alias("orders"),
        F.sum(line_total()).alias("Total"))
    zero = [F.coalesce(n, F.lit(0)).alias(n) for n in ("records", "lines", "orders")]
    return listed.join(sold, "ProductID", "full").select(
        "ProductID", "latest.name", "latest.quantity", "latest.price", *zero,
        F.coalesce("Total", F.lit(0.0)).alias("Total"))


def sort_by_price(products: DataFrame) -> DataFrame:
    """All records, highest price first, nulls last, equal prices in insertion order.

    Adds the 1-based ``position`` without a single-task window; rows come in order.
    """
    return with_position(products, [F.col("price").desc_nulls_last(), F.col("seq").asc()])


def listing_lines(products: DataFrame) -> DataFrame:
    """(seq, line): id, name, quantity and price joined by tabs, nulls as ``None``."""
    return products.select("seq", tab_line("id", "name", "quantity", "price").alias("line"))


def write_listing(products: DataFrame, path: str) -> DataFrame:
    """Write the listing lines as text files in seq order; returns (seq, line).

    The range-partitioned sort makes file k hold the k-th slice of seq, so
    reading the part files in name order gives the lines in seq order.
    """
    lines = listing_lines(products)
    lines.orderBy("seq").select("line").write.text(path)
    return lines


def append_records(products: DataFrame, new: DataFrame, order: list) -> DataFrame:
    """Existing records unchanged, then ``new`` records numbered after the largest seq.

    New rows get seq = max(seq) + 1, + 2, ... in ``order``; fields ``new``
    lacks are null. Numbering uses a range-partitioned sort, not a
    single-task window; the base seq is a one-row aggregate read back as a
    literal.
    """
    numbered = with_position(new, order, "__rank")
    base = products.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("base")).first()["base"]
    with_seq = numbered.withColumn("seq", F.lit(base).cast("bigint") + F.col("__rank")) \
        .drop("__rank")
    typed = [F.col(c).cast(products.schema[c].dataType).alias(c) if c in with_seq.columns
             else F.lit(None).cast(products.schema[c].dataType).alias(c)
             for c in products.columns]
    return products.unionByName(with_seq.select(*typed))


def append_unlisted(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Existing records plus one new record for each sold ProductID no record lists.

    New rows get seq = max(seq) + 1, + 2, ... in ascending ProductID order and
    null name, quantity and price. The distinct sold ids come from a partial
    aggregate (the hot product collapses map-side); the anti-join against the
    listed ids is a shuffle join sized by the catalogue.
    """
    listed = products.where(F.col("id").isNotNull()).select(F.col("id").alias("ProductID"))
    unlisted = (lines.select("ProductID").where(F.col("ProductID").isNotNull()).distinct()
                .join(listed.distinct(), "ProductID", "left_anti")
                .select(F.col("ProductID").alias("id")))
    return append_records(products.select(*PRODUCT_COLUMNS), unlisted, [F.col("id").asc()])


def write_appended(products: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the appended product table to ``path`` and return it."""
    return write_table(append_unlisted(products, lines), path, sort_key="seq")


def update_name(products: DataFrame, target: int = 777, new_name: str | None = "Renamed product"
                ) -> DataFrame:
    """Set ``name`` of every record whose id equals ``target``; a null id never matches."""
    if isinstance(target, bool) or not isinstance(target, int):
        raise TypeError(f"target must be an integer id, got {target!r}")
    if new_name is not None and not isinstance(new_name, str):
        raise TypeError(f"new_name must be a string or None, got {new_name!r}")
    return set_where(products, "name", F.col("id") == F.lit(target), new_name)


def set_where(df: DataFrame, column: str, predicate, value) -> DataFrame:
    """Overwrite ``column`` with ``value`` on rows where ``predicate`` is true.

    A null predicate (for example a comparison with a null key) leaves the
    row unchanged. ``value`` is a literal or a Column, cast to the column type.
    """
    target_type = df.schema[column].dataType
    new = value if hasattr(value, "alias") else F.lit(value)
    return df.withColumn(column, F.when(predicate, new.cast(target_type))
                         .otherwise(F.col(column)))
