"""Readers for received sales files and store databases.

Each file format has a small per-file tokenizer that runs on executors and
turns one file's bytes into raw records (text values, record numbers). Typing,
validation and every later step are Spark SQL expressions.
"""


class Unreadable(Exception):
    """The whole file cannot be read in its declared format."""


SALES_COLUMNS = ("OrderID", "ProductID", "UnitPrice", "Quantity", "Discount")
INTEGER_COLUMNS = ("OrderID", "ProductID", "Quantity")
