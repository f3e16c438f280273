"""Order-book spreads and an account-activity warehouse for a currency exchange, on PySpark."""

__version__ = "0.1.0"
