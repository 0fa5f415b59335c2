"""Column expressions used by every job. All are built-in Spark expressions (no Python UDFs)."""

from kassenbuch.functions.dates import parse_dotted_date, month_start
from kassenbuch.functions.money import money_text_valid, parse_money
from kassenbuch.functions.keys import match_key
from kassenbuch.functions.returns import simple_return_pct

__all__ = [
    "parse_dotted_date",
    "month_start",
    "money_text_valid",
    "parse_money",
    "match_key",
    "simple_return_pct",
]
