"""Spark SQL expression builders.

Each function takes and returns SQL expression strings, so they compose, benefit from Spark code
generation, and work in ``selectExpr``, ``where`` and ``spark.sql``. ``named`` converts these strings
to aliased columns for ``select`` and ``agg``.
"""

from fundkeel.functions.columns import aliased, comma_list, named, text_literal
from fundkeel.functions.dates import (
    date_from_key,
    key_from_date,
    quarter_index,
    serial_from_date,
)
from fundkeel.functions.money import (
    as_total,
    distributed,
    divide_to_cents,
    exact_product,
    exact_share,
    fraction,
    paid_in,
    ratio,
    total,
    total_distributed,
    total_paid_in,
)
from fundkeel.functions.multiples import CHF_FLOWS, breaks_even, chf_flows, multiples
from fundkeel.functions.text import clean_code, is_yes

__all__ = [
    "CHF_FLOWS",
    "aliased",
    "as_total",
    "breaks_even",
    "chf_flows",
    "clean_code",
    "comma_list",
    "date_from_key",
    "distributed",
    "divide_to_cents",
    "exact_product",
    "exact_share",
    "fraction",
    "is_yes",
    "key_from_date",
    "multiples",
    "named",
    "paid_in",
    "quarter_index",
    "ratio",
    "serial_from_date",
    "text_literal",
    "total",
    "total_distributed",
    "total_paid_in",
]
