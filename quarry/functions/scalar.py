"""Scalar functions, all built from Spark SQL expressions so they stay in
whole-stage generated code (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice dates are written month/day/year hour:minute, month, day and
# hour with or without a leading zero, minutes always two digits.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"
INVOICE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

# Money is multiplied exactly as a decimal with this many places.
MONEY_TYPE = "decimal(20,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c



def round_mean(c, scale: int) -> Column:
    """Mean rounded half up on its exact decimal value.

    Rounding a double is not exact at the half (1.005 is stored just
    below it); the decimal cast first reads the double's shortest text.
    """
    return F.round(F.avg(_col(c)).cast("decimal(38,12)"), scale).cast("double")




def epoch_to_timestamp(c) -> Column:
    """Integer Unix seconds as a timestamp; NULL stays NULL."""
    return F.timestamp_seconds(_col(c))



def parse_invoice_date(c) -> Column:
    """Invoice date text to a timestamp, or NULL when the text is not a real
    date and time written as ``M/d/yyyy H:mm``."""
    text = _col(c)
    return F.when(text.rlike(INVOICE_DATE_SHAPE),
                  F.try_to_timestamp(text, F.lit(INVOICE_DATE_FORMAT)))


def line_amount(quantity, unit_price) -> Column:
    """quantity x unit_price as an exact decimal, rounded half up to cents."""
    product = _col(quantity).cast("decimal(12,0)") * _col(unit_price).cast(MONEY_TYPE)
    return F.round(product, 2)


def unit_hash(salt: str, key) -> Column:
    """A reproducible pseudo-random number in [0, 1) for each key value.

    It is the first 32 bits of md5('<salt>:<key>') over 2^32, so the same
    key always lands in the same place whatever the partitioning, row
    order or engine.  Different salts give independent draws.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
