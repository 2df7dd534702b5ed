"""Display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charge type codes and their labels; a missing code is 'Uncategorized'.
CHARGE_TYPE_LABELS = {"F": "Felony", "M": "Misdemeanor"}
MISSING_CHARGE_TYPE = "Uncategorized"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_charge_type(code: Column | str) -> Column:
    """'F' to 'Felony', 'M' to 'Misdemeanor', NULL to 'Uncategorized'; other codes unchanged."""
    c = _col(code)
    expr = F.when(c.isNull(), F.lit(MISSING_CHARGE_TYPE))
    for key, label in CHARGE_TYPE_LABELS.items():
        expr = expr.when(c == key, F.lit(label))
    return expr.otherwise(c)


def thousands_label(count: Column | str) -> Column:
    """Truncated thousands: 1999 gives '1K'; below 1000 the number itself."""
    n = _col(count)
    return F.when(n >= 1000, F.concat(F.floor(n / 1000).cast("string"), F.lit("K"))).otherwise(n.cast("string"))
