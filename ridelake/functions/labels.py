"""Code-to-label mappings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor names by vendor id; any other id has no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}


def vendor_name(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = F.when(c == code, F.lit(name)) if expr is None else expr.when(c == code, F.lit(name))
    return expr


def base_label(base: str | None) -> str | None:
    """Short label of a dispatching base number such as ``B02884`` (gives ``s/b44``).

    What follows the first character is read as a whole number of any length:
    ``s/`` if it is divisible by 7, else ``a/`` if by 3, else ``e/``; then the
    number in lower-case hexadecimal with at least three digits. Anything else
    gives None.
    """
    digits = (base or "")[1:]
    if not (digits.isascii() and digits.isdigit()):
        return None
    number = 0
    # Python refuses to convert very long numbers in one go.
    for at in range(0, len(digits), 4000):
        part = digits[at:at + 4000]
        number = number * 10 ** len(part) + int(part)
    prefix = "s/" if number % 7 == 0 else "a/" if number % 3 == 0 else "e/"
    return f"{prefix}{number:03x}"


def python_udf(fn, return_type: str = "string"):
    """Wrap a user's Python function as an Arrow-batched UDF (the slow path: Python per value)."""
    return F.udf(fn, return_type, useArrow=True)
