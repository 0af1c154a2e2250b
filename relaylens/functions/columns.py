"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from relaylens import settings

ADDRESS_PATTERN = "^0x[0-9a-f]{40}$"
HASH_PATTERN = "^0x[0-9a-f]{64}$"
# Non-negative integer text that fits decimal(38,0).
AMOUNT_TEXT_PATTERN = "^[0-9]{1,38}$"

ROUTE = ["origin_chain_id", "destination_chain_id", "input_symbol", "output_symbol"]
COMBO = ROUTE + ["amount_range"]
RELAY_KEY = ["origin_chain_id", "destination_chain_id", "deposit_id"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical(c: str | Column) -> Column:
    """Addresses and hashes compare lower-cased."""
    return F.lower(col_(c))


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def matches(c: str | Column, pattern: str) -> Column:
    """True when the lower-cased text matches; NULL counts as no match."""
    return F.coalesce(F.lower(col_(c)).rlike(pattern), F.lit(False))


def token_scale(symbol: str | Column, decimals: dict[str, int] | None = None) -> Column:
    """10^decimals for a listed symbol (compared upper-cased), else 1."""
    decimals = settings.TOKEN_DECIMALS if decimals is None else decimals
    sym = F.upper(col_(symbol))
    by_scale: dict[int, list[str]] = {}
    for name, d in decimals.items():
        by_scale.setdefault(d, []).append(name)
    expr = None
    for d, names in sorted(by_scale.items(), reverse=True):
        cond = sym.isin(*names)
        value = F.lit(float(10**d))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.lit(1.0) if expr is None else expr.otherwise(F.lit(1.0))


def token_units(raw: str | Column, symbol: str | Column) -> Column:
    """Raw base units to whole tokens, in double."""
    return col_(raw).cast("double") / token_scale(symbol)


def base_units(amount: str | Column, symbol: str | Column) -> Column:
    """Whole tokens back to base units, the inverse of token_units."""
    return col_(amount) * token_scale(symbol)


def size_band(usd: str | Column) -> Column:
    """Input-USD band of a combination: 0-1k, 1k-10k, 10k-100k, 100k+."""
    u = col_(usd)
    lo, mid, hi, top = settings.SIZE_BANDS
    return (
        F.when(u.isNull(), F.lit(None).cast("string"))
        .when(u < 1000, lo)
        .when(u < 10000, mid)
        .when(u < 100000, hi)
        .otherwise(top)
    )


def output_band(usd: str | Column) -> Column:
    """Output-USD band of the fee-intensity study."""
    u = col_(usd)
    b = settings.OUTPUT_BANDS
    return (
        F.when(u.isNull(), F.lit(None).cast("string"))
        .when(u < 1000, b[0])
        .when(u < 10000, b[1])
        .when(u < 100000, b[2])
        .when(u < 1000000, b[3])
        .otherwise(b[4])
    )


def decade_start(usd: str | Column) -> Column:
    """10^i when usd lies in [10^i, 10^(i+1)) for i = 0..5, else NULL."""
    u = col_(usd)
    expr = F.when(u.isNull() | (u < 1) | (u >= 1e6), F.lit(None).cast("double"))
    for i in range(5, -1, -1):
        expr = expr.when(u >= float(10**i), F.lit(float(10**i)))
    return expr


def half_day(ts: str | Column) -> Column:
    return F.when(F.hour(col_(ts)) < 12, "AM").otherwise("PM")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from start to end; negatives are kept."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.try_divide(col_(a), F.nullif(col_(b), F.lit(0)))


def decimal_digits_exponent(raw: str | Column) -> Column:
    """floor(log10(x)) of a positive integer decimal, exactly, from its digits."""
    return F.length(col_(raw).cast("decimal(38,0)").cast("string")) - 1


def power_of_ten_text(exponent: str | Column) -> Column:
    """'1' followed by exponent zeros: 10^exponent as exact integer text."""
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), col_(exponent).cast("int")))
