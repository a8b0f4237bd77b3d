"""Hash keys for hubs and links.

A key is derived from ordered parts: each part is rendered as a decimal string (NULL as
``~``), the parts are joined with ``|`` and the first 15 hex digits of the lower-case MD5
are read as a non-negative BIGINT.  The expression is built from Spark built-ins only, so
it stays inside whole-stage code generation and gives the same value on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "~"
PART_SEPARATOR = "|"
HEX_DIGITS = 15


def _as_column(part: Column | str) -> Column:
    return F.col(part) if isinstance(part, str) else part


def wide_key(*parts: Column | str) -> Column:
    """128-bit key of the ordered parts, as 32 lower-case hex digits."""
    if not parts:
        raise ValueError("a key needs at least one part")
    rendered = [F.coalesce(_as_column(p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws(PART_SEPARATOR, *rendered))


def hash_key(*parts: Column | str) -> Column:
    """Non-negative 60-bit key of the ordered parts; ``hash_key(1) == 886263699231969848``."""
    return F.conv(F.substring(wide_key(*parts), 1, HEX_DIGITS), 16, 10).cast("bigint")


def wide_key_sql(*parts: str) -> str:
    """:func:`wide_key` as a DuckDB SQL expression, for cross-engine checks."""
    rendered = [f"coalesce(CAST({p} AS VARCHAR), '{NULL_PART}')" for p in parts]
    joined = f" || '{PART_SEPARATOR}' || ".join(rendered)
    return f"md5({joined})"


def hash_key_sql(*parts: str) -> str:
    """:func:`hash_key` as a DuckDB SQL expression, for cross-engine checks."""
    return f"CAST(('0x' || substr({wide_key_sql(*parts)}, 1, {HEX_DIGITS})) AS BIGINT)"
