"""SQL expressions that range-partition a table's keys so recent keys fall in few partitions."""

# IDs above roughly 70 billion wrap around, which caps the number of partitions.
_MAX_ID_RANGES = 32_768
_OTHER_ID_RANGES = 16


def id_range_expr(column: str) -> str:
    """Return a range partitioning expression for monotonically increasing IDs.

    Ranges widen with the square root of the ID, so partition count and size both grow much more
    slowly than the table. Non-numeric IDs are hashed into a separate set of partitions.
    """
    numeric = (
        f"floor(sqrt(abs(double(try_cast({column} AS bigint)))) / 8) % {_MAX_ID_RANGES}"
    )
    return f"coalesce({numeric}, -1 - pmod(hash({column}), {_OTHER_ID_RANGES}))"


def month_range_expr(column: str) -> str:
    return f"100 * year({column}) + month({column})"
