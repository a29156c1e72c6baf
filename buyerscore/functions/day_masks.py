"""Sets of days encoded as bitmasks.

Recency needs each customer's three latest distinct dates. ``collect_set`` would provide them, but
it disables codegen for the aggregate and forces it to sort its input. A window has a bounded
number of days, so the set fits in a few longs that can be merged with ``bit_or``. Bit ``n`` is set
if the customer had a shipment ``n`` days before the end of the window.
"""

from __future__ import annotations

from collections.abc import Sequence

# Leave the sign bit unset so that arithmetic on a mask cannot overflow.
_BITS_PER_MASK = 63


def mask_inputs_sql(gap: str, max_gap: int) -> list[str]:
    """Build SQL for each mask: the bit for ``gap`` days ago, or null if outside its range."""
    return [
        f"IF({gap} BETWEEN {start} AND {start + _BITS_PER_MASK - 1}, shiftleft(1L, {gap} - {start}), NULL)"
        for start in range(0, max_gap + 1, _BITS_PER_MASK)
    ]


def smallest_gaps_sql(masks: Sequence[str], count: int) -> str:
    """Build SQL for an ascending array of up to ``count`` smallest gaps in the masks."""
    gap_exprs = []
    for mask_index, mask in enumerate(masks):
        remaining_bits = mask
        for _ in range(count):
            lowest_bit = f"bit_count(~{remaining_bits} & ({remaining_bits} - 1))"
            gap_exprs.append(
                f"IF({remaining_bits} > 0, {mask_index * _BITS_PER_MASK} + {lowest_bit}, -1)"
            )
            remaining_bits = f"({remaining_bits} & ({remaining_bits} - 1))"
    return f"slice(array_remove(array({', '.join(gap_exprs)}), -1), 1, {count})"


def mean_gap_sql(gaps: str, count: int) -> str:
    """Build SQL for the mean of the first ``count`` gaps, to two decimals. Null if empty."""
    total = " + ".join(f"coalesce(get({gaps}, {index}), 0L)" for index in range(count))
    return f"round(try_divide({total}, least(size({gaps}), {count})), 2)"
