"""Money conversions in exact decimal arithmetic."""

from __future__ import annotations


def cents_to_dollars(cents: str, scale: int = 2) -> str:
    """Build SQL, usable in views, converting expression ``cents`` to ``decimal(16, scale)`` dollars.

    Rounds half away from zero. Amounts that overflow become null.
    """
    return f"try_cast(cast({cents} AS decimal(19, 0)) * 0.01BD AS decimal(16, {scale}))"
