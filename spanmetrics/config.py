"""Business calendar and fixed reference values shared by all reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """The reporting span: first month start and the cutoff (last observed day)."""

    start: date = date(2025, 1, 1)
    cutoff: date = date(2026, 8, 31)

    @property
    def last_month(self) -> date:
        return self.cutoff.replace(day=1)

    @property
    def label(self) -> str:
        return f"{self.start:%Y-%m} to {self.cutoff:%Y-%m}"


DEFAULT_PERIOD = Period()

# Market codes and their country names; a raw market value maps when it equals
# either form after trimming, ignoring case.
MARKETS = {
    "DK": "Denmark",
    "UK": "United Kingdom",
    "DE": "Germany",
    "NO": "Norway",
    "SE": "Sweden",
}

# Order statuses the source systems use; only completed orders are sales.
ORDER_STATUSES = ("completed", "cancelled", "refunded")

# Raw cuisine texts that mean "not recorded" (compared trimmed, any case).
UNKNOWN_CUISINE_TEXTS = ("", "n/a", "unknown")

# Texts that mark an open spell end (compared trimmed, any case).
OPEN_END_TEXTS = ("", "null")

# Date formats of the extracts.
ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd/MM/yyyy"
