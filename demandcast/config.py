"""Parameters shared by the history, feature and forecast operators."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class HistoryConfig:
    """Shape of a monthly sales history.

    ``first_month`` and ``last_month`` bound the month index (inclusive);
    ``clip_low`` and ``clip_high`` bound the clipped monthly totals.  The
    defaults describe January 2013 (month 0) to October 2015 (month 33) and
    the [0, 20] range used for training and scoring.
    """

    first_month: int = 0
    last_month: int = 33
    clip_low: float = 0.0
    clip_high: float = 20.0
    base_year: int = 2013

    @property
    def months(self) -> list[int]:
        return list(range(self.first_month, self.last_month + 1))

    def up_to(self, last_month: int) -> "HistoryConfig":
        """The same history cut after ``last_month``."""
        return HistoryConfig(self.first_month, last_month, self.clip_low, self.clip_high, self.base_year)


DEFAULT_HISTORY = HistoryConfig()


def month_column(month: int) -> str:
    """Name of the wide column holding the total of ``month``."""
    return f"item_cnt_month_{month}"


def lag_column(lag: int) -> str:
    """Name of the feature holding the clipped total ``lag`` months back."""
    return f"lag_{lag}"
