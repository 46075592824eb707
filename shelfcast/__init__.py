"""Monthly demand forecasting for a retail chain, on Spark."""

from shelfcast.settings import FULL_BOOSTING, QUICK_BOOSTING, Boosting, Settings

__all__ = ["FULL_BOOSTING", "QUICK_BOOSTING", "Boosting", "Settings"]
