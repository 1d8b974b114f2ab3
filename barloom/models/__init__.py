"""Models built on the daily statistics: peers, similar days, regimes and forecasts."""
