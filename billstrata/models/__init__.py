"""Models built on the billing tables: invoice amounts, rebilling risk, demand forecasts and dealer name matching."""
