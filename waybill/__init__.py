"""Supply-chain order analytics on Spark: from raw exports to a warehouse, reports and forecasts."""
