"""Daily time series forecasting: the dashboard's linear trend, plus robust, seasonal and smoothing models."""
