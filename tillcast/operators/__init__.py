"""Lazy DataFrame operators: cleaning, features, series, forecasting, reports and answers."""
