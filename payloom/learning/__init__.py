"""Models fitted to payroll data: bands, expected pay, forecasts, segments and risk scores."""
