"""Payroll processing: the pay calendar, pay calculation and pay statements."""
