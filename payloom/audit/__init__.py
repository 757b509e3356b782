"""Audit checks for incorrect, missing, duplicate or suspicious payments and employee records."""
