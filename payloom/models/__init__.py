"""The payroll models: three staging views, the enriched fact table and two marts."""
