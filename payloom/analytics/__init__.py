"""Reports on cost, cash, workforce and pay distribution."""
