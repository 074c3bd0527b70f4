"""Column expressions for raw value parsing, date arithmetic, WKT point formatting and geodesy."""
