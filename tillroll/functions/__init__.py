"""Column expressions shared by the reports: money, periods, rounding and ratios."""
