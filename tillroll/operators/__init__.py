"""Shared relations the reports are built from: priced lines, scoped orders, purchase
numbering and delivery status."""
