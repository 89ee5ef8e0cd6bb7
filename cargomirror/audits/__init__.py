"""Load audits: pending rows, dropped or missed rows, and amount reconciliation."""
