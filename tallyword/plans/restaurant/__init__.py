"""Jobs for a restaurant chain's point-of-sale (POS) data: loads, analytics views, audits and samples."""

from datetime import date

# Default reporting date. Reports never read the system clock, so reruns are reproducible.
DEFAULT_AS_OF = date(2025, 1, 20)
