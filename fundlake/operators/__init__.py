"""Keyed DataFrame operators.

* ``universe`` – feed-driven selection of tracked funds and the day's quotes.
* ``history`` – deduplication, merging, routing and request windows.
* ``returns`` – trailing, year-to-date, annualised and as-of lookups.
* ``publish`` – validation, upserts, import counts and reconciliation.
* ``constraints`` – rule checks of the published tables.
* ``analytics`` – approximate summaries and the fund-type model.
"""
