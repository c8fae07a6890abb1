"""Ticket domain logic: record cleaning, report queries and incremental table updates.

Functions here take and return DataFrames. By convention, `raw` holds uncleaned records, `tickets`
holds the output of `cleaning.clean_scalars` or `cleaning.clean_records`, and `lines` holds one
JSON export line per `payload`.
"""
