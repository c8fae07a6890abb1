"""Clean, store and analyse dirty, nested engineering-ticket exports on Apache Spark."""

from ticketloom.session import get_session
from ticketloom.sources.json_lines import read_export
from ticketloom.tickets import answers
from ticketloom.tickets.cleaning import CleaningRules, clean_tickets
from ticketloom.tickets.ingest import load_clean, load_with_members
from ticketloom.tickets.report import Report

__all__ = [
    "CleaningRules",
    "Report",
    "answers",
    "clean_tickets",
    "get_session",
    "load_clean",
    "load_with_members",
    "read_export",
]
