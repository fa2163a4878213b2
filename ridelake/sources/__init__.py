"""Readers for raw trip tables, lookups, CSV extracts, API pages and topics."""
