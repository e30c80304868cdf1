"""Readers for the seller's tables, workbooks and exports, and writers for results."""
