"""Readers for topics, captured feeds, staff exports and dataset directories."""
