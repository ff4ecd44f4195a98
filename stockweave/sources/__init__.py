"""Readers and writers: the XML inbox, published tables, JSON reports and databases."""
