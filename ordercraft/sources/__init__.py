"""Readers and writers: raw tables, workbook feeds, JDBC, CSV and stage tables."""
