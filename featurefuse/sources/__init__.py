"""Readers and writers: tables, CSV exports, media corpora and metric reports."""
