"""Readers and writers: lake tables, service pages, CSV, GeoJSON and the remote service."""
