"""Readers for logs, IP geolocation rules, the goods catalog and streaming line feeds."""
