"""Structured Streaming jobs over the invoice and invoice line feeds."""
