"""Readers for catalog tables and for the file formats features arrive in."""
