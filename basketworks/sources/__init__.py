"""Readers for the input tables, theme pages, constituent workbooks and listing exports."""
