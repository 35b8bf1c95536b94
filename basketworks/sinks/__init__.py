"""Output tables. Writes are safe to retry after an interruption at any point and never delete existing data.

`AppendTable` supports concurrent writers. All other tables support only one writer at a time.
"""
