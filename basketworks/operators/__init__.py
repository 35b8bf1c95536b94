"""DataFrame transformations on long-format tables. Callers handle reading inputs and writing outputs."""
