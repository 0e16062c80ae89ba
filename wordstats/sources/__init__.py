"""Readers and writers: raw comment dumps, stored reports, the change feed."""
