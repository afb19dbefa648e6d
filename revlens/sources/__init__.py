"""Readers, writers and schemas: the edges where data enters and leaves."""
