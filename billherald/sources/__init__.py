"""Readers and writers for warehouse tables, candidate files, persisted tables and the relational store."""
