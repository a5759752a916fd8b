"""Readers and parsers that turn raw feeds into typed tables."""
