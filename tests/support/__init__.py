"""Helpers that build tables for the tests and compare results."""
