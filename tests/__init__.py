"""Tests for ledgerspark."""
