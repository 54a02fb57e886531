"""Tests for millrace.sources."""
