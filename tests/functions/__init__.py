"""Tests for millrace.functions."""
