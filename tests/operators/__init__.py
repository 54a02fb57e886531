"""Tests for millrace.operators."""
