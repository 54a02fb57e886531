"""Tests for millrace.streaming."""
