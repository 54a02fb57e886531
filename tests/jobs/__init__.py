"""Tests for millrace.jobs."""
