"""Tests for the millrace library."""
