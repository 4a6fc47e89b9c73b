"""Tests for the quartermill library."""
