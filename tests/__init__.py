"""Tests for the registrum library."""
