"""Tests for the tripmart package."""
