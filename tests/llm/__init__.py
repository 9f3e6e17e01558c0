"""Tests for the corpus operators. All texts, pages and addresses in them are synthetic."""
