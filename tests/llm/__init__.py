"""Tests for the corpus operators. All texts, vectors and addresses here are synthetic."""
