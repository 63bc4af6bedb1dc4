"""Tests for the training-data operators. All texts, pages and archives are synthetic."""
