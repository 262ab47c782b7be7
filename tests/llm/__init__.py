"""Tests of the text-corpus modules."""
