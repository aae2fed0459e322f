"""Tests that check the built-in jobs against reference SQL, brute-force implementations or error bounds."""
