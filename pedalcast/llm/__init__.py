"""Operators that prepare text corpora: filtering, deduplication, extraction, archives, mixing and tokenising."""
