"""Fixtures of the corpus operators' tests."""

from llm_tables import no_docs, odd_docs, small_docs

__all__ = ["no_docs", "odd_docs", "small_docs"]
