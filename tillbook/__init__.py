"""Retail-bank posting, statements and reporting as Apache Spark jobs."""

from tillbook.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from tillbook.session import build_session
from tillbook.sources.books import Books

__all__ = ["DEFAULT_AS_OF", "DEFAULT_POLICY", "Books", "Policy", "build_session"]
