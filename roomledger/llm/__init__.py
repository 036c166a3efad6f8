"""Operators for preparing training text: scoring, filtering, deduplicating, searching and
packaging documents at corpus scale. Nothing outside this subpackage imports it."""
